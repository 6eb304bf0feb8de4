"""Tables that are kept up to date under one folder and change together, one commit at a time.

    <path>/data/<table>/<write>/slot=<slot>/   rows; a folder never changes once it is written
    <path>/commits/<number>-<write>/           which folders make up every table

A slot is the part of a table that is read and replaced as a whole: a date, a month, a bucket of
keys. A commit first writes the rows of the slots that it changes, then one small table that
lists the folders of all slots. Readers follow the last complete list. So a run that stops at any
point leaves the tables as they were, and the same run can simply start again; what the
stopped one wrote is never listed. A folder takes one writer at a time.

Nothing is overwritten or removed. Folders that no commit lists any more can be cleaned up by age.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: A slot that rows are only added to is rewritten as one folder when it has this many.
MOST_FOLDERS = 16
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
COMMIT_SCHEMA = "name STRING, slot STRING, folders ARRAY<STRING>, mark STRING"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(conf), jpath


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether a path is a directory on the cluster file system."""
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def _names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder; none if it doesn't exist."""
    fs, jpath = _hadoop_fs(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(jpath)] if fs.exists(jpath) else []


class Change(NamedTuple):
    """Rows for the slots of one table.

    ``slot`` names the slot of a row (null is a slot as well). With ``replace`` the rows take the place
    of what their slots held, and ``slots`` may list more slots that are emptied; otherwise the
    rows are added.
    """

    table: str
    rows: DataFrame
    slot: Column
    replace: bool = False
    slots: Sequence[str] = ()


def slots_of(rows: DataFrame, slot: Column) -> list[str]:
    """The slots that occur in ``rows``: as many as there are dates, months or buckets at most."""
    return [NO_VALUE if r[0] is None else r[0] for r in rows.select(slot.cast("string")).distinct().collect()]


def bucket(key: str, buckets: int) -> Column:
    """The slot of a key in a table that is cut into ``buckets`` parts by hash."""
    return F.pmod(F.xxhash64(key), F.lit(buckets))


class TableStore:
    """The tables under ``path`` as of its last commit."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.number, self._folders, self.marks = 0, {}, {}
        log = os.path.join(path, "commits")
        done = sorted((int(n.split("-")[0]), n) for n in _names(spark, log)
                      if "_SUCCESS" in _names(spark, os.path.join(log, n)))
        if not done:
            return
        self.number, last = done[-1]
        if len(done) > 1 and done[-2][0] == self.number:
            raise RuntimeError(f"two runs wrote to {path} at the same time; commit {self.number} is not clear")
        for r in spark.read.schema(COMMIT_SCHEMA).json(os.path.join(log, last)).collect():
            if r["folders"] is None:
                self.marks[r["name"]] = r["mark"]
            else:
                self._folders[r["name"], r["slot"]] = tuple(r["folders"])

    def slots(self, table: str) -> list[str]:
        """The slots that a table has rows in."""
        return sorted(slot for name, slot in self._folders if name == table)

    def read(self, table: str, schema: str | StructType | None = None,
             slots: Iterable[str] | None = None) -> DataFrame:
        """A table, or only the given slots of it; no other files are opened.

        Without ``schema`` it has the columns that it was last written with.
        """
        schema = schema or StructType.fromJson(json.loads(self.marks[f"schema of {table}"]))
        wanted = self.slots(table) if slots is None else slots
        paths = [os.path.join(self.path, folder)
                 for slot in wanted for folder in self._folders.get((table, slot), ())]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def new_rows(self, table: str, rows: DataFrame, keys: Sequence[str], slot: Column) -> DataFrame:
        """One row for each of the ``keys`` (none of them null) that the table doesn't hold yet.

        ``slot`` must follow from the row's keys or be equal in all rows with the same keys. Only
        slots that occur in ``rows`` are read.
        """
        keyed = rows.dropDuplicates(list(keys))
        slots = [s for s in slots_of(rows, slot) if (table, s) in self._folders]
        if not slots:
            return keyed
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*keys).schema)
        return keyed.join(self.read(table, schema, slots), list(keys), "left_anti")

    def _write(self, table: str, rows: DataFrame, slot: Column) -> dict[str, str]:
        """Write rows to a new folder; returns the folder of each slot."""
        folder = os.path.join("data", table, uuid.uuid4().hex)
        # Rebalancing gives each slot few files, but cuts up a slot that is too large for one task.
        (rows.withColumn("slot", slot.cast("string")).hint("rebalance", "slot")
         .write.partitionBy("slot").parquet(os.path.join(self.path, folder)))
        return {name.removeprefix("slot="): os.path.join(folder, name)
                for name in _names(self.spark, os.path.join(self.path, folder)) if name.startswith("slot=")}

    def commit(self, *changes: Change, **marks: object) -> None:
        """Apply all changes at once. ``marks`` are values kept beside the tables, as text."""
        folders = dict(self._folders)
        for change in changes:
            written = self._write(change.table, change.rows, change.slot)
            if change.replace:
                for slot in change.slots:
                    folders.pop((change.table, slot), None)
                folders |= {(change.table, slot): (folder,) for slot, folder in written.items()}
                continue
            for slot, folder in written.items():
                folders[change.table, slot] = (*folders.get((change.table, slot), ()), folder)
            crowded = [s for s in written if len(folders[change.table, s]) >= MOST_FOLDERS]
            if crowded:
                paths = [os.path.join(self.path, f) for s in crowded for f in folders[change.table, s]]
                rows = self.spark.read.schema(change.rows.schema).parquet(*paths)
                folders |= {(change.table, slot): (folder,)
                            for slot, folder in self._write(change.table, rows, change.slot).items()}
        marks = (self.marks | {f"schema of {c.table}": c.rows.schema.json() for c in changes}
                 | {name: str(value) for name, value in marks.items()})
        self._log(self.number + 1, folders, marks)
        self.number, self._folders, self.marks = self.number + 1, folders, marks

    def _log(self, number: int, folders: dict, marks: dict[str, str]) -> None:
        rows = [(name, slot, list(paths), None) for (name, slot), paths in folders.items()]
        rows += [(name, None, None, value) for name, value in marks.items()]
        rows.append(("committed_at", None, None, dt.datetime.now(dt.timezone.utc).isoformat()))
        self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.json(
            os.path.join(self.path, "commits", f"{number:09d}-{uuid.uuid4().hex}"))


class StagedStore(TableStore):
    """Tables whose rows can be read in their place before the commit that lists them."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._staged: dict[str, dict[str, str]] = {}

    def staged(self, change: Change) -> Change:
        """Write the rows of a change now; its commit, which must follow, only lists them."""
        written = self._staged[change.table] = super()._write(change.table, change.rows, change.slot)
        schema, paths = change.rows.schema, [os.path.join(self.path, folder) for folder in written.values()]
        rows = self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)
        return change._replace(rows=rows)

    def _write(self, table: str, rows: DataFrame, slot: Column) -> dict[str, str]:
        written = self._staged.pop(table, None)
        return super()._write(table, rows, slot) if written is None else written
