"""Session helpers: UTC time zone, sensible local defaults and the checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"
PACKAGE_PARENT = str(Path(__file__).resolve().parents[1])


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the settings every report depends on.

    All dates in the reports are UTC calendar dates, so the session time zone
    must be UTC whatever the cluster default is. Adaptive execution is turned on
    so that join strategies, skewed partitions and partition counts are decided
    from runtime statistics.
    """
    conf = spark.conf
    conf.set("spark.sql.session.timeZone", UTC)
    conf.set("spark.sql.adaptive.enabled", "true")
    conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    # Split a skewed join partition even when that costs an extra shuffle later
    # (for example an aggregate on the join key): the aggregate's partial step
    # shrinks the hot key before that shuffle.
    conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
    # Python workers import this package from the folder the session's own process did.
    # On a cluster without that folder, ship the package with --py-files.
    environment = spark.sparkContext.environment
    paths = environment.get("PYTHONPATH", "").split(os.pathsep)
    if PACKAGE_PARENT not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([PACKAGE_PARENT, *filter(None, paths)])
    return spark


def local_session(app_name: str = "cohortlens", cores: int | str = "*",
                  shuffle_partitions: int = 8) -> SparkSession:
    """A local session for development, tests and timing runs."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", UTC)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return prepare_session(spark)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder used to cut lineage and to keep intermediate tables.

    ``spark.checkpoint.dir`` names storage that the driver and every executor can
    reach. Only a session in local mode may do without it: it gets a fresh local
    folder. Elsewhere a missing setting is an error, because executors would write
    to their own disks and later reads would miss those files.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = context.getCheckpointDir()
    if not folder:
        if not context.master.partition("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="cohortlens-ckpt-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder


#: Folders that ``stored`` has written inside the innermost ``temporary_tables`` block.
_TEMPORARY: ContextVar[list[tuple[SparkSession, str]] | None] = ContextVar("temporary", default=None)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Delete the tables that ``stored`` writes inside the block when the block ends.

    For steps that write their own results: nothing that is read later may depend on them.
    """
    written: list[tuple[SparkSession, str]] = []
    outer = _TEMPORARY.set(written)
    try:
        yield
    finally:
        _TEMPORARY.reset(outer)
        for spark, folder in written:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back.

    Cuts the lineage, so that a lost executor costs no recomputation of earlier steps,
    and pins the rows of anything that is read more than once. Each call writes a new
    folder, which stays unless the call is inside ``temporary_tables``.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    made = _TEMPORARY.get()
    if made is not None:
        made.append((df.sparkSession, path))
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A sub-folder of the checkpoint folder for intermediate tables."""
    return os.path.join(checkpoint_dir(spark), name)
