"""Copies of the raw tables that can be shared: people's identifiers become pseudonyms.

Integer ids go through a keyed Feistel network, which is a one-to-one mapping of all integers onto
themselves: ids stay ids, and no two of them meet, without a table of pairs to store or join.
Texts become keyed SHA-256 digests. Both need the secret key to be computed, so whoever has
only the copies can't test a guess.

Every copy is a projection of its table: no shuffle, no state, and any part can be recomputed. Note
that Spark shows values derived from the key in query plans; keep plans and event logs private.
"""

from __future__ import annotations

import hashlib
import hmac
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions import parsing as X
from cohortlens.sources.tables import TABLE_NAMES, Tables, table_path

#: Columns with identifiers, by kind. Equal values of a kind get equal pseudonyms in all tables.
IDENTIFIERS = {
    "user": ("users.id", "user_locations.user_id", "app_events.user_id", "app_events.event_prop_creator_id",
             "payments.from_user_id", "payments.to_user_id", "post_snapshots.user_id",
             "account_snapshots.user_id", "app_installs.user_id"),
    "device": ("app_installs.device_id",),
    "media": ("deal_media.media_id", "post_snapshots.media_id"),
    "handle": ("account_snapshots.handle",),
}
ROUNDS = 6
HALF = 31
HALF_MASK = (1 << HALF) - 1


def _subkey(key: str, kind: str) -> str:
    """A key of its own for each kind, so that equal values of two kinds can't be linked."""
    return hmac.new(key.encode(), kind.encode(), hashlib.sha256).hexdigest()


def _keyed_digest(subkey: str, value: Column) -> Column:
    return F.sha2(F.concat(F.lit(subkey), F.lit(":"), value), 256)


def pseudonym_number(number: Column, key: str, kind: str) -> Column:
    """A ``bigint`` mapped one to one onto another; the two highest bits stay, and so does the sign.

    The rounds are plain expressions, which Spark compiles; it computes each half once if the result is
    always needed, but again at every mention if it stands in a branch of ``when``.
    """
    subkey = _subkey(key, kind)
    number = number.cast("bigint")
    left = F.shiftright(number, HALF).bitwiseAND(F.lit(HALF_MASK))
    right = number.bitwiseAND(F.lit(HALF_MASK))
    for turn in range(ROUNDS):
        digest = _keyed_digest(subkey, F.concat(F.lit(f"{turn}:"), right.cast("string")))
        noise = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint").bitwiseAND(F.lit(HALF_MASK))
        left, right = right, left.bitwiseXOR(noise)
    high = number.bitwiseAND(F.lit(-1 << (2 * HALF)))
    return high.bitwiseOR(F.shiftleft(left, HALF).bitwiseOR(right))


def pseudonym_text(text: Column, key: str, kind: str) -> Column:
    """Text mapped to its kind and a keyed digest; never readable as a number."""
    return F.concat(F.lit(f"{kind}-"), F.substring(_keyed_digest(_subkey(key, kind), text), 1, 32))


def pseudonym_id_text(text: Column, key: str, kind: str) -> Column:
    """Text that may hold an integer id, such as ``'7'``, ``'07'`` or ``'7.0'``.

    The number gets the pseudonym it has as an integer; zeros before it and a fraction after it stay.
    Other spellings of a number come out plain, other text as in ``pseudonym_text``.
    """
    part = lambda i: F.regexp_extract(text, r"^([+-]?)(0*)([0-9]+)((?:\.[0-9]+)?)\z", i)
    value, is_decimal = X.to_decimal(text), text.rlike(X.DECIMAL_TEXT)
    # Most ids are written plainly and need no patterns.
    usual = text.try_cast("bigint")
    is_usual = usual.cast("string") == text
    number = F.when(is_usual, usual).when(value.isNotNull(), F.when(
        is_decimal, F.concat(part(1), part(3)).try_cast("bigint")).otherwise(value.try_cast("bigint")))
    sign = F.when(number < 0, "-").otherwise("")
    before = F.when(is_usual, sign).when(is_decimal, F.concat(part(1), part(2))).otherwise(sign)
    after = F.when(is_usual, "").when(is_decimal, part(4)).otherwise("")
    digits = F.ltrim(pseudonym_number(number, key, kind).cast("string"), F.lit("-"))
    # Numbers beyond bigint stay numbers of the same length.
    digest = _keyed_digest(_subkey(key, kind), F.concat(part(1), part(3)))
    decimals = [F.lpad(F.conv(F.substring(digest, i, 14), 16, 10), 17, "0") for i in (1, 15)]
    long_digits = F.concat(F.lit("9"), F.substring(F.concat(*decimals), F.lit(1), F.length(part(3)) - 1))
    return F.coalesce(
        F.concat(before, digits, after),
        F.when(value.isNull(), pseudonym_text(text, key, kind))
        .when(is_decimal, F.concat(part(1), part(2), long_digits, part(4))))


def _anonymised(name: str, table: DataFrame, key: str) -> DataFrame:
    """One table with every identifier replaced and birthdays cut to their year."""
    replaced = {}
    for kind, columns in IDENTIFIERS.items():
        for column in columns:
            owner, column = column.split(".")
            if owner == name:
                is_text = table.schema[column].dataType.simpleString() == "string"
                hide = (pseudonym_number if not is_text
                        else pseudonym_id_text if kind == "user" else pseudonym_text)
                replaced[column] = hide(F.col(column), key, kind)
    if name == "users":
        replaced["birthday"] = F.trunc("birthday", "year")
    return table.withColumns(replaced) if replaced else table


def write_anonymised(tables: Tables, target: str, key: str) -> None:
    """Write a copy of every raw table to ``<target>/<name>.parquet``; none may be there yet.

    The same key gives the same pseudonyms, so later exports fit to earlier ones. Repeated rows,
    nulls and all other columns stay as they are.
    """
    if not key:
        raise ValueError("anonymised copies need a secret key")
    for name in TABLE_NAMES:
        _anonymised(name, tables.get(name), key).write.parquet(table_path(target, name))


def describe_copies(tables: Tables) -> DataFrame:
    """Per replaced column of the copies: filled rows, distinct pseudonyms and rows of known users.

    User ids count as equal when they are equal as numbers. ``known_user_rows`` is null elsewhere.
    """
    known = tables.users.select(F.col("id").alias("_known")).distinct()
    parts = []
    for kind, columns in IDENTIFIERS.items():
        for column in columns:
            owner, name = column.split(".")
            value = F.col(name)
            same = text = value.cast("string")
            if kind == "user":
                same = F.coalesce(X.to_decimal(value).cast("string"), text)
            counts = tables.get(owner).where(value.isNotNull()).groupBy(same.alias("value")).agg(
                F.count("*").alias("n"))
            known_rows = F.lit(None).cast("bigint")
            if kind == "user":
                counts = counts.join(known, X.to_whole_id(F.col("value")) == F.col("_known"), "left")
                known_rows = F.coalesce(F.sum(F.when(F.col("_known").isNotNull(), F.col("n"))), F.lit(0))
            parts.append(counts.agg(
                F.coalesce(F.sum("n"), F.lit(0)).alias("filled_rows"), F.count("*").alias("distinct_values"),
                known_rows.alias("known_user_rows")).select(F.lit(column).alias("column_name"), "*"))
    return reduce(DataFrame.unionByName, parts)
