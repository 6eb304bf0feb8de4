"""Anonymised copies: one-to-one pseudonyms, no identifiers left, reports that stay the same."""

from __future__ import annotations

import hashlib
import hmac
import re

import pytest
from pyspark.sql import functions as F

from cohortlens import jobs
from cohortlens.functions import parsing as X
from cohortlens.plans import anonymise as AN
from cohortlens.sources.tables import TABLE_NAMES, Tables, read_table

from conftest import assert_same_rows, spark_rows

KEY = "made up for this test"


def test_numbers_map_one_to_one_and_keep_their_sign(spark):
    numbers = [*range(-50, 3000), 2 ** 31, 2 ** 62 - 1, 2 ** 62, 2 ** 63 - 1, -2 ** 63]
    df = spark.createDataFrame([(n,) for n in [*numbers, None]], "n long")
    hidden = {r.n: r.p for r in df.select("n", AN.pseudonym_number(F.col("n"), KEY, "user").alias("p")).collect()}
    assert hidden.pop(None) is None
    assert len(set(hidden.values())) == len(numbers)
    assert all((n < 0) == (p < 0) for n, p in hidden.items())
    assert sum(n == p for n, p in hidden.items()) == 0
    other = df.select(AN.pseudonym_number(F.col("n"), KEY + "!", "user").alias("p")).collect()
    assert {r.p for r in other}.isdisjoint(hidden.values())


def test_numbers_keep_their_pseudonyms_from_export_to_export(spark):
    subkey, mask = hmac.new(KEY.encode(), b"user", hashlib.sha256).hexdigest(), 2 ** 31 - 1

    def expected(n):
        left, right = n >> 31 & mask, n & mask
        for turn in range(6):
            digest = hashlib.sha256(f"{subkey}:{turn}:{right}".encode()).hexdigest()
            left, right = right, left ^ int(digest[:8], 16) & mask
        return n >> 62 << 62 | left << 31 | right

    df = spark.createDataFrame([(n,) for n in (0, 7, -7, 10 ** 12, 2 ** 63 - 1, -2 ** 63)], "n long")
    hidden = df.select("n", AN.pseudonym_number(F.col("n"), KEY, "user").alias("p"))
    assert all(r.p == expected(r.n) for r in hidden.collect())
    # Spark interprets functions over arrays row by row, which takes most of an export's time.
    assert "lambda" not in hidden._jdf.queryExecution().toString()


def test_id_texts_stay_equal_to_their_numbers(spark):
    texts = ["7", "07", "7.0", "+7", " 7", "7e0", "7.5", "-7", "0", "00", "anon-7", "n/a", "", None,
             "12345678901234567890", "9" * 40, "Anon-7"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(
        "t", AN.pseudonym_id_text(F.col("t"), KEY, "user").alias("p"),
        AN.pseudonym_number(X.to_whole_id(F.col("t")), KEY, "user").alias("id")).withColumns(
        {"read": X.to_whole_id(F.col("p")), "number": X.to_decimal(F.col("p"))}).collect()
    found = {r.t: r for r in rows}
    assert all(r.read == r.id for r in rows)
    assert found["07"].p == "0" + found["7"].p and found["7.0"].p == found["7"].p + ".0"
    assert found["7.5"].number is not None and found["7.5"].p.endswith(".5")
    assert found["12345678901234567890"].number is not None and len(found["12345678901234567890"].p) == 20
    assert all(found[t].number is None for t in ("anon-7", "n/a", "", "9" * 40))
    assert found[None].p is None and len({r.p for r in rows}) == len(texts) - 2  # '7', ' 7' and '7e0' meet


@pytest.fixture(scope="module")
def copy(spark, small_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("copies"))
    return folder, jobs.anonymised_export(spark, small_dir, KEY, folder).collect()


def test_no_identifier_or_key_is_left(spark, small_dir, copy):
    folder, described = copy
    for column in (c for columns in AN.IDENTIFIERS.values() for c in columns):
        name, column = column.split(".")
        ids = lambda base: read_table(spark, base, name).select(F.col(column).cast("string").alias("v")).dropna()
        texts = {r.v for r in ids(folder).distinct().collect()}
        assert texts.isdisjoint(r.v for r in ids(small_dir).distinct().collect())
        assert not any(KEY in t for t in texts)
    days = read_table(spark, folder, "users").select(F.date_format("birthday", "MM-dd").alias("d")).distinct()
    assert {r.d for r in days.collect()} <= {None, "01-01"}
    for name in TABLE_NAMES:
        kept = [c for c in read_table(spark, folder, name).columns if c != "birthday"
                and f"{name}.{c}" not in sum(AN.IDENTIFIERS.values(), ())]
        rows = lambda base: read_table(spark, base, name).groupBy(*kept).count()
        assert rows(folder).exceptAll(rows(small_dir)).isEmpty()
        assert read_table(spark, folder, name).count() == read_table(spark, small_dir, name).count()


def test_description_equals_the_originals(spark, small_dir, copy):
    original = AN.describe_copies(Tables(spark, small_dir)).collect()
    assert sorted(map(tuple, copy[1])) == sorted(map(tuple, original)) and len(original) == 13


@pytest.mark.parametrize("name", ["cohort_retention", "cohort_ltv", "calendar_stickiness"])
def test_reports_over_the_copy_equal_the_originals(spark, small_dir, copy, name):
    report = getattr(jobs, name)
    assert_same_rows(spark_rows(report(spark, copy[0])), spark_rows(report(spark, small_dir)))


def test_post_engagement_over_the_copy_differs_in_people_only(spark, small_dir, copy):
    report = lambda base: jobs.post_engagement(spark, base).drop("media_id", "user_id", "handle").withColumn(
        "birthday", F.trunc("birthday", "year"))
    assert_same_rows(spark_rows(report(copy[0])), spark_rows(report(small_dir)))


def test_first_responses_over_the_copy_differ_in_ids_only(spark, small_dir, copy):
    hide = AN.pseudonym_number(F.col("creator_id").cast("bigint"), KEY, "user")
    expected = jobs.first_response(spark, small_dir).withColumn("creator_id", hide.cast(X.DECIMAL))
    assert_same_rows(spark_rows(jobs.first_response(spark, copy[0])), spark_rows(expected))


def test_a_key_is_needed_and_nothing_is_overwritten(spark, small_dir, copy):
    with pytest.raises(ValueError, match="secret key"):
        AN.write_anonymised(Tables(spark, small_dir), copy[0] + "-other", "")
    with pytest.raises(Exception, match=re.compile("already exists", re.I)):
        AN.write_anonymised(Tables(spark, small_dir), copy[0], KEY)
