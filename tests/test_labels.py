"""Segment labels: follower tiers, metro buckets, gender normalisation, home place."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortlens.functions import labels as L
from cohortlens.functions import parsing as X
from cohortlens.operators import profiles as PR

from builders import table


def test_follower_tier_edges(spark):
    values = [None, -1, 0, 9999, 10000, 99999, 100000, 499999, 500000, 999999, 1000000]
    df = spark.createDataFrame([(v,) for v in values], "f BIGINT")
    got = [r[0] for r in df.select(L.follower_tier(F.col("f"))).collect()]
    assert got == ["No Social Media verified", "No Social Media verified", "Nano", "Nano",
                   "Micro", "Micro", "Mid", "Mid", "Macro", "Macro", "Mega"]


def test_peak_tier_has_no_fallback(spark):
    df = spark.createDataFrame([(v,) for v in [1, 9999, 10000, 500000, 1000000]], "f BIGINT")
    got = [r[0] for r in df.select(L.peak_follower_tier(F.col("f"))).collect()]
    assert got == ["Nano", "Nano", "Micro", "Macro", "Mega"]


def test_metro_bucket_matches_exact_names_only(spark):
    df = spark.createDataFrame([("CoralGables",), ("Coral Gables",), ("miami",), (None,),
                                ("Miami ",), ("Doral",)], "city STRING")
    got = [r[0] for r in df.select(L.metro_bucket(F.col("city"), "Other City")).collect()]
    assert got == ["Miami-Dade County", "Other City", "Other City", "Other City", "Other City",
                   "Miami-Dade County"]


def test_gender_label_trims_unicode_space_only(spark):
    raw = [" Femenino ", "MAN", "nb\t", "woman", None, " male\n", "", "ｍａｌｅ",
           "non‑binary", "Gender Fluid"]
    df = spark.createDataFrame([(v,) for v in raw], "g STRING")
    got = [r[0] for r in df.select(L.gender_label(F.col("g"))).collect()]
    assert got == ["Female", "Male", "Non-binary", "Other", "Other", "Male", "Other", "Other",
                   "Other", "Non-binary"]


def test_whole_id_parsing(spark):
    raw = ["7", "07", "7.0", "7.5", "anon-3", None, "undefined", "-2"]
    df = spark.createDataFrame([(v,) for v in raw], "t STRING")
    got = [r[0] for r in df.select(X.to_whole_id(F.col("t"))).collect()]
    assert got == [7, 7, 7, None, None, None, None, -2]


def test_latest_location_is_highest_id_of_home_type(spark):
    ul = table(spark, "user_locations", [(1, 9, 1), (1, 3, 1), (1, 12, 2), (1, 9, 1), (2, 5, 2)])
    got = PR.latest_location(ul).collect()
    assert [(r.user_id, r.location_id) for r in got] == [(1, 9)]


def test_user_latest_location_keeps_unknown_location(spark):
    ul = table(spark, "user_locations", [(1, 99, 1), (2, 3, 1)])
    places = table(spark, "locations", [(3, "Doral", "USA")])
    got = {r.user_id: tuple(r) for r in PR.user_latest_location(ul, places).collect()}
    assert got == {1: (1, 99, None, None), 2: (2, 3, "Doral", "USA")}
