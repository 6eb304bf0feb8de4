"""Positions of spans, against a plain search, and their order when described."""

from __future__ import annotations

import hashlib
import random
import re
import time

from pyspark.sql import functions as F

from cohortlens.llm.spans import add_spans, by_kind, described, keep_apart, replace_spans


def test_spans_are_sorted_by_kind_and_start(spark):
    rows = [([("phone", 25, 39), ("email", 79, 87), ("vat", 1, 2), ("email", 5, 9), ("phone", 9, 21)],), ([],)]
    df = spark.createDataFrame(rows, "spans array<struct<kind: string, start: int, end: int>>")
    found = [r[0] for r in df.select(described(by_kind(F.col("spans"), ["email", "ip", "phone"]))).collect()]
    assert found == ["email:5:9,email:79:87,phone:9:21,phone:25:39,vat:1:2", ""]


def test_positions_equal_those_of_a_plain_search(spark):
    alphabet = "ab1 é😀\n"
    texts = ["", None, "1", "x" * 9000 + "11" + "😀" * 5000 + "1"]
    state = random.Random(5)
    texts += ["".join(state.choices(alphabet, k=state.randrange(60))) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    found = add_spans(add_spans(docs, "text", "digits", "1+"), "text", "wide", "a.{0,3}")
    found = keep_apart(found.withColumn("free", F.col("wide")), "free", "digits")
    found = replace_spans(found, F.col("text"), F.concat("digits", "wide"), "#", "masked")
    for row in found.collect():
        text = row.text or ""
        digits = [m.span() for m in re.finditer("1+", text)]
        wide = [m.span() for m in re.finditer("a.{0,3}", text)]
        assert [(s.start, s.end) for s in row.digits] == digits
        assert [(s.start, s.end) for s in row.wide] == wide
        assert [(s.start, s.end) for s in row.free] == [
            (a, b) for a, b in wide if not any(a < d and c < b for c, d in digits)]
        masked, at = "", 0
        for start, end in sorted(digits + wide):
            masked += "" if start < at else text[at:start] + "#"
            at = max(at, end)
        assert row.masked == (None if row.text is None else masked + text[at:])


def test_one_text_with_very_many_matches_takes_seconds(spark):
    number = 200_000
    docs = spark.createDataFrame([(1, "a 1 " * number)], "id int, text string")
    found = add_spans(add_spans(docs, "text", "digits", "1"), "text", "letters", "a")
    found = replace_spans(keep_apart(found, "letters", "digits"), F.col("text"), F.col("digits"), "#", "masked")
    started = time.monotonic()
    row = found.select(F.size("letters"), F.element_at("digits", -1)["end"], F.md5("masked")).first()
    assert tuple(row) == (number, 4 * number - 1, hashlib.md5(b"a # " * number).hexdigest())
    assert time.monotonic() - started < 60
