"""Where patterns match in a text, as built-in expressions.

A text may hold hundreds of thousands of matches. No step here lets an array grow element by
element, counts characters from the start of the text for each match, or compares all matches
with all others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NO_SPANS = "cast(array() as array<struct<start: int, end: int, match: string>>)"
POWERS = [1 << k for k in range(31)]
#: Texts are cut into blocks of this power of two of characters.
BLOCK_BITS = 12


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each element of an array, it and all before it combined; ``n * log(n)`` steps.

    Each pass combines every element with the one 1, 2, 4, ... places before it.
    """
    return F.aggregate(
        F.filter(F.lit(POWERS), lambda step: step < F.size(values)), values,
        lambda totals, step: F.transform(totals, lambda x, i: F.when(
            i >= step, combine(F.get(totals, i - step), x)).otherwise(x)))


def add_spans(docs: DataFrame, text: str, name: str, pattern: str,
              only_if: Column | None = None) -> DataFrame:
    """Add column ``name``: start, end (exclusive) and text of each match, in code points.

    Matches are the leftmost non-overlapping ones. Splitting at the pattern gives the text
    between them, so adding up lengths gives the positions. ``only_if`` is a cheap
    condition without which a text can't match.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    if only_if is not None:
        found = F.when(only_if, found)
    matches, lengths, ends = (F.col(f"_{name}_{part}") for part in ("matches", "lengths", "ends"))
    steps = F.zip_with(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches)), matches,
                       lambda gap, match: F.length(gap) + F.length(match))
    spans = F.transform(matches, lambda match, i: F.struct(
        (F.get(ends, i) - F.length(match)).alias("start"), F.get(ends, i).alias("end"),
        match.alias("match")))
    return (
        docs.withColumn(f"_{name}_matches", found)
        .withColumn(f"_{name}_lengths", F.when(F.size(matches) > 0, steps))
        .withColumn(f"_{name}_ends", running(lengths, lambda a, b: a + b))
        .withColumn(name, F.when(F.size(matches) > 0, spans).otherwise(F.expr(NO_SPANS)))
        .drop(f"_{name}_matches", f"_{name}_lengths", f"_{name}_ends"))


def keep_apart(docs: DataFrame, name: str, others: str) -> DataFrame:
    """Keep those spans in column ``name`` that overlap none of the spans in column ``others``.

    A span overlaps one of those that start before its end if the farthest of their ends lies
    behind its start. How many start before its end is found by binary search.
    """
    edges = F.col("_edges")  # read more than once below, so it isn't worked out anew for each span
    before = lambda end: F.aggregate(
        F.filter(F.lit(POWERS[::-1]), lambda step: step <= F.size(edges)), F.lit(0),
        lambda n, step: F.when(F.get(edges, n + step - 1)["start"] < end, n + step).otherwise(n))
    overlaps = lambda s: F.coalesce(F.get(edges, before(s["end"]) - 1)["reach"] > s["start"], F.lit(False))
    return (
        docs.withColumn("_others", F.array_sort(others))
        .withColumn("_ends", F.transform("_others", lambda s: s["end"]))
        .withColumn("_edges", F.zip_with(
            "_others", running(F.col("_ends"), F.greatest),
            lambda s, reach: F.struct(s["start"].alias("start"), reach.alias("reach"))))
        .withColumn(name, F.filter(name, lambda s: ~overlaps(s)))
        .drop("_others", "_ends", "_edges"))


def blocks(text: Column) -> Column:
    """A text in blocks of equal length, for ``cut``."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{1 << BLOCK_BITS}}}"), F.lit(0))


def cut(parts: Column, start: Column, end: Column) -> Column:
    """The characters from ``start`` to before ``end`` of a text given by its ``blocks``."""
    first = F.shiftright(start, BLOCK_BITS)
    near = F.array_join(F.slice(parts, first + 1, F.shiftright(end, BLOCK_BITS) - first + 1), "")
    return F.substr(near, start - F.shiftleft(first, BLOCK_BITS) + 1, end - start)


def replace_spans(docs: DataFrame, text: Column, spans: Column, mask: str, name: str) -> DataFrame:
    """Add column ``name``: the text with ``mask`` in place of each span.

    Spans that overlap share one mask. A text without spans stays as it is.
    """
    reach, parts = F.col("_reach"), F.col("_parts")
    kept_from = lambda i: F.coalesce(F.get(reach, i - 1), F.lit(0))
    pieces = F.transform("_spans", lambda s, i: F.when(s["start"] < kept_from(i), "").otherwise(
        F.concat(cut(parts, kept_from(i), s["start"]), F.lit(mask))))
    rest = cut(parts, kept_from(F.size("_spans")), F.length(text))
    return (
        docs.withColumn("_spans", F.array_sort(spans))
        .withColumn("_ends", F.transform("_spans", lambda s: s["end"]))
        .withColumn("_reach", running(F.col("_ends"), F.greatest))
        .withColumn("_parts", F.when(F.size("_spans") > 0, blocks(text)))
        .withColumn(name, F.when(F.size("_spans") > 0, F.concat(F.array_join(pieces, ""), rest)).otherwise(text))
        .drop("_spans", "_ends", "_reach", "_parts"))


def described(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def of_kind(spans: Column, kind: str, order: int) -> Column:
    """Label spans with their kind; ``order`` settles ties when kinds are sorted together."""
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"),
        F.lit(kind).alias("kind"), s["match"].alias("match")))


def by_kind(spans: Column, kinds: Iterable[str]) -> Column:
    """Sort spans by kind, in the given order and other kinds after them by name, and then by start."""
    place = F.create_map(*[F.lit(x) for pair in zip(kinds, count()) for x in pair])
    keyed = F.transform(spans, lambda s: F.struct(
        F.coalesce(place[s["kind"]], F.lit(1000)).alias("place"), s["kind"].alias("kind"),
        s["start"].alias("start"), s["end"].alias("end")))
    return F.array_sort(keyed)
