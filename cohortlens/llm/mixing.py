"""Mix the sources of a corpus to target amounts of words.

Entropy balancing gives each document the rate at which it should be repeated: the rates that
stay closest to one, by relative entropy, while every source gives its target of words. They are
exponentially tilted, ``exp(tilt * size)`` up to a limit, with one tilt for each source. The tilts solve
the convex dual: Newton steps for all sources at once, whose gradients and curvatures Spark sums over a
table of document sizes.

Rates are then rounded to whole copies. The longest sizes of a source are rounded one after the other,
and what one gives too much or too little is made up for by the next. The shorter ones follow running
totals of their rates. So a source ends up within a short document's size of its target, or within a
thousandth of its words. Among documents of one size a fixed random order decides.

Everything is built-in Spark expressions; texts are read once, to count their words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.ordering import position_in_group
from cohortlens.session import stored

WORD = r"[^\x20\x09-\x0D]+"
#: No document is taken more often than this.
MOST_COPIES = 3
NEWTON_STEPS = 100
#: How near the dual's solution comes to a target, relative to it; rounding adds more.
TOLERANCE = 1e-6
#: Sizes of a source that are rounded one after the other.
LONGEST = 1000


def source_targets(sizes: DataFrame, most: float = MOST_COPIES) -> DataFrame:
    """Share out the words of all sources by weights 1, 2, 3, repeating by source name.

    ``sizes`` has ``source, source_size``. No target exceeds ``most`` times the source's size;
    what is left over is shared among the others by weight, until it fits. Names are ordered by
    code point, null last. Adds ``target``.
    """
    ranked = position_in_group(
        sizes.withColumn("_all", F.lit(0)), "_all", [F.isnull("source"), "source"], "_rank")
    ranked = stored(ranked.select(
        *sizes.columns, ((F.col("_rank") - 1) % 3 + 1).alias("weight"),
        (F.col("source_size") * most).alias("limit")), "source-weights")
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:  # words per weight; every round fills at least one more source
        over = F.col("limit") <= F.col("weight") * level
        row = ranked.agg(F.sum(F.when(over, F.col("limit")).otherwise(0)).alias("held"),
                         F.sum(F.when(~over, F.col("weight")).otherwise(0)).alias("weight"),
                         F.count_if(over).alias("full")).first()
        if row["full"] == full or not row["weight"]:
            break
        full, level = row["full"], (total - row["held"]) / row["weight"]
    return ranked.select(*sizes.columns, F.least(
        F.col("limit"), F.col("weight") * F.lit(float(level))).cast("double").alias("target"))


def balanced_tilts(groups: DataFrame, sizes: DataFrame) -> DataFrame:
    """Add to each source the ``tilt`` with which its documents give ``target`` words.

    ``groups`` has ``group, target, source_size`` and ``shortest`` (words of the shortest document that has
    any); ``sizes`` has ``group, size, n``. The root lies between no tilt and the one that brings even the
    shortest document to the mean rate, so a Newton step that leaves this bracket is replaced by its middle.
    Sums are decimals: unlike doubles they don't depend on the order in which tasks finish.
    """
    furthest = F.log(F.col("target") / F.col("source_size")) / F.col("shortest")
    wanted = groups.where("target > 0 and source_size > 0").select("group", "target", furthest.alias("end"), (
        F.col("target") >= MOST_COPIES * F.col("source_size")).alias("full"))
    state = stored(wanted.select(
        "group", "target", F.least("end", F.lit(0.0)).alias("low"), F.greatest("end", F.lit(0.0)).alias("high"),
        F.when(F.col("full"), F.col("end")).otherwise(0.0).alias("tilt"), F.lit(False).alias("done")), "tilts")
    exact = lambda x: F.sum(x.cast("decimal(38,6)")).cast("double")
    for _ in range(NEWTON_STEPS):
        if state.where("not done").isEmpty():
            return state.select("group", "tilt")
        given = F.col("size") * F.col("n") * tilted_rate(F.col("size"), F.col("tilt"))
        free = tilted_rate(F.col("size"), F.col("tilt")) < MOST_COPIES
        sums = sizes.join(state.select("group", "tilt"), "group").groupBy("group").agg(
            exact(given).alias("words"), exact(F.when(free, given * F.col("size")).otherwise(0)).alias("slope"))
        step = F.col("tilt") + F.try_divide(
            F.log(F.col("target") / F.col("words")) * F.col("words"), F.col("slope"))
        low = F.when(F.col("words") <= F.col("target"), F.col("tilt")).otherwise(F.col("low"))
        high = F.when(F.col("words") >= F.col("target"), F.col("tilt")).otherwise(F.col("high"))
        moved = state.join(sums, "group").select(
            "group", "target", "tilt", step.alias("step"), low.alias("low"), high.alias("high"),
            (F.abs(F.col("words") - F.col("target")) <= TOLERANCE * F.col("target")).alias("done"))
        inside = (F.col("step") > F.col("low")) & (F.col("step") < F.col("high"))
        state = stored(moved.select(
            "group", "target", "low", "high", F.when(F.col("done"), F.col("tilt")).when(inside, F.col("step"))
            .otherwise((F.col("low") + F.col("high")) / 2).alias("tilt"), "done"), "tilts")
    raise RuntimeError(f"tilts did not converge in {NEWTON_STEPS} steps")


def tilted_rate(size: Column, tilt: Column) -> Column:
    """How often the balanced mix takes a document of ``size`` words, as a fraction."""
    return F.least(F.exp(tilt * size), F.lit(float(MOST_COPIES)))


def _copies_of_longest(groups: DataFrame, longest: DataFrame) -> DataFrame:
    """Round the longest sizes of each source, the longest first: ``group, size, given``.

    ``longest`` has at most ``LONGEST`` rows of ``group, size, n, rate`` for each group. Each size gets the
    copies that bring all words so far nearest to what their rates give, unless shorter documents
    could then not make up the rest.
    """
    def copies(state: Column, c: Column) -> Column:
        size, n, wanted = c["size"], c["n"], state["wanted"]
        shorter = MOST_COPIES * (state["left"] - size * n)  # words that these can give at most
        most, least = F.floor(wanted / size), F.ceil((wanted - shorter) / size)
        even = F.round(n * c["rate"] + (wanted - state["planned"]) / size).cast("long")
        nearer = F.when(wanted - shorter - most * size <= least * size - wanted, most).otherwise(least)
        fitting = F.when(least <= most, F.greatest(least, F.least(most, even))).otherwise(nearer)
        return F.greatest(F.lit(0), F.least(MOST_COPIES * n, fitting))

    def step(state: Column, c: Column) -> Column:
        # The copies are bound to a name, as an array of one, since two fields need them.
        return F.get(F.transform(F.array(copies(state, c)), lambda given: F.struct(
            (state["wanted"] - given * c["size"]).alias("wanted"),
            (state["planned"] - c["n"] * c["rate"] * c["size"]).alias("planned"),
            (state["left"] - c["size"] * c["n"]).alias("left"),
            F.concat(state["done"], F.array(F.struct(c["size"].alias("size"), given.alias("given"))))
            .alias("done"))), F.lit(0))

    start = F.struct(
        F.col("target").alias("wanted"), F.col("target").alias("planned"), F.col("source_size").alias("left"),
        F.expr("cast(array() as array<struct<size: bigint, given: bigint>>)").alias("done"))
    lists = longest.groupBy("group").agg(
        F.sort_array(F.collect_list(F.struct("size", "n", "rate")), asc=False).alias("sizes"))
    done = F.aggregate("sizes", start, step, lambda state: state["done"])
    return lists.join(groups, "group").select("group", F.inline(done))


def _whole_copies(groups: DataFrame, sizes: DataFrame) -> DataFrame:
    """``group, size, n`` and ``given``, the copies that all ``n`` documents of a size get together.

    A source with w words has fewer than sqrt(2 w) different sizes, which bounds the windows.
    """
    by_size = Window.partitionBy("group").orderBy(F.desc("size"))
    rated = stored(sizes.join(balanced_tilts(groups, sizes), "group", "left").select(
        "group", "size", "n", F.row_number().over(by_size).alias("place"),
        F.when(F.col("tilt").isNull(), 0.0).otherwise(F.round(tilted_rate(F.col("size"), F.col("tilt")), 12))
        .alias("rate")), "size-rates")
    is_long = (F.col("place") <= LONGEST) & (F.col("size") > 0) & (F.col("rate") > 0)
    longest = _copies_of_longest(groups, rated.where(is_long))
    through = F.sum(F.col("n") * F.col("rate")).over(by_size)
    before = through - F.col("n") * F.col("rate")
    others = rated.where(~is_long).withColumn("given", F.least(
        MOST_COPIES * F.col("n"), F.floor(F.round(through, 6) + 0.5) - F.floor(F.round(before, 6) + 0.5)))
    return rated.where(is_long).join(longest, ["group", "size"]).select("group", "size", "n", "given").unionByName(
        others.select("group", "size", "n", "given"))


def mix_sources(docs: DataFrame, targets: DataFrame | None = None, doc_id: str = "doc_id",
                text: str = "text", source: str = "source") -> DataFrame:
    """How often to take each document so that every source comes near its target of words.

    ``targets`` has ``source, target``; without it all words are shared out as in
    ``source_targets``. A target can't exceed ``MOST_COPIES`` times its source's size.
    Returns one row per row of ``docs``: ``doc_id, source, size`` (words; 0 for a null or empty
    text), ``source_size, target`` and ``copies`` (0 to ``MOST_COPIES``). A null source is a
    source like any other; one without a target gets none. Documents without words are taken once
    if their source has a target above 0. Equal tables give equal results.
    """
    sized = docs.select(
        F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
        F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    # Rows are told apart by id, and rows that share an id by a number.
    sized = stored(
        sized.withColumn("order", F.xxhash64("doc_id", F.lit("mix")))
        .withColumn("row", F.monotonically_increasing_id()), "document-sizes")
    sources = stored(
        sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.coalesce(
            F.min(F.when(F.col("size") > 0, F.col("size"))), F.lit(1)).alias("shortest"))
        .withColumn("group", F.monotonically_increasing_id()), "source-sizes")
    if targets is None:
        targets = source_targets(sources.select("source", "source_size"))
    goals = targets.select(F.col("source").alias("_source"), F.col("target").cast("double").alias("target"))
    sources = stored(
        sources.join(goals, F.col("source").eqNullSafe(F.col("_source")), "left").withColumn(
            "target", F.least(F.coalesce("target", F.lit(0.0)), F.col("source_size") * float(MOST_COPIES)))
        .drop("_source"), "source-targets")
    grouped = sized.join(sources.withColumnRenamed("source", "_source"),
                         F.col("source").eqNullSafe(F.col("_source"))).drop("_source", "shortest")
    sizes = stored(grouped.groupBy("group", "size").agg(F.count("*").alias("n")), "size-counts")
    given = _whole_copies(sources.drop("source"), sizes)
    given = stored(given.withColumn("place", F.monotonically_increasing_id()), "size-copies")
    ranked = position_in_group(grouped.join(given, ["group", "size"]), "place", ["order", "row"])
    copies = F.expr("given div n") + (F.col("position") <= F.col("given") % F.col("n")).cast("int")
    return ranked.select("doc_id", "source", "size", "source_size", "target",
                         copies.cast("int").alias("copies"))
