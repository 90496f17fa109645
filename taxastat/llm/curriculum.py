"""Mix sources to target weights along a time-varying curriculum.

Every source has a weight and a ramp: how strongly it is drawn at the start and at
the end of training. The integral of the ramp is the source's cumulative demand for
words. Its documents, in a fixed pseudo-random order, are laid end to end (again from
the start where the target exceeds the source), and inverting the demand at each
document's place gives the moment of training, 0 to 1, at which it is read. Sorting
by that moment gives the training order.

Running totals are built in two levels, over slices of a source and then within a
slice, so a source that holds most of the rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxastat.session import cut_lineage

MAX_REPEATS = 3
#: Weights given in turn to the sources in code-point order, and the ramp of each.
WEIGHTS = (5.0, 2.0, 1.0)
RAMPS = ((1.5, 0.5), (1.0, 1.0), (0.5, 1.5))
ROWS_PER_SLICE = 20_000


def word_count(text: Column) -> Column:
    """The number of words; a null has none."""
    spaced = F.translate(F.coalesce(text, F.lit("")), "\t\n\x0b\x0c\r", "     ")
    return F.size(F.filter(F.split(spaced, " "), lambda w: w != "")).cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Targets of a table (source, source_size), which holds one row per source.

    The targets share the sum of all sizes by weight. None exceeds ``max_repeats``
    times its source; what is cut is shared among the others by weight. Ordered by
    limit per weight, the cut sources come first; the level that the others share rises
    as long as sources are cut and falls after that, so it is the largest running one.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    listed = sizes.withColumn("turn", turn).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), F.col("turn") + 1))
    limit = F.col("source_size") * F.lit(float(max_repeats))
    whole = Window.partitionBy()
    fill = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    level = (
        (F.sum("source_size").over(whole) - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
        / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    )
    shared = F.max("level").over(whole)
    target = F.least(limit, F.col("weight") * shared)
    return listed.withColumn("level", level).select("source", "source_size", "turn", target.alias("target"))


def moment(share: Column, start: Column, end: Column) -> Column:
    """When a source has met ``share`` of its demand: the inverse of the integrated ramp."""
    return F.least(F.lit(1.0), 2 * share / (start + F.sqrt(start * start + 2 * (end - start) * share)))


def curriculum(documents: DataFrame, weights=WEIGHTS, ramps=RAMPS, max_repeats: int = MAX_REPEATS,
               whole_rows: bool = False) -> DataFrame:
    """One row per document: doc_id, size, source_size, target, taken, positions, reads, position.

    ``taken`` counts the words that the mix reads from the document over all passes;
    the document at which a source meets its target is read up to there. ``positions``
    and ``reads`` hold moment and words of each pass, ``position`` the first moment; a document that is not
    read, or has no words, has none. Null sources form a source of their own. With
    ``whole_rows``, the column ``document`` holds the row itself, which doc_id alone
    doesn't identify where ids repeat.
    """
    sized = ["doc_id", "source", word_count(F.col("text")).alias("size")]
    docs = cut_lineage(documents.select(*sized))
    # Rows with equal ids get equal places in the order; the size then decides.
    draw = F.xxhash64(F.lit("order"), "doc_id")
    n_slices = max(16, -(-docs.count() // ROWS_PER_SLICE))
    drawn = {"draw": draw, "slice": F.pmod(F.shiftrightunsigned(draw, 20), F.lit(n_slices))}
    docs = docs.withColumns(drawn)
    slices = docs.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("slice_start", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)))
    targets = source_targets(slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")),
                             weights, max_repeats)
    ramp = [F.element_at(F.array(*[F.lit(float(r[i])) for r in ramps]), F.col("turn") % len(ramps) + 1)
            for i in (0, 1)]
    plan = slices.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source"))).select(
        F.col("s.source").alias("plan_source"), F.col("slice").alias("plan_slice"), "slice_start", "source_size",
        "target", ramp[0].alias("ramp_start"), ramp[1].alias("ramp_end"))
    inside = Window.partitionBy("source", "slice").orderBy("draw", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    if whole_rows:  # read again, so that the texts aren't stored once more
        docs = documents.select(*sized, F.struct(*documents.columns).alias("document")).withColumns(drawn)
    placed = docs.withColumn("place", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(
        plan, F.col("source").eqNullSafe(F.col("plan_source")) & (F.col("slice") == F.col("plan_slice")))
    start = F.col("slice_start") + F.col("place")
    words = F.round("target").cast("long")
    passes = F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), lambda p: start + p * F.col("source_size"))
    read = F.transform(passes, lambda at: F.greatest(F.lit(0), F.least(F.col("size"), words - at)))
    begun = F.filter(passes, lambda at: (at < words) & (F.col("size") > 0))
    return placed.select(
        "doc_id", "size", "source_size", "target",
        F.aggregate(read, F.lit(0).cast("long"), lambda a, x: a + x).alias("taken"),
        F.transform(begun, lambda at: moment(at / F.col("target"), F.col("ramp_start"), F.col("ramp_end")))
        .alias("positions"),
        F.filter(read, lambda n: n > 0).alias("reads"), *(["document"] if whole_rows else []),
    ).withColumn("position", F.get("positions", F.lit(0)))


def training_order(placed: DataFrame) -> DataFrame:
    """The documents range-sorted by the moment at which training first reads them."""
    return placed.orderBy(F.col("position").asc_nulls_last(), "doc_id")
