"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a row of equal-size slots.  Slot ``i`` falls on the fractional part
of ``i`` times the golden ratio; that point, read on a line divided by the
sources' target shares, names the source that fills the slot, so every stretch
of the mix holds the sources close to their shares.  Each source shuffles its
documents, lays their words end to end (starting over after the last one) and
cuts the line into blocks as long as a slot; its n-th slot gets its n-th block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.text import WORD, read_documents
from strata.session import materialize

BUDGET = 1.5          # words of the mix, as a share of all words
MOST_REPEATS = 2.0    # a source gives at most so many times its own words
WEIGHTS = (3.0, 1.0, 2.0)
SLOT_WORDS = 4096
CELLS = 1024          # pieces of the unit line that match points with shares
ROW = "__row"         # where a caller may have numbered its rows
GOLDEN = 0.6180339887498949


def running_total(df: DataFrame, group: str, bucket: str, order: list[str], value: str, name: str) -> DataFrame:
    """Adds the sum of ``value`` over the earlier rows of ``group``, in the order
    of ``bucket`` and then ``order``.  Only one bucket is ever sorted at once:
    the sums of whole buckets are added up apart.  ``df`` is read twice."""
    earlier = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    whole = (df.groupBy(group, bucket).agg(F.sum(value).alias("__sum"))
             .select(group, bucket, F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__before")))
    inside = Window.partitionBy(group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (df.withColumn(name, F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .join(whole, [group, bucket]).withColumn(name, F.col(name) + F.col("__before")).drop("__before"))


def source_targets(sizes: DataFrame, budget: float = BUDGET, most: float = MOST_REPEATS,
                   weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """``sizes`` (one row per source: ``source``, ``source_size``) with ``place``
    (its number by code point, NULL last), ``target`` and ``share``.

    A source gets words by its weight but no more than ``most`` times its size.
    Sources reach that limit in the order of size over weight: with the first
    ones held at their limits, the level of the others follows, and the right
    number of held sources is the one where no other is above its limit."""
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    table = sizes.withColumn("place", F.row_number().over(by_name) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * most
    table = table.withColumn("weight", weight).withColumn("limit", limit)
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "place")
    every = by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(every) * budget - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    level = left / F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    held = F.col("limit") <= level * F.col("weight")
    table = table.withColumn("level", level).withColumn("held", held)
    final = F.first(F.when(~F.col("held"), F.col("level")), ignorenulls=True).over(every)
    target = F.when(F.col("held"), F.col("limit")).otherwise(final * F.col("weight"))
    total = F.sum("target").over(every)
    return (table.withColumn("target", target)
            .withColumn("share", F.coalesce(F.try_divide(F.col("target"), total), F.lit(0.0)))
            .select("source", "place", "source_size", "target", "share"))


def golden_point(i: Column) -> Column:
    """The fractional part of ``i`` times the golden ratio, exact enough for 2^40 slots."""
    high = F.floor(i / 1048576)
    step = (1048576 * GOLDEN) % 1.0
    return (high * step % 1.0 + (i - high * 1048576) * GOLDEN) % 1.0


def schedule(spark: SparkSession, targets: DataFrame, slots: int) -> DataFrame:
    """(``place``, ``nth``, ``slot``): which source fills each slot, and its how manieth that is."""
    until = F.sum("share").over(Window.orderBy("place"))
    line = targets.filter("share > 0").select(
        "place", (until - F.col("share")).alias("from"), until.alias("until"))
    last = line.agg(F.max("place")).first()[0]
    line = line.withColumn("until", F.when(F.col("place") == last, 2.0).otherwise(F.col("until")))
    cells = line.withColumn("cell", F.explode(F.sequence(
        F.floor(F.col("from") * CELLS), F.least(F.floor(F.col("until") * CELLS), F.lit(CELLS)))))
    points = (spark.range(slots).withColumnRenamed("id", "slot")
              .withColumn("point", golden_point(F.col("slot") + 1))
              .withColumn("cell", F.floor(F.col("point") * CELLS)))
    filled = points.join(cells, "cell").filter("point >= from and point < until")
    filled = materialize(filled.select("place", "slot", F.floor(F.col("slot") / 65536).alias("run"),
                                       F.lit(1).alias("one")))
    return running_total(filled, "place", "run", ["slot"], "one", "nth").select("place", "nth", "slot")


def _dealt(docs: DataFrame, budget: float, most: float, weights: tuple[float, ...],
           slot_words: int) -> tuple[DataFrame, DataFrame | None]:
    """The rows of ``docs`` with sizes and targets, and what the mix takes of them (None if
    nothing): one row per ``row``, ``pass`` over its source and ``slot``, with ``words``."""
    spark = docs.sparkSession
    shuffled = F.xxhash64(F.lit("order"), F.col("doc_id"))
    sized = materialize(docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        shuffled.alias("turn"), F.shiftrightunsigned(shuffled, 48).alias("bucket"),
        F.col(ROW).alias("row") if ROW in docs.columns else F.monotonically_increasing_id().alias("row")))
    targets = materialize(source_targets(
        sized.groupBy("source").agg(F.sum("size").alias("source_size")), budget, most, weights))
    words = targets.agg(F.sum("target")).first()[0] or 0.0
    placed = sized.join(targets.drop("share").withColumnRenamed("source", "__source"),
                        F.col("source").eqNullSafe(F.col("__source"))).drop("__source")
    placed = materialize(running_total(placed, "place", "bucket", ["turn", "doc_id", "size"], "size", "start"))
    if not words:
        return placed, None
    slots = int(-(-words // slot_words))
    # Each pass over a source lays the document's words on the source's line once more.
    goal = F.floor("target")
    passes = placed.filter("size > 0 AND target >= 1").withColumn("pass", F.explode(
        F.sequence(F.lit(0), F.floor((goal - 1) / F.col("source_size")))))
    passes = passes.withColumn("from", F.col("start") + F.col("pass") * F.col("source_size"))
    passes = passes.withColumn("until", F.least(F.col("from") + F.col("size"), goal)).filter("from < until")
    pieces = passes.withColumn("nth", F.explode(F.sequence(
        F.floor(F.col("from") / slot_words), F.floor((F.col("until") - 1) / slot_words))))
    inside = (F.least(F.col("until"), (F.col("nth") + 1) * slot_words)
              - F.greatest(F.col("from"), F.col("nth") * slot_words))
    return placed, (pieces.select("row", "size", "pass", "from", "place", "nth", inside.alias("words"))
                    .join(schedule(spark, targets, slots), ["place", "nth"], "left")
                    .withColumn("slot", F.coalesce("slot", F.lit(slots) + F.col("nth"))))


def mix_sources(docs: DataFrame, budget: float = BUDGET, most: float = MOST_REPEATS,
                weights: tuple[float, ...] = WEIGHTS, slot_words: int = SLOT_WORDS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``source``, ``size`` (words),
    ``source_size``, ``target`` (words its source is to give), ``taken`` (words
    of the document in the mix, repeats counted) and ``first_slot`` (where it
    first appears, NULL if nowhere).  If ``docs`` number their rows in a column
    ``ROW``, it is returned as well.

    A NULL text has no words; documents without a source form one source, the
    last.  Where a source's schedule ends a few slots short of its target, its
    last blocks follow after the schedule.
    """
    named = [F.col("row").alias(c) for c in docs.columns if c == ROW]
    placed, pieces = _dealt(docs, budget, most, weights, slot_words)
    if pieces is None:
        return placed.select(*named, "doc_id", "source", "size", "source_size", "target",
                             F.lit(0).cast("long").alias("taken"), F.lit(None).cast("long").alias("first_slot"))
    taken = pieces.groupBy("row").agg(F.sum("words").alias("taken"), F.min("slot").alias("first_slot"))
    return placed.join(taken, "row", "left").select(
        *named, "doc_id", "source", "size", "source_size", "target",
        F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), F.col("first_slot").cast("long").alias("first_slot"))


def scheduled_copies(docs: DataFrame, budget: float = BUDGET, most: float = MOST_REPEATS,
                     weights: tuple[float, ...] = WEIGHTS, slot_words: int = SLOT_WORDS) -> DataFrame:
    """The mix in whole documents: ``ROW`` of ``docs``, once for every copy that the mix takes
    at least half of, with the ``slot`` where the copy begins and its ``start`` among the words
    of its source.  Sorted by both, sources alternate as the schedule says."""
    placed, pieces = _dealt(docs, budget, most, weights, slot_words)
    if pieces is None:
        return placed.limit(0).select(F.col("row").alias(ROW), F.lit(0).cast("long").alias("slot"), "start")
    return (pieces.groupBy("row", "size", "pass", F.col("from").alias("start"))
            .agg(F.sum("words").alias("words"), F.min_by("slot", "nth").cast("long").alias("slot"))
            .filter("words * 2 >= size").select(F.col("row").alias(ROW), "slot", "start"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    return mix_sources(read_documents(spark, folder))
