"""Gap-free row numbering that scales past one task.

``F.row_number().over(Window.orderBy(...))`` moves every row to a single task,
and a window partitioned by a group moves a whole group to one task, which
breaks when one group holds a large share of the rows.  ``number_rows`` instead
range-partitions on the full ordering (Spark samples the bounds, so a large
group is split over several partitions), sorts each partition, records every
row's partition and position, and checkpoints that so the positions are fixed.
Numbers are then the row's position inside its partition plus the rows of the
same group in earlier partitions, which is a small table of one row per
(partition, group) run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import materialize

_PART, _POS, _N, _FIRST, _OFF = "__part", "__pos", "__n", "__first", "__off"


def number_rows(df: DataFrame, order: Sequence[Column], name: str,
                group: Sequence[str] = (), partitions: int | None = None) -> DataFrame:
    """Adds ``name`` (bigint) numbering rows 1..n within each ``group`` in
    ``order``.  ``order`` should be a total order for repeatable numbers; NULL
    group values form one group.  The result is checkpointed."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The row's position in its input split ends the ordering, so the range
    # bounds can fall inside a run of rows equal in every sort column (they are
    # interchangeable, so which of them gets which number does not matter).
    tie = "__tie"
    sort = [F.col(g).asc_nulls_first() for g in group] + list(order) + [F.col(tie)]
    # Kept while it is read twice: once to sample the range bounds, once to
    # shuffle; released as soon as the ranged rows are checkpointed.
    source = df.withColumn(tie, F.monotonically_increasing_id()).persist(StorageLevel.MEMORY_AND_DISK)
    ranged = (source.repartitionByRange(n, *sort)
              .sortWithinPartitions(*sort)
              .withColumn(_PART, F.spark_partition_id())
              .withColumn(_POS, F.monotonically_increasing_id()))
    ranged = materialize(ranged)
    source.unpersist()
    runs = ranged.groupBy(_PART, *group).agg(F.count(F.lit(1)).alias(_N), F.min(_POS).alias(_FIRST))
    before = Window.partitionBy(*group).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn(_OFF, F.coalesce(F.sum(_N).over(before), F.lit(0)))
    # The runs table comes from ``ranged`` itself, so its columns are renamed
    # before the join to keep the two sides apart.
    r = runs.select(F.col(_PART).alias("__r_part"), *[F.col(g).alias(f"__g_{g}") for g in group],
                    _FIRST, _OFF)
    cond = [F.col(_PART) == F.col("__r_part")] + [
        F.col(g).eqNullSafe(F.col(f"__g_{g}")) for g in group]
    if not group:
        # One row per partition: a bounded table, broadcast to every task.
        r = F.broadcast(r)
    joined = ranged.join(r, cond)
    numbered = joined.withColumn(name, (F.col(_POS) - F.col(_FIRST) + F.col(_OFF) + 1).cast("long"))
    return numbered.select(*df.columns, name)
