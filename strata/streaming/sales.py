"""Sales lines cleansed into Silver, and revenue per order date, as they arrive.

Lines are cleansed exactly as the batch Silver job does.  A line equal to one
already stored (strings compared ignoring case and trailing spaces) adds
nothing; the smaller spelling is kept.  Both tables are partitioned by order
month: equal lines share their order date, so a merge only reads the months of
the arriving lines, and a line arriving a year late rewrites one old month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions import fold, timestamp_literal
from strata.operators.dedup import distinct_rows
from strata.plans.silver import SALES_COLUMNS, SALES_STRINGS, cleanse_sales_lines
from strata.schemas import TOTAL
from strata.session import DEFAULT_AS_OF
from strata.sources.partitioned import PART, PartitionedTable, bucket_of
from strata.streaming import BATCH_BYTES

SILVER_COLUMNS = SALES_COLUMNS + ["dwh_create_date"]
DAILY_COLUMNS = ["order_date", "lines", "units", "revenue"]
# Files, at most, that a merge writes for one order month.
MONTH_FILES = 8


def _month_part(c: str) -> F.Column:
    """Partition number of an order month (yyyyMM), 0 for undated lines."""
    return F.coalesce(F.year(c) * 100 + F.month(c), F.lit(0))


def daily_totals(lines: DataFrame) -> DataFrame:
    """Lines, units and revenue per non-NULL order date."""
    dated = lines.filter(F.col("sls_order_dt").isNotNull())
    return dated.groupBy(F.col("sls_order_dt").alias("order_date")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sls_quantity").cast("long").alias("units"),
        F.sum("sls_sales").cast(TOTAL).alias("revenue"))


class SalesStream:
    """Sinks of one sales stream: the Silver sales table and, optionally, the
    daily revenue table derived from it."""

    def __init__(self, spark: SparkSession, silver_path: str, daily_path: str | None = None,
                 as_of: dt.datetime = DEFAULT_AS_OF):
        self.silver = PartitionedTable(spark, silver_path, SILVER_COLUMNS)
        self.daily = PartitionedTable(spark, daily_path, DAILY_COLUMNS) if daily_path else None
        self.as_of = as_of

    def _collapse(self, rows: DataFrame) -> DataFrame:
        """One line of all equal ones.  A month's lines meet in few tasks, since every task writes a file for each of its months."""
        lines = rows.drop("dwh_create_date").withColumn("slice", bucket_of(F.struct(fold("sls_ord_num"), "sls_cust_id"), MONTH_FILES))
        return distinct_rows(lines, folded=SALES_STRINGS, together=[PART, "slice"]).drop("slice") \
            .withColumn("dwh_create_date", timestamp_literal(self.as_of))

    def apply(self, raw_batch: DataFrame, batch_id: int) -> None:
        """Merges one micro-batch of raw lines (a ``foreachBatch`` function)."""
        lines = cleanse_sales_lines(raw_batch).withColumn(PART, _month_part("sls_order_dt"))
        lines = lines.withColumn("dwh_create_date", timestamp_literal(self.as_of))
        months = self.silver.merge(lines, self._collapse)
        if self.daily is not None:
            stored = self.silver.spark.read.parquet(self.silver.path)
            fresh = daily_totals(stored.filter(F.col(PART).isin(months)))
            # Whole months recomputed from Silver simply replace the stored ones.
            self.daily.replace_partitions(fresh.withColumn(PART, _month_part("order_date")))

    def start(self, raw_stream: DataFrame, checkpoint: str, **trigger) -> StreamingQuery:
        return (raw_stream.writeStream.foreachBatch(self.apply)
                .option("checkpointLocation", checkpoint)
                .trigger(**(trigger or {"availableNow": True})).start())


def read_sales_stream(spark: SparkSession, landing: str, bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """Raw sales lines arriving as Parquet files in ``landing``.  A micro-batch takes all waiting
    files up to a size: a merge costs the same for one small file as for many."""
    from strata.schemas import BRONZE
    return (spark.readStream.schema(BRONZE["crm_sales_details"])
            .option("maxBytesPerTrigger", bytes_per_batch).parquet(landing))
