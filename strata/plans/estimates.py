"""Cheap estimates and samples for very large sales volumes.

Each estimate is one aggregation over a mergeable sketch (HyperLogLog for
distinct counts, a quantile summary for percentiles, a frequent-items sketch
for heavy products), so every task keeps a fixed-size summary and the summaries
are merged after the shuffle, whatever the number of lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import fold
from strata.plans import gold, silver
from strata.plans.silver import SALES_COLUMNS
from strata.schemas import MONEY
from strata.sources.tables import read_raw

# Relative standard error of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most lines / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Frequent-items sketch size: count error about 3.5 * lines / TOP_ITEMS_TRACKED.
TOP_ITEMS_TRACKED = 16_384


def monthly_distinct_customers(sales: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    dated = sales.filter(F.col("sls_order_dt").isNotNull())
    return dated.groupBy(F.year("sls_order_dt").cast("int").alias("year"),
                         F.month("sls_order_dt").cast("int").alias("month")).agg(
        F.approx_count_distinct("sls_cust_id", rsd).cast("long").alias("customers_estimate"))


def approx_distinct_customers_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct buying customers per order month."""
    return monthly_distinct_customers(silver.cleanse_sales_lines(read_raw(spark, folder, "crm_sales_details")))


def amount_quantiles(wide: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    lines = wide.filter(F.col("sls_sales").isNotNull())
    q = F.percentile_approx("sls_sales", [0.5, 0.9, 0.99], accuracy)
    out = lines.groupBy("cat").agg(F.count(F.lit(1)).alias("lines"), q.alias("__q"))
    return out.select("cat", "lines", *[F.get("__q", i).cast(MONEY).alias(n)
                                        for i, n in enumerate(["p50", "p90", "p99"])])


def approx_sales_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile line amount per category."""
    return amount_quantiles(gold.sales_without_keys(spark, folder))


def heavy_products(sales: DataFrame, share: float = 0.01, slack: float = 0.25,
                   tracked: int = TOP_ITEMS_TRACKED) -> DataFrame:
    """Products with at least ``share`` of all lines, with estimated counts.

    A frequent-items sketch per task, merged after the shuffle, gives counts
    within about 3.5 / ``tracked`` of the line total; products are returned
    when their estimate reaches ``(1 - slack) * share`` of the total, so no
    product at ``share`` is missed and none far below it is returned."""
    products = sales.select(fold("sls_prd_key").alias("product")).filter(
        F.col("product").isNotNull())
    k = int(1 / (share * (1 - slack))) + 1
    top = F.call_function("approx_top_k", F.col("product"), F.lit(k), F.lit(tracked))
    summary = products.agg(F.count(F.lit(1)).alias("n"), top.alias("top"))
    items = summary.select("n", F.explode("top").alias("t")).select(
        "n", F.col("t.item").alias("product"), F.col("t.count").cast("long").alias("lines_estimate"))
    return items.filter(F.col("lines_estimate") >= F.col("n") * F.lit(share * (1 - slack))).select(
        "product", "lines_estimate")


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products holding at least one percent of all sales lines."""
    return heavy_products(silver.silver_sales(spark, folder))


def sample_lines(sales: DataFrame, fraction: float = 0.01, seed: int = 20250101) -> DataFrame:
    """Keeps each line independently with probability ``fraction``.

    The decision is a hash of the line's values and the seed, so the same seed
    keeps the same lines however the data is partitioned or ordered."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in SALES_COLUMNS])
    u = F.pmod(h, F.lit(1 << 30)) / F.lit(float(1 << 30))
    return sales.filter(u < F.lit(fraction)).select(*SALES_COLUMNS)


def sales_sample_by_month(spark: SparkSession, folder: str, fraction: float = 0.01,
                          seed: int = 20250101) -> DataFrame:
    """A reproducible one-percent sample of cleansed sales lines."""
    return sample_lines(silver.silver_sales(spark, folder), fraction, seed)
