"""Products that a customer has not bought yet, learned from what all customers buy.

A product scores by how many customers bought it, and more when buyers of the customer's latest
product often bought it next.  Only consecutive first purchases are counted as such
pairs, so there are no more pairs than purchases.  A customer with n products is
compared with the k + n most popular ones and the followers of one product: enough to find k
new ones, without pairing all customers with all products.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import fold
from strata.operators.joins import bounded_broadcast
from strata.operators.ranking import number_rows
from strata.plans import gold
from strata.session import materialize
from strata.sources.tables import read_raw

CUTOFF = dt.date(2024, 7, 1)
TOP = 10
FOLLOWERS = 20  # products kept as those bought next after another one
PRIOR = 50  # next purchases that popularity weighs as much as


def recommend(sales: DataFrame, cutoff: dt.date = CUTOFF, k: int = TOP) -> DataFrame:
    """``customer_id``, ``rank`` (1 to ``k``, best first) and ``product`` for every customer with a line
    before ``cutoff``.  Later lines are never read; there are fewer than ``k`` rows only when the
    customer has bought all other products."""
    before = sales.filter(F.col("sls_order_dt") < F.lit(cutoff))
    bought = materialize(before.groupBy(F.col("sls_cust_id").alias("customer_id"), fold("sls_prd_key").alias("product"))
                         .agg(F.min("sls_order_dt").alias("day")))
    buyers = bought.groupBy("product").agg(F.count(F.lit(1)).alias("buyers"))
    popular = number_rows(buyers, [F.desc("buyers"), F.col("product")], "place")
    total = max(bought.count(), 1)
    popular = popular.select("product", "place", (F.col("buyers") / total).alias("share"))

    # A year at a time, so that no customer's whole history has to be sorted at once.
    order = Window.partitionBy("customer_id", F.year("day")).orderBy("day", "product")
    steps = bought.select("product", F.lead("product").over(order).alias("next")).filter("next IS NOT NULL")
    follows = steps.groupBy("product", "next").agg(F.count(F.lit(1)).alias("n"))
    starts = steps.groupBy("product").agg(F.count(F.lit(1)).alias("of"))
    shares = popular.select(F.col("product").alias("next"), "place", "share")
    scored = follows.join(starts, "product").join(shares, "next").select(
        F.col("product").alias("latest"), F.col("next").alias("product"), "place",
        ((F.col("n") + PRIOR * F.col("share")) / (F.col("of") + PRIOR)).alias("score"))
    strongest = Window.partitionBy("latest").orderBy(F.desc("score"), "place")
    followers = (scored.filter("score > 0").withColumn("nth", F.row_number().over(strongest)).filter(F.col("nth") <= FOLLOWERS).drop("nth"))

    customers = bought.groupBy("customer_id").agg(F.count(F.lit(1)).alias("owned"), F.max_by("product", F.struct("day", "product")).alias("latest"))
    known = customers.withColumn("place", F.explode(F.sequence(F.lit(1).cast("long"), F.col("owned") + k)))
    known = known.join(bounded_broadcast(popular), "place").select("customer_id", "product", "place", F.col("share").alias("score"))
    liked = customers.join(bounded_broadcast(materialize(followers)), "latest").select("customer_id", "product", "place", "score")
    offers = (known.unionByName(liked).groupBy("customer_id", "product").agg(F.max("score").alias("score"), F.min("place").alias("place"))
              .join(bought, ["customer_id", "product"], "left_anti"))
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "place")
    return offers.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("customer_id", "rank", "product")


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten products for each customer who bought before July 2024."""
    raw_sales = read_raw(spark, folder, "crm_sales_details")
    return recommend(gold.sales_by_customer(raw_sales, gold.find_hot_keys(raw_sales)))
