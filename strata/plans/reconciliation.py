"""Why revenue in the sales fact differs from the amounts that were delivered.

Every table between the raw lines and the fact adds its part to the steps before and
after it: what one table holds more or less than the next is the change of that step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import fold, repair_amount
from strata.operators.joins import salted_join
from strata.plans import gold
from strata.schemas import MONEY, TOTAL
from strata.sources.tables import read_raw

STEPS = ["raw", "missing_key", "repair", "repeats", "unknown_customer", "unknown_product",
         "multiplied", "fact"]


def _parts(totals: DataFrame, parts: dict[str, tuple[Column, Column]]) -> DataFrame:
    """The one row of ``totals`` as rows of step, lines and amount; a missing sum is 0."""
    rows = [F.struct(F.lit(step).alias("step"), F.coalesce(lines, F.lit(0)).cast("long").alias("lines"),
                     F.coalesce(amount, F.lit(0)).cast(TOTAL).alias("amount"))
            for step, (lines, amount) in parts.items()]
    return totals.select(F.inline(F.array(*rows)))


def raw_parts(raw: DataFrame) -> DataFrame:
    """Delivered amounts, what lines without a key take away, and repairs."""
    keyed = F.col("sls_ord_num").isNotNull() & F.col("sls_prd_key").isNotNull() & F.col("sls_cust_id").isNotNull()
    repaired = repair_amount("sls_sales", "sls_quantity", "sls_price").cast(MONEY)
    totals = raw.agg(
        F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("sls_sales"), F.lit(0)).alias("amount"),
        F.count_if(keyed).alias("keyed"),
        F.coalesce(F.sum(F.when(keyed, F.col("sls_sales"))), F.lit(0)).alias("keyed_amount"),
        F.coalesce(F.sum(F.when(keyed, repaired)), F.lit(0)).alias("repaired"))
    c = F.col
    return _parts(totals, {
        "raw": (c("lines"), c("amount")),
        "missing_key": (c("keyed") - c("lines"), c("keyed_amount") - c("amount")),
        "repair": (F.lit(0), c("repaired") - c("keyed_amount")),
        "repeats": (-c("keyed"), -c("repaired"))})


def _matches(dimension: DataFrame, key: Column, name: str) -> DataFrame:
    return dimension.groupBy(key.alias(f"{name}_key")).agg(F.count(F.lit(1)).alias(name)).filter(
        F.col(f"{name}_key").isNotNull())


def line_parts(sales: DataFrame, customers: DataFrame, products: DataFrame,
               hot: gold.HotKeys | None = None) -> DataFrame:
    """What cleansed lines lose and gain by their customers and products.

    Lines are added up per customer and product first, and each pair meets the number of
    rows that match it instead of the rows themselves."""
    hot = hot or gold.HotKeys.none()
    pairs = sales.groupBy("sls_cust_id", fold("sls_prd_key").alias("product")).agg(
        F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("sls_sales"), F.lit(0)).alias("amount"))
    pairs = salted_join(pairs, _matches(customers, F.col("source_customer_id"), "buyers"),
                        "sls_cust_id", "buyers_key", hot.customers, gold.SALTS, "left")
    pairs = salted_join(pairs, _matches(products, fold("prd_key"), "articles"),
                        "product", "articles_key", hot.products, gold.SALTS, "left")
    outcome = (F.when(F.col("buyers").isNull(), "unknown_customer")
               .when(F.col("articles").isNull(), "unknown_product").otherwise("multiplied"))
    more = F.coalesce(F.col("buyers") * F.col("articles"), F.lit(0)) - 1
    changes = pairs.groupBy(outcome.alias("step")).agg(
        F.sum(F.col("lines") * more).alias("lines"), F.sum(F.col("amount") * more).cast(TOTAL).alias("amount"),
        F.sum("lines").alias("own_lines"), F.sum("amount").cast(TOTAL).alias("own_amount"))
    own = F.struct(F.lit("repeats").alias("step"), F.col("own_lines").alias("lines"), F.col("own_amount").alias("amount"))
    return changes.select(F.inline(F.array(F.struct("step", "lines", "amount"), own)))


def revenue_steps(raw: DataFrame, sales: DataFrame, customers: DataFrame, products: DataFrame,
                  fact: DataFrame, hot: gold.HotKeys | None = None) -> DataFrame:
    """One row per step from the raw lines to the fact.  The fact is measured, not
    worked out from the steps before it, so the steps add up only if every line is explained."""
    measured = _parts(fact.agg(F.count(F.lit(1)).alias("lines"), F.sum("sls_sales").alias("amount")),
                      {"fact": (F.col("lines"), F.col("amount"))})
    none = _parts(raw.sparkSession.range(1), {step: (F.lit(0), F.lit(0)) for step in STEPS})
    parts = none.unionByName(raw_parts(raw)).unionByName(line_parts(sales, customers, products, hot)).unionByName(measured)
    number = F.array_position(F.array(*map(F.lit, STEPS)), F.col("step")).cast("int")
    return parts.groupBy(number.alias("step_no"), "step").agg(
        F.sum("lines").alias("lines"), F.sum("amount").cast(TOTAL).alias("amount")).orderBy("step_no")


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Step by step from the delivered amounts to the revenue of the sales fact."""
    raw = read_raw(spark, folder, "crm_sales_details")
    s, hot = gold.silver_tables(spark, folder), gold.find_hot_keys(raw)
    customers = gold.enrich_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])
    products = gold.enrich_products(s["crm_prd_info"], s["erp_px_cat_g1v2"])
    sales = gold.sales_by_customer(raw, hot)
    fact = gold.wide_sales_fact(sales, customers, products, hot)
    return revenue_steps(raw, sales, customers, products, fact, hot)
