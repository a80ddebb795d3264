"""Sales reports over the star schema.

Reports read the wide fact (fact rows with the order date and the dimension
attributes they group by), so each is a single aggregation or window over one
join result.  Calendar attributes come from the order date itself, which is
what a join to the date dimension on the order-date key would return.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import fold, whole_years_between
from strata.plans import gold, silver
from strata.schemas import TOTAL
from strata.session import DEFAULT_AS_OF, materialize


def _wide(spark: SparkSession, folder: str) -> DataFrame:
    return gold.build_star(spark, folder).wide


def _revenue(c: str = "sls_sales") -> F.Column:
    return F.sum(c).cast(TOTAL).alias("revenue")


def _units(c: str = "sls_quantity") -> F.Column:
    return F.sum(c).cast("long").alias("units")


def _year(c: str = "order_date") -> F.Column:
    return F.year(c).cast("int").alias("year")


def _month(c: str = "order_date") -> F.Column:
    return F.month(c).cast("int").alias("month")


def monthly_totals(wide: DataFrame) -> DataFrame:
    return wide.groupBy(_year(), _month()).agg(
        _revenue(), _units(), F.count_distinct("order_number").alias("orders"),
        F.count(F.lit(1)).alias("lines"))


def monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, units, orders and lines per month of order date."""
    return monthly_totals(gold.sales_without_keys(spark, folder))


def country_category_totals(wide: DataFrame) -> DataFrame:
    return wide.groupBy("country", "cat").agg(
        _revenue(), _units(), F.count_distinct("customer_number").alias("customers"),
        F.count(F.lit(1)).alias("lines"))


def sales_by_country_category(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, units and buyers per customer country and product category."""
    return country_category_totals(gold.sales_without_keys(spark, folder))


def top_products(wide: DataFrame, k: int = 10) -> DataFrame:
    """Products ranked by revenue inside their category, ties sharing a rank.

    ``rank() <= k`` lets Spark keep only the leading rows of each category in
    every task before the shuffle, so a large category never moves whole."""
    per_product = wide.groupBy("product_key", "cat", "prd_key", "product_name").agg(
        F.coalesce(F.sum("sls_sales"), F.lit(0)).cast(TOTAL).alias("revenue"))
    w = Window.partitionBy("cat").orderBy(F.col("revenue").desc())
    ranked = per_product.withColumn("rank", F.rank().over(w))
    return ranked.filter(F.col("rank") <= k).select(
        "cat", "product_key", "prd_key", "product_name", "revenue",
        F.col("rank").cast("int").alias("rank"))


def top_products_per_category(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` best-selling products of each category by revenue."""
    return top_products(_wide(spark, folder), k)


def lifetime_values(wide: DataFrame) -> DataFrame:
    return wide.groupBy("customer_key").agg(
        F.count_distinct("order_number").alias("orders"), F.count(F.lit(1)).alias("lines"),
        _units(), _revenue(), F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"))


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, lines, units, revenue and first and last order per customer."""
    return lifetime_values(_wide(spark, folder))


def orders_of(sales: DataFrame) -> DataFrame:
    return sales.groupBy("sls_ord_num").agg(
        F.count_distinct("sls_cust_id").alias("customers"),
        F.min("sls_order_dt").alias("order_date"), F.count(F.lit(1)).alias("lines"),
        _units(), F.sum("sls_sales").cast(TOTAL).alias("order_value"))


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Cleansed sales lines rolled up to orders."""
    return orders_of(silver.silver_sales(spark, folder))


def fulfilment(sales: DataFrame) -> DataFrame:
    shipped = sales.filter(F.col("sls_order_dt").isNotNull() & F.col("sls_ship_dt").isNotNull())
    days = F.datediff("sls_ship_dt", "sls_order_dt")
    late = F.col("sls_due_dt").isNotNull() & (F.col("sls_ship_dt") > F.col("sls_due_dt"))
    out = shipped.groupBy(_year("sls_order_dt"), _month("sls_order_dt")).agg(
        F.count(F.lit(1)).alias("lines"), F.avg(days).cast("double").alias("avg_days_to_ship"),
        F.max(days).cast("int").alias("max_days_to_ship"),
        F.count(F.when(late, 1)).alias("late_lines"))
    return out.withColumn("late_share", (F.col("late_lines") / F.col("lines")).cast("double"))


def order_fulfilment_times(spark: SparkSession, folder: str) -> DataFrame:
    """Days from order to shipment and the late share, per order month."""
    return fulfilment(silver.silver_sales(spark, folder))


def late_lines(wide: DataFrame) -> DataFrame:
    late = (F.col("ship_date").isNotNull() & F.col("due_date").isNotNull()
            & (F.col("ship_date") > F.col("due_date")))
    return wide.filter(late).select(
        "order_number", "customer_key", "product_key", "ship_date", "due_date",
        F.datediff("ship_date", "due_date").cast("int").alias("days_late"))


def late_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Fact lines shipped after their due date, with the days late."""
    return late_lines(_wide(spark, folder))


def _dated_months(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_sales(spark, folder).filter(F.col("year").isNotNull())


def running_totals(months: DataFrame) -> DataFrame:
    """Year-to-date revenue; each window partition is one year of months."""
    w = Window.partitionBy("year").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return months.select("year", "month", "revenue",
                         F.sum("revenue").over(w).cast("decimal(38,2)").alias("ytd_revenue"))


def revenue_running_total(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue with a running total restarting every year."""
    return running_totals(_dated_months(spark, folder))


def growth(months: DataFrame) -> DataFrame:
    """Each month against the calendar month before it; after a missing month
    there is none.  The window holds one row per month, never sales lines."""
    before = Window.orderBy(F.col("year") * 12 + F.col("month")).rangeBetween(-1, -1)
    joined = months.withColumn("prev_revenue", F.first("revenue").over(before))
    g = F.when(F.col("prev_revenue").isNull() | (F.col("prev_revenue") == 0), F.lit(None)) \
        .otherwise((F.col("revenue") - F.col("prev_revenue")).cast("double")
                   / F.col("prev_revenue").cast("double"))
    return joined.select("year", "month", "revenue", "prev_revenue", g.alias("growth"))


def month_over_month_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue of each month against the previous calendar month."""
    return growth(_dated_months(spark, folder))


def customer_months(wide: DataFrame) -> DataFrame:
    """Distinct (customer, order month) pairs with each customer's first month."""
    cm = (wide.filter(F.col("order_date").isNotNull())
          .select("customer_key", F.trunc("order_date", "month").alias("month_start")).distinct())
    # A window per customer holds no more rows than there are months.
    return cm.withColumn("cohort_month", F.min("month_start").over(Window.partitionBy("customer_key")))


def new_and_returning(wide: DataFrame) -> DataFrame:
    cm = customer_months(wide)
    is_new = F.col("month_start") == F.col("cohort_month")
    out = cm.groupBy(_year("month_start"), _month("month_start")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.count(F.when(is_new, 1)).alias("new_customers"))
    return out.withColumn("returning_customers", F.col("active_customers") - F.col("new_customers"))


def new_vs_returning_customers(spark: SparkSession, folder: str) -> DataFrame:
    """First-time and returning buyers per month."""
    return new_and_returning(_wide(spark, folder))


def cohorts(wide: DataFrame) -> DataFrame:
    cm = customer_months(wide)
    since = F.months_between("month_start", "cohort_month").cast("int")
    active = cm.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"))
    # Everyone in a cohort buys in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month"))
    return active.select("cohort_month", "months_since", size.alias("cohort_size"), "active_customers")


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Customers per first-purchase cohort still buying N months later."""
    return cohorts(_wide(spark, folder))


def _order_pairs(items: DataFrame) -> DataFrame:
    a = items.select("sls_ord_num", F.col("product").alias("product_a"))
    b = items.select("sls_ord_num", F.col("product").alias("product_b"))
    return a.join(b, "sls_ord_num").filter(F.col("product_a") < F.col("product_b")).select(
        "product_a", "product_b")


def _big_order_pairs(items: DataFrame, chunks: int) -> DataFrame:
    """Pairs inside large orders, spread over many tasks: each product falls in
    one of ``chunks`` chunks by hash, every (order, chunk, chunk) block of pairs
    is its own join key, and each product row is copied to the ``chunks`` blocks
    it belongs to; a pair is kept only in the block of its own two chunks."""
    c = items.withColumn("__c", F.pmod(F.xxhash64("product"), F.lit(chunks)).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.lit(chunks - 1)))

    def side(name: str) -> DataFrame:
        s = c.select("sls_ord_num", F.col("product").alias(name), F.col("__c").alias(f"{name}_c"),
                     other.alias("__k"))
        return s.select("sls_ord_num", name, f"{name}_c",
                        F.least(f"{name}_c", "__k").alias("__lo"),
                        F.greatest(f"{name}_c", "__k").alias("__hi"))

    a, b = side("product_a"), side("product_b")
    joined = a.join(b, ["sls_ord_num", "__lo", "__hi"])
    own_block = ((F.least("product_a_c", "product_b_c") == F.col("__lo"))
                 & (F.greatest("product_a_c", "product_b_c") == F.col("__hi")))
    return joined.filter(own_block & (F.col("product_a") < F.col("product_b"))).select(
        "product_a", "product_b")


def pair_counts(sales: DataFrame, min_orders: int = 20, big_order: int = 2_000,
                chunks: int = 16) -> DataFrame:
    """Unordered product pairs bought in at least ``min_orders`` orders.

    A pair can only reach ``min_orders`` if both products do, so products
    below it are removed first (frequent-itemset pruning).  Orders with more
    than ``big_order`` distinct remaining products have their pairs built in
    (chunk, chunk) blocks over many tasks; the others by a self-join on the
    order.  Pair counts are then one aggregation with map-side combining."""
    items = (sales.select("sls_ord_num", fold("sls_prd_key").alias("product"))
             .filter(F.col("sls_ord_num").isNotNull() & F.col("product").isNotNull()).distinct())
    frequent = (items.groupBy("product").agg(F.count(F.lit(1)).alias("__n"))
                .filter(F.col("__n") >= min_orders).select("product"))
    # Hashing the few products spares their tasks from sorting all items, many of which may be one product's.
    kept = items.join(frequent.hint("shuffle_hash"), "product", "left_semi")
    sizes = kept.groupBy("sls_ord_num").agg(F.count(F.lit(1)).alias("__size"))
    sized = kept.join(sizes, "sls_ord_num")
    small = sized.filter(F.col("__size") <= big_order).drop("__size")
    big = sized.filter(F.col("__size") > big_order).drop("__size")
    pairs = _order_pairs(small).unionByName(_big_order_pairs(big, chunks))
    return (pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
            .filter(F.col("orders") >= min_orders))


def product_pairs_in_orders(spark: SparkSession, folder: str, min_orders: int = 20) -> DataFrame:
    """Product pairs often bought together, for cross-selling."""
    return pair_counts(silver.silver_sales(spark, folder), min_orders)


def rollup_year_country_category(wide: DataFrame) -> DataFrame:
    """Revenue with subtotals over (year, country, category), ``level`` being
    the number of grouped columns (0 is the grand total)."""
    out = wide.rollup(_year(), "country", "cat").agg(
        _revenue(), F.count(F.lit(1)).alias("lines"), F.grouping_id().alias("__g"))
    level = (F.lit(3) - F.bit_count(F.col("__g"))).cast("int")
    return out.select(level.alias("level"), "year", "country", "cat", "revenue", "lines")


def sales_rollup_year_country_category(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue by year, country and category with subtotals and a grand total."""
    return rollup_year_country_category(gold.sales_without_keys(spark, folder))


def category_years(wide: DataFrame, years=range(2020, 2025)) -> DataFrame:
    """One column per order year, by conditional sums in one aggregation
    (no separate pass to discover pivot values)."""
    y = F.year("order_date")
    cols = [F.sum(F.when(y == yr, F.col("sls_sales"))).cast(TOTAL).alias(f"rev_{yr}") for yr in years]
    unknown = F.sum(F.when(F.col("order_date").isNull(), F.col("sls_sales"))).cast(TOTAL)
    return wide.groupBy("cat").agg(*cols, unknown.alias("rev_unknown"))


def yearly_category_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per category in a column per order year."""
    return category_years(gold.sales_without_keys(spark, folder))


def product_line_years(wide: DataFrame) -> DataFrame:
    return wide.groupBy("prd_line", _year()).agg(
        _revenue(), _units(), F.count_distinct("product_key").alias("products"))


def sales_by_product_line(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and units per product line and order year."""
    return product_line_years(_wide(spark, folder))


def weekday_pattern(wide: DataFrame) -> DataFrame:
    dated = wide.filter(F.col("order_date").isNotNull())
    out = dated.groupBy(F.dayofweek("order_date").cast("int").alias("weekday_number"),
                        F.date_format("order_date", "EEEE").alias("weekday_name")).agg(
        F.count(F.lit(1)).alias("lines"), _revenue())
    return out.withColumn("avg_line_value",
                          (F.col("revenue").cast("double") / F.col("lines")).cast("double"))


def weekday_sales_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and lines by weekday of order date."""
    return weekday_pattern(gold.sales_without_keys(spark, folder))


def product_summary(wide: DataFrame) -> DataFrame:
    out = wide.groupBy("product_key").agg(
        _units(), _revenue(), F.count_distinct("order_number").alias("orders"),
        F.count_distinct("customer_key").alias("customers"))
    avg = F.when((F.col("units").isNull()) | (F.col("units") == 0), F.lit(None)).otherwise(
        F.col("revenue").cast("double") / F.col("units").cast("double"))
    return out.withColumn("avg_price", avg.cast("double"))


def product_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Units, revenue, orders, buyers and average price per product."""
    return product_summary(_wide(spark, folder))


def age_bands(wide: DataFrame, as_of: dt.date) -> DataFrame:
    age = whole_years_between("birthdate", as_of)
    return wide.groupBy(age.alias("age")).agg(
        F.count_distinct("customer_key").alias("customers"), _revenue())


def customer_age_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and buyers by customer age at the run date."""
    return age_bands(_wide(spark, folder), DEFAULT_AS_OF.date())


def margins(wide: DataFrame) -> DataFrame:
    """Revenue against cost (units times the product's current unit cost)."""
    cost = (F.col("sls_quantity").cast("long") * F.col("prd_cost").cast("long")).cast(TOTAL)
    out = wide.groupBy("product_key", "prd_key", "cat", "product_name").agg(
        _units(), _revenue(), F.sum(cost).cast(TOTAL).alias("cost"))
    margin = (F.col("revenue") - F.col("cost")).cast(TOTAL)
    share = F.when(F.col("revenue").isNull() | (F.col("revenue") == 0), F.lit(None)).otherwise(
        (F.col("revenue") - F.col("cost")).cast("double") / F.col("revenue").cast("double"))
    return out.withColumn("margin", margin).withColumn("margin_share", share)


def product_margins(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: units, revenue, cost at current unit cost, margin and margin share."""
    return margins(_wide(spark, folder))


# Quantiles that cut each measure into five score bands.
RFM_CUTS = [0.2, 0.4, 0.6, 0.8]


def _score(value: F.Column, cuts: list, higher_is_better: bool) -> F.Column:
    """1..5: one plus the number of cut points the value exceeds (reversed
    when smaller values are better)."""
    above = sum((F.when(value > F.lit(c), 1).otherwise(0) for c in cuts), F.lit(0))
    score = (F.lit(1) + above) if higher_is_better else (F.lit(5) - above)
    return score.cast("int")


def rfm_segments(wide: DataFrame, as_of: dt.date, accuracy: int = 10_000) -> DataFrame:
    """Recency, frequency and monetary scores (1..5) per buying customer, and
    the segment they put the customer in.

    Cut points are approximate quintiles of each measure over all customers,
    computed in one aggregation with mergeable quantile summaries; only those
    twelve numbers reach the driver, and scoring is a plain projection."""
    dated = wide.filter(F.col("order_date").isNotNull())
    per = dated.groupBy("customer_key").agg(
        F.datediff(F.lit(as_of.isoformat()).cast("date"), F.max("order_date")).alias("recency_days"),
        F.count_distinct("order_number").alias("orders"),
        F.coalesce(F.sum("sls_sales"), F.lit(0)).cast(TOTAL).alias("revenue"))
    per = materialize(per)  # read for the cut points and again for the scores
    cuts = per.agg(*[F.percentile_approx(c, RFM_CUTS, accuracy).alias(c)
                     for c in ("recency_days", "orders", "revenue")]).first()
    if cuts is None or cuts["orders"] is None:
        cuts = {"recency_days": [], "orders": [], "revenue": []}
    r = _score(F.col("recency_days"), list(cuts["recency_days"]), higher_is_better=False)
    f = _score(F.col("orders"), list(cuts["orders"]), higher_is_better=True)
    m = _score(F.col("revenue"), [float(x) for x in cuts["revenue"]], higher_is_better=True)
    scored = per.withColumn("r_score", r).withColumn("f_score", f).withColumn("m_score", m)
    R, Fq, M = F.col("r_score"), F.col("f_score"), F.col("m_score")
    segment = (F.when((R >= 4) & (Fq >= 4) & (M >= 4), "champions")
               .when((R <= 2) & (Fq >= 3), "at_risk")
               .when((R <= 2), "hibernating")
               .when(Fq >= 4, "loyal")
               .when((R >= 4) & (Fq <= 2), "new")
               .otherwise("regular"))
    return scored.withColumn("segment", segment)


def customer_rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and monetary scores and segment of every buying customer."""
    return rfm_segments(_wide(spark, folder), DEFAULT_AS_OF.date())
