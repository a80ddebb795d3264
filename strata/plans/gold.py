"""Gold: the star schema published from the Silver tables.

Dimensions carry gap-free surrogate keys in natural-id order.  Keys are
numbered with ``number_rows`` (range-partitioned, checkpointed), never with a
single-partition window, so a dimension of any size is numbered in parallel.
The fact joins both dimensions on their natural keys; the order-date key is
derived from the order date itself, which gives the same value as a lookup in
the date dimension without a join.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import calendar_attributes, date_key, fold, prefer_known
from strata.operators.joins import SALT, bounded_broadcast, hot_keys, salted, salted_join
from strata.operators.ranking import number_rows
from strata.plans import silver
from strata.session import DEFAULT_AS_OF, run_together
from strata.sources.tables import read_raw

# Lookups up to this many rows are broadcast to the joins that use them.
LOOKUP_ROWS = 200_000
# So are products, up to a few hundred MB: sales lines are many times larger, and
# with the products at hand they need no shuffle to meet them.
PRODUCT_ROWS = 2_000_000
# A key holding at least this share of the sales lines, and at least
# HOT_MIN_ROWS of them (more than one task should join), is joined salted ...
HOT_SHARE = 0.01
HOT_MIN_ROWS = 250_000
# ... over this many tasks, by columns that nearly every report reads anyway.
SALTS = 16
SPREAD = ["sls_order_dt", "sls_sales"]

CUSTOMER_COLUMNS = ["source_customer_id", "customer_number", "first_name", "last_name",
                    "marital_status", "gender", "birthdate", "country", "create_date"]
PRODUCT_COLUMNS = ["source_product_id", "prd_key", "cat_id", "cat", "subcat", "maintenance",
                   "product_name", "prd_cost", "prd_line", "prd_start_dt", "prd_end_dt"]
FACT_COLUMNS = ["order_number", "customer_key", "product_key", "order_date_key", "ship_date",
                "due_date", "sls_quantity", "sls_price", "sls_sales"]


def _with_key(df: DataFrame, columns: list[str], key: str) -> DataFrame:
    """Numbers rows 1..N by the columns in order, ascending with NULLs first."""
    order = [F.col(c).asc_nulls_first() for c in columns]
    return number_rows(df, order, key).select(key, *columns)


def enrich_customers(customers: DataFrame, demographics: DataFrame,
                     locations: DataFrame) -> DataFrame:
    """Customers left-joined to every matching demographic and location row."""
    ci = customers.withColumn("__k", fold("cst_key"))
    ca = demographics.select(fold("cid").alias("__ca"), "bdate", "gen")
    la = locations.select(fold("cid").alias("__la"), "cntry")
    joined = (ci.join(ca, ci["__k"] == ca["__ca"], "left")
                .join(la, ci["__k"] == la["__la"], "left"))
    return joined.select(
        F.col("cst_id").alias("source_customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cst_marital_status").alias("marital_status"),
        prefer_known("cst_gndr", "gen").alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cntry").alias("country"),
        F.col("cst_create_date").alias("create_date"))


def customer_dimension(customers: DataFrame, demographics: DataFrame,
                       locations: DataFrame) -> DataFrame:
    rows = enrich_customers(customers, demographics, locations)
    return _with_key(rows, CUSTOMER_COLUMNS, "customer_key")


def enrich_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Products left-joined to every category row with a matching id."""
    pc = categories.select(fold("id").alias("__id"), "cat", "subcat", "maintenance")
    p = products.withColumn("__c", fold("cat_id"))
    joined = p.join(bounded_broadcast(pc, LOOKUP_ROWS), p["__c"] == pc["__id"], "left")
    return joined.select(
        F.col("prd_id").alias("source_product_id"), "prd_key", "cat_id", "cat", "subcat",
        "maintenance", F.col("prd_nm").alias("product_name"), "prd_cost", "prd_line",
        "prd_start_dt", "prd_end_dt")


def product_dimension(products: DataFrame, categories: DataFrame) -> DataFrame:
    return _with_key(enrich_products(products, categories), PRODUCT_COLUMNS, "product_key")


def date_dimension(sales: DataFrame) -> DataFrame:
    """One row per distinct non-NULL order date; attributes derived after the
    DISTINCT so the aggregation key is the date alone."""
    dates = (sales.select(F.col("sls_order_dt").alias("full_date"))
             .filter(F.col("full_date").isNotNull()).distinct())
    attrs = calendar_attributes("full_date")
    return dates.select("full_date", date_key("full_date").alias("date_key"),
                        *[c.alias(n) for n, c in attrs.items()])


# Dimension attributes carried by the wide fact used for reporting.
WIDE_CUSTOMER = ["customer_number", "country", "birthdate"]
WIDE_PRODUCT = ["prd_key", "cat", "product_name", "prd_line", "prd_cost"]


@dataclass
class HotKeys:
    """Customer ids and folded product keys that hold a large share of the
    sales lines; their join rows are spread over several tasks."""
    customers: list
    products: list

    @staticmethod
    def none() -> "HotKeys":
        return HotKeys([], [])


def find_hot_keys(raw_sales: DataFrame, share: float = HOT_SHARE,
                  min_rows: int = HOT_MIN_ROWS) -> HotKeys:
    """Heavy customers and products of a sales table, from sketches over its
    two key columns (a columnar pass that reads nothing else)."""
    found = hot_keys(raw_sales, {"customers": "sls_cust_id", "products": fold("sls_prd_key")},
                     share, min_rows)
    return HotKeys(found["customers"], found["products"])


def sales_by_customer(raw_sales: DataFrame, hot: HotKeys) -> DataFrame:
    """Cleansed sales lines that lie by customer, so that the shuffle which brings
    repeated lines together also serves the join with the customers.

    Lines of hot customers carry a salt.  It depends only on what repeated lines have in common."""
    lines = silver.cleanse_sales_lines(raw_sales)
    if not hot.customers:
        return silver.distinct_sales(lines, ["sls_cust_id"])
    lines = salted(lines, "sls_cust_id", hot.customers, SALTS, SPREAD + [fold("sls_prd_key")])
    return silver.distinct_sales(lines, ["sls_cust_id", SALT])


def wide_sales_fact(sales: DataFrame, dim_customer: DataFrame, dim_product: DataFrame,
                    hot: HotKeys | None = None) -> DataFrame:
    """Fact rows plus the order date and a few dimension attributes.

    Joining here once gives the same rows as joining the fact back to its
    dimensions on the surrogate keys (they are unique), without a second pass.
    Lines of hot customers and products are salted so that no single task
    joins all of them.  Customers and products that were never numbered give
    the same rows without the two surrogate keys.
    """
    hot = hot or HotKeys.none()
    customer_key = [c for c in dim_customer.columns if c == "customer_key"]
    product_key = [c for c in dim_product.columns if c == "product_key"]
    dc = dim_customer.select(*customer_key, F.col("source_customer_id").alias("__cid"),
                             *WIDE_CUSTOMER)
    dp = dim_product.select(*product_key, fold("prd_key").alias("__pk"),
                            *[F.col(c).alias(f"__p_{c}") for c in WIDE_PRODUCT])
    sd = sales.withColumn("__sk", fold("sls_prd_key"))
    joined = salted_join(sd, dc, "sls_cust_id", "__cid", hot.customers, SALTS, spread=SPREAD + ["__sk"])
    joined = salted_join(joined, bounded_broadcast(dp, PRODUCT_ROWS), "__sk", "__pk", hot.products, SALTS, spread=SPREAD)
    return joined.select(
        F.col("sls_ord_num").alias("order_number"), *customer_key, *product_key,
        date_key("sls_order_dt").alias("order_date_key"),
        F.col("sls_ship_dt").alias("ship_date"), F.col("sls_due_dt").alias("due_date"),
        "sls_quantity", "sls_price", "sls_sales",
        F.col("sls_order_dt").alias("order_date"), *WIDE_CUSTOMER,
        *[F.col(f"__p_{c}").alias(c) for c in WIDE_PRODUCT])


def sales_fact(sales: DataFrame, dim_customer: DataFrame, dim_product: DataFrame,
               hot: HotKeys | None = None) -> DataFrame:
    """Sales lines with surrogate keys; lines without a customer or product are
    dropped, and a natural key with several dimension rows repeats the line."""
    return wide_sales_fact(sales, dim_customer, dim_product, hot).select(*FACT_COLUMNS)


@dataclass
class Star:
    """Silver tables and the Gold outputs built from them in one run."""
    customers: DataFrame
    products: DataFrame
    sales: DataFrame
    locations: DataFrame
    demographics: DataFrame
    categories: DataFrame
    dim_customer: DataFrame
    dim_product: DataFrame
    dim_date: DataFrame
    fact_sales: DataFrame
    wide: DataFrame


def silver_tables(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF,
                  check_widths: bool = True) -> dict[str, DataFrame]:
    """The six Silver results, keyed by Silver table name."""
    return {name: clean(read_raw(spark, folder, raw), as_of, check_widths)
            for name, (raw, clean) in silver.CLEANSERS.items()}


def star_from_silver(s: dict[str, DataFrame], hot: HotKeys | None = None,
                     raw_sales: DataFrame | None = None) -> Star:
    """The Gold outputs over Silver results.  The two dimensions are numbered
    (and the hot keys of ``raw_sales`` sketched) concurrently: they are
    independent jobs."""
    dc, dp, hot = run_together(
        lambda: customer_dimension(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"]),
        lambda: product_dimension(s["crm_prd_info"], s["erp_px_cat_g1v2"]),
        lambda: find_hot_keys(raw_sales) if raw_sales is not None else hot)
    lines = s["crm_sales_details"] if raw_sales is None else sales_by_customer(raw_sales, hot)
    wide = wide_sales_fact(lines, dc, dp, hot)
    return Star(customers=s["crm_cust_info"], products=s["crm_prd_info"],
                sales=s["crm_sales_details"], locations=s["erp_loc_a101"],
                demographics=s["erp_cust_az12"], categories=s["erp_px_cat_g1v2"],
                dim_customer=dc, dim_product=dp, dim_date=date_dimension(s["crm_sales_details"]),
                fact_sales=wide.select(*FACT_COLUMNS), wide=wide)


def build_star(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> Star:
    """Silver and Gold from the raw tables in ``folder`` (dimensions are
    numbered, and so checkpointed, here; everything else stays lazy).  Hot
    customers and products are found on the raw sales key columns."""
    raw_sales = read_raw(spark, folder, "crm_sales_details")
    return star_from_silver(silver_tables(spark, folder, as_of), raw_sales=raw_sales)


def sales_without_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The wide fact without surrogate keys, for reports that show none: neither
    dimension is numbered, so nothing is sorted or checkpointed."""
    s, raw_sales = silver_tables(spark, folder), read_raw(spark, folder, "crm_sales_details")
    hot = find_hot_keys(raw_sales)
    return wide_sales_fact(
        sales_by_customer(raw_sales, hot),
        enrich_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"]),
        enrich_products(s["crm_prd_info"], s["erp_px_cat_g1v2"]), hot)


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension with gap-free keys in source-id order."""
    s = silver_tables(spark, folder)
    return customer_dimension(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Product dimension with category attributes and gap-free keys."""
    s = silver_tables(spark, folder)
    return product_dimension(s["crm_prd_info"], s["erp_px_cat_g1v2"])


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Date dimension over the observed order dates (repeated lines add none)."""
    return date_dimension(silver.cleanse_sales_lines(read_raw(spark, folder, "crm_sales_details")))


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The sales fact with customer, product and order-date keys."""
    return build_star(spark, folder).fact_sales


def gold_preview(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """A quick look at a few rows of the sales fact (any rows, no order)."""
    return fact_sales(spark, folder).limit(n)


def stored_wide_fact(fact: DataFrame, dim_customer: DataFrame, dim_product: DataFrame) -> DataFrame:
    """The wide fact rebuilt from stored Gold tables: the fact joined back to
    its dimensions on the surrogate keys, the order date recovered from its
    key.  Reports run on it exactly as on the wide fact of a fresh build."""
    dc = dim_customer.select("customer_key", *WIDE_CUSTOMER)
    dp = dim_product.select("product_key", *WIDE_PRODUCT)
    k = F.col("order_date_key")
    order_date = F.make_date(F.call_function("div", k, F.lit(10000)),
                             F.call_function("div", k, F.lit(100)) % 100, k % 100)
    return (fact.join(dc, "customer_key").join(dp, "product_key")
            .withColumn("order_date", order_date)
            .select(*FACT_COLUMNS, "order_date", *WIDE_CUSTOMER, *WIDE_PRODUCT))
