"""Audits of the raw feeds and of the Silver and Gold results.

They answer questions a data team asks while a warehouse is loaded: which raw
rows are incomplete or superseded, which lines the fact drops and why, how
much each repair touches, and whether the layers still link up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import fold
from strata.operators.dedup import count_folded_groups
from strata.operators.quality import (
    leading_space_values, link_check, null_rows, over_width, profile_columns, union_all,
    word_rows,
)
from strata.operators.ranking import number_rows
from strata.plans import gold, silver
from strata.plans.silver import ORDER_COLUMNS, SALES_COLUMNS, SALES_STRINGS
from strata.functions.dates import parse_int_date
from strata.schemas import BRONZE, WIDTHS
from strata.sources.tables import read_raw


def _customers(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw(spark, folder, "crm_cust_info")


def superseded_by_id(raw: DataFrame) -> DataFrame:
    """Every raw customer row except the newest per source id, with its rank.

    Rows are ranked within each ``cst_id`` (NULL ids together) by create date,
    newest first, NULL dates last; equal dates are ordered by the remaining
    columns so the ranking is repeatable.  Ranking uses ``number_rows``, which
    splits a very large id group over several tasks.
    """
    order = [F.col("cst_create_date").desc_nulls_last()] + [
        F.col(c).asc_nulls_first() for c in raw.columns if c not in ("cst_id", "cst_create_date")]
    ranked = number_rows(raw, order, "flag", group=["cst_id"])
    return ranked.filter(F.col("flag") > 1).withColumn("flag", F.col("flag").cast("int"))


def duplicate_customer_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Raw customer rows superseded by a newer row with the same source id."""
    return superseded_by_id(_customers(spark, folder))


def missing_gender_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw customers whose gender code is NULL."""
    return null_rows(_customers(spark, folder), "cst_gndr")


def missing_customer_id_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw customers without a source customer id."""
    return null_rows(_customers(spark, folder), "cst_id")


def gender_word_search(spark: SparkSession, folder: str, word: str = "M") -> DataFrame:
    """Raw customers whose gender text contains ``word`` as a whole word."""
    return word_rows(_customers(spark, folder), "cst_gndr", word)


def padded_first_names(spark: SparkSession, folder: str) -> DataFrame:
    """Trimmed form of raw first names that start with spaces."""
    return leading_space_values(_customers(spark, folder), "cst_firstname")


def fanout_customers(dim: DataFrame) -> DataFrame:
    """Customer numbers holding several dimension rows, with what differs."""
    return (dim.groupBy("customer_number").agg(
        F.count(F.lit(1)).alias("dim_rows"),
        F.count_distinct("country").alias("countries"),
        F.count_distinct(F.struct("birthdate", "gender")).alias("birthdate_gender_pairs"))
        .filter(F.col("dim_rows") > 1))


def customer_fanout_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Customers spread over several dimension rows by repeated ERP matches."""
    s = gold.silver_tables(spark, folder)
    rows = gold.enrich_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])
    return fanout_customers(rows)


def orphan_lines(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Sales lines whose customer id or product key has no dimension row.

    The dimensions hold exactly the Silver customer ids and product keys, so
    the check reads those distinct keys and needs no surrogate keys."""
    ids = (customers.select(F.col("cst_id").alias("__cid")).filter(F.col("__cid").isNotNull())
           .distinct().withColumn("__has_c", F.lit(True)))
    keys = (products.select(fold("prd_key").alias("__pk")).filter(F.col("__pk").isNotNull())
            .distinct().withColumn("__has_p", F.lit(True)))
    sd = sales.withColumn("__sk", fold("sls_prd_key"))
    joined = (sd.join(ids, sd["sls_cust_id"] == ids["__cid"], "left")
                .join(keys, sd["__sk"] == keys["__pk"], "left"))
    no_c, no_p = F.col("__has_c").isNull(), F.col("__has_p").isNull()
    reason = (F.when(no_c & no_p, "both").when(no_c, "customer").otherwise("product"))
    return joined.filter(no_c | no_p).select(*SALES_COLUMNS, reason.alias("reason"))


def orphan_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Cleansed sales lines the fact drops, with the missing side."""
    s = gold.silver_tables(spark, folder)
    return orphan_lines(s["crm_sales_details"], s["crm_cust_info"], s["crm_prd_info"])


def uncategorized(products: DataFrame, categories: DataFrame) -> DataFrame:
    ids = categories.select(fold("id").alias("__id")).filter(F.col("__id").isNotNull()).distinct()
    p = products.withColumn("__c", fold("cat_id"))
    return p.join(ids, p["__c"] == ids["__id"], "left_anti").select("prd_id", "cat_id", "prd_key")


def uncategorized_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products whose category id is missing from the category lookup."""
    return uncategorized(silver.silver_products(spark, folder),
                         silver.silver_categories(spark, folder))


def inverted_dates(products: DataFrame) -> DataFrame:
    start, end = F.col("prd_start_dt"), F.col("prd_end_dt")
    return products.filter(end < start).select(
        "prd_id", "prd_key", "prd_start_dt", "prd_end_dt",
        F.datediff(start.cast("date"), end.cast("date")).cast("int").alias("days_inverted"))


def product_dates_inverted(spark: SparkSession, folder: str) -> DataFrame:
    """Current product versions that end before they start."""
    return inverted_dates(silver.silver_products(spark, folder))


def collapsed_lines(raw_sales: DataFrame) -> DataFrame:
    """Cleansed sales lines that several raw lines collapsed into."""
    groups = count_folded_groups(silver.cleanse_sales_lines(raw_sales), SALES_STRINGS, "raw_lines", ORDER_COLUMNS)
    return groups.filter(F.col("raw_lines") > 1)


def collapsed_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Sales lines that were resent or repeated, with how many raw lines each."""
    return collapsed_lines(read_raw(spark, folder, "crm_sales_details"))


REPAIR_CHECKS = ["amount_recomputed", "price_derived", "order_date_nulled", "ship_date_nulled",
                 "due_date_nulled", "dropped_missing_key"]


def repair_counts(raw: DataFrame) -> DataFrame:
    """Lines touched by each sales repair, in one pass over the raw lines."""
    a, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    keyed = (F.col("sls_ord_num").isNotNull() & F.col("sls_prd_key").isNotNull()
             & F.col("sls_cust_id").isNotNull())
    expected = q.cast("long") * F.abs(p.cast("long"))
    recomputed = F.coalesce(a.isNull() | (a <= 0) | (a.cast("long") != expected), F.lit(False))

    def nulled(c: str):
        return F.col(c).isNotNull() & parse_int_date(c, strict=False).isNull()

    checks = {
        "amount_recomputed": keyed & recomputed,
        "price_derived": keyed & (p.isNull() | (p <= 0)),
        "order_date_nulled": keyed & nulled("sls_order_dt"),
        "ship_date_nulled": keyed & nulled("sls_ship_dt"),
        "due_date_nulled": keyed & nulled("sls_due_dt"),
        "dropped_missing_key": ~keyed,
    }
    totals = raw.agg(*[F.count(F.when(cond, 1)).alias(name) for name, cond in checks.items()])
    pairs = F.explode(F.array(*[F.struct(F.lit(n).alias("check_name"),
                                         F.col(n).cast("long").alias("lines"))
                                for n in REPAIR_CHECKS])).alias("p")
    return totals.select(pairs).select("p.*")


def sales_repair_summary(spark: SparkSession, folder: str) -> DataFrame:
    """How many raw sales lines each cleansing repair touches."""
    return repair_counts(read_raw(spark, folder, "crm_sales_details"))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULL, blank, padded and distinct counts for every raw column."""
    return union_all([profile_columns(read_raw(spark, folder, t), t) for t in BRONZE])


def integrity_report(s: dict[str, DataFrame]) -> DataFrame:
    sales, cust, prod = s["crm_sales_details"], s["crm_cust_info"], s["crm_prd_info"]
    return union_all([
        link_check(sales, "sls_cust_id", cust, "cst_id", "sales_customer"),
        link_check(sales, fold("sls_prd_key"), prod, fold("prd_key"), "sales_product"),
        link_check(prod, fold("cat_id"), s["erp_px_cat_g1v2"], fold("id"), "product_category"),
        link_check(s["erp_cust_az12"], fold("cid"), cust, fold("cst_key"), "demographics_customer"),
        link_check(s["erp_loc_a101"], fold("cid"), cust, fold("cst_key"), "location_customer"),
    ])


def referential_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Missing and dangling keys for each link between Silver tables."""
    return integrity_report(gold.silver_tables(spark, folder))


def country_value_map(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw country spelling, its standard name and its row count."""
    raw = read_raw(spark, folder, "erp_loc101").filter(F.col("cid").isNotNull())
    counts = raw.groupBy(F.col("cntry").alias("raw_value")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("raw_value", silver.map_country("raw_value").alias("mapped_value"), "rows")


def gender_conflicts(customers: DataFrame, demographics: DataFrame) -> DataFrame:
    ci = customers.select("cst_key", "cst_gndr", fold("cst_key").alias("__k"))
    ca = demographics.select("gen", fold("cid").alias("__c"))
    joined = ci.join(ca, ci["__k"] == ca["__c"])
    known = (F.col("cst_gndr") != "n/a") & (F.col("gen") != "n/a")
    return joined.filter(known & (F.col("cst_gndr") != F.col("gen"))).select(
        "cst_key", F.col("cst_gndr").alias("crm_gender"), F.col("gen").alias("erp_gender"))


def gender_source_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose CRM and ERP genders are both known and disagree."""
    return gender_conflicts(silver.silver_customers(spark, folder),
                            silver.silver_demographics(spark, folder))


def silver_width_check(spark: SparkSession, folder: str) -> DataFrame:
    """Silver string values longer than their declared widths."""
    s = gold.silver_tables(spark, folder, check_widths=False)
    return union_all([over_width(df, name, WIDTHS[name]) for name, df in s.items()])


def price_gaps(sales: DataFrame) -> DataFrame:
    a, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    nulls = a.isNull().cast("int") + q.isNull().cast("int") + p.isNull().cast("int")
    gap = (a - q * p).cast("decimal(38,2)")
    keep = ((nulls == 0) & (a != q * p)) | ((nulls >= 1) & (nulls <= 2))
    return sales.filter(keep).select(*SALES_COLUMNS, gap.alias("gap"))


def price_consistency_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Cleansed lines whose amount still differs from quantity times price."""
    return price_gaps(silver.silver_sales(spark, folder))


def customers_without_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension rows no sales fact refers to."""
    star = gold.build_star(spark, folder)
    used = star.fact_sales.select("customer_key").distinct()
    return star.dim_customer.join(used, "customer_key", "left_anti").select(
        "customer_key", "source_customer_id", "customer_number", "country")


def products_without_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Product dimension rows no sales fact refers to."""
    star = gold.build_star(spark, folder)
    used = star.fact_sales.select("product_key").distinct()
    return star.dim_product.join(used, "product_key", "left_anti").select(
        "product_key", "prd_key", "cat", "product_name")
