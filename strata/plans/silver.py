"""Silver: cleansed, repaired and deduplicated copies of the six raw tables.

Each ``clean_*`` function is a pure DataFrame transformation of one raw table;
the job of the same name as the Silver query reads the raw table from a folder
and applies it.  Every Silver row is stamped with the run's ``as_of``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import (
    COUNTRY_ALIASES, CRM_GENDER, ERP_GENDER, PRODUCT_LINE, decode_codes, derive_unit_price, fold,
    key_fold, normalize_aliases, null_after, parse_int_date, repair_amount, split_category,
    split_product_key, strip_prefix, strip_separator, timestamp_literal, trim_spaces,
)
from strata.operators.checks import enforce_widths
from strata.operators.dedup import distinct_rows, keep_latest
from strata.schemas import MONEY, WIDTHS
from strata.session import DEFAULT_AS_OF
from strata.sources.tables import read_raw

SALES_STRINGS = ["sls_ord_num", "sls_prd_key"]
# What the lines of an order have in common: equal lines meet by it.
ORDER_COLUMNS = ["sls_ord_num", "sls_cust_id", "sls_order_dt"]
SALES_COLUMNS = ["sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt",
                 "sls_due_dt", "sls_sales", "sls_quantity", "sls_price"]


def _stamp(df: DataFrame, as_of: dt.datetime) -> DataFrame:
    return df.withColumn("dwh_create_date", timestamp_literal(as_of))


def customer_key_filter(raw: DataFrame) -> DataFrame:
    return raw.filter(F.col("cst_key").isNotNull())


def customer_columns() -> dict:
    """Cleansed customer columns computed from one raw customer row: names and
    marital status trimmed (status renamed, not decoded), gender decoded."""
    return {
        "cst_id": F.col("cst_id"),
        "cst_key": F.col("cst_key"),
        "cst_firstname": trim_spaces("cst_firstname"),
        "cst_lastname": trim_spaces("cst_lastname"),
        "cst_marital_status": trim_spaces("cst_martial_status"),
        "cst_gndr": decode_codes("cst_gndr", CRM_GENDER),
        "cst_create_date": F.col("cst_create_date"),
    }


def clean_customer_columns(df: DataFrame) -> DataFrame:
    return df.select(*[c.alias(n) for n, c in customer_columns().items()])


def latest_customers(raw: DataFrame) -> DataFrame:
    """Newest raw record per customer number (case and trailing spaces ignored):
    latest create date, then larger id, NULL losing both times."""
    return keep_latest(customer_key_filter(raw), fold("cst_key"), ["cst_create_date", "cst_id"])


def _fit(df: DataFrame, table: str, check_widths: bool) -> DataFrame:
    return enforce_widths(df, WIDTHS[table], f"silver.{table}") if check_widths else df


def clean_customers(raw: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                    check_widths: bool = True) -> DataFrame:
    out = _stamp(clean_customer_columns(latest_customers(raw)), as_of)
    return _fit(out, "crm_cust_info", check_widths)


def product_columns(df: DataFrame) -> dict:
    """Cleansed product columns computed from one raw product row."""
    return {
        "prd_id": F.col("prd_id"),
        "cat_id": split_category("prd_key"),
        "prd_key": split_product_key("prd_key"),
        "prd_nm": trim_spaces("prd_nm"),
        "prd_cost": F.coalesce(F.col("prd_cost"), F.lit(0)).cast("int"),
        "prd_line": decode_codes("prd_line", PRODUCT_LINE),
        "prd_start_dt": F.col("prd_start_dt").try_cast("timestamp_ntz"),
        "prd_end_dt": F.col("prd_end_dt").try_cast("timestamp_ntz"),
    }


def clean_products(raw: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                   check_widths: bool = True) -> DataFrame:
    """Newest version per full product key, then the key split in two.

    The split reads the raw, untrimmed key of the surviving row."""
    keyed = raw.filter(F.col("prd_key").isNotNull())
    latest = keep_latest(keyed, key_fold("prd_key"), ["prd_start_dt", "prd_id"])
    out = _stamp(latest.select(*[c.alias(n) for n, c in product_columns(latest).items()]), as_of)
    return _fit(out, "crm_prd_info", check_widths)


def sales_key_filter(raw: DataFrame) -> DataFrame:
    return raw.filter(F.col("sls_ord_num").isNotNull() & F.col("sls_prd_key").isNotNull()
                      & F.col("sls_cust_id").isNotNull())


def cleanse_sales_lines(raw: DataFrame, strict_dates: bool = True) -> DataFrame:
    """Key filter and per-line cleansing, before repeated lines are collapsed.

    Amount and price are repaired in one projection from the raw values."""
    return sales_key_filter(raw).select(
        trim_spaces("sls_ord_num").alias("sls_ord_num"),
        trim_spaces("sls_prd_key").alias("sls_prd_key"),
        F.col("sls_cust_id"),
        parse_int_date("sls_order_dt", strict_dates).alias("sls_order_dt"),
        parse_int_date("sls_ship_dt", strict_dates).alias("sls_ship_dt"),
        parse_int_date("sls_due_dt", strict_dates).alias("sls_due_dt"),
        repair_amount("sls_sales", "sls_quantity", "sls_price").cast(MONEY).alias("sls_sales"),
        F.col("sls_quantity"),
        derive_unit_price("sls_sales", "sls_quantity", "sls_price").cast(MONEY).alias("sls_price"))


def clean_sales(raw: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                check_widths: bool = True) -> DataFrame:
    return distinct_sales(cleanse_sales_lines(raw), ORDER_COLUMNS, as_of, check_widths)


def distinct_sales(lines: DataFrame, together: list[str], as_of: dt.datetime = DEFAULT_AS_OF,
                   check_widths: bool = True) -> DataFrame:
    """Cleansed lines without repeats; those alike in the ``together`` columns end up in one partition."""
    lines = distinct_rows(lines, folded=SALES_STRINGS, together=together)
    return _fit(_stamp(lines, as_of), "crm_sales_details", check_widths)


def map_country(c) -> F.Column:
    """Raw country text to its standard name."""
    return normalize_aliases(c, COUNTRY_ALIASES)


def clean_locations(raw: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                    check_widths: bool = True) -> DataFrame:
    rows = raw.filter(F.col("cid").isNotNull()).select(
        strip_separator("cid").alias("cid"), map_country("cntry").alias("cntry"))
    out = _stamp(distinct_rows(rows, folded=["cid", "cntry"]), as_of)
    return _fit(out, "erp_loc_a101", check_widths)


def clean_demographics(raw: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                       check_widths: bool = True) -> DataFrame:
    rows = raw.filter(F.col("cid").isNotNull()).select(
        strip_prefix("cid", "NAS").alias("cid"),
        null_after("bdate", as_of).alias("bdate"),
        decode_codes("gen", ERP_GENDER).alias("gen"))
    out = _stamp(distinct_rows(rows, folded=["cid", "gen"]), as_of)
    return _fit(out, "erp_cust_az12", check_widths)


def clean_categories(raw: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                     check_widths: bool = True) -> DataFrame:
    cols = ["id", "cat", "subcat", "maintenance"]
    rows = raw.filter(F.col("id").isNotNull()).select(*[trim_spaces(c).alias(c) for c in cols])
    out = _stamp(distinct_rows(rows, folded=cols), as_of)
    return _fit(out, "erp_px_cat_g1v2", check_widths)


# Silver table name -> (raw table, cleansing function).
CLEANSERS = {
    "crm_cust_info": ("crm_cust_info", clean_customers),
    "crm_prd_info": ("crm_prd_info", clean_products),
    "crm_sales_details": ("crm_sales_details", clean_sales),
    "erp_loc_a101": ("erp_loc101", clean_locations),
    "erp_cust_az12": ("erp_cust_az12", clean_demographics),
    "erp_px_cat_g1v2": ("erp_px_cat_g1v2", clean_categories),
}


def silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Cleansed CRM customers, newest record per customer number."""
    return clean_customers(read_raw(spark, folder, "crm_cust_info"))


def silver_products(spark: SparkSession, folder: str) -> DataFrame:
    """Cleansed CRM products, newest version per full key, key split in two."""
    return clean_products(read_raw(spark, folder, "crm_prd_info"))


def silver_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Cleansed, repaired and deduplicated CRM sales lines."""
    return clean_sales(read_raw(spark, folder, "crm_sales_details"))


def silver_locations(spark: SparkSession, folder: str) -> DataFrame:
    """ERP locations with CRM-style ids and standard country names."""
    return clean_locations(read_raw(spark, folder, "erp_loc101"))


def silver_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """ERP demographics without the NAS prefix, future birth dates removed."""
    return clean_demographics(read_raw(spark, folder, "erp_cust_az12"))


def silver_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Trimmed, deduplicated ERP product categories."""
    return clean_categories(read_raw(spark, folder, "erp_px_cat_g1v2"))
