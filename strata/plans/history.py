"""Incremental maintenance: merges, version history and stable keys.

These jobs change stored tables instead of rebuilding them: a
delivery of customer records is merged into the customer table, product
versions are kept as a dated history, new dimension members get the next free
keys, and newly arrived sales lines are appended to the fact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import (
    PRODUCT_LINE, decode_codes, fold, key_fold, split_category, split_product_key,
    timestamp_literal,
)
from strata.operators.dedup import folded_groups, keep_latest
from strata.operators.ranking import number_rows
from strata.operators.versions import join_valid, validity_ranges
from strata.plans import gold
from strata.plans.silver import (
    ORDER_COLUMNS, SALES_COLUMNS, SALES_STRINGS, clean_sales, cleanse_sales_lines, customer_columns,
    customer_key_filter,
)
from strata.schemas import BRONZE, TOTAL
from strata.session import DEFAULT_AS_OF, materialize
from strata.sources.sinks import Warehouse, publish_view
from strata.sources.tables import read_raw

CUSTOMER_RAW = BRONZE["crm_cust_info"].fieldNames()
CUSTOMER_LOG = ("silver", "crm_cust_log")
# The columns that decide which record of a customer is the newest, then all others.
NEWEST_FIRST = ["cst_create_date", "cst_id"] + [c for c in CUSTOMER_RAW if c not in ("cst_create_date", "cst_id")]
# The newest entry of every customer in the log.
CURRENT_CUSTOMERS = ("SELECT newest.* FROM (SELECT max_by(struct({columns}), version) AS newest "
                     "FROM {log} GROUP BY customer_number)")
# Folders that a log may have before it is written anew.
COMPACT_AT = 16


class CustomerStore:
    """The Silver customer table as a log of changes.

    A delivery adds the records that are newer than what is stored and rewrites nothing; the
    newest entry of a customer number counts.  Records are compared on their raw values, as the
    batch job does, so merging deliveries one by one ends with the same table as cleansing
    all of them at once.  A log of many deliveries is compacted to its newest entries."""

    def __init__(self, wh: Warehouse, as_of: dt.datetime = DEFAULT_AS_OF):
        self.wh = wh
        self.as_of = as_of
        self.columns = [*customer_columns(), "dwh_create_date"]

    def changes(self, raw_records: DataFrame) -> DataFrame:
        """Log entries for the records that win over the stored ones: ``customer_number``, ``version``, the
        Silver columns, and the ``stored`` version, NULL for a new customer."""
        keyed = customer_key_filter(raw_records).select(*CUSTOMER_RAW)
        newest = keep_latest(keyed, fold("cst_key"), ["cst_create_date", "cst_id"])
        version = F.struct(*NEWEST_FIRST)
        cleansed = {**customer_columns(), "dwh_create_date": timestamp_literal(self.as_of)}
        rows = newest.select(fold("cst_key").alias("customer_number"), version.alias("version"),
                             *[c.alias(n) for n, c in cleansed.items()])
        if not self.wh.has(*CUSTOMER_LOG):
            return rows.withColumn("stored", F.lit(None).cast(rows.schema["version"].dataType))
        stored = self.wh.scan(*CUSTOMER_LOG).groupBy("customer_number").agg(F.max("version").alias("stored"))
        return rows.join(stored, "customer_number", "left").filter("stored IS NULL OR version > stored")

    def merge(self, raw_records: DataFrame) -> None:
        """Inserts new customers and replaces a stored customer only when the
        incoming record is newer (later date, then larger id)."""
        with self.wh.change() as change:
            change.append(self.changes(raw_records).drop("stored"), *CUSTOMER_LOG)
        self.compact()

    def compact(self) -> None:
        if len(self.wh.tables()[".".join(CUSTOMER_LOG)]) >= COMPACT_AT:
            log = self.wh.scan(*CUSTOMER_LOG)
            newest = log.groupBy("customer_number").agg(F.max_by(F.struct(*log.columns), "version").alias("newest"))
            self.wh.full_refresh(newest.select("newest.*"), *CUSTOMER_LOG)

    def current(self) -> DataFrame:
        """The Silver customer table as it stands."""
        query = CURRENT_CUSTOMERS.replace("{columns}", ", ".join(self.columns))
        return self.wh.spark.sql(query, log=self.wh.scan(*CUSTOMER_LOG))

    def publish(self) -> None:
        """Makes the table readable as ``silver.crm_cust_info`` from other sessions."""
        query = CURRENT_CUSTOMERS.format(columns=", ".join(self.columns), log=".".join(CUSTOMER_LOG))
        publish_view(self.wh.spark, "silver", "crm_cust_info", query)


def customer_upsert_run(spark: SparkSession, deliveries: list[DataFrame], path: str) -> DataFrame:
    """Loads the first delivery, merges the others in order, returns the table."""
    store = CustomerStore(Warehouse(spark, path, register=False))
    for d in deliveries:
        store.merge(d)
    return store.current()


def product_history(raw: DataFrame) -> DataFrame:
    """Every product version with its validity range.

    A product is its trimmed, folded full key; versions starting on the same
    date keep the larger id; a version is valid until the next version of the
    same product starts (source end dates are not used)."""
    ranges = validity_ranges(raw.filter(F.col("prd_key").isNotNull()), key_fold("prd_key"),
                             "prd_start_dt", ["prd_id"])
    return ranges.select(
        "prd_id", split_product_key("prd_key").alias("prd_key"),
        split_category("prd_key").alias("cat_id"),
        F.coalesce(F.col("prd_cost"), F.lit(0)).cast("int").alias("prd_cost"),
        decode_codes("prd_line", PRODUCT_LINE).alias("prd_line"),
        "valid_from", "valid_to", "is_current")


def product_history_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the full product version history and returns it."""
    wh = Warehouse(spark)
    wh.full_refresh(product_history(read_raw(spark, folder, "crm_prd_info")), "silver",
                    "crm_prd_history")
    return wh.scan("silver", "crm_prd_history")


def margins_at_order_date(raw_sales: DataFrame, history: DataFrame) -> DataFrame:
    """Sales lines with the product cost that was valid on their order date, and the margin it leaves.
    A new product version changes no earlier line."""
    first, last = cleanse_sales_lines(raw_sales).agg(F.min("sls_order_dt"), F.max("sls_order_dt")).first()
    costs = history.select("prd_id", fold("prd_key").alias("product"), F.col("prd_cost").alias("unit_cost"), "valid_from", "valid_to")
    lines = clean_sales(raw_sales).select("sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_quantity", "sls_sales")
    joined = join_valid(lines, costs, fold("sls_prd_key"), F.col("product"), "sls_order_dt", first, last)
    cost = F.col("sls_quantity").cast("decimal(10,0)") * F.col("unit_cost").cast("decimal(10,0)")
    return joined.select(*lines.columns, "prd_id", "unit_cost", (F.col("sls_sales") - cost).cast(TOTAL).alias("margin"))


def sales_margin_at_order_date(spark: SparkSession, folder: str) -> DataFrame:
    """Margin of every sales line at the cost of its order date."""
    history = product_history(read_raw(spark, folder, "crm_prd_info"))
    return margins_at_order_date(read_raw(spark, folder, "crm_sales_details"), history)


def customer_history(raw: DataFrame) -> DataFrame:
    """Every dated version of each customer (folded customer number), cleansed,
    with its validity range; versions created on the same date keep the
    larger id."""
    ranges = validity_ranges(customer_key_filter(raw), fold("cst_key"), "cst_create_date",
                             ["cst_id"])
    cols = {n: c for n, c in customer_columns().items() if n != "cst_create_date"}
    return ranges.select(*[c.alias(n) for n, c in cols.items()], "valid_from", "valid_to",
                         "is_current")


def customer_history_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the dated version history of every customer and returns it."""
    wh = Warehouse(spark)
    wh.full_refresh(customer_history(read_raw(spark, folder, "crm_cust_info")), "silver",
                    "crm_cust_history")
    return wh.scan("silver", "crm_cust_history")


def assign_stable_keys(members: DataFrame, natural: list[str], key: str,
                       existing: DataFrame | None = None) -> DataFrame:
    """A key map that never renumbers: members already in ``existing`` keep
    their key; new members get the next free numbers, in natural-key order.

    Returns the full map (natural columns, ``key``).  Only the new members are
    numbered, so a refresh costs in proportion to what changed."""
    distinct = members.select(*natural).distinct()
    if existing is None:
        fresh, start = distinct, 0
    else:
        cond = [distinct[c].eqNullSafe(existing[c]) for c in natural]
        fresh = distinct.join(existing, cond, "left_anti")
        start = existing.agg(F.max(key)).first()[0] or 0
    numbered = number_rows(fresh, [F.col(c).asc_nulls_first() for c in natural], "__n")
    added = numbered.select(*natural, (F.lit(start).cast("long") + F.col("__n")).alias(key))
    return added if existing is None else existing.select(*natural, key).unionByName(added)


def new_sales_lines(arrived_raw: DataFrame, stored_silver: DataFrame) -> DataFrame:
    """Cleansed, collapsed arriving lines that equal no stored Silver line.

    Stored and arriving lines meet in one shuffle, which also brings repeated arrivals together."""
    lines = (cleanse_sales_lines(arrived_raw).withColumn("arrived", F.lit(True))
             .unionByName(stored_silver.select(*SALES_COLUMNS, F.lit(False).alias("arrived"))))
    groups = folded_groups(lines, SALES_STRINGS, ORDER_COLUMNS, SALES_COLUMNS)
    return groups.agg(*[F.min(c).alias(c) for c in SALES_STRINGS], F.every("arrived").alias("new")).filter("new").select(*SALES_COLUMNS)


def append_sales(wh: Warehouse, arrived_raw: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> None:
    """Appends newly arrived lines to Silver sales and their rows to the fact,
    keyed by the stored dimensions, without rebuilding either table.  Both appends
    count from one commit on, so a run that stops between them is simply repeated."""
    fresh = new_sales_lines(arrived_raw, wh.scan("silver", "crm_sales_details"))
    staged = materialize(fresh.withColumn("dwh_create_date", timestamp_literal(as_of)))
    with wh.change() as change:
        change.append(staged, "silver", "crm_sales_details")
        change.append(gold.sales_fact(staged, wh.scan("gold", "dim_customer"), wh.scan("gold", "dim_product")),
                      "gold", "fact_sales")
