"""The warehouse run: Silver refreshed from Bronze, then Gold published.

``refresh_warehouse`` is the entry point a scheduler calls.  Every Silver table
is overwritten and stamped with the run's single ``as_of``; the Gold outputs are
built from the Silver tables as stored, so dimensions and fact come from one
snapshot, and are stored too, so their surrogate keys stay fixed between
reads.  Because each step overwrites its table, a run that stopped part-way is
repaired by running again.
"""

from __future__ import annotations

import datetime as dt

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.operators.quality import row_count, union_all
from strata.plans import gold, silver
from strata.plans.bronze import land_feeds
from strata.session import DEFAULT_AS_OF, run_together
from strata.sources.sinks import Warehouse
from strata.sources.tables import read_raw

SILVER_TABLES = list(silver.CLEANSERS)
GOLD_TABLES = ["dim_customer", "dim_product", "dim_date", "fact_sales"]
RECONCILED = ["crm_cust_info", "crm_prd_info", "crm_sales_details"]


class RunStopped(RuntimeError):
    """Raised when a run is told to stop after a number of steps."""


def _counted(df: DataFrame) -> tuple[DataFrame, Observation]:
    """``df`` and the number of its rows, known once it has been written."""
    seen = Observation()
    return df.observe(seen, F.count(F.lit(1)).alias("rows")), seen


def _rows_seen(seen: Observation, df: DataFrame) -> int:
    """The number of rows that were observed.  Spark drops the observation from a plan that turns out
    to return nothing; then ``df`` is counted."""
    try:
        return seen.get["rows"]
    except (Py4JJavaError, KeyError):
        return df.count()


def _refresh_silver(wh: Warehouse, raw: DataFrame, name: str, as_of: dt.datetime) -> None:
    """Overwrites a Silver table.  For the reconciled ones it notes how many rows were read and written,
    counted while the table is written."""
    rows, read = _counted(raw)
    cleansed = silver.CLEANSERS[name][1](rows, as_of)
    rows, written = _counted(cleansed)
    with wh.change() as change:
        change.replace(rows, "silver", name)
        if name in RECONCILED:
            change.notes[f"rows of {name}"] = [_rows_seen(read, raw), _rows_seen(written, cleansed)]


def load_counts(wh: Warehouse) -> DataFrame:
    """Bronze and Silver row counts of the last refresh, as it counted them: ``layer``, ``table_name``, ``row_count``."""
    notes = wh.notes()
    rows = [(layer, t, notes[f"rows of {t}"][i]) for i, layer in enumerate(("bronze", "silver")) for t in RECONCILED]
    return wh.spark.createDataFrame(rows, "layer string, table_name string, row_count long")


def _steps(spark: SparkSession, raw: dict[str, DataFrame], wh: Warehouse, as_of: dt.datetime):
    """The run as an ordered list of (layer, table, action) steps."""
    steps = []
    for name, (source, _) in silver.CLEANSERS.items():
        steps.append(("silver", name, lambda name=name, source=source: _refresh_silver(wh, raw[source], name, as_of)))

    def stored(name: str) -> DataFrame:
        return wh.scan("silver", name)

    def dims():
        s = {name: stored(name) for name in SILVER_TABLES}
        run_together(
            lambda: wh.full_refresh(gold.customer_dimension(
                s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"]), "gold", "dim_customer"),
            lambda: wh.full_refresh(gold.product_dimension(
                s["crm_prd_info"], s["erp_px_cat_g1v2"]), "gold", "dim_product"))

    steps.append(("gold", "dim_customer+dim_product", dims))
    steps.append(("gold", "dim_date", lambda: wh.full_refresh(
        gold.date_dimension(stored("crm_sales_details")), "gold", "dim_date")))
    def fact():
        sales = stored("crm_sales_details")
        wh.full_refresh(gold.sales_fact(sales, wh.scan("gold", "dim_customer"),
                                        wh.scan("gold", "dim_product"), gold.find_hot_keys(sales)),
                        "gold", "fact_sales")

    steps.append(("gold", "fact_sales", fact))
    return steps


def refresh_warehouse(spark: SparkSession, raw: dict[str, DataFrame], wh: Warehouse,
                      as_of: dt.datetime = DEFAULT_AS_OF, stop_after: int | None = None) -> DataFrame:
    """Runs every step; returns (layer, table_name, row_count) of the ten
    outputs as stored.  ``load_counts`` then reconciles Bronze and Silver.
    ``stop_after`` ends the run after that many steps."""
    wh.ensure_layer("silver")
    wh.ensure_layer("gold")
    steps = _steps(spark, raw, wh, as_of)
    if stop_after is None:
        # The Silver refreshes are independent: run them as concurrent jobs.
        run_together(*[a for layer, _, a in steps if layer == "silver"])
        for layer, _, action in steps:
            if layer != "silver":
                action()
    else:
        for i, (_, _, action) in enumerate(steps):
            if i >= stop_after:
                raise RunStopped(f"stopped after {stop_after} steps")
            action()
    return stored_counts(wh)


def stored_counts(wh: Warehouse) -> DataFrame:
    return union_all([wh.row_count("silver", t) for t in SILVER_TABLES]
                     + [wh.row_count("gold", t) for t in GOLD_TABLES])


def raw_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {source: read_raw(spark, folder, source) for source, _ in silver.CLEANSERS.values()}


def build_warehouse(spark: SparkSession, folder: str, root: str | None = None,
                    as_of: dt.datetime = DEFAULT_AS_OF, land_bronze: bool = False) -> DataFrame:
    """Refreshes Silver and Gold from the raw tables in ``folder`` and returns
    the row count of each of the ten outputs.

    With ``land_bronze`` the run first lands the delivered feed files and
    refreshes from the Bronze tables they produce."""
    wh = Warehouse(spark, root)
    if land_bronze:
        land_feeds(read_raw(spark, folder, "feed_lines"), wh, max_errors=None)
        raw = {t: wh.scan("bronze", t) for t in raw_tables(spark, folder)}
    else:
        raw = raw_tables(spark, folder)
    return refresh_warehouse(spark, raw, wh, as_of)


def reconcile_counts(bronze: dict[str, DataFrame], silver_results: dict[str, DataFrame]) -> DataFrame:
    """Bronze and Silver row counts of customers, products and sales."""
    return union_all([row_count(bronze[t], layer="bronze", table_name=t) for t in RECONCILED]
                     + [row_count(silver_results[t], layer="silver", table_name=t)
                        for t in RECONCILED])


def layer_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the three CRM tables before and after cleansing."""
    bronze = {t: read_raw(spark, folder, t) for t in RECONCILED}
    results = {t: silver.CLEANSERS[t][1](bronze[t]) for t in RECONCILED}
    return reconcile_counts(bronze, results)


def fingerprint(wh: Warehouse) -> dict[str, tuple]:
    """Row count and an order-independent checksum of every stored output."""
    out = {}
    for layer, names in (("silver", SILVER_TABLES), ("gold", GOLD_TABLES)):
        for t in names:
            df = wh.scan(layer, t)
            r = df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first()
            out[f"{layer}.{t}"] = (r[0], r[1])
    return out


class _DyingWarehouse(Warehouse):
    """A warehouse whose writes die part-way: one task of the write finishes,
    the next one fails, so the job never commits and the table is left as an
    interrupted overwrite leaves it."""

    def write(self, df: DataFrame, layer: str, table: str, *partition_by: str) -> str:
        dies = F.when(F.spark_partition_id() == 1, F.raise_error(F.lit("run stopped")))
        return super().write(df.repartition(2).filter(dies.otherwise(F.lit(True))), layer, table, *partition_by)


def rerun_after_stop(spark: SparkSession, folder: str, root: str | None = None,
                     as_of: dt.datetime = DEFAULT_AS_OF, stop_after: int = 3) -> DataFrame:
    """Restart drill: a run stops after ``stop_after`` steps while writing the
    next table, then a full run follows, then a third run, which must change
    nothing.  Returns the counts of the completed run."""
    wh = Warehouse(spark, root)
    raw = raw_tables(spark, folder)
    try:
        refresh_warehouse(spark, raw, wh, as_of, stop_after=stop_after)
    except RunStopped:
        pass
    _, _, dying_step = _steps(spark, raw, _DyingWarehouse(spark, wh.root), as_of)[stop_after]
    try:
        dying_step()
    except Exception as stopped:
        if "run stopped" not in str(stopped):
            raise
    refresh_warehouse(spark, raw, wh, as_of)
    first = fingerprint(wh)
    refresh_warehouse(spark, raw, wh, as_of)
    if fingerprint(wh) != first:
        raise AssertionError("a repeated run changed the stored tables")
    return stored_counts(wh)


def warehouse_rerun_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Restarts a stopped warehouse run and checks it ends as a clean run does."""
    return rerun_after_stop(spark, folder)


def stored_wide(wh: Warehouse) -> DataFrame:
    """The reporting fact of the last completed run, read from storage."""
    return gold.stored_wide_fact(wh.scan("gold", "fact_sales"), wh.scan("gold", "dim_customer"),
                                 wh.scan("gold", "dim_product"))


def preview_rows(df: DataFrame, layer: str, table: str, n: int) -> DataFrame:
    """``n`` rows of a table, whichever come first, with their values as text."""
    def shown(field) -> Column:
        kind = field.dataType.typeName()
        return F.date_format(field.name, "yyyy-MM-dd HH:mm:ss") if kind.startswith("timestamp") else F.col(field.name).cast("string")

    return df.limit(n).select(
        F.lit(layer).alias("layer"), F.lit(table).alias("table_name"),
        (F.monotonically_increasing_id() + 1).cast("int").alias("row_no"), F.array(*[shown(f) for f in df.schema]).alias("fields"))


def layer_previews(spark: SparkSession, folder: str) -> DataFrame:
    """Refreshes the warehouse and shows ten rows of each Bronze and Silver table and five of each Gold one."""
    wh = Warehouse(spark)
    raw = raw_tables(spark, folder)
    refresh_warehouse(spark, raw, wh)
    return union_all([preview_rows(df, "bronze", t, 10) for t, df in raw.items()]
                     + [preview_rows(wh.scan("silver", t), "silver", t, 10) for t in SILVER_TABLES]
                     + [preview_rows(wh.scan("gold", t), "gold", t, 5) for t in GOLD_TABLES])
