"""Weekly deliveries of customers and sales applied to a stored warehouse.

A delivery only adds to the stored tables: newer customer records and new keys, sales lines that
were never loaded, and their rows in the fact.  Lines whose customer is not known yet wait,
and the delivery that brings the customer releases them.  Everything a delivery changes, and the note that
it is applied, counts from one commit on, so after a stop the delivery is simply applied again.

Rows that say the same are kept in logs and read as one: a line keeps its smallest
spelling, the delivery it first came with and the one that released it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import date_key, fold, timestamp_literal
from strata.operators.dedup import distinct_rows, folded_groups
from strata.operators.ranking import number_rows
from strata.plans import gold, silver
from strata.plans.history import COMPACT_AT, CUSTOMER_LOG, CustomerStore
from strata.plans.silver import ORDER_COLUMNS, SALES_COLUMNS, SALES_STRINGS, cleanse_sales_lines
from strata.session import DEFAULT_AS_OF, materialize, run_together
from strata.sources.sinks import Warehouse, publish_view

SALES_LOG = ("silver", "crm_sales_log")
HELD_LOG = ("silver", "held_sales_log")
CUSTOMER_IDS = ("silver", "customer_ids")
CUSTOMER_KEYS = ("gold", "customer_keys")
PRODUCTS = ("gold", "dim_product")
FACT = ("gold", "delivered_sales")
REPORT = ("gold", "delivery_report")

_SMALLEST = ", ".join(f"min({c}) AS {c}" if c in SALES_STRINGS else c for c in SALES_COLUMNS)
_SAME_LINE = ", ".join(f"upper(rtrim({c}))" if c in SALES_STRINGS else c for c in SALES_COLUMNS)
CURRENT_SALES = f"SELECT {_SMALLEST}, min(dwh_create_date) AS dwh_create_date FROM {{log}} GROUP BY {_SAME_LINE}"
HELD_LINES = f"SELECT {_SMALLEST}, min(arrived) AS arrived, min(released) AS released FROM {{log}} GROUP BY {_SAME_LINE}"


def _stored_spelling(lines: DataFrame, stored: DataFrame) -> DataFrame:
    """``lines``, which are all different, with ``found``: the spelling of the equal line in ``stored``, or NULL.
    Both are grouped together, so stored lines are shuffled once and as they are."""
    delivered = lines.select(*SALES_COLUMNS, F.struct(*lines.columns).alias("line"))
    rows = delivered.unionByName(stored.select(*SALES_COLUMNS, F.lit(None).cast(delivered.schema["line"].dataType).alias("line")))
    spelling = F.when(F.isnull("line"), F.struct(*SALES_STRINGS))
    groups = folded_groups(rows, SALES_STRINGS, ORDER_COLUMNS, SALES_COLUMNS).agg(F.max("line").alias("line"), F.min(spelling).alias("found"))
    return groups.filter("line IS NOT NULL").select("line.*", "found")


class DeliveredWarehouse:
    """A warehouse that is loaded once and then kept current by deliveries."""

    def __init__(self, wh: Warehouse, as_of: dt.datetime = DEFAULT_AS_OF):
        self.wh, self.as_of = wh, as_of
        self.customers = CustomerStore(wh, as_of)

    def _log(self, table: tuple[str, str], like: DataFrame) -> DataFrame:
        return self.wh.scan(*table) if self.wh.has(*table) else like.limit(0)

    def sales(self) -> DataFrame:
        """The Silver sales table as it stands."""
        return self.wh.spark.sql(CURRENT_SALES, log=self.wh.scan(*SALES_LOG))

    def held_lines(self) -> DataFrame:
        """Every line that ever waited, with ``arrived`` and ``released`` (NULL while it waits)."""
        return self.wh.spark.sql(HELD_LINES, log=self.wh.scan(*HELD_LOG))

    def report(self) -> DataFrame:
        """What each delivery changed; the first load is delivery 0."""
        return self.wh.scan(*REPORT)

    def _fresh_lines(self, raw: DataFrame) -> DataFrame:
        """Delivered lines that are new, or spelled smaller than the stored ones.  Only stored lines
        of the same span of order dates are read, since equal lines have equal dates."""
        lines = distinct_rows(cleanse_sales_lines(raw), folded=SALES_STRINGS, together=ORDER_COLUMNS)
        if not self.wh.has(*SALES_LOG):
            return materialize(lines.withColumn("is_new", F.lit(True)))
        lines = materialize(lines)
        stored = self.wh.scan(*SALES_LOG)
        span = lines.agg(F.min("sls_order_dt"), F.max("sls_order_dt")).first()
        stored = stored.filter(F.col("sls_order_dt").isNull() | F.col("sls_order_dt").between(*span))
        spelled = _stored_spelling(lines, stored)
        smaller = F.greatest(*[F.col(c) < F.col(f"found.{c}") for c in SALES_STRINGS])
        return materialize(spelled.filter(F.col("found").isNull() | smaller)
                           .select(*SALES_COLUMNS, F.col("found").isNull().alias("is_new")))

    def _fact(self, lines: DataFrame, ids: DataFrame, keys: DataFrame, delivery_no: int) -> DataFrame:
        """Fact rows of lines with a known customer.  A customer id that was delivered under several numbers
        stands for the first of them, whose key is the smallest."""
        customer = ids.join(keys, "customer_number").groupBy("cst_id").agg(F.min("customer_key").alias("customer_key"))
        products = self.wh.scan(*PRODUCTS).select("product_key", fold("prd_key").alias("product"))
        joined = (lines.join(customer, F.col("sls_cust_id") == F.col("cst_id"))
                  .join(products, fold("sls_prd_key") == F.col("product")))
        return joined.select(
            F.col("sls_ord_num").alias("order_number"), "customer_key", "product_key",
            date_key("sls_order_dt").alias("order_date_key"), F.col("sls_ship_dt").alias("ship_date"),
            F.col("sls_due_dt").alias("due_date"), "sls_quantity", "sls_price", "sls_sales",
            F.lit(delivery_no).cast("long").alias("delivery_no"))

    def load(self, customers: DataFrame, sales: DataFrame, products: DataFrame, categories: DataFrame) -> None:
        """The first load: products with their keys, then customers and sales as delivery 0."""
        if not self.wh.has(*PRODUCTS):
            dimension = gold.product_dimension(silver.clean_products(products, self.as_of), silver.clean_categories(categories, self.as_of))
            self.wh.full_refresh(dimension, *PRODUCTS)
        self.apply(0, customers, sales)

    def apply(self, delivery_no: int, customers: DataFrame, sales: DataFrame) -> None:
        """Applies one delivery, customers before sales, unless it has been applied before."""
        applied = self.wh.notes().get("deliveries", [])
        if delivery_no in applied:
            return self.publish()
        wins, fresh = run_together(lambda: materialize(self.customers.changes(customers)), lambda: self._fresh_lines(sales))
        version = lambda v: F.struct(F.col(f"{v}.cst_create_date"), F.col(f"{v}.cst_id"))
        counts = wins.agg(F.count_if(F.isnull("stored")), F.count_if(F.isnotnull("stored") & (version("version") > version("stored")))).first()

        pairs = (silver.customer_key_filter(customers).filter("cst_id IS NOT NULL")
                 .select("cst_id", fold("cst_key").alias("customer_number")).distinct())
        old_ids = self._log(CUSTOMER_IDS, pairs)
        new_ids = materialize(pairs.join(old_ids, ["cst_id", "customer_number"], "left_anti"))
        ids = old_ids.unionByName(new_ids)
        numbers = wins.filter("stored IS NULL").select("customer_number")
        old_keys = self._log(CUSTOMER_KEYS, numbers.withColumn("customer_key", F.lit(0).cast("long")))
        top = old_keys.agg(F.max("customer_key")).first()[0] or 0
        new_keys = number_rows(numbers, [F.col("customer_number")], "n").select("customer_number", (F.col("n") + top).alias("customer_key"))

        new = fresh.filter("is_new")
        known = ids.select(F.col("cst_id").alias("sls_cust_id")).distinct()
        no_release = F.lit(None).cast("long").alias("released")
        arrived = F.lit(delivery_no).cast("long").alias("arrived")
        waiting = new.join(known, "sls_cust_id", "left_anti").select(*SALES_COLUMNS, arrived, no_release)
        held = self._log(HELD_LOG, waiting)
        respelled = _stored_spelling(fresh.filter("NOT is_new"), held).filter("found IS NOT NULL").select(*SALES_COLUMNS, arrived, no_release)
        brought = new_ids.select(F.col("cst_id").alias("sls_cust_id")).distinct()
        released = materialize(self.wh.spark.sql(HELD_LINES, log=held).filter("released IS NULL").join(brought, "sls_cust_id", "left_semi")
                               .select(*SALES_COLUMNS, "arrived", F.lit(delivery_no).cast("long").alias("released")))
        log = materialize(waiting.unionByName(respelled).unionByName(released))
        still = self.wh.spark.sql(HELD_LINES, log=held.unionByName(log)).filter("released IS NULL").count()

        ready = new.join(known, "sls_cust_id", "left_semi").select(*SALES_COLUMNS).unionByName(released.select(*SALES_COLUMNS))
        with self.wh.change() as change:
            added = {
                CUSTOMER_LOG: wins.drop("stored"), CUSTOMER_IDS: new_ids, CUSTOMER_KEYS: new_keys, HELD_LOG: log,
                SALES_LOG: fresh.select(*SALES_COLUMNS, timestamp_literal(self.as_of).alias("dwh_create_date"))
                .sortWithinPartitions("sls_order_dt")}
            rows = 0
            if self.wh.has(*PRODUCTS):
                added[FACT] = materialize(self._fact(ready, ids, old_keys.unionByName(new_keys), delivery_no))
                rows = added[FACT].count()
            run_together(*[lambda t=t, df=df: change.append(df, *t) for t, df in added.items()])
            report = [(delivery_no, counts[0], counts[1], new.count(), rows, still)]
            change.append(self.wh.spark.createDataFrame(
                report, "delivery_no long, new_customers long, replaced_customers long, new_lines long, fact_rows long, waiting_lines long"),
                *REPORT)
            change.notes["deliveries"] = sorted([*applied, delivery_no])
        self.compact()
        if not applied:
            self.publish()

    def compact(self) -> None:
        """Writes logs of many deliveries anew, as what they say now."""
        self.customers.compact()
        for table, rows in ((SALES_LOG, self.sales), (HELD_LOG, self.held_lines)):
            if len(self.wh.tables()[".".join(table)]) >= COMPACT_AT:
                self.wh.full_refresh(rows(), *table)

    def publish(self) -> None:
        """Makes the Silver customers and sales readable from other sessions; the other tables are already."""
        if self.wh.register:
            self.wh.publish()
            self.customers.publish()
            publish_view(self.wh.spark, "silver", "crm_sales_details", CURRENT_SALES.format(log=".".join(SALES_LOG)))
