"""Deliveries applied one by one: waiting lines, retries after a stop, and appends that count together."""

from __future__ import annotations

import datetime as dt

import pytest

from strata.plans import gold, silver
from strata.plans.deliveries import DeliveredWarehouse
from strata.plans.warehouse import raw_tables, refresh_warehouse
from strata.schemas import BRONZE
from strata.sources.sinks import Warehouse


class Stopped(Exception):
    pass


def _stop_at(wh, monkeypatch, nth):
    """Lets the ``nth`` write of a run fail."""
    write, seen = wh.write, []

    def failing(*args):
        seen.append(args)
        if len(seen) == nth:
            raise Stopped
        return write(*args)

    monkeypatch.setattr(wh, "write", failing)


def _customers(spark, *rows):
    # Made-up customers: id, number, create date.
    rows = [(i, key, "Ann", "Lee", "M", "F", dt.date.fromisoformat(day)) for i, key, day in rows]
    return spark.createDataFrame(rows, BRONZE["crm_cust_info"])


def _sales(spark, *rows):
    rows = [(order, "P1", customer, 20240105, None, None, 5, 1, 5) for order, customer in rows]
    return spark.createDataFrame(rows, BRONZE["crm_sales_details"])


def test_lines_wait_for_their_customer(spark, scratch_dir, monkeypatch):
    products = spark.createDataFrame([(1, "AA-BB-P1", "Bike", 3, "R", dt.datetime(2020, 1, 1), None)], BRONZE["crm_prd_info"])
    categories = spark.createDataFrame([("AA_BB", "x", "y", "Yes")], BRONZE["erp_px_cat_g1v2"])
    wh = Warehouse(spark, scratch_dir)
    stored = DeliveredWarehouse(wh)
    stored.load(_customers(spark, (1, "CU1", "2024-01-01")), _sales(spark, ("so1", 1), ("so2", 2)), products, categories)
    first = (_customers(spark, (1, "cu1 ", "2024-02-01"), (3, "CU3", "2024-02-01")), _sales(spark, ("SO1", 1), ("so3", 2), ("so4", 9), ("so5", 3)))
    with monkeypatch.context() as patch:
        _stop_at(wh, patch, 4)
        with pytest.raises(Stopped):
            stored.apply(1, *first)
    stored.apply(1, *first)
    stored.apply(1, *first)
    stored.apply(2, _customers(spark, (2, "CU2", "2024-03-01")), _sales(spark, ("SO3", 2)))
    assert sorted(tuple(r) for r in stored.report().collect()) == [(0, 1, 0, 2, 1, 1), (1, 1, 1, 3, 1, 3), (2, 1, 0, 0, 2, 1)]
    held = [(r.sls_ord_num, r.arrived, r.released) for r in stored.held_lines().orderBy("sls_ord_num").collect()]
    assert held == [("SO3", 1, 2), ("so2", 0, 2), ("so4", 1, None)]
    other = spark.newSession()
    fact = sorted((r.order_number, r.customer_key, r.delivery_no) for r in other.table("gold.delivered_sales").collect())
    assert fact == [("so1", 1, 0), ("so2", 3, 2), ("so3", 3, 2), ("so5", 2, 1)]
    assert {r.sls_ord_num for r in other.table("silver.crm_sales_details").collect()} == {"SO1", "so2", "SO3", "so4", "so5"}
    assert {r.cst_key for r in other.table("silver.crm_cust_info").collect()} == {"cu1 ", "CU2", "CU3"}


def test_stored_lines_are_shuffled_once(spark):
    """A delivery compares itself with all stored lines, so they are moved once and found in any spelling."""
    from strata.plans.deliveries import _stored_spelling

    columns = ("'{0}' || id AS sls_ord_num", "'P' AS sls_prd_key", "id AS sls_cust_id", "CAST(NULL AS date) AS sls_order_dt",
               "DATE'2024-01-02' AS sls_ship_dt", "DATE'2024-01-03' AS sls_due_dt", "CAST(5 AS decimal(18,2)) AS sls_sales",
               "1 AS sls_quantity", "CAST(5 AS decimal(18,2)) AS sls_price")
    lines, stored = (spark.range(n).selectExpr(*[c.format(order) for c in columns]) for n, order in ((3, "so"), (2, "SO")))
    found = _stored_spelling(lines, stored)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sorted((r.sls_ord_num, r.found and r.found.sls_ord_num) for r in found.collect()) == [("so0", "SO0"), ("so1", "SO1"), ("so2", None)]
