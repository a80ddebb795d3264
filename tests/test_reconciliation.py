"""Steps from delivered amounts to the fact: hand-worked lines, and sums that must add up."""

from __future__ import annotations

from decimal import Decimal

import pytest

from strata.plans import reconciliation
from tests.conftest import data_dir

RAW = ("sls_ord_num string, sls_prd_key string, sls_cust_id long, "
       "sls_sales int, sls_quantity int, sls_price int")


def _steps(df):
    return {r.step: (r.lines, r.amount) for r in df.collect()}


def test_hand_worked_lines(spark):
    raw = spark.createDataFrame([
        ("o1", "p", 1, 10, 1, 10), ("o1", "P ", 1, 10, 1, 10),   # one line delivered twice
        ("o2", "p", 1, 5, 2, 10),                                # repaired to 20
        ("o3", "p", 9, 7, 1, 7), ("o4", "q", 1, 8, 1, 8),        # unknown customer, unknown product
        (None, "p", 1, 100, 1, 100), ("o5", "p", 2, None, None, 3)], RAW)
    sales = spark.createDataFrame([
        ("o1", "P ", 1, Decimal(10)), ("o2", "p", 1, Decimal(20)), ("o3", "p", 9, Decimal(7)),
        ("o4", "q", 1, Decimal(8)), ("o5", "p", 2, None)],
        "sls_ord_num string, sls_prd_key string, sls_cust_id long, sls_sales decimal(18,2)")
    customers = spark.createDataFrame([(1,), (1,), (2,), (None,)], "source_customer_id long")
    products = spark.createDataFrame([("P",)], "prd_key string")
    fact = spark.createDataFrame([(Decimal(10),), (Decimal(10),), (Decimal(20),), (Decimal(20),), (None,)],
                                 "sls_sales decimal(18,2)")
    assert _steps(reconciliation.revenue_steps(raw, sales, customers, products, fact)) == {
        "raw": (7, 140), "missing_key": (-1, -100), "repair": (0, 15), "repeats": (-1, -10),
        "unknown_customer": (-1, -7), "unknown_product": (-1, -8), "multiplied": (2, 30), "fact": (5, 60)}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_steps_add_up_to_the_fact(spark, tables):
    rows = reconciliation.revenue_reconciliation(spark, data_dir(tables)).collect()
    assert [(r.step_no, r.step) for r in rows] == list(enumerate(reconciliation.STEPS, 1))
    assert sum(r.lines for r in rows[:7]) == rows[7].lines > 0
    assert sum(r.amount for r in rows[:7]) == rows[7].amount > 0


def test_no_sales_give_zeros(spark):
    raw = spark.createDataFrame([], RAW)
    sales = raw.withColumn("sls_sales", raw.sls_sales.cast("decimal(18,2)"))
    customers = spark.createDataFrame([(1,)], "source_customer_id long")
    products = spark.createDataFrame([("p",)], "prd_key string")
    got = _steps(reconciliation.revenue_steps(raw, sales, customers, products, sales))
    assert got == {step: (0, 0) for step in reconciliation.STEPS}
