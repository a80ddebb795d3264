"""Estimates within their stated bounds of the exact answers; the sample
within its binomial bound."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from strata.functions import fold
from strata.plans import estimates, gold, silver
from tests.conftest import data_dir


def test_distinct_customers_within_five_percent(spark):
    sales = silver.silver_sales(spark, data_dir("sf0.01"))
    est = {(r.year, r.month): r.customers_estimate
           for r in estimates.monthly_distinct_customers(sales).collect()}
    exact = {(r.y, r.m): r.n for r in sales.filter(F.col("sls_order_dt").isNotNull()).groupBy(
        F.year("sls_order_dt").alias("y"), F.month("sls_order_dt").alias("m")).agg(
        F.count_distinct("sls_cust_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n, k


def test_quantiles_within_rank_bound(spark):
    wide = gold.build_star(spark, data_dir("sf0.01")).wide
    got = {r.cat: r for r in estimates.amount_quantiles(wide).collect()}
    amounts = {}
    for r in wide.filter(F.col("sls_sales").isNotNull()).select("cat", "sls_sales").collect():
        amounts.setdefault(r.cat, []).append(r.sls_sales)
    assert got.keys() == amounts.keys()
    for cat, values in amounts.items():
        values.sort()
        n = len(values)
        assert got[cat].lines == n
        for q, v in ((0.5, got[cat].p50), (0.9, got[cat].p90), (0.99, got[cat].p99)):
            target = math.ceil(q * n)
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (cat, q)


def test_heavy_products_bounds(spark):
    sales = silver.silver_sales(spark, data_dir("sf0.01"))
    got = {r.product: r.lines_estimate for r in estimates.heavy_products(sales).collect()}
    counts = {r.product: r.n for r in sales.select(fold("sls_prd_key").alias("product")).filter(
        F.col("product").isNotNull()).groupBy("product").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    for p, n in counts.items():
        if n >= 0.01 * total:
            assert p in got
        if n < 0.005 * total:
            assert p not in got
    for p, est in got.items():
        assert abs(est - counts[p]) <= 0.001 * total


def test_sample_is_reproducible_and_binomial(spark):
    sales = silver.silver_sales(spark, data_dir("sf0.01"))
    a = estimates.sample_lines(sales, 0.01, seed=7)
    b = estimates.sample_lines(sales.repartition(3), 0.01, seed=7)
    rows_a = sorted(map(tuple, a.collect()), key=repr)
    assert rows_a == sorted(map(tuple, b.collect()), key=repr)
    assert len(set(rows_a)) == len(rows_a)
    month = F.date_format("sls_order_dt", "yyyy-MM")
    kept = dict(a.groupBy(month.alias("m")).count().collect())
    for m, n in sales.groupBy(month.alias("m")).count().collect():
        mean, sd = n * 0.01, math.sqrt(n * 0.01 * 0.99)
        assert abs(kept.get(m, 0) - mean) <= 4 * sd + 1, m
