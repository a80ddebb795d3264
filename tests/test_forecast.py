"""Forecasts and recommendations against plain ones, on months that they did not see."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from strata.plans import silver
from strata.plans.forecast import ORIGIN, forecast_units, monthly_units
from strata.plans.recommend import CUTOFF, recommend
from strata.session import materialize
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def sales(spark):
    return materialize(silver.silver_sales(spark, data_dir("sf0.01")))


def test_forecast_is_as_good_as_the_mean_of_a_year(sales):
    units = defaultdict(float, {(r.product, r.month): r.units for r in monthly_units(sales).collect()})
    got = forecast_units(sales).collect()
    sold = {p for p, m in units if m < ORIGIN}
    months = [dt.date(2024, m, 1) for m in (10, 11, 12)]
    assert sorted((r.product, r.month) for r in got) == sorted((p, m) for p in sold for m in months)
    assert all(r.forecast_units >= 0 for r in got)
    year = [dt.date(2023 + (m > 12), (m - 1) % 12 + 1, 1) for m in range(10, 22)]
    plain = {p: sum(units[p, m] for m in year) / 12 for p in sold}
    miss = sum((r.forecast_units - units[r.product, r.month]) ** 2 for r in got)
    assert miss <= 1.1 * sum((plain[p] - units[p, m]) ** 2 for p in sold for m in months)


def test_forecast_reads_nothing_later(sales):
    later = F.when(F.col("sls_order_dt") >= F.lit(ORIGIN), 1000).otherwise(F.col("sls_quantity")).cast("int")
    a, b = forecast_units(sales).collect(), forecast_units(sales.withColumn("sls_quantity", later)).collect()
    assert {(r.product, r.month): round(r.forecast_units, 6) for r in a} == {(r.product, r.month): round(r.forecast_units, 6) for r in b}
    assert forecast_units(sales.limit(0)).count() == 0


def test_forecast_reads_the_sales_lines_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def seen(product):
        read.add(1)
        return product is not None

    lines = [("P1", dt.date(2024, month, 1), month) for month in range(1, 9)]
    sales = spark.createDataFrame(lines, "sls_prd_key string, sls_order_dt date, sls_quantity int")
    assert forecast_units(sales.filter(seen("sls_prd_key"))).count() == 3
    assert read.value == len(lines)


def test_recommendations_are_new_and_hit_as_often_as_popular_ones(sales):
    lines = sales.filter("sls_order_dt IS NOT NULL").select("sls_cust_id", F.upper(F.rtrim("sls_prd_key")), "sls_order_dt").collect()
    before, after = defaultdict(set), defaultdict(set)
    for customer, product, day in lines:
        (before if day < CUTOFF else after)[customer].add(product)
    buyers = Counter(p for owned in before.values() for p in owned)
    popular = [p for p, _ in buyers.most_common()]
    got = defaultdict(list)
    for r in recommend(sales).orderBy("customer_id", "rank").collect():
        got[r.customer_id].append(r.product)
        assert r.rank == len(got[r.customer_id])
    for customer, owned in before.items():
        offered = got.pop(customer, [])
        assert len(set(offered)) == len(offered) == min(10, len(buyers) - len(owned)) and not owned & set(offered)
        got["hits"].append(len(after[customer] & set(offered)))
        got["plain"].append(len(after[customer] & set([p for p in popular if p not in owned][:10])))
    hits, plain = sum(got.pop("hits")), sum(got.pop("plain"))
    assert not got and hits >= 0.8 * plain, (hits, plain)
    print("hits", hits, "plain", plain)
