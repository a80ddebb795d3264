"""Sales reports against independent SQL over the same raw tables.

The star schema is built once per table set; each report transform runs on it.
"""

from __future__ import annotations

import datetime as dt

import pytest

from strata.plans import gold, reports
from tests.conftest import assert_same_rows, data_dir, rows_of

AS_OF = dt.date(2025, 1, 1)


def _months(star):
    return reports.monthly_totals(star.wide).filter("year IS NOT NULL")


REPORTS = {
    "monthly_sales": lambda s: reports.monthly_totals(s.wide),
    "sales_by_country_category": lambda s: reports.country_category_totals(s.wide),
    "top_products_per_category": lambda s: reports.top_products(s.wide),
    "customer_lifetime_value": lambda s: reports.lifetime_values(s.wide),
    "order_totals": lambda s: reports.orders_of(s.sales),
    "order_fulfilment_times": lambda s: reports.fulfilment(s.sales),
    "late_shipments": lambda s: reports.late_lines(s.wide),
    "revenue_running_total": lambda s: reports.running_totals(_months(s)),
    "month_over_month_growth": lambda s: reports.growth(_months(s)),
    "new_vs_returning_customers": lambda s: reports.new_and_returning(s.wide),
    "cohort_retention": lambda s: reports.cohorts(s.wide),
    "product_pairs_in_orders": lambda s: reports.pair_counts(s.sales),
    "sales_rollup_year_country_category": lambda s: reports.rollup_year_country_category(s.wide),
    "yearly_category_pivot": lambda s: reports.category_years(s.wide),
    "sales_by_product_line": lambda s: reports.product_line_years(s.wide),
    "weekday_sales_pattern": lambda s: reports.weekday_pattern(s.wide),
    "product_sales_summary": lambda s: reports.product_summary(s.wide),
    "customer_age_sales": lambda s: reports.age_bands(s.wide, AS_OF),
    "product_margins": lambda s: reports.margins(s.wide),
}

_STARS = {}


def _star(spark, tables):
    if tables not in _STARS:
        _STARS[tables] = gold.build_star(spark, data_dir(tables))
    return _STARS[tables]


def test_registered_report_runs(spark):
    got = rows_of(reports.monthly_sales(spark, data_dir("sf0.001")))
    assert_same_rows(got, rows_of(REPORTS["monthly_sales"](_star(spark, "sf0.001"))), "monthly")


def test_rfm_scores_follow_exact_quintiles(spark):
    import math
    star = _star(spark, "sf0.001")
    got = reports.rfm_segments(star.wide, AS_OF).collect()
    per = {r.customer_key: r for r in got}

    def cuts(values):
        v = sorted(values)
        return [v[max(0, math.ceil(q * len(v)) - 1)] for q in reports.RFM_CUTS]

    rc = cuts([r.recency_days for r in got])
    fc = cuts([r.orders for r in got])
    mc = cuts([r.revenue for r in got])
    for r in got:
        assert r.r_score == 5 - sum(r.recency_days > c for c in rc)
        assert r.f_score == 1 + sum(r.orders > c for c in fc)
        assert r.m_score == 1 + sum(r.revenue > c for c in mc)
    assert {r.segment for r in got} <= {"champions", "at_risk", "hibernating", "loyal", "new",
                                        "regular"}
    buyers = star.wide.filter("order_date IS NOT NULL").select("customer_key").distinct().count()
    assert len(per) == buyers


def test_pairs_of_big_orders_built_in_blocks_match(spark):
    sales = _star(spark, "sf0.001").sales
    plain = rows_of(reports.pair_counts(sales, min_orders=2))
    # Every order counts as big here, so all pairs come from the block path.
    blocks = rows_of(reports.pair_counts(sales, min_orders=2, big_order=0, chunks=3))
    assert plain == blocks and sum(plain.values()) > 0
