"""Audit queries against independent SQL over the same raw tables."""

from __future__ import annotations

import pytest

from strata.plans import audits
from tests.conftest import data_dir

AUDITS = ["duplicate_customer_ids", "missing_gender_rows", "missing_customer_id_rows",
          "gender_word_search", "padded_first_names", "customer_fanout_audit",
          "orphan_sales_lines", "uncategorized_products", "product_dates_inverted",
          "collapsed_sales_lines", "sales_repair_summary", "referential_integrity",
          "country_value_map", "gender_source_conflicts", "price_consistency_audit",
          "customers_without_sales", "products_without_sales", "column_profile",
          "silver_width_check"]


OVER_GOLD = ["customer_fanout_audit", "customers_without_sales", "products_without_sales"]


def test_width_check_is_empty_when_values_fit(spark):
    out = audits.silver_width_check(spark, data_dir("sf0.001"))
    assert out.columns == ["table_name", "column_name", "value", "length"]
    assert out.count() == 0


def test_width_check_reports_long_values(spark):
    from strata.operators.quality import over_width
    df = spark.createDataFrame([("x" * 51,), ("ok",), (None,)], "cst_key string")
    rows = over_width(df, "crm_cust_info", {"cst_key": 50}).collect()
    assert [(r.column_name, r.length) for r in rows] == [("cst_key", 51)]


def test_profile_counts(spark):
    from strata.operators.quality import profile_columns
    df = spark.createDataFrame([(" a", 1), ("a", None), ("  ", 1), (None, 2), ("a ", 2)],
                               "s string, n int")
    got = {r.column_name: tuple(r)[2:] for r in profile_columns(df, "t").collect()}
    assert got["s"] == (5, 1, 1, 3, 4)
    assert got["n"] == (5, 1, 0, 0, 2)


def test_profile_of_an_empty_table_has_zeros(spark):
    from strata.operators.quality import profile_columns
    rows = profile_columns(spark.createDataFrame([], "s string, n int"), "t").collect()
    assert sorted(map(tuple, rows)) == [("t", "n", 0, 0, 0, 0, 0), ("t", "s", 0, 0, 0, 0, 0)]
