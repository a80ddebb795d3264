"""Silver and Gold results against independent SQL over the same raw tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from strata.plans import gold, silver
from tests.conftest import data_dir, rows_of


def test_salted_fact_equals_plain_fact(spark):
    folder = data_dir("sf0.01")
    raw = gold.read_raw(spark, folder, "crm_sales_details")
    hot = gold.find_hot_keys(raw, share=0.01, min_rows=0)
    assert hot.products and hot.customers
    s = gold.silver_tables(spark, folder)
    dc = gold.customer_dimension(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])
    dp = gold.product_dimension(s["crm_prd_info"], s["erp_px_cat_g1v2"])
    salted = gold.sales_fact(s["crm_sales_details"], dc, dp, hot)
    plain = gold.sales_fact(s["crm_sales_details"], dc, dp)
    assert rows_of(salted) == rows_of(plain)
