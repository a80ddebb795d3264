"""Declared table layouts of the three warehouse layers.

Bronze columns follow the raw feeds in file order.  Silver and Gold columns
follow the published tables.  ``WIDTHS`` lists the declared character widths of
Silver string columns; values longer than their width must not be stored.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DateType()
_TS = T.TimestampNTZType()
MONEY = T.DecimalType(18, 2)
TOTAL = T.DecimalType(28, 2)


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


# Raw feed tables, columns in feed order.
BRONZE: dict[str, T.StructType] = {
    "crm_cust_info": _struct(
        ("cst_id", _L), ("cst_key", _S), ("cst_firstname", _S), ("cst_lastname", _S),
        ("cst_martial_status", _S), ("cst_gndr", _S), ("cst_create_date", _D)),
    "crm_prd_info": _struct(
        ("prd_id", _L), ("prd_key", _S), ("prd_nm", _S), ("prd_cost", _I),
        ("prd_line", _S), ("prd_start_dt", _TS), ("prd_end_dt", _TS)),
    "crm_sales_details": _struct(
        ("sls_ord_num", _S), ("sls_prd_key", _S), ("sls_cust_id", _L),
        ("sls_order_dt", _I), ("sls_ship_dt", _I), ("sls_due_dt", _I),
        ("sls_sales", _I), ("sls_quantity", _I), ("sls_price", _I)),
    "erp_loc101": _struct(("cid", _S), ("cntry", _S)),
    "erp_cust_az12": _struct(("cid", _S), ("bdate", _D), ("gen", _S)),
    "erp_px_cat_g1v2": _struct(("id", _S), ("cat", _S), ("subcat", _S), ("maintenance", _S)),
}

# Longest string a Bronze column accepts, in characters.
BRONZE_WIDTH = 50

# Silver tables: name -> columns (the load stamp ``dwh_create_date`` comes last).
SILVER: dict[str, T.StructType] = {
    "crm_cust_info": _struct(
        ("cst_id", _L), ("cst_key", _S), ("cst_firstname", _S), ("cst_lastname", _S),
        ("cst_marital_status", _S), ("cst_gndr", _S), ("cst_create_date", _D),
        ("dwh_create_date", _TS)),
    "crm_prd_info": _struct(
        ("prd_id", _L), ("cat_id", _S), ("prd_key", _S), ("prd_nm", _S), ("prd_cost", _I),
        ("prd_line", _S), ("prd_start_dt", _TS), ("prd_end_dt", _TS), ("dwh_create_date", _TS)),
    "crm_sales_details": _struct(
        ("sls_ord_num", _S), ("sls_prd_key", _S), ("sls_cust_id", _L),
        ("sls_order_dt", _D), ("sls_ship_dt", _D), ("sls_due_dt", _D),
        ("sls_sales", MONEY), ("sls_quantity", _I), ("sls_price", MONEY),
        ("dwh_create_date", _TS)),
    "erp_loc_a101": _struct(("cid", _S), ("cntry", _S), ("dwh_create_date", _TS)),
    "erp_cust_az12": _struct(("cid", _S), ("bdate", _D), ("gen", _S), ("dwh_create_date", _TS)),
    "erp_px_cat_g1v2": _struct(
        ("id", _S), ("cat", _S), ("subcat", _S), ("maintenance", _S), ("dwh_create_date", _TS)),
}

# Declared widths (characters) of Silver string columns.
WIDTHS: dict[str, dict[str, int]] = {
    "crm_cust_info": {"cst_key": 50, "cst_firstname": 100, "cst_lastname": 100,
                      "cst_marital_status": 50, "cst_gndr": 20},
    "crm_prd_info": {"cat_id": 50, "prd_key": 50, "prd_nm": 200, "prd_line": 100},
    "crm_sales_details": {"sls_ord_num": 50, "sls_prd_key": 50},
    "erp_loc_a101": {"cid": 50, "cntry": 100},
    "erp_cust_az12": {"cid": 50, "gen": 20},
    "erp_px_cat_g1v2": {"id": 50, "cat": 200, "subcat": 200, "maintenance": 200},
}

# Which raw table feeds each Silver table.
SILVER_SOURCE: dict[str, str] = {
    "crm_cust_info": "crm_cust_info",
    "crm_prd_info": "crm_prd_info",
    "crm_sales_details": "crm_sales_details",
    "erp_loc_a101": "erp_loc101",
    "erp_cust_az12": "erp_cust_az12",
    "erp_px_cat_g1v2": "erp_px_cat_g1v2",
}

GOLD: dict[str, T.StructType] = {
    "dim_customer": _struct(
        ("customer_key", _L), ("source_customer_id", _L), ("customer_number", _S),
        ("first_name", _S), ("last_name", _S), ("marital_status", _S), ("gender", _S),
        ("birthdate", _D), ("country", _S), ("create_date", _D)),
    "dim_product": _struct(
        ("product_key", _L), ("source_product_id", _L), ("prd_key", _S), ("cat_id", _S),
        ("cat", _S), ("subcat", _S), ("maintenance", _S), ("product_name", _S),
        ("prd_cost", _I), ("prd_line", _S), ("prd_start_dt", _TS), ("prd_end_dt", _TS)),
    "dim_date": _struct(
        ("full_date", _D), ("date_key", _I), ("year", _I), ("quarter", _I), ("month", _I),
        ("month_name", _S), ("day", _I), ("weekday_number", _I), ("weekday_name", _S)),
    "fact_sales": _struct(
        ("order_number", _S), ("customer_key", _L), ("product_key", _L),
        ("order_date_key", _I), ("ship_date", _D), ("due_date", _D),
        ("sls_quantity", _I), ("sls_price", MONEY), ("sls_sales", MONEY)),
}
