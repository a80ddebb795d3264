"""Shared fixtures: one local Spark session and DuckDB over the same tables.

The folder holding the ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` table
sets comes from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

RAW_TABLES = ["crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_loc101",
              "erp_cust_az12", "erp_px_cat_g1v2", "feed_lines"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="strata-test-")
    session = (SparkSession.builder.master("local[4]").appName("strata-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="strata-run-")


def duck_for(folder: str, **tables) -> duckdb.DuckDBPyConnection:
    """The raw tables of ``folder``, and Spark results given by name."""
    con = duckdb.connect()
    for name, df in tables.items():
        con.register(name, df.toArrow())
    for t in RAW_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("dec", str(v.quantize(decimal.Decimal("0.01"))) if v == v else "nan")
    if isinstance(v, float):
        return ("flt", None if math.isnan(v) else round(v, 6))
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("int", v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(spark_df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in spark_df.collect())


def duck_rows(con, sql: str) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def assert_same_rows(got: Counter, want: Counter, label: str = "") -> None:
    if got == want:
        return
    extra = list((got - want).items())[:5]
    missing = list((want - got).items())[:5]
    raise AssertionError(f"{label}: {sum(got.values())} rows vs {sum(want.values())} expected;\n"
                         f" unexpected {extra}\n missing {missing}")
