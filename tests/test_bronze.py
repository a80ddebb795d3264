"""Bronze landing against a plain-Python reading of the same feed lines."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter

import duckdb
import pytest

from strata.plans import bronze
from strata.schemas import BRONZE
from strata.sources.feeds import FEED_TABLES, read_feed_files
from strata.sources.sinks import Warehouse
from tests.conftest import data_dir


def _convert(value: str, kind: str):
    if kind in ("int", "bigint"):
        if not re.fullmatch(r"[+-]?[0-9]+", value):
            return None
        n = int(value)
        limit = 2 ** 31 if kind == "int" else 2 ** 63
        return n if -limit <= n < limit else None
    if kind in ("date", "timestamp_ntz"):
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
            return None
        try:
            d = dt.date.fromisoformat(value)
        except ValueError:
            return None
        return d if kind == "date" else dt.datetime(d.year, d.month, d.day)
    return value


def brute_force(lines):
    """(file, line_no, line, reason, table, values) for every data line."""
    out = []
    for file_name, line_no, line in lines:
        prefix = re.match(r"(.*)_[0-9]+\.csv$", file_name)
        table = FEED_TABLES.get(prefix.group(1)) if prefix else None
        if table is None or line_no <= 1:
            continue
        text = line[:-1] if line.endswith("\r") else line
        fields = text.split(",")
        schema = BRONZE[table]
        values, reason = None, None
        if len(fields) != len(schema.fields):
            reason = "field_count"
        else:
            values, bad, long_ = [], False, False
            for f, raw in zip(schema.fields, fields):
                kind = f.dataType.simpleString()
                if raw == "":
                    values.append(None)
                    continue
                v = _convert(raw, kind)
                bad |= v is None
                long_ |= kind == "string" and len(raw) > 50
                values.append(v)
            reason = "bad_value" if bad else ("too_long" if long_ else None)
        out.append((file_name, line_no, text, reason, table, values))
    return out


def _feed(folder):
    path = os.path.join(folder, "feed_lines.parquet")
    return duckdb.connect().execute(f"SELECT * FROM '{path}'").fetchall()


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_rejects_match_brute_force(spark, tables):
    folder = data_dir(tables)
    want = Counter((f, n, t, r) for f, n, t, r, _, _ in brute_force(_feed(folder)) if r)
    got = Counter(tuple(r) for r in bronze.feed_rejects(spark, folder).collect())
    assert got == want


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_ingest_loads_and_counts(spark, scratch_dir, tables):
    folder = data_dir(tables)
    parsed = brute_force(_feed(folder))
    lines = spark.read.parquet(os.path.join(folder, "feed_lines.parquet"))
    wh = Warehouse(spark, scratch_dir, register=False)
    stats = {r.file_name: r for r in bronze.land_feeds(lines, wh, max_errors=None).collect()}
    per_file = Counter((p[0], p[3] is None) for p in parsed)
    for name, r in stats.items():
        assert r.rows_loaded == per_file[(name, True)]
        assert r.rows_rejected == per_file[(name, False)]
        assert r.data_lines == r.rows_loaded + r.rows_rejected
    for table in BRONZE:
        want = Counter(tuple(p[5]) for p in parsed if p[4] == table and p[3] is None)
        got = Counter(tuple(r) for r in wh.scan("bronze", table).collect())
        assert got == want, table


def test_ingest_fails_over_error_limit(spark, scratch_dir):
    lines = spark.read.parquet(os.path.join(data_dir("sf0.001"), "feed_lines.parquet"))
    with pytest.raises(Exception, match="too many rejected lines"):
        bronze.land_feeds(lines, Warehouse(spark, scratch_dir, register=False), max_errors=0)


def test_files_on_storage_read_like_stored_lines(spark, scratch_dir):
    # A made-up delivery: CRLF ends, a padded code, an empty field, a stray quote,
    # a bad integer, a short row and no final line end.
    body = ("cst_id,cst_key,a,b,c,d,e\r\n"
            "1,CU1,Al , Bo,M ,,2020-01-02\r\n"
            '2,"CU2,Cy,Di,S,F,2020-02-03\r\n'
            "3x,CU3,Ed,Fo,S,M,2020-02-03\r\n"
            "4,CU4,Gu\r\n"
            "5,CU5,Ha,Io,S,F,2021-02-30")
    path = os.path.join(scratch_dir, "cust_info_001.csv")
    with open(path, "w", newline="") as fh:
        fh.write(body)
    lines = read_feed_files(spark, path)
    got = {(r.line_no, r.line) for r in lines.collect()}
    assert (1, "cst_id,cst_key,a,b,c,d,e\r") in got and (6, "5,CU5,Ha,Io,S,F,2021-02-30") in got
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"), register=False)
    stats = bronze.land_feeds(lines, wh).collect()
    assert [(r.data_lines, r.rows_loaded, r.rows_rejected) for r in stats] == [(5, 2, 3)]
    rows = sorted(wh.scan("bronze", "crm_cust_info").collect())
    assert rows[0].cst_firstname == "Al " and rows[0].cst_gndr is None
    assert rows[1].cst_key == '"CU2'
    reasons = sorted(r.reason for r in wh.scan("bronze", "feed_rejects").collect())
    assert reasons == ["bad_value", "bad_value", "field_count"]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["feed_rejects", "bronze_ingest"])
def test_feed_results_match_sql(spark, tables, name):
    from strata.plans.expected import expected_sql
    from tests.conftest import assert_same_rows, duck_for, duck_rows, rows_of
    folder = data_dir(tables)
    got = rows_of(getattr(bronze, name)(spark, folder))
    assert_same_rows(got, duck_rows(duck_for(folder), expected_sql(name)), name)


def test_load_delimited_with_explicit_schema(spark, scratch_dir):
    from pyspark.sql import types as T
    from strata.sources.feeds import load_delimited
    # A made-up pipe-separated file with two header lines, a bad number and a long name.
    path = os.path.join(scratch_dir, "items.txt")
    with open(path, "w", newline="") as fh:
        fh.write("title line\r\nid|name|day\r\n1|  a|2024-01-02\r\nx|b|2024-01-03\r\n3|" + "n" * 21
                 + "|\r\n4||2024-02-30\r\n5|e|\r\n")
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType()),
                           T.StructField("day", T.DateType())])
    rows, rejects = load_delimited(spark, path, schema, first_row=3, sep="|", width=20)
    assert sorted(map(tuple, rows.collect())) == [(1, "  a", dt.date(2024, 1, 2)), (5, "e", None)]
    assert sorted((r.line_no, r.reason) for r in rejects.collect()) == [
        (4, "bad_value"), (5, "too_long"), (6, "bad_value")]
    rows, _ = load_delimited(spark, path, schema, first_row=3, sep="|", width=20, max_errors=2)
    with pytest.raises(Exception, match="too many rejected lines"):
        rows.collect()


def test_conform_schema_orders_casts_and_checks(spark):
    from pyspark.sql import types as T
    from strata.operators.checks import conform_schema
    df = spark.createDataFrame([("7", "abc")], "b string, a string")
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.IntegerType()),
                           T.StructField("c", T.DateType())])
    assert conform_schema(df, schema).collect()[0] == (("abc", 7, None))
    with pytest.raises(Exception, match="too long"):
        conform_schema(df, schema, {"a": 2}, "t").collect()


def test_file_names_in_any_case_unknown_files_and_line_ends(spark):
    from strata.sources.feeds import parse_lines

    rows = [("prd_info.csv", 1, "h"), ("PX_CAT_G1V2.csv", 2, "A,b,c,Yes\r\r"), ("other.csv", 1, "x")]
    got = {r.file_name: r for r in parse_lines(spark.createDataFrame(rows, "file_name string, line_no long, line string")).collect()}
    assert got["prd_info.csv"].table_name == "crm_prd_info"
    assert got["PX_CAT_G1V2.csv"].table_name == "erp_px_cat_g1v2" and got["PX_CAT_G1V2.csv"].line == "A,b,c,Yes\r"
    assert got["other.csv"].reason == "unknown_file"


def test_files_of_several_splits_read_like_small_ones(spark, scratch_dir):
    # A made-up delivery whose lines have very different lengths, some ending in CRLF.
    lines = ["id,name"] + [f"{i},{'x' * (i * 37 % 300)}" + "\r" * (i % 3 == 0) for i in range(2000)] + ["last"]
    path = os.path.join(scratch_dir, "cust info+1.csv")
    with open(path, "w", newline="") as fh:
        fh.write("\n".join(lines))
    settings = {"spark.sql.files.maxPartitionBytes": "7000", "spark.sql.files.openCostInBytes": "10"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        assert spark.read.text(path).rdd.getNumPartitions() > 20
        got = read_feed_files(spark, path).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted((r.file_name, r.line_no, r.line) for r in got) == [("cust info+1.csv", i + 1, t) for i, t in enumerate(lines)]
