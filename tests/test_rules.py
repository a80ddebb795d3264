"""Column rules on hand-written edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.functions import (
    COUNTRY_ALIASES, CRM_GENDER, ERP_GENDER, PRODUCT_LINE, calendar_attributes, date_key,
    decode_codes, derive_unit_price, normalize_aliases, null_after, parse_int_date, prefer_known,
    repair_amount, split_category, split_product_key, strip_prefix, strip_separator, whole_word,
    whole_years_between,
)
from strata.operators import columns
from strata.operators.dedup import distinct_rows, keep_latest
from strata.operators.quality import leading_space_values
from strata.operators.ranking import number_rows

# amount, quantity, price -> repaired amount, derived price
MONEY_CASES = [
    (20, 2, 10, 20, 10), (None, 2, 10, 20, 10), (-20, 2, 10, 20, 10), (25, 2, 10, 20, 10),
    (25, 2, None, 25, 12), (20, 2, -10, 20, 10), (50, 2, -10, 20, 25), (None, 2, -10, 20, None),
    (20, 2, 0, 0, 10), (-7, 2, None, None, -3), (20, 0, None, 20, None), (20, 0, 10, 0, 10),
    (20, None, 10, 20, 10), (None, 2, None, None, None),
]


def _one(spark, value, ddl, expr):
    return spark.createDataFrame([(value,)], f"x {ddl}").select(expr(F.col("x"))).first()[0]


def test_money_repairs(spark):
    df = spark.createDataFrame([c[:3] for c in MONEY_CASES], "a int, q int, p int")
    got = df.select(repair_amount("a", "q", "p"), derive_unit_price("a", "q", "p")).collect()
    assert [tuple(r) for r in got] == [c[3:] for c in MONEY_CASES]


@pytest.mark.parametrize("value,mapping,want", [
    (" f ", CRM_GENDER, "Female"), ("M", CRM_GENDER, "Male"), ("Male", CRM_GENDER, "n/a"),
    ("", CRM_GENDER, "n/a"), (None, CRM_GENDER, "n/a"), ("female ", ERP_GENDER, "Female"),
    ("m", ERP_GENDER, "Male"), ("U", ERP_GENDER, "n/a"), ("R ", PRODUCT_LINE, "Road"),
    ("s", PRODUCT_LINE, "Other Sales"), ("Z", PRODUCT_LINE, "n/a"),
])
def test_decode(spark, value, mapping, want):
    assert _one(spark, value, "string", lambda c: decode_codes(c, mapping)) == want


@pytest.mark.parametrize("value,want", [
    ("DE", "Germany"), ("de", "Germany"), ("USA ", "United States"), (" ", "n/a"),
    (None, "n/a"), (" France", "France")])
def test_countries(spark, value, want):
    assert _one(spark, value, "string", lambda c: normalize_aliases(c, COUNTRY_ALIASES)) == want


@pytest.mark.parametrize("key,cat,prd", [
    ("AA-BB-X-1", "AA_BB", "X-1"), ("AA-B", "AA_B", ""), (" AA-BB-X", " AA_B", "-X")])
def test_split_key(spark, key, cat, prd):
    assert _one(spark, key, "string", split_category) == cat
    assert _one(spark, key, "string", split_product_key) == prd


@pytest.mark.parametrize("value,want", [
    ("NASAW1", "AW1"), ("nasAW1", "AW1"), ("NASNAS1", "NAS1"), ("NAS", ""), (" NAS1", " NAS1")])
def test_strip_prefix(spark, value, want):
    assert _one(spark, value, "string", lambda c: strip_prefix(c, "NAS")) == want


def test_strip_separator(spark):
    assert _one(spark, "AW-00-1", "string", strip_separator) == "AW001"


@pytest.mark.parametrize("value,want", [
    (20240229, dt.date(2024, 2, 29)), (0, None), (5489, None), (202401011, None), (None, None)])
def test_int_dates(spark, value, want):
    assert _one(spark, value, "int", parse_int_date) == want


@pytest.mark.parametrize("value", [20230229, -2024010])
def test_impossible_int_dates(spark, value):
    assert _one(spark, value, "int", lambda c: parse_int_date(c, strict=False)) is None
    with pytest.raises(Exception, match="yyyyMMdd"):
        _one(spark, value, "int", parse_int_date)


def test_future_dates(spark):
    as_of = dt.datetime(2025, 1, 1)
    got = [_one(spark, dt.date.fromisoformat(d), "date", lambda c: null_after(c, as_of))
           for d in ("2025-01-02", "2025-01-01", "1900-01-01")]
    assert got == [None, dt.date(2025, 1, 1), dt.date(1900, 1, 1)]


def test_precedence(spark):
    df = spark.createDataFrame([("Male", "Female"), ("n/a", "Female"), ("n/a", None)], "a string, b string")
    assert [r[0] for r in df.select(prefer_known("a", "b")).collect()] == ["Male", "Female", "n/a"]


def test_calendar(spark):
    df = spark.createDataFrame([(dt.date(2013, 9, 1),)], "d date")
    attrs = calendar_attributes("d")
    r = df.select(date_key("d").alias("k"), *[c.alias(n) for n, c in attrs.items()]).first()
    assert (r.k, r.quarter, r.month_name, r.weekday_number, r.weekday_name) == (
        20130901, 3, "September", 1, "Sunday")


def test_age(spark):
    df = spark.createDataFrame([(dt.date(2000, 1, 1),), (dt.date(2000, 1, 2),), (None,)], "b date")
    got = [r[0] for r in df.select(whole_years_between("b", dt.date(2025, 1, 1))).collect()]
    assert got == [25, 24, None]


@pytest.mark.parametrize("value,hit", [
    ("M", True), (" m ", True), ("a m b", True), ("Male", False), ("MM", False), (None, False)])
def test_whole_word(spark, value, hit):
    assert _one(spark, value, "string", lambda c: whole_word(c, "M")) is hit


def test_padded_names(spark):
    df = spark.createDataFrame([(" Al",), ("Al ",), ("Al\t",), (None,), ("   ",)], "n string")
    assert [r.n for r in leading_space_values(df, "n").collect()] == ["Al"]
    assert sorted(r.n for r in leading_space_values(df, "n", trailing=True).collect()) == ["", "Al", "Al"]


def test_keep_latest_prefers_dates_then_ids(spark):
    df = spark.createDataFrame([("K", 1, dt.date(2020, 1, 2)), ("K", 2, dt.date(2020, 1, 2)),
                                ("K", 9, None), ("k ", 3, dt.date(2019, 1, 1))],
                               "key string, id int, d date")
    from strata.functions import fold
    assert [r.id for r in keep_latest(df, fold("key"), ["d", "id"]).collect()] == [2]
    assert keep_latest(df, F.col("key"), ["d", "id"]).count() == 2


def test_distinct_rows_folds_and_keeps_smallest(spark):
    df = spark.createDataFrame([("b", 1), ("B ", 1), (None, 1), (None, 1), ("b", 2)], "s string, n int")
    got = sorted(map(tuple, distinct_rows(df, folded=["s"]).collect()), key=repr)
    assert got == sorted([("B ", 1), (None, 1), ("b", 2)], key=repr)


def test_number_rows_equals_plain_window(spark):
    from pyspark.sql import Window
    rows = [(i % 7 if i % 11 else None, (i * 37) % 101, i) for i in range(500)]
    df = spark.createDataFrame(rows, "g int, v int, id int")
    order = [F.col("v").asc(), F.col("id").asc()]
    got = number_rows(df, order, "n", group=["g"], partitions=5)
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    whole = number_rows(df, order, "n", partitions=6)
    assert sorted(r.n for r in whole.collect()) == list(range(1, 501))


def test_table_wrappers_compose(spark):
    df = spark.createDataFrame([(" a ", None, "AA-BB-X", 2, -10, 50)],
                               "s string, c int, k string, q int, p int, a int")
    out = (df.transform(lambda d: columns.trim_columns(d, ["s"]))
             .transform(lambda d: columns.fill_default(d, {"c": 0}))
             .transform(lambda d: columns.split_composite_key(d, "k", "cat_id", "prd_key"))
             .transform(lambda d: columns.repair_sales_money(d, "a", "q", "p"))
             .transform(lambda d: columns.require_keys(d, ["s"]))).first()
    assert (out.s, out.c, out.cat_id, out.prd_key, out.a, out.p) == ("a", 0, "AA_BB", "X", 20, 25)


def _python_int_date(v):
    if v is None or v == 0 or len(str(v)) != 8:
        return None
    try:
        return dt.datetime.strptime(str(v), "%Y%m%d").date()
    except ValueError:
        return "bad"


def test_int_dates_match_calendar(spark):
    import random
    rng = random.Random(5)
    values = [y * 10000 + m * 100 + d for y in (1600, 1900, 2000, 2023, 2024, 2100, 9999)
              for m in range(0, 14) for d in range(0, 33)]
    values += [rng.randint(-99_999_999, 199_999_999) for _ in range(20_000)]
    values += [-9_999_999, -1_000_000, -999_999, 9_999_999, 10_000_000, 99_999_999, 100_000_000]
    df = spark.createDataFrame([(v,) for v in values], "x int")
    got = {r.x: r.d for r in df.select("x", parse_int_date("x", strict=False).alias("d")).collect()}
    for v in values:
        want = _python_int_date(v)
        assert got[v] == (None if want == "bad" else want), v


def test_enrich_left_fans_out_and_keeps_unmatched(spark):
    from strata.operators.joins import enrich_left
    base = spark.createDataFrame([("K1",), ("k1 ",), ("K2",), (None,)], "key string")
    extra = spark.createDataFrame([("K1", "a"), ("K1", "b"), (None, "z")], "k string, v string")
    out = sorted(map(tuple, enrich_left(base, [(extra, "key", "k", ["v"])]).collect()), key=repr)
    assert out == sorted([("K1", "a"), ("K1", "b"), ("k1 ", "a"), ("k1 ", "b"), ("K2", None),
                          (None, None)], key=repr)
