"""Incremental maintenance: customer merges, product history, stable keys."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import duckdb
import pytest

from strata.plans import history, silver
from strata.sources.sinks import Warehouse
from tests.conftest import assert_same_rows, data_dir, rows_of

CUSTOMER_SCHEMA = ("cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
                   "cst_martial_status string, cst_gndr string, cst_create_date date")


def _d(s):
    return dt.date.fromisoformat(s) if s else None


def test_merge_keeps_newer_record_only(spark, scratch_dir, monkeypatch):
    # Made-up customer records: the same customer number in other case and
    # with a trailing space, an older record arriving later, a NULL key.
    first = spark.createDataFrame([
        (1, "CU1", "Ann", "Lee", "M", "F", _d("2021-01-02")),
        (2, "CU2", "Bo", "Kim", "S", "M", _d("2021-05-05")),
        (None, None, "Cy", "Ng", "S", "M", _d("2021-05-05")),
    ], CUSTOMER_SCHEMA)
    second = spark.createDataFrame([
        (1, "cu1 ", "Ann", "Lee-Park", "M", "F", _d("2022-03-04")),
        (2, "CU2", "Bo", "Old", "S", "M", _d("2020-01-01")),
        (3, "CU3", "Di", "Fox", None, None, None),
    ], CUSTOMER_SCHEMA)
    store = history.CustomerStore(Warehouse(spark, scratch_dir))
    store.merge(first)
    before = store.wh.tables()["silver.crm_cust_log"]
    store.merge(second)
    store.merge(second)  # a replayed delivery changes nothing
    assert store.wh.tables()["silver.crm_cust_log"][:1] == before  # nothing stored was rewritten
    got = {r.cst_id: (r.cst_key, r.cst_lastname) for r in store.current().collect()}
    assert got == {1: ("cu1 ", "Lee-Park"), 2: ("CU2", "Kim"), 3: ("CU3", "Fox")}
    both = first.unionByName(second)
    assert_same_rows(rows_of(store.current()), rows_of(silver.clean_customers(both)))
    store.publish()
    assert_same_rows(rows_of(spark.newSession().table("silver.crm_cust_info")), rows_of(store.current()))
    monkeypatch.setattr(history, "COMPACT_AT", 2)
    want = rows_of(store.current())
    store.compact()
    assert len(store.wh.tables()["silver.crm_cust_log"]) == 1
    assert_same_rows(rows_of(store.current()), want)


def _history_brute_force(folder):
    path = os.path.join(folder, "crm_prd_info.parquet")
    rows = duckdb.connect().execute(f"SELECT * FROM '{path}'").fetchall()
    lines = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
    best = {}
    for r in rows:
        prd_id, key, _, cost, line, start, _ = r
        if key is None or start is None:
            continue
        product = key.strip(" ").upper()
        cur = best.get((product, start))
        if cur is None or (prd_id is not None and (cur[0] is None or prd_id > cur[0])):
            best[(product, start)] = r
    by_product = {}
    for (product, start), r in best.items():
        by_product.setdefault(product, []).append((start, r))
    out = []
    for product, versions in by_product.items():
        versions.sort(key=lambda v: v[0])
        for i, (start, r) in enumerate(versions):
            prd_id, key, _, cost, line, _, _ = r
            nxt = versions[i + 1][0] if i + 1 < len(versions) else None
            code = (line or "").strip(" ").upper()
            out.append((prd_id, key[6:6 + len(key.rstrip(" "))], key[:5].replace("-", "_"),
                        cost if cost is not None else 0, lines.get(code, "n/a"), start, nxt,
                        nxt is None))
    return out


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_product_history_matches_brute_force(spark, tables):
    folder = data_dir(tables)
    got = history.product_history(spark.read.parquet(os.path.join(folder, "crm_prd_info.parquet")))
    want = Counter(_history_brute_force(folder))
    have = Counter(tuple(r) for r in got.collect())
    assert have == want


def test_stable_keys_extend_without_renumbering(spark):
    first = spark.createDataFrame([("b",), ("a",), ("a",), (None,)], "k string")
    keys1 = history.assign_stable_keys(first, ["k"], "key").collect()
    assert sorted((r.k or "", r.key) for r in keys1) == [("", 1), ("a", 2), ("b", 3)]
    existing = spark.createDataFrame([(r.k, r.key) for r in keys1], "k string, key bigint")
    second = spark.createDataFrame([("c",), ("a",), ("0",)], "k string")
    keys2 = {r.k: r.key for r in history.assign_stable_keys(second, ["k"], "key", existing).collect()}
    assert keys2 == {None: 1, "a": 2, "b": 3, "0": 4, "c": 5}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_customer_history_ranges(spark, tables):
    folder = data_dir(tables)
    path = os.path.join(folder, "crm_cust_info.parquet")
    rows = duckdb.connect().execute(
        f"SELECT cst_id, cst_key, cst_create_date FROM '{path}'").fetchall()
    best = {}
    for cid, key, day in rows:
        if key is None or day is None:
            continue
        k = (key.rstrip(" ").upper(), day)
        best.setdefault(k, set()).add(cid)
    by_entity = {}
    for (entity, day) in best:
        by_entity.setdefault(entity, []).append(day)
    want = Counter()
    ids = {}
    for entity, days in by_entity.items():
        days.sort()
        for i, day in enumerate(days):
            nxt = days[i + 1] if i + 1 < len(days) else None
            want[(entity, day, nxt, nxt is None)] += 1
            known = [c for c in best[(entity, day)] if c is not None]
            ids[(entity, day)] = max(known) if known else None
    got = history.customer_history(spark.read.parquet(path)).collect()
    have = Counter((r.cst_key.rstrip(" ").upper(), r.valid_from, r.valid_to, r.is_current) for r in got)
    assert have == want
    for r in got:
        assert r.cst_id == ids[(r.cst_key.rstrip(" ").upper(), r.valid_from)]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["product_history_scd2", "customer_history_scd2", "sales_margin_at_order_date"])
def test_histories_match_sql(spark, tables, name):
    from strata.plans.expected import expected_sql
    from tests.conftest import duck_for, duck_rows
    folder = data_dir(tables)
    got = rows_of(getattr(history, name)(spark, folder))
    assert_same_rows(got, duck_rows(duck_for(folder), expected_sql(name)), name)
