"""Identity clusters against union-find; gender imputation on held-out data."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from strata.plans import gold, identity
from tests.conftest import data_dir


def _union_find_clusters(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb, key=repr)] = min(ra, rb, key=repr)

    for cid, key in rows:
        if cid is not None:
            parent.setdefault(("i", cid), ("i", cid))
        if cid is not None and key is not None:
            k = ("k", key.rstrip(" ").upper())
            parent.setdefault(k, k)
            union(("i", cid), k)
    members = {}
    for node in parent:
        members.setdefault(find(node), []).append(node)
    out = {}
    for nodes in members.values():
        ids = [n[1] for n in nodes if n[0] == "i"]
        keys = [n for n in nodes if n[0] == "k"]
        for i in ids:
            out[i] = (min(ids), len(ids), len(keys))
    return out


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_clusters_match_union_find(spark, tables):
    folder = data_dir(tables)
    path = os.path.join(folder, "crm_cust_info.parquet")
    rows = duckdb.connect().execute(f"SELECT cst_id, cst_key FROM '{path}'").fetchall()
    want = _union_find_clusters(rows)
    got = {r.cst_id: (r.cluster_id, r.ids, r.keys)
           for r in identity.customer_identity_clusters(spark, folder).collect()}
    assert got == want


def test_long_chain_settles(spark):
    # A made-up chain: id i shares a number with id i + 1, 40 links long.
    rows = [(i, f"K{i}") for i in range(40)] + [(i + 1, f"K{i}") for i in range(40)]
    raw = spark.createDataFrame(rows, "cst_id bigint, cst_key string")
    got = {r.cst_id: (r.cluster_id, r.ids, r.keys) for r in identity.identity_clusters(raw).collect()}
    assert set(got.values()) == {(0, 41, 40)}


def test_gender_model_beats_prior_on_held_out_customers(spark):
    dim = gold.dim_customer(spark, data_dir("sf0.01"))
    known = dim.filter(F.col("gender").isin("Female", "Male"))
    held = F.pmod(F.xxhash64("customer_number"), F.lit(5)) == 0
    train, test = known.filter(~held), known.filter(held)
    model, prior = identity.name_gender_model(train)
    pred = identity.predict_gender(model, test.select("customer_key", "first_name", "gender"), prior)
    stats = pred.agg(F.avg((F.col("predicted_gender") == F.col("gender")).cast("double")),
                     F.avg((F.col("gender") == ("Female" if prior >= 0.5 else "Male"))
                           .cast("double"))).first()
    accuracy, baseline = stats
    assert accuracy >= baseline


def test_imputation_covers_every_unknown_customer(spark):
    folder = data_dir("sf0.001")
    out = identity.gender_imputation(spark, folder)
    dim = gold.dim_customer(spark, folder)
    assert out.count() == dim.filter(F.col("gender") == "n/a").count()
    assert {r.predicted_gender for r in out.collect()} <= {"Female", "Male"}
