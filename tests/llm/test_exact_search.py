from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import exact_search
from strata.llm.exact_search import nearest_vectors

SCHEMA = "id long, vector array<float>"


def expected(rows, wanted, k):
    rows = [(i, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, (query, v) in enumerate(rows):
        if query is not None and wanted(query):
            best = sorted((-sum(x * y for x, y in zip(v, w)), i) for b, (i, w) in enumerate(rows) if a != b)[:k]
            out += [(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    return sorted(out)


@pytest.mark.parametrize("rows_a_block, queries", [(1 << 14, 1 << 11), (70, 8)])
def test_matches_brute_force(spark, monkeypatch, rows_a_block, queries):
    monkeypatch.setattr(exact_search, "ROWS", rows_a_block)
    monkeypatch.setattr(exact_search, "QUERIES", queries)
    made = np.random.default_rng(1).normal(0, 0.3, (300, 9))
    rows = [(i, v) for i, v in enumerate(made.tolist())]
    rows += [(1000 + i, made[5].tolist()) for i in range(100)]  # many ties
    rows += [(5, made[5].tolist()), (2000, [0.5]), (2005, []), (1 << 60, made[7].tolist()), (2010, [100.0] * 9), (2015, [-30.0] * 9),
             (3000, None), (3005, [0.1, None]), (3010, [float("nan")] * 9), (3015, [float("inf")] * 9)]
    df = spark.createDataFrame(rows, SCHEMA).withColumn("row", F.lit(1)).withColumn("block", F.lit("x"))
    got = nearest_vectors(df, F.col("id") % 5 == 0, 5)
    assert sorted(tuple(r) for r in got.collect()) == expected(rows, lambda i: i % 5 == 0, 5)


def test_few_rows_and_none(spark):
    rows = [(0, [1.0, -1.0]), (1, [0.5, 0.0])]
    got = nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.col("id") == 0, 5)
    assert [tuple(r) for r in got.collect()] == [(0, 1, 1, 256 * 128)]
    assert nearest_vectors(spark.createDataFrame([], SCHEMA), F.col("id") == 0, 5).count() == 0


def test_bitmap_sums():
    made = np.random.default_rng(2)
    numbers = made.integers(0, 2, (7, 40, 128), dtype=np.uint8)
    columns = [exact_search._bitmaps(n) for n in numbers]
    total = sum(np.unpackbits(s.view(np.uint8), bitorder="little").astype(int) << d
                for d, s in enumerate(exact_search.add_slices(columns)))
    assert (total == sum(n.sum(axis=0).astype(int) << d for d, n in enumerate(numbers))).all()
