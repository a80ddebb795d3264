from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from strata.llm.source_mix import mix_sources
from tests.llm.rows import SCHEMA, documents


def plain_targets(sizes, weights=(3.0, 1.0, 2.0), budget=1.5, most=2.0):
    """Shares words by weight again and again until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, held = budget * sum(sizes.values()), {}
    while True:
        free = [s for s in names if s not in held]
        left = total - sum(held.values())
        level = left / sum(weight[s] for s in free) if free else 0
        over = [s for s in free if level * weight[s] > most * sizes[s]]
        if not over:
            return held | {s: level * weight[s] for s in free}
        held |= {s: most * sizes[s] for s in over}


def test_sources_meet_their_targets(spark):
    texts = [" ".join(["w"] * (1 + i * 7 % 50)) for i in range(300)] + [None, "", " \t\n"]
    sources = [None if i % 11 == 0 else "hot" if i % 3 else f"s{i % 5}" for i in range(303)]
    rows = mix_sources(documents(spark, texts, sources), slot_words=16).collect()
    assert len(rows) == 303
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        assert r.size == len((texts[r.doc_id] or "").split())
        assert r.taken <= 2 * r.size and (r.first_slot is None) == (r.taken == 0)
        sizes[r.source] += r.size
        taken[r.source] += r.taken
    want = plain_targets(sizes)
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
    for s in sizes:
        assert abs(taken[s] - want[s]) <= 1
    again = mix_sources(documents(spark, texts, sources).repartition(5), slot_words=16).collect()
    assert {tuple(r) for r in again} == {tuple(r) for r in rows}


def test_every_stretch_of_the_mix_holds_the_sources_by_share(spark):
    from strata.llm.source_mix import schedule

    targets = spark.createDataFrame([(0, 0.5), (1, 0.3), (2, 0.2), (3, 0.0)], "place long, share double")
    rows = schedule(spark, targets, 1000).collect()
    assert sorted(r.slot for r in rows) == list(range(1000))
    for place, share in ((0, 0.5), (1, 0.3), (2, 0.2)):
        own = sorted((r.slot, r.nth) for r in rows if r.place == place)
        assert [n for _, n in own] == list(range(len(own)))
        for start in range(0, 900, 50):
            assert abs(sum(start <= s < start + 100 for s, _ in own) - 100 * share) <= 4


def test_empty_tables_and_wordless_texts(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = mix_sources(documents(spark, [None, "", " "])).collect()
    assert [(r.size, r.target, r.taken) for r in rows] == [(0, 0.0, 0)] * 3


def test_tiny_targets_and_clashing_columns(spark):
    texts = ["one two three four five", "a b c d e f g", "h i j k l m n o"]
    docs = documents(spark, texts, ["big", "small", "small"]).withColumn("row", F.lit(1)).withColumn("place", F.lit("x"))
    assert {r.taken for r in mix_sources(docs, budget=0.05).collect() if r.target < 1} == {0}
    got = mix_sources(docs).collect()
    assert len(got) == 3 and all(0 < r.taken <= 2 * r.size for r in got)
