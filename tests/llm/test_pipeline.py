from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from strata.llm import gated_lm
from strata.llm.source_mix import scheduled_copies
from tests.llm.rows import SCHEMA, documents


def test_gradient_matches_differences():
    draw = np.random.default_rng(1)
    net = gated_lm.Network(5, 3, w=draw.normal(0, 0.3, gated_lm.Network(5, 3, prior=np.ones(3) / 3).w.size))
    read, want = draw.integers(0, 5, gated_lm.WINDOW), draw.integers(0, 3, gated_lm.WINDOW)
    h = draw.normal(0, 0.5, gated_lm.UNITS)

    def loss(w):
        n = gated_lm.Network(5, 3, w=w)
        return -n.classes(n.read(h, read)[2])[want, np.arange(len(want))].mean()

    g, _ = net.gradient(h, read, want)
    for i in draw.choice(net.w.size, 40):
        d = np.zeros_like(net.w)
        d[i] = 1e-5
        assert abs((loss(net.w + d) - loss(net.w - d)) / 2e-5 - g[i]) < 1e-6


def test_context_chooses_between_words_of_one_class():
    draw = np.random.default_rng(3)
    first = np.array([0, 1, 4])  # one word, then a class of three
    members = gated_lm.Members(first, gated_lm.Members.untrained(np.log([1, 1 / 3, 1 / 3, 1 / 3])).astype(float))
    ids = np.tile([1, 2, 3, 0, -1], 40)
    states = np.eye(5, gated_lm.UNITS)[np.arange(200) % 5]
    assert np.allclose(members.score(states, ids), np.tile([*np.log([1 / 3] * 3), 0, 0], 40))
    for _ in range(400):
        members.learn_outputs(states, ids)
    assert members.score(states, ids).min() > np.log(0.9)
    states, d = draw.normal(0, 0.5, states.shape), np.zeros(states.shape)
    d[7, 2] = 1e-5
    slope = (members.score(states - d, ids).sum() - members.score(states + d, ids).sum()) / 2e-5
    assert abs(members.learn_outputs(states, ids)[7, 2] - slope) < 1e-6


def test_state_is_carried_from_window_to_window():
    draw = np.random.default_rng(2)
    for n in (1, 24, 25, 700, 1500):
        keep, new, h = draw.random((n, 3)), draw.normal(size=(n, 3)), draw.normal(size=3)
        states, want = gated_lm.carry(keep, new, h), h
        for t in range(n):
            want = keep[t] * want + new[t]
            assert np.allclose(states[t], want)


def test_words_of_small_languages_are_told_apart(spark):
    draw = random.Random(4)
    # Made-up languages: a large one, and two whose words are not among the most frequent.
    texts = [" ".join(draw.choices([f"a{i}" for i in range(100)], k=80)) for _ in range(300)]
    texts += [" ".join(draw.choices([f"{p}{i}" for i in range(8)], k=80)) for p in "bc" for _ in range(4)]
    docs = documents(spark, texts)
    counts = gated_lm.Counter(t for x in texts for t in gated_lm.tokens(x))
    known = {w: i for i, w in enumerate(sorted(counts, key=lambda w: (-counts[w], w)))}
    group = gated_lm._classes(docs, known)
    a, b, c = ({int(group[i]) for w, i in known.items() if w.startswith(p)} for p in (b"a", b"b", b"c"))
    assert not a & b and not a & c and not b & c


def test_scores_match_counts_and_beat_them_on_unseen_texts(spark):
    draw = random.Random(1)
    words = [[f"{p}{i}" for i in range(40)] for p in "ab"]  # two made-up languages
    texts = [" ".join(draw.choices(words[i % 2], k=60)) for i in range(600)] + [None, "", "unseen words only"]
    docs = documents(spark, texts)
    rows = gated_lm.score_documents(docs.filter("doc_id < 500"), docs).collect()
    counts = gated_lm.Counter(t for x in texts[:500] for t in gated_lm.tokens(x))
    n, v = sum(counts.values()), len(counts)
    for r in rows:
        own = gated_lm.tokens(texts[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(t in counts for t in own), n)
        assert abs(r.base_score - sum(np.log10((counts[t] + 0.5) / (n + 0.5 * (v + 1))) for t in own)) < 1e-6
    unseen = [r for r in rows if 500 <= r.doc_id < 600]
    assert sum(r.score for r in unseen) > 0.95 * sum(r.base_score for r in unseen)
    assert gated_lm.score_documents(docs.limit(0), docs.limit(0)).count() == 0


def test_stages_handle_an_empty_table_and_keep_clean_documents(spark, tmp_path):
    spark.createDataFrame([(0, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    texts = ["a clean text " + str(i) * 9 for i in range(6)] + ["A clean text " + "0" * 9, None, ""]
    for docs, left in ((documents(spark, texts, ["s"] * 9), {1, 2, 3, 4, 5, 6, 8}), (spark.createDataFrame([], SCHEMA), set())):
        for _, stage in corpus_pipeline.STAGES[:3]:
            docs = stage(spark, docs, str(tmp_path))
            assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        assert {r.doc_id for r in docs.collect()} == left
        mixed = corpus_pipeline.mix(spark, docs, str(tmp_path))
        assert corpus_pipeline.encode(spark, mixed, str(tmp_path)).count() == mixed.count()


def test_stages_decide_on_rows_where_ids_are_missing_or_repeated(spark, tmp_path, monkeypatch):
    # Made-up texts; one word stands for all that is rejected.
    monkeypatch.setattr(corpus_pipeline.toxicity, "fit_toxicity", lambda docs, labels: None)
    monkeypatch.setattr(corpus_pipeline.toxicity, "score_toxicity", lambda docs, model: docs.select(
        "doc_id", F.contains("text", F.lit("rejected")).cast("double").alias("score")))
    spark.createDataFrame([(0, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    long = " ".join(f"word{i}" for i in range(200))
    rows = [(None, "no id"), (None, "no id either"), (1, "rejected"), (1, "shares the id before it"),
            (2, "said twice"), (3, "said twice"), (2, "shares an id with a copy"), (4, "a repeated row"),
            (4, "a repeated row"), (None, "a repeated row"), (5, long), (6, long + " end"), (None, long + " stop"),
            (6, "shares an id with a near copy")]
    docs = spark.createDataFrame([(i, t, None, "s", len(t)) for i, t in rows], SCHEMA)
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
    want = [rows[i] for i in (0, 1, 3, 5, 6, 7, 10, 13)]
    assert sorted((r.doc_id or 0, r.text) for r in docs.collect()) == sorted((i or 0, t) for i, t in want)
    # One source gives one and a half times its words, so each text comes at least once.
    assert {(r.doc_id, r.text) for r in corpus_pipeline.mix(spark, docs, str(tmp_path)).collect()} == set(want)


def test_stages_pass_other_columns_on(spark):
    docs = documents(spark, ["a b c. " * 9, "a b c. " * 9, "d e f g h i j k. " * 9], ["s", "s", "t"])
    docs = docs.withColumn("row", F.lit("mine")).withColumn("times", F.lit(7)).withColumn("group", F.lit(8))
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies, corpus_pipeline.mix):
        docs = stage(spark, docs, "")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "row", "times", "group"]
        assert {(r.row, r.times, r.group) for r in docs.collect()} == {("mine", 7, 8)}


def test_rows_get_numbers_of_their_own_and_mixes_alternate_by_slot(spark, tmp_path):
    texts = [" ".join(["w"] * 40)] * 400
    documents(spark, texts, ["a", "b"] * 200).repartition(3).write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    repeated = docs.withColumn("text", F.explode(F.array("text", F.lit("another"))))
    for given, rows in ((docs, 400), (repeated, 800)):
        numbered = corpus_pipeline._numbered(spark, given)
        numbers = [r[0] for r in numbered.select(corpus_pipeline.ROW).collect()]
        assert len(set(numbers)) == len(numbers) == rows
        assert {tuple(r) for r in numbered.collect()} == {tuple(r) for r in numbered.collect()}
    copies = scheduled_copies(corpus_pipeline._numbered(spark, docs), slot_words=40)
    rows = copies.join(corpus_pipeline._numbered(spark, docs), corpus_pipeline.ROW).orderBy("slot", "start").collect()
    # Weights 3 and 1: of 24,000 words source a gives its limit of 16,000.
    assert len(rows) == 600
    for at in range(0, 500, 50):
        assert abs(sum(r.source == "a" for r in rows[at:at + 60]) - 40) <= 4
