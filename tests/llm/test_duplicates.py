"""Near duplicates and repeated passages against brute force on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from strata.llm import near_dedup
from strata.llm.near_dedup import near_duplicates
from strata.llm.repeats import remove_repeats
from strata.operators.graph import components
from tests.llm.rows import SCHEMA, documents


def shingle_set(text, n):
    words = re.findall(r"[^\x20\x09-\x0d]+", (text or "").lower())
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def plain_components(texts, n, share):
    sets = [shingle_set(t, n) for t in texts]
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= share * len(a | b) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return {(i, len(s), label[i], label[i] == i) for i, s in enumerate(sets)}


def test_near_duplicates_match_brute_force(spark):
    draw = random.Random(1)
    texts = [None, "", " ", "one", "ONE", "one two", "one two three", "a " * 400]
    for _ in range(12):
        base = [draw.choice("abcdefghijkl") * draw.randint(1, 4) for _ in range(draw.randint(20, 200))]
        for _ in range(draw.randint(1, 15)):
            copy = list(base)
            for _ in range(draw.randint(0, 5)):
                copy[draw.randrange(len(copy))] = f"new{draw.random()}"
            texts.append(" ".join(copy))
    rows = near_duplicates(documents(spark, texts), words=3, similarity=0.85).collect()
    assert {tuple(r) for r in rows} == plain_components(texts, 3, 85)
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_texts_just_short_of_similar_are_not_paired(spark, monkeypatch):
    base = [f"word{i}" for i in range(300)]
    texts = []
    for n in range(60):
        own = {at: f"own{n}" for at in random.Random(n).sample(range(300), 15)}
        texts.append(" ".join(own.get(at, word) for at, word in enumerate(base)))
    paired = []
    sets_of = near_dedup._sets_of
    monkeypatch.setattr(near_dedup, "_sets_of", lambda pairs, sets: paired.append(pairs.count()) or sets_of(pairs, sets))
    rows = near_duplicates(documents(spark, texts), words=3, similarity=0.85).collect()
    assert {tuple(r) for r in rows} == plain_components(texts, 3, 85)
    assert paired == [0]


def test_long_unlucky_chain_is_one_component(spark):
    chain = [*range(1, 1001), 0]
    rows = components(spark.createDataFrame(list(zip(chain, chain[1:])), "a long, b long")).collect()
    assert {r.node for r in rows} == set(range(1, 1001)) and {r.label for r in rows} == {0}


def plain_removal(texts, window):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + window] for d in data for i in range(len(d) - window + 1))
    want = set()
    for n, d in enumerate(data):
        gone = [False] * len(d)
        for i in range(len(d) - window + 1):
            if seen[d[i:i + window]] > 1:
                gone[i:i + window] = [True] * window
        kept = bytes(b for b, g in zip(d, gone) if not g)
        want.add((n, len(d), sum(gone), sum(g and not p for p, g in zip([False, *gone], gone)), kept))
    return want


def test_repeated_passages_match_brute_force(spark):
    draw = random.Random(2)
    make = lambda n: "".join(draw.choices("abcdé ", k=n))
    shared = [make(draw.randint(20, 90)) for _ in range(8)]
    texts = [None, "", "short", "a" * 100, "ab" * 60]
    for _ in range(80):
        parts = [make(draw.randint(0, 60))]
        for _ in range(draw.randint(0, 3)):
            passage = draw.choice(shared)
            cut = draw.randint(0, 15)
            parts += [passage[cut:len(passage) - draw.randint(0, 15)], make(draw.randint(0, 60))]
        texts.append("".join(parts))
    texts += texts[-3:]
    rows = remove_repeats(documents(spark, texts), window=24).collect()
    got = {(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows}
    assert got == plain_removal(texts, 24)
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
