"""Held-out accuracy of the classifiers on small made-up texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from strata.llm import language_id, quality, toxicity
from tests.llm.rows import SCHEMA, documents

SOUNDS = {"aa": "ka lo mi ta re su no pi".split(), "bb": "sch ung ein keit ver zu".split(), "cc": "eau oux tion que ai".split()}
ODD = [None, "", "  ", "123 !?", "a" * 200_000]


def prose(draw, sounds, n=60):
    return " ".join("".join(draw.choices(sounds, k=draw.randint(1, 4))) for _ in range(n)).capitalize() + "."


def test_languages_are_told_apart(spark):
    draw = random.Random(1)
    langs = draw.choices(list(SOUNDS), k=240)
    docs = documents(spark, [prose(draw, SOUNDS[x]) for x in langs] + ODD)
    answers = spark.createDataFrame([(i, x) for i, x in enumerate(langs)], "doc_id long, want string")
    docs = docs.join(answers, "doc_id", "left").withColumn("lang", F.col("want"))
    model = language_id.fit_centroids(docs.filter("doc_id < 120"))
    got = {r.doc_id: r for r in language_id.identify_language(docs, model).collect()}
    assert len(got) == 245
    assert sum(got[i].lang_pred == langs[i] for i in range(120, 240)) >= 118
    assert [got[i].lang_pred for i in range(240, 244)] == ["und"] * 4 and got[244].lang_pred in SOUNDS
    assert all(0 <= r.score <= 1 for r in got.values())
    assert language_id.identify_language(documents(spark, ["½ ² 5!"]), model).first().lang_pred == "und"


def test_nothing_learned_gives_no_language(spark):
    model = language_id.fit_centroids(spark.createDataFrame([], SCHEMA))
    assert language_id.identify_language(documents(spark, ["text"]), model).first().lang_pred == "und"


def test_toxic_texts_are_found_even_misspelled_and_quotes_count_less(spark):
    draw = random.Random(2)
    insults = ["blockhead", "numbskull", "dimwit"]  # mild made-up insults stand for the real ones
    texts, marks = [], []
    for i in range(400):
        words = prose(draw, SOUNDS["aa"]).split()
        marks.append(int(i % 4 == 0))
        if marks[-1]:
            words.insert(draw.randrange(50), draw.choice(insults))
        texts.append(" ".join(words))
    labels = spark.createDataFrame([(i, m) for i, m in enumerate(marks)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(documents(spark, texts).filter("doc_id < 300"), labels)
    clean = prose(draw, SOUNDS["aa"], 20)
    extra = [clean, clean + " you blokhead " + clean, clean + " numbskul", clean + " you blockhead " + clean,
             clean + ' they said "blockhead" ' + clean, *ODD]
    rows = toxicity.score_toxicity(documents(spark, texts + extra), model).collect()
    got = {r.doc_id: r.score for r in rows}
    assert sum((got[i] >= 0.3) == marks[i] for i in range(300, 400)) >= 99
    assert got[400] < 0.3 < min(got[401], got[402]) and got[404] < got[403]
    assert max(got[i] for i in range(405, 410)) < 0.3


def test_automaton_finds_what_edit_distance_allows():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row = [last := i] + [last := min(last + 1, row[j] + 1, row[j - 1] + (x != y)) for j, y in enumerate(b, 1)]
        return row[-1]

    draw = random.Random(3)
    terms = ["".join(draw.choices("abc", k=draw.randint(3, 10))) for _ in range(30)]
    lexicon = toxicity.Lexicon(dict.fromkeys([*terms, "abca*"], 1.0))
    for _ in range(3000):
        word = "".join(draw.choices("abc", k=draw.randint(1, 11)))
        near = [(d, t) for t in terms if (d := distance(t, word)) <= lexicon.allowed(t)]
        near += [(0, "abca*")] * word.startswith("abca")
        want = min(near, default=None)
        assert lexicon.find(word) == (want and (want[1], want[0]))


def test_no_labels_means_nothing_is_toxic(spark):
    model = toxicity.fit_toxicity(documents(spark, ["text"]), spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score_toxicity(documents(spark, ["text", None]), model).filter("score > 0.5001").count() == 0


def test_weak_labels_separate_prose_from_junk(spark):
    draw = random.Random(4)
    texts = []
    for i in range(400):
        text = " ".join(prose(draw, SOUNDS["aa"], 8) for _ in range(10))
        texts.append([text, text, text, " ".join(w + draw.choice(["###", "$$$"]) for w in text.split()),
                      "same " * 90, text.upper().replace(" ", "!! ")][i % 6])
    rows = {r.doc_id: r for r in quality.classify_quality(documents(spark, texts + ODD)).collect()}
    assert sum(rows[i].kept == (i % 6 < 3) for i in range(400)) >= 390
    assert not any(rows[i].kept for i in range(400, 403)) and len(rows) == 405
    assert quality.classify_quality(spark.createDataFrame([], SCHEMA)).count() == 0


def test_agreement_shows_which_rules_to_trust():
    draw, patterns, truth = random.Random(6), {}, {}
    for _ in range(5000):
        good = draw.random() < 0.7
        p = "".join(str(2 if (draw.random() < right) == good else 0) for right in (0.95, 0.9, 0.9, 0.5))
        patterns[p] = patterns.get(p, 0) + 1
        truth.setdefault(p, []).append(good)
    for p, chance in quality.trust(patterns).items():
        if patterns[p] > 100:
            assert abs(chance - sum(truth[p]) / len(truth[p])) < 0.12
