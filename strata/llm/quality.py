"""A quality classifier trained on weak labels.

Several rules of thumb vote on every text: good, bad or no opinion.  Which rules
to trust is estimated from how they agree, without any true label: expectation
maximisation finds, for good and for bad texts, how often each rule gives each
vote.  The resulting probability of being good then trains a linear scorer over
hashed byte trigrams, which also judges texts on which the rules are silent.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.text import draw, read_documents, trigram_counts

BINS = 1024
#: The scorer is trained on about so many texts; votes are counted over all.
FIT_ROWS = 5000
KEPT_FROM = 0.5
BAD, SILENT, GOOD = 0, 1, 2
RULES = 9
MARKS = re.compile(r"[^\w\s.,;:!?'\"()\-]")


def votes(text: str) -> str:
    """One digit for each rule.  Most rules know one fault and are silent where
    they do not see it; the last two know what prose looks like."""
    words = text.split()
    if not words:
        return str(BAD) * RULES
    n = len(words)
    letters = sum(map(len, re.findall(r"[^\W\d_]+", text)))
    marks = len(MARKS.findall(text))
    repeats = sum(a == b for a, b in zip(words, words[1:]))
    pairs = len(set(zip(words, words[1:])))
    (_, most), = Counter(words).most_common(1)
    marked = sum(w[-1] in "!#$%&*|=<>~^" for w in words)
    shouted = sum(map(str.isupper, words))
    faults = (marks > 0.05 * len(text),                 # unusual marks
              letters < 0.7 * (len(text) - n + 1),      # few letters between spaces
              repeats > 0.1 * n,                        # words said twice
              n >= 30 and pairs < 0.75 * (n - 1),       # the same pairs of words
              n >= 30 and most > 0.25 * n,              # one word all the time
              marked > 0.1 * n,                         # words ending in a mark
              shouted > 0.3 * n)                        # capitals only
    varied = n >= 5 and repeats < 0.05 * n
    prose = (varied and letters > 0.85 * (len(text) - n + 1) and marks < 0.02 * len(text),
             varied and shouted < 0.1 * n and 0.02 * n < sum(w[-1] in ".,;:?" for w in words))
    return "".join([str(BAD if f else SILENT) for f in faults] + [str(GOOD if p else SILENT) for p in prose])


def trust(patterns: dict[str, int], rounds: int = 50) -> dict[str, float]:
    """For each pattern of votes the probability of a good text, from the number
    of texts with each pattern.

    A rule has one accuracy: how often it is right when it speaks.  Accuracies
    and probabilities are worked out from each other in turn, beginning with
    rules that are all equally good and no worse than a coin."""
    if not patterns:
        return {}
    keys = sorted(patterns)
    v = np.array([[int(c) - SILENT for c in k] for k in keys], float)
    n = np.array([patterns[k] for k in keys], float)
    accuracy, prior = np.full(v.shape[1], 0.8), 0.5
    for _ in range(rounds):
        good = 1 / (1 + np.exp(-(np.log(prior / (1 - prior)) + v @ np.log(accuracy / (1 - accuracy)))))
        right = np.where(v > 0, good[:, None], 1 - good[:, None]) * (v != 0)
        accuracy = np.clip((n @ right + 8) / (n @ (v != 0) + 10), 0.55, 0.98)
        prior = np.clip(n @ good / n.sum(), 0.05, 0.95)
    return dict(zip(keys, good.tolist()))


def vector(text: str) -> np.ndarray:
    """Hashed trigrams scaled to length one, and how varied they are."""
    counts = trigram_counts(text, BINS)
    total = counts.sum()
    x = np.log1p(counts)
    varied = np.log1p(np.count_nonzero(counts)) / max(np.log1p(min(total, BINS)), 1)
    return np.concatenate([x / max(np.linalg.norm(x), 1e-9), [varied, 1.0]]).astype(np.float32)


def fit_scorer(x: np.ndarray, y: np.ndarray, rounds: int = 300, ridge: float = 1e-4) -> np.ndarray:
    """Logistic regression on probabilities by accelerated gradient steps."""
    w = ahead = np.zeros(x.shape[1], np.float32)
    for i in range(rounds):
        p = 1 / (1 + np.exp(-(x @ ahead)))
        new = ahead - 1.3 * (x.T @ (p - y) / len(y) + ridge * ahead)
        ahead = new + i / (i + 3) * (new - w)
        w = new
    return w


def classify_quality(docs: DataFrame, fit_rows: int = FIT_ROWS) -> DataFrame:
    """``doc_id``, ``votes`` (0 bad, 1 silent, 2 good for each rule),
    ``weak_label`` (what the votes alone say), ``score`` (0 to 1) and ``kept``
    for every row of ``docs``.  A text without words scores 0 and is not kept."""
    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[str] = Counter()
        for batch in batches:
            seen.update(votes(t or "") for t in batch["text"])
        if seen:
            yield pd.DataFrame({"votes": list(seen.keys()), "n": list(seen.values())})

    # At most 3 ** RULES patterns.
    counts = docs.select("text").mapInPandas(vote, "votes string, n long").groupBy("votes").agg(F.sum("n").alias("n"))
    patterns = {r.votes: r.n for r in counts.collect()}
    believed = trust(patterns)
    texts = docs.select("doc_id", "text").filter("text is not null")
    sample = texts.filter(draw(fit_rows, F.lit(sum(patterns.values())), "doc_id", "text"))

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        texts = sorted(rows["text"])
        x = np.array([vector(t) for t in texts])
        return pd.DataFrame({"w": [fit_scorer(x, np.array([believed[votes(t)] for t in texts], np.float32))]})

    found = sample.withColumn("all", F.lit(0)).groupBy("all").applyInPandas(fit, "w array<float>").collect()
    weights = np.array(found[0].w, np.float32) if found else np.zeros(BINS + 2, np.float32)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = [votes(t or "") for t in batch["text"]]
            z = np.array([vector(t) @ weights if t and t.strip() else -np.inf for t in batch["text"]], float)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "votes": own, "weak_label": [believed[v] for v in own],
                                "score": 1 / (1 + np.exp(np.minimum(-z, 700)))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", "text").mapInPandas(
        score, f"doc_id {kind}, votes string, weak_label double, score double")
    return scored.withColumn("kept", F.col("score") >= KEPT_FROM)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    return classify_quality(read_documents(spark, folder))
