"""Language identification by the nearest centroid.

A text is a vector of hashed byte trigrams weighted by TF-IDF and scaled to
length one.  The training texts of a language are clustered around several
centroids, since one language comes in several kinds of text.  A text has the
language of the centroid with the largest cosine; below the cosine that nearly
all training texts of that language reach, the answer is marked as rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.text import draw, read_documents, remainder, trigram_counts

BINS = 4096
CENTROIDS = 4
#: A language's centroids are clustered on about so many of its training texts.
FIT_ROWS = 1000
REJECTED_SHARE = 0.01


def letter_trigrams(text: str) -> np.ndarray:
    """Trigrams of the lower-cased text with everything but letters taken for spaces."""
    return trigram_counts(re.sub(r"[\W\d_]+", " ", f" {text.lower()} "), BINS)


def tfidf(texts: list[str], idf: np.ndarray) -> np.ndarray:
    rows = np.array([np.log1p(letter_trigrams(t)) * idf for t in texts], np.float32).reshape(len(texts), BINS)
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def cluster(rows: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means, begun with texts far from one another."""
    chosen = [0]
    near = rows @ rows[0]
    while len(chosen) < min(k, len(rows)):
        chosen.append(int(near.argmin()))
        near = np.maximum(near, rows @ rows[chosen[-1]])
    centres = rows[chosen]
    for _ in range(rounds):
        own = (rows @ centres.T).argmax(1)
        sums = np.array([rows[own == i].sum(0) if (own == i).any() else c for i, c in enumerate(centres)])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centres.astype(np.float32)


def inverse_document_frequency(texts: DataFrame) -> np.ndarray:
    """From the document frequencies of all of ``texts``."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, n = np.zeros(BINS), 0
        for batch in batches:
            for text in batch["text"]:
                seen += letter_trigrams(text) > 0
            n += len(batch)
        yield pd.DataFrame({"bin": np.arange(-1, BINS), "n": np.concatenate([[n], seen]).astype(np.int64)})

    totals = texts.select("text").mapInPandas(count, "bin int, n long").groupBy("bin").agg(F.sum("n")).collect()
    seen = np.zeros(BINS + 1)
    for b, n in totals:
        seen[b] = n
    return (np.log((1 + seen[-1]) / (1 + seen[:-1])) + 1).astype(np.float32)


def fit_centroids(docs: DataFrame, fit_rows: int = FIT_ROWS, k: int = CENTROIDS) -> dict:
    """The model learned from the ``text`` and ``lang`` of ``docs``; rows without either are left out."""
    usable = docs.select("doc_id", "text", "lang").filter("text is not null and lang is not null")
    idf = inverse_document_frequency(usable)
    sizes = usable.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    # One row for each language goes to the texts, so the texts stay where they are.
    sample = usable.join(F.broadcast(sizes), "lang").filter(draw(fit_rows, F.col("n"), "doc_id", "text"))

    def centres(rows: pd.DataFrame) -> pd.DataFrame:
        points = tfidf(rows.sort_values(["doc_id", "text"])["text"].tolist(), idf)
        found = cluster(points, k)
        floor = float(np.quantile((points @ found.T).max(1), REJECTED_SHARE))
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "centre": list(found), "floor": floor})

    rows = sample.groupBy("lang").applyInPandas(centres, "lang string, centre array<float>, floor double").collect()
    rows.sort(key=lambda r: (r.lang, r.centre))
    return {"idf": idf, "langs": [r.lang for r in rows], "floors": [r.floor for r in rows],
            "centres": np.array([r.centre for r in rows], np.float32).reshape(len(rows), BINS)}


def identify_language(docs: DataFrame, model: dict) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (the largest cosine, 0 to 1) and
    ``rejected`` for every row of ``docs``.  A NULL text, or one without a
    letter, is ``und`` with score 0; so is every text if nothing was learned."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        m = shared.value
        for batch in batches:
            pred, score = ["und"] * len(batch), np.zeros(len(batch))
            rejected = np.ones(len(batch), bool)
            rows = [i for i, t in enumerate(batch["text"]) if t and m["langs"] and any(map(str.isalpha, t))]
            for at in range(0, len(rows), 500):
                some = rows[at:at + 500]
                near = tfidf([batch["text"].iat[i] for i in some], m["idf"]) @ m["centres"].T
                for i, j, cosine in zip(some, near.argmax(1), near.max(1)):
                    pred[i], score[i], rejected[i] = m["langs"][j], min(max(cosine, 0.0), 1.0), cosine < m["floors"][j]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": pred, "score": score, "rejected": rejected})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        predict, f"doc_id {kind}, lang_pred string, score double, rejected boolean")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Learns from two folds in three and predicts all documents."""
    docs = read_documents(spark, folder)
    model = fit_centroids(docs.filter(remainder(F.col("doc_id"), 3) != 1))
    return identify_language(docs, model).select(
        "doc_id", (remainder(F.col("doc_id"), 3) == 1).alias("held_out"), "lang_pred", "score", "rejected")
