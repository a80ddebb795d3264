"""Toxicity by a learned lexicon that also catches misspelled terms.

The lexicon comes from labelled documents: whole words, and beginnings of words
for languages that inflect, that toxic documents use in several different
contexts and clean ones hardly ever.  (A word that only occurs in copies of one
document always has the same word before it.)  The terms form a trie.  A
Levenshtein automaton for a word of a document walks that trie, so one walk
finds every term within the allowed number of edits.  Terms that ordinary words
come close to must match exactly.

What stands around a hit decides how much it counts: a term inside quotation
marks or next to a word of reporting is mostly quoted, not meant.  A logistic
model over the hits gives the score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.text import draw, read_documents, remainder
from strata.session import materialize

#: The lexicon and the model are learned from about so many labelled documents.
FIT_ROWS = 20_000
#: A term must follow so many different words in toxic documents.
LEAST_CONTEXTS = 4
STEM_LENGTHS = range(4, 8)
CACHED_WORDS = 400_000
CONTEXT = 60
TOXIC_FROM = 0.3
WORDS = re.compile(r"[^\W\d_]+")
# Words that report what somebody said, in English, French, German and Spanish.
REPORTING = re.compile(r"\b(said|says|wrote|called|quoted?|word|term|dit|écrit|mot|terme|sagte|schrieb|wort|zitat"
                       r"|dijo|escribió|palabra|término)\b")
OPENING, CLOSING = re.compile(r"[\"“«„‘]\s*[^\"”»“’]{0,40}$"), re.compile(r"^[^\"“«„‘]{0,40}[\"”»“’]")


class Lexicon:
    """A trie of terms; ``stem*`` stands for every word that begins with ``stem``."""

    def __init__(self, terms: dict[str, float], exact: frozenset[str] = frozenset()):
        self.weights, self.exact = terms, exact
        self.root: dict = {}
        for term in terms:
            node = self.root
            for c in term.rstrip("*"):
                node = node.setdefault(c, {})
            node["stem" if term.endswith("*") else "word"] = term
        self.known: dict[str, tuple[str, int] | None] = {}
        # One edit leaves the first or the last half of a term as it is.
        self.starts = {t.rstrip("*") if t.endswith("*") or not self.allowed(t) else t[:len(t) // 2] for t in terms}
        self.ends = {t[len(t) // 2:] for t in terms if self.allowed(t)}
        self.start_lengths = sorted({*map(len, self.starts)})
        self.end_lengths = sorted({*map(len, self.ends)})

    def possible(self, word: str) -> bool:
        """False for words that no term can match; spares nearly all of them the walk."""
        return (any(word[:n] in self.starts for n in self.start_lengths)
                or any(word[-n:] in self.ends for n in self.end_lengths))

    def allowed(self, term: str) -> int:
        """Edits: none for stems, short words and those named ``exact``."""
        return 0 if term.endswith("*") or len(term) < 5 or term in self.exact else 1

    def find(self, word: str) -> tuple[str, int] | None:
        """The term closest to ``word``, and how many edits away it is.

        Bit ``i`` of ``state[e]`` says that the path so far matches the first
        ``i`` letters of the word with ``e`` edits."""
        if word in self.known:
            return self.known[word]
        if len(self.known) >= CACHED_WORDS:
            self.known.clear()
        if not self.possible(word):
            self.known[word] = None
            return None
        letters: dict[str, int] = {}
        for i, c in enumerate(word):
            letters[c] = letters.get(c, 0) | 2 << i
        every, end = (2 << len(word)) - 1, 1 << len(word)
        best: tuple[int, str] | None = None
        todo = [(self.root, (1, 3 & every))]
        while todo:
            node, state = todo.pop()
            for c, below in node.items():
                if len(c) > 1:
                    errors = next((e for e, s in enumerate(state) if (s if c == "stem" else s & end)), 9)
                    if errors <= self.allowed(below) and (best is None or (errors, below) < best):
                        best = errors, below
                    continue
                same, after, last = letters.get(c, 0), [], 0
                for e, s in enumerate(state):
                    now = (s << 1) & same
                    if e:
                        now |= state[e - 1] | state[e - 1] << 1 | last << 1
                    last = now & every
                    after.append(last)
                if any(after):
                    todo.append((below, tuple(after)))
        found = best and (best[1], best[0])
        self.known[word] = found
        return found

    def features(self, text: str) -> list[float]:
        """Strongest hit, all hits together, number of different terms, and the share of hits that are quoted."""
        text = text.lower()
        hits = {w: found for w in set(WORDS.findall(text)) if (found := self.find(w))}
        if not hits:
            return [0.0, 0.0, 0.0, 0.0]
        strongest = total = 0.0
        number = quoted = 0
        for m in WORDS.finditer(text):
            if m.group() not in hits:
                continue
            term, errors = hits[m.group()]
            before, after = text[max(0, m.start() - CONTEXT):m.start()], text[m.end():m.end() + CONTEXT]
            meant = 1.0
            if OPENING.search(before) and CLOSING.search(after):
                meant -= 0.6
            if REPORTING.search(before):
                meant -= 0.3
            strength = self.weights[term] * meant * 0.9 ** errors
            strongest, total = max(strongest, strength), total + strength
            number, quoted = number + 1, quoted + (meant < 1)
        return [strongest, math.log1p(total), math.log(len({t for t, _ in hits.values()})), quoted / number]


def _terms(text: str) -> set[str]:
    words = set(WORDS.findall(text.lower()))
    return words | {w[:n] + "*" for w in words for n in STEM_LENGTHS if len(w) > n}


def learn_lexicon(labelled: DataFrame, least: int = LEAST_CONTEXTS) -> tuple[dict[str, float], frozenset[str]]:
    """Terms with their weights, and those to match exactly, from ``text`` and ``toxic`` (0 or 1)."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = Counter(), Counter()
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                seen[toxic].update(_terms(text))
        terms = sorted(seen[1].keys() | seen[0].keys())
        for at in range(0, len(terms), 50_000):
            some = terms[at:at + 50_000]
            yield pd.DataFrame({"term": pd.Series(some, dtype=object), "bad": [seen[1][t] for t in some],
                                "good": [seen[0][t] for t in some]})

    counts = (labelled.select("text", "toxic").mapInPandas(count, "term string, bad long, good long")
              .groupBy("term").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
              .filter(F.col("bad") >= least).filter(F.col("good") * 4 <= F.col("bad")))
    # At most as many terms as the bounded sample has words.
    known = {r.term: (r.bad, r.good) for r in counts.collect()}
    shared = labelled.sparkSession.sparkContext.broadcast(set(known))

    def contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = set()
            for text in batch["text"]:
                words = WORDS.findall(text.lower())
                for before, word in zip(["", *words], words):
                    seen.update((t, before) for t in (word, *(word[:n] + "*" for n in STEM_LENGTHS if len(word) > n))
                                if t in shared.value)
            if seen:
                yield pd.DataFrame(sorted(seen), columns=["term", "before"])

    used = (labelled.filter("toxic = 1").select("text").mapInPandas(contexts, "term string, before string")
            .groupBy("term").agg(F.count_distinct("before").alias("n")).filter(F.col("n") >= least))
    found = {r.term for r in used.collect()}
    # A stem must stand for more than one of its extensions alone.
    widest: Counter[str] = Counter()
    for term in found:
        for n in range(STEM_LENGTHS.start, len(term.rstrip("*"))):
            widest[term[:n] + "*"] = max(widest[term[:n] + "*"], known[term][0])
    found = {t for t in found if known[t][0] > 1.2 * widest[t]}
    terms = {t: math.log((known[t][0] + 0.5) / (known[t][1] + 0.5)) + 2 for t in found}

    def near(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lexicon = Lexicon(terms)
        for batch in batches:
            found = map(lexicon.find, {w for t in batch["text"] for w in WORDS.findall(t.lower())})
            if close := sorted({f[0] for f in found if f and f[1]}):
                yield pd.DataFrame({"term": close})

    close = labelled.filter("toxic = 0").select("text").mapInPandas(near, "term string").distinct()
    return terms, frozenset(r.term for r in close.collect())


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, rounds: int = 30) -> np.ndarray:
    """Newton's method; the last weight is the intercept.  Without evidence a text is unlikely to be positive."""
    x = np.column_stack([x, np.ones(len(x))])
    start = np.append(np.zeros(x.shape[1] - 1), -3.0)
    w = np.zeros(len(start))
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w = w - np.linalg.solve(curve, x.T @ (p - y) + ridge * (w - start))
    return w


def fit_toxicity(docs: DataFrame, labels: DataFrame,
                 fit_rows: int = FIT_ROWS) -> tuple[dict[str, float], frozenset[str], np.ndarray]:
    """The lexicon, its exact terms and the weights of the hits, from the texts
    of ``docs`` that ``labels`` marks; of several labels the worst counts."""
    marks = labels.filter("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    picked = marks.filter(draw(fit_rows, F.lit(marks.count()), "doc_id"))
    # About ``fit_rows`` pairs of numbers are broadcast.
    sample = materialize(docs.select("doc_id", "text").filter("text is not null").join(F.broadcast(picked), "doc_id"))
    terms, exact = learn_lexicon(sample)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lexicon = Lexicon(terms, exact)
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "x": [lexicon.features(t) for t in batch["text"]]})

    rows = sample.mapInPandas(measure, "toxic int, x array<double>").collect()
    x = np.array([r.x for r in rows]).reshape(len(rows), 4)
    return terms, exact, fit_logistic(x, np.array([r.toxic for r in rows], float))


def score_toxicity(docs: DataFrame, model: tuple[dict[str, float], frozenset[str], np.ndarray]) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1)
    for every row of ``docs``.  A NULL text scores like an empty one."""
    terms, exact, weights = model

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lexicon = Lexicon(terms, exact)
        for batch in batches:
            x = np.array([lexicon.features(t or "") for t in batch["text"]]).reshape(len(batch), 4)
            z = np.clip(x @ weights[:-1] + weights[-1], -30, 30)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": 1 / (1 + np.exp(-z))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(score, f"doc_id {kind}, score double")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Learns from three folds in four of the labelled documents and scores all documents."""
    docs = read_documents(spark, folder)
    model = fit_toxicity(docs.filter(remainder(F.col("doc_id"), 4) != 2), spark.read.parquet(f"{folder}/labels.parquet"))
    return score_toxicity(docs, model).select(
        "doc_id", (remainder(F.col("doc_id"), 4) == 2).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
