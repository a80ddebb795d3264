"""A gated recurrent language model that scores whole documents.

The network is a small gated recurrent one in numpy.  Gates and candidates depend
on the word alone, so the state is a linear recurrence and many positions are
worked on at once.  Its output is factored: it predicts the
class of the next word, and then the word among those of its class.  Classes group
words that keep the same company and are about as frequent.  All words outside the
vocabulary form one more class; a word's share of that one follows from the counts
of the whole corpus, which are looked up by a join.

Training is data-parallel: every task runs truncated backpropagation over its own
documents from common weights, and the weights are averaged after each pass.
Scoring carries the state from window to window through a whole document.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.language_id import cluster
from strata.llm.text import read_documents, remainder
from strata.session import materialize

#: Words the network knows one by one, how many kinds of company they keep, and
#: how many of one kind form a class.
VOCABULARY, COMPANIES, CLASS_WORDS = 50_000, 62, 256
UNITS, WINDOW = 16, 24
#: Positions that are worked on at once.
STEP = 8 * 1024
#: Kinds of neighbours that tell words apart, and how many of them are a single word.
KINDS, OWN_KINDS = 128, 64
PASSES = 2
#: A task learns from about so many words at least, since each one returns a whole network.
TASK_WORDS = 4_000_000
#: Networks are summed in so many slices.
SLICES = 64
END = b"\n"


def tokens(text: str | None) -> list[bytes]:
    """The words in UTF-8, then an end.  On bytes, ``lower`` changes A-Z alone and
    ``split`` parts at the space and the ASCII line and tab controls alone."""
    return [*(text or "").encode().lower().split(), END]


def count_words(docs: DataFrame) -> DataFrame:
    """(``word``, ``c``) over all texts of ``docs``."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[bytes] = Counter()

        def held() -> Iterator[pd.DataFrame]:
            words = list(seen)
            for at in range(0, len(words), 100_000):
                some = words[at:at + 100_000]
                yield pd.DataFrame({"word": pd.Series(some, dtype=object), "c": [seen[w] for w in some]})
            seen.clear()

        for batch in batches:
            for text in batch["text"]:
                seen.update(tokens(text))
                if len(seen) > 500_000:
                    yield from held()
        yield from held()

    return docs.select("text").mapInPandas(count, "word binary, c long").groupBy("word").agg(F.sum("c").alias("c"))


def carry(keep: np.ndarray, new: np.ndarray, h: np.ndarray) -> np.ndarray:
    """All states of ``h = keep[t] * h + new[t]``.

    Windows are run through side by side, each from nothing; then each gets the
    share of the state that the one before it ends with."""
    n = len(new)
    if n <= WINDOW:
        states = np.empty_like(new)
        for t in range(n):
            states[t] = h = keep[t] * h + new[t]
        return states
    keep, new = _windows(keep), _windows(new)
    for t in range(1, WINDOW):
        new[t] += keep[t] * new[t - 1]
        keep[t] *= keep[t - 1]
    ends = carry(keep[-1], new[-1], h)
    new += keep * np.concatenate([h[None], ends[:-1]])
    return _in_order(new, n)


def _windows(x: np.ndarray) -> np.ndarray:
    """(step, window, unit) from (position, unit); the last window is filled up with zeros."""
    filled = np.zeros((-(-len(x) // WINDOW) * WINDOW, x.shape[1]), x.dtype)
    filled[:len(x)] = x
    return np.ascontiguousarray(filled.reshape(-1, WINDOW, x.shape[1]).transpose(1, 0, 2))


def _in_order(x: np.ndarray, n: int) -> np.ndarray:
    return x.transpose(1, 0, 2).reshape(-1, x.shape[2])[:n]


class Network:
    """``w`` holds all weights in one vector: each input's gates and candidates, then the output.

    The last input is the start of a document, which lets nothing of the state through."""

    def __init__(self, inputs: int, classes: int, w: np.ndarray | None = None, prior: np.ndarray | None = None):
        self.shapes = [(inputs, 2 * UNITS), (UNITS, classes), (classes,)]
        if w is None:
            w = np.random.default_rng(11).normal(0, 0.1, sum(map(math.prod, self.shapes))).astype(np.float32)
            x, _, b = self.split(w)
            # Units start with memories of different lengths.
            x[:, :UNITS] += np.linspace(-3, 3, UNITS)
            b[:] = np.log(prior)
        self.w = w
        self.x, self.o, self.b = self.split(w)

    def split(self, w: np.ndarray) -> list[np.ndarray]:
        ends = np.cumsum([math.prod(s) for s in self.shapes])
        return [part.reshape(s) for part, s in zip(np.split(w, ends[:-1]), self.shapes)]

    def read(self, h: np.ndarray, words: np.ndarray,
             own: np.ndarray | float = 0.0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Gates, candidates and the states after each of ``words``; ``own`` is added to their weights."""
        x = self.x[words] + own
        gates, candidates = 0.5 + 0.5 * np.tanh(0.5 * x[:, :UNITS]), x[:, UNITS:]
        gates[words == len(self.x) - 1] = 1
        return gates, candidates, carry(1 - gates, gates * candidates, h)

    def classes(self, states: np.ndarray) -> np.ndarray:
        """(class, position): natural log of each class's probability."""
        s = self.o.T @ states.T + self.b[:, None]
        s -= s.max(0)
        s -= np.log(np.exp(s).sum(0))
        return s

    def gradient(self, h: np.ndarray, words: np.ndarray, goals: np.ndarray, members: Members | None = None,
                 ids: np.ndarray | None = None, after: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Of the mean loss, by backpropagation that ends at the windows' borders; and the last state.

        ``members`` learn at once from the words ``ids`` that are read and those ``after`` them."""
        g = np.zeros_like(self.w)
        gx, go, gb = self.split(g)
        gates, candidates, states = self.read(h, words, members.inputs[ids] if members else 0.0)
        err = np.exp(self.classes(states))
        err[goals, np.arange(len(goals))] -= 1
        err /= len(goals)
        go += (err @ states).T
        gb += err.sum(1)
        back = (self.o @ err).T
        if members:
            back = back + members.learn_outputs(states, after) / len(goals)
        back, keep = _windows(back), _windows(1 - gates)
        for t in range(WINDOW - 2, -1, -1):
            back[t] += keep[t + 1] * back[t + 1]
        back = _in_order(back, len(words))
        before = np.concatenate([h[None], states[:-1]])
        each = np.concatenate([back * (candidates - before) * gates * (1 - gates), back * gates], 1)
        for unit, errors in enumerate(np.ascontiguousarray(each.T)):
            gx[:, unit] = np.bincount(words, errors, len(gx))
        if members:
            members.learn_inputs(ids, each * len(goals))
        return g, states[-1]


class Members:
    """What the network knows of each single word, numbered class by class.

    ``inputs`` are added to the weights of a word's class when it is read; the
    last two rows are for the start of a document and for unknown words.
    ``outputs`` predict a word among those of its class; the last column is the
    bias.  Both learn by Adagrad, which suits words that are seldom seen."""

    def __init__(self, first: np.ndarray, w: np.ndarray, rate: float = 0.1):
        #: Where each class begins, and the end of the last.
        self.first, self.w, self.rate = first, w, rate
        self.seen = np.ones_like(w)
        self.inputs, self.outputs = self.split(w)
        self.seen_inputs, self.seen_outputs = self.split(self.seen)

    def split(self, w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        end = (int(self.first[-1]) + 2) * 2 * UNITS
        return w[:end].reshape(-1, 2 * UNITS), w[end:].reshape(-1, UNITS + 1)

    @staticmethod
    def untrained(share: np.ndarray) -> np.ndarray:
        """Weights that give each word its ``share`` (a natural log) of its class."""
        outputs = np.zeros((len(share), UNITS + 1), np.float32)
        outputs[:, -1] = share
        return np.concatenate([np.zeros((len(share) + 2) * 2 * UNITS, np.float32), outputs.ravel()])

    def by_class(self, ids: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """The words of each class of several words, and where ``ids`` has one of them."""
        order = np.argsort(ids, kind="stable")
        cuts = np.searchsorted(ids[order], self.first)
        for i in np.flatnonzero((np.diff(cuts) > 0) & (np.diff(self.first) > 1)):
            yield slice(self.first[i], self.first[i + 1]), order[cuts[i]:cuts[i + 1]]

    def within(self, states: np.ndarray, words: slice) -> np.ndarray:
        """(position, word): natural log of the probability of each of ``words`` in their class."""
        s = states @ self.outputs[words, :-1].T + self.outputs[words, -1]
        s -= s.max(1, keepdims=True)
        s -= np.log(np.exp(s).sum(1, keepdims=True))
        return s

    def score(self, states: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Natural log of each word's probability in its class; 0 for unknown words."""
        found = np.zeros(len(ids))
        for words, at in self.by_class(ids):
            found[at] = self.within(states[at], words)[np.arange(len(at)), ids[at] - words.start]
        return found

    def learn_outputs(self, states: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Returns the gradient of the summed loss by ``states``."""
        back = np.zeros_like(states)
        for words, at in self.by_class(ids):
            err = np.exp(self.within(states[at], words))
            err[np.arange(len(at)), ids[at] - words.start] -= 1
            back[at] = err @ self.outputs[words, :-1]
            self._step(self.outputs, self.seen_outputs, words, np.column_stack([err.T @ states[at], err.sum(0)]))
        return back

    def learn_inputs(self, ids: np.ndarray, errors: np.ndarray) -> None:
        rows, own = np.unique(ids, return_inverse=True)
        g = np.stack([np.bincount(own, e, len(rows)) for e in np.ascontiguousarray(errors.T)], 1)
        self._step(self.inputs, self.seen_inputs, rows, g)

    def _step(self, w: np.ndarray, seen: np.ndarray, rows: np.ndarray | slice, g: np.ndarray) -> None:
        seen[rows] += g * g
        w[rows] -= self.rate * g / np.sqrt(seen[rows])


class Trainer:
    """Adam over one stream of documents; the state goes on from step to step."""

    def __init__(self, net: Network, members: Members, rate: float = 0.01):
        self.net, self.members, self.rate, self.steps = net, members, rate, 0
        self.first, self.second = np.zeros_like(net.w), np.zeros_like(net.w)
        self.h = np.zeros(UNITS, net.w.dtype)

    def learn(self, words: np.ndarray, goals: np.ndarray, ids: np.ndarray, after: np.ndarray) -> None:
        # Little text is cut into shorter pieces, so that there are enough steps.
        size = min(STEP, max(10 * WINDOW, len(words) // 64))
        for at in range(0, len(words), size):
            some = slice(at, at + size)
            g, self.h = self.net.gradient(self.h, words[some], goals[some], self.members, ids[some], after[some])
            self.steps += 1
            self.first += 0.1 * (g - self.first)
            self.second += 0.01 * (g * g - self.second)
            self.net.w -= self.rate * (self.first / (1 - 0.9 ** self.steps)) / (
                np.sqrt(self.second / (1 - 0.99 ** self.steps)) + 1e-6)


def score(net: Network, members: Members, words: np.ndarray, goals: np.ndarray, ids: np.ndarray,
          after: np.ndarray) -> np.ndarray:
    """Natural log probability of each word ``after`` another; the state is carried through all of them.
    For words outside the vocabulary it is that of their class."""
    h, found = np.zeros(UNITS, net.w.dtype), np.empty(len(words))
    for at in range(0, len(words), STEP):
        some = slice(at, at + STEP)
        states = net.read(h, words[some], members.inputs[ids[some]])[2]
        found[some] = net.classes(states)[goals[some], np.arange(len(states))] + members.score(states, after[some])
        h = states[-1]
    return found


def _company(docs: DataFrame, known: dict[bytes, int]) -> np.ndarray:
    """How often each known word has each kind of neighbour before and after it, over all of ``docs``.

    The ``OWN_KINDS`` most frequent words are a kind each; all others share the
    rest, so a word of a small language has its neighbours counted as well."""
    shared = docs.sparkSession.sparkContext.broadcast(known)
    width = 2 * KINDS

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        get, end = shared.value.get, shared.value.get(END, -1)
        seen = np.zeros(len(shared.value) * width, np.int32)
        for batch in batches:
            for at in range(0, len(batch), 2048):
                words = [END]
                for text in batch["text"].iloc[at:at + 2048]:
                    words += tokens(text)
                ids = np.fromiter(map(get, words, repeat(-1)), np.int64, len(words))
                kind = np.where(ids < OWN_KINDS, ids, OWN_KINDS + ids % (KINDS - OWN_KINDS))
                some = (ids[1:] >= 0) & (ids[:-1] >= 0)
                np.add.at(seen, ids[1:][some] * width + kind[:-1][some], 1)
                # What follows an end is another document.
                some &= ids[:-1] != end
                np.add.at(seen, ids[:-1][some] * width + KINDS + kind[1:][some], 1)
        pairs = np.flatnonzero(seen)
        for at in range(0, len(pairs), 500_000):
            some = pairs[at:at + 500_000]
            yield pd.DataFrame({"pair": some.astype(np.int32), "c": seen[some]})

    pairs = (docs.select("text").mapInPandas(count, "pair int, c int").groupBy("pair")
             .agg(F.sum("c").cast("float").alias("c")).toArrow())
    company = np.zeros(len(known) * width, np.float32)
    company[pairs["pair"].to_numpy()] = pairs["c"].to_numpy()
    return company.reshape(-1, width)


def _classes(docs: DataFrame, known: dict[bytes, int]) -> np.ndarray:
    """The class of each known word, by the words that stand next to it and by how frequent it is."""
    company = np.sqrt(_company(docs, known))
    seen = company.any(1)
    company /= np.maximum(np.linalg.norm(company, axis=1, keepdims=True), 1e-9)
    if not len(known):
        return np.zeros(0, np.int64)
    centres = cluster(company[seen], COMPANIES - 1) if seen.any() else company[:1]
    # Words that only ever stand next to unknown ones keep a company of their own.
    kind = np.where(seen, (company @ centres.T).argmax(1), len(centres))
    # Words are numbered from the most frequent on, and so are those of one company.
    order = np.argsort(kind, kind="stable")
    turn = np.empty_like(kind)
    turn[order] = np.arange(len(kind)) - np.searchsorted(kind[order], kind[order])
    return np.unique(kind * len(kind) + turn // CLASS_WORDS, return_inverse=True)[1]


def _slices(w: np.ndarray, n: int) -> pd.DataFrame:
    """``w`` times ``n`` in ``SLICES`` rows."""
    parts = np.array_split(w * np.float32(n), SLICES)
    return pd.DataFrame({"part": range(SLICES), "w": [p.tobytes() for p in parts], "n": n})


def _summed(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each ``part`` with the sums of its weights ``w`` and counts ``n``."""
    w, n = {}, Counter()
    for batch in batches:
        for part, some, count in zip(batch["part"], batch["w"], batch["n"]):
            w[part] = w.get(part, 0.0) + np.frombuffer(some, np.float32).astype(float)
            n[part] += count
    for part, total in w.items():
        yield pd.DataFrame({"part": [part], "w": [total.astype(np.float32).tobytes()], "n": [n[part]]})


def score_documents(train_docs: DataFrame, docs: DataFrame) -> DataFrame:
    """Learns from ``train_docs`` and returns for every row of ``docs``:
    ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (those that occur
    in training), ``train_tokens``, ``base_score`` (by smoothed word counts) and
    ``score`` (by the network), both log10 probabilities of the whole text.

    A NULL text is an empty one, so it is only an end."""
    spark = docs.sparkSession
    counts = materialize(count_words(train_docs))
    n_train, n_words = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count(F.lit(1))).first()
    top = counts.orderBy(F.desc("c"), "word").limit(VOCABULARY).collect()
    group = _classes(train_docs, {bytes(r.word): i for i, r in enumerate(top)})
    # From here on, words are numbered class by class.
    order = np.argsort(group, kind="stable")
    group, top = group[order], [top[i] for i in order]
    known = {bytes(r.word): i for i, r in enumerate(top)}
    c = np.array([r.c for r in top], float)
    rare = int(group.max(initial=-1)) + 1
    first = np.searchsorted(group, np.arange(rare + 1))
    # The words outside the vocabulary, unseen ones too, share the last class.
    mass = np.bincount(group, c + 0.5, rare + 1) if len(c) else np.zeros(1)
    rare_mass = float(n_train - c.sum() + 0.5 * (n_words - len(c) + 1))
    mass[rare] = rare_mass
    base_mass = n_train + 0.5 * (n_words + 1)
    base = np.log10((c + 0.5) / base_mass)
    # What is read is a class, the class of the words outside the vocabulary or the start of a document.
    start = rare + 1
    shape = (start + 1, rare + 1)
    goals, inputs = np.append(group, rare), np.concatenate([group, [start, rare]])
    weights = np.concatenate([Network(*shape, prior=mass / mass.sum()).w, Members.untrained(np.log((c + 0.5) / mass[group]))])
    own = Network(*shape, prior=mass).w.size
    shared = spark.sparkContext.broadcast((known, inputs, goals, base))

    def indexed(texts: Iterable[str | None]) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
        """The words of all texts, one after the other, their numbers (unknown
        ones: -1), the numbers before each (the start: -2), and where the texts begin."""
        words, begin = [], []
        for text in texts:
            begin.append(len(words))
            words += tokens(text)
        ids = np.fromiter(map(shared.value[0].get, words, repeat(-1)), np.int64, len(words))
        read = np.roll(ids, 1)
        read[begin] = -2
        return words, ids, read, np.array(begin)

    for turn in range(PASSES):
        so_far = spark.sparkContext.broadcast(weights)

        def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            w, n = so_far.value.copy(), 0
            _, inputs, goals, _ = shared.value
            trainer = Trainer(Network(*shape, w=w[:own]), Members(first, w[own:]))
            for batch in batches:
                for at in range(0, len(batch), 2048):
                    _, ids, read, _ = indexed(batch["text"].iloc[at:at + 2048])
                    trainer.learn(inputs[read], goals[ids], read, ids)
                    n += len(ids)
            if n:
                yield _slices(w, n)

        part = train_docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(PASSES)) == turn).select("text")
        kind = "part int, w binary, n long"
        sums = (part.coalesce(max(1, n_train // TASK_WORDS)).mapInPandas(learn, kind)
                .repartition(16, "part").mapInPandas(_summed, kind).collect())
        if sums:
            weights = np.concatenate([np.frombuffer(r.w, np.float32) / np.float32(r.n) for r in sorted(sums)])
    final = spark.sparkContext.broadcast(weights)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, inputs, goals, base = shared.value
        net, members = Network(*shape, w=final.value[:own]), Members(first, final.value[own:])
        base = np.append(base, 0.0)
        for batch in batches:
            for at in range(0, len(batch), 2048):
                some = batch.slice(at, 2048)
                words, ids, read, begin = indexed(some["text"].to_pylist())
                found = score(net, members, inputs[read], goals[ids], read, ids) / np.log(10)
                other = np.flatnonzero(ids < 0)
                n_tokens = np.diff(begin, append=len(ids))
                ends = np.searchsorted(other, [*begin, len(ids)])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": some["doc_id"], "n_tokens": n_tokens, "in_vocabulary": n_tokens - np.diff(ends),
                    "base": np.add.reduceat(base[ids], begin), "model": np.add.reduceat(found, begin),
                    "others": pa.ListArray.from_arrays(
                        pa.array(ends, pa.int32()), pa.array([words[i] for i in other.tolist()], pa.binary()))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", "text").mapInArrow(
        measure, f"doc_id {kind}, n_tokens long, in_vocabulary long, base double, model double, others array<binary>")
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()))
    seen = F.coalesce("c", F.lit(0))
    others = (scored.select("row", F.explode("others").alias("word")).join(counts.hint("shuffle_hash"), "word", "left").groupBy("row").agg(
        F.sum((seen > 0).cast("long")).alias("known"), F.count(F.lit(1)).alias("n"), F.sum(F.log10(seen + 0.5)).alias("log")))
    def rest(mass: float):
        return F.coalesce(F.col("log") - F.col("n") * float(np.log10(mass)), F.lit(0.0))
    return scored.join(others, "row", "left").select(
        "doc_id", "n_tokens", (F.col("in_vocabulary") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(int(n_train)).cast("long").alias("train_tokens"), (F.col("base") + rest(base_mass)).alias("base_score"),
        (F.col("model") + rest(rare_mass)).alias("score"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Learns from four folds in five and scores all documents."""
    docs = read_documents(spark, folder)
    fold = remainder(F.col("doc_id"), 5)
    return score_documents(docs.filter(fold != 1), docs).withColumn("held_out", fold == 1)
