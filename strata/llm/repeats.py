"""Removing long passages that occur more than once in a corpus.

A byte goes if some window of 400 bytes around it also starts anywhere else.
Sorting every suffix of a corpus would show all such windows as neighbours; here
only windows that can be equal ever meet.  Every window is known by its anchor,
the stretch inside it with the smallest hash, and equal windows have equal
anchors.  Neighbouring windows with one anchor travel as one row (about one row
for 150 bytes of text):

1. rows whose whole stretch occurs again are repeated throughout, which settles
   the inside of every copy;
2. where an anchor occurs again but the stretch does not, as at the ends of a
   copied passage, runs of eight windows are compared in the same way: by the core
   that all eight share, then by the whole run;
3. the few runs that are still open are compared window by window.

One witness of every repeated stretch or run goes on to the next step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.hashing import Stretches
from strata.llm.text import read_documents
from strata.session import materialize

WINDOW = 400
#: Windows compared as one in the second step.
RUN = 8
CHUNK = 1 << 22
ROWS_AT_ONCE, BYTES_AT_ONCE = 50_000, 1 << 18


def anchored(data: np.ndarray, ends: np.ndarray, window: int) -> np.ndarray:
    """Rows of (text, anchor, stretch, first, last, at) for texts that lie one
    after the other in ``data``, each of ``window`` bytes at least: the hash of the
    anchor shared by the windows that start at ``first`` to ``last``, that of all
    their bytes, and where the anchor is.  Positions count from the text's start."""
    begins = np.append(0, ends[:-1])
    across = np.zeros(len(data) + 1, np.int8)
    across[ends - window + 1] += 1
    across[ends] -= 1
    across = np.cumsum(across, dtype=np.int8).astype(bool)
    size = max(1, window // 4)
    width = window - size + 1
    rows = []
    for at in range(0, len(data) - window + 1, CHUNK):
        part = data[at:at + CHUNK + window - 1]
        hashed = Stretches(part)
        n = len(part) - size + 1
        grams = hashed.hashes(slice(0, n), slice(size, size + n))
        low = np.uint64((1 << 24) - 1)
        keys = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
        keys[:n] = grams & ~low | np.arange(n, dtype=np.uint64)
        blocks = keys.reshape(-1, width)
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()
        behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        anchor = (np.minimum(behind[:n - width + 1], ahead[width - 1:n]) & low).astype(np.int64)
        anchor[across[at:at + len(anchor)]] = -1
        first = np.flatnonzero(np.diff(anchor, prepend=-2))
        last = np.append(first[1:] - 1, len(anchor) - 1)
        inside = anchor[first] >= 0
        first, last = first[inside], last[inside]
        text = np.searchsorted(begins, first + at, "right") - 1
        moved = at - begins[text]
        rows.append(np.column_stack([text, grams[anchor[first]].view(np.int64), hashed.hashes(first, last + window).view(np.int64),
                                     first + moved, last + moved, anchor[first] + moved]))
    return np.concatenate(rows)


def runs(data: np.ndarray, ends: np.ndarray, ranges: np.ndarray, window: int, run: int) -> np.ndarray:
    """Rows of (text, anchor, first, last, skipped, left, right) for runs of ``run``
    windows that cover ``ranges`` (text, first, last, at), counted from each anchor.

    ``anchor`` is the hash of the core that all windows of the run share; ``left``
    and ``right`` are the bytes before and after it, nearest in the lowest bits.
    At the ends of a text a run has fewer windows; ``skipped`` are missing in front."""
    begins = np.append(0, ends[:-1])
    text, first, last, at = ranges.T
    front = first - (first - at) % run
    times = (last - front) // run + 1
    step = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    starts, one = np.unique(np.repeat(front + begins[text], times) + step * run, return_index=True)
    text = np.repeat(text, times)[one]
    core = Stretches(data).hashes(starts + run - 1, starts + window)
    around = np.pad(data, run - 1)
    left, right = np.zeros_like(starts), np.zeros_like(starts)
    for i in range(run - 1):
        left = left << 8 | around[starts + run - 1 + i]
        right |= around[starts + run - 1 + window + i].astype(np.int64) << 8 * i
    first, last = np.maximum(starts, begins[text]), np.minimum(starts + run - 1, ends[text] - window)
    return np.column_stack([text, core.view(np.int64), first - begins[text], last - begins[text], first - starts, left, right])


def _by_text(batches: Iterator[pd.DataFrame], find: Callable[..., np.ndarray], columns: list[str]) -> Iterator[pd.DataFrame]:
    """What ``find`` returns for the texts of ``batches``, short ones taken together,
    with each text's ``row`` and ``size`` in place of its number."""
    for batch in batches:
        for _, some in batch.groupby(batch["size"].cumsum() // BYTES_AT_ONCE):
            found = find(np.frombuffer(b"".join(some["data"]), np.uint8), some["size"].to_numpy().cumsum(), some)
            for at in range(0, len(found), ROWS_AT_ONCE):
                part = found[at:at + ROWS_AT_ONCE]
                yield pd.DataFrame(part[:, 1:], columns=columns).assign(
                    row=some["row"].to_numpy()[part[:, 0]], size=some["size"].to_numpy()[part[:, 0]])


def _settled(parts: DataFrame, place: list[str]) -> tuple[DataFrame, DataFrame]:
    """The ``parts`` whose whole stretch occurs again, and for every anchor with
    several stretches one witness of each."""
    again = parts.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    parts = materialize(parts.join(again, "anchor", "left_semi"))
    kinds = materialize(parts.groupBy("anchor", "stretch").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct(*place)).alias("witness")))
    whole = parts.join(kinds.filter("n > 1"), ["anchor", "stretch"], "left_semi").select("row", "size", "first", "last")
    several = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).filter("kinds > 1")
    return whole, kinds.join(several, "anchor", "left_semi").select("anchor", "witness.*")


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``kept`` (the bytes left), ``n_removed`` and
    ``n_spans`` (runs of removed bytes) for every row of ``docs``.

    All copies of a repeated passage go, wherever they stand.  A NULL text is an
    empty one; rows that repeat others repeat all their windows."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    texts = docs.select("doc_id", text.alias("data"), F.xxhash64("doc_id", "text").alias("row"),
                        F.octet_length(text).alias("size"))

    def stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _by_text(batches, lambda data, ends, _: anchored(data, ends, window), ["anchor", "stretch", "first", "last", "at"])

    parts = texts.filter(F.col("size") >= window).select("row", "size", "data").mapInPandas(
        stretches, "row long, size long, anchor long, stretch long, first long, last long, at long")
    whole, doubtful = _settled(parts, ["row", "size", "first", "last", "at"])

    run = min(RUN, window)

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def find(data: np.ndarray, ends: np.ndarray, some: pd.DataFrame) -> np.ndarray:
            ranges = [(i, r["first"], r["last"], r["at"]) for i, of_text in enumerate(some["ranges"]) for r in of_text]
            return runs(data, ends, np.array(ranges), window, run)
        return _by_text(batches, find, ["anchor", "first", "last", "skipped", "left", "right"])

    ranges = doubtful.groupBy("row", "size").agg(F.collect_list(F.struct("first", "last", "at")).alias("ranges"))
    split_up = texts.join(ranges, ["row", "size"]).mapInPandas(
        split, "row long, size long, anchor long, first long, last long, skipped long, left long, right long")
    split_up = split_up.withColumn("stretch", F.xxhash64("left", "right", "skipped", F.col("last") - F.col("first")))
    whole_runs, open_runs = _settled(split_up, ["row", "size", "first", "last", "skipped", "left", "right"])
    # A window of a run is the core with some bytes of either side.
    windows = open_runs.withColumn("i", F.explode(F.sequence("skipped", F.expr("skipped + last - first")))).select(
        "row", "size", (F.col("first") - F.col("skipped") + F.col("i")).alias("first"), "anchor", "i",
        F.expr(f"left & (shiftleft(1L, int(8 * ({run - 1} - i))) - 1)").alias("before"),
        F.expr("right & (shiftleft(1L, int(8 * i)) - 1)").alias("after"))
    same = ["anchor", "i", "before", "after"]
    equal = windows.groupBy(*same).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    single = windows.join(equal, same, "left_semi").select("row", "size", "first", F.col("first").alias("last"))
    whole = whole.unionByName(whole_runs).unionByName(single)
    gone = (whole.groupBy("row", "size")
            .agg(F.collect_set(F.struct("first", "last")).alias("gone")))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for data, gone in zip(batch["data"], batch["gone"]):
                if gone is None or not len(gone):
                    rows.append((data, 0, 0))
                    continue
                edges = np.zeros(len(data) + 1, np.int64)
                np.add.at(edges, [g["first"] for g in gone], 1)
                np.add.at(edges, [g["last"] + window for g in gone], -1)
                keep = np.cumsum(edges[:-1]) == 0
                spans = int((~keep[:1]).sum() + (keep[:-1] & ~keep[1:]).sum())
                rows.append((np.frombuffer(data, np.uint8)[keep].tobytes(), int((~keep).sum()), spans))
            yield pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans"]).assign(
                doc_id=batch["doc_id"].array, n_bytes=batch["size"].array)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.join(gone, ["row", "size"], "left").select("doc_id", "size", "data", "gone").mapInPandas(
        cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    left = remove_repeats(read_documents(spark, folder))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
