"""Exact top-k search by inner product over a bit-sliced index.

Each block of rows stores the leading binary digits of every component as bitmaps, one for each
digit, with one bit for each row.  A query adds these slices, shifted by the digits of its own
components, so that some hundred bitmap operations give the rough scores of all rows of a
block at once, again as slices.  The best rows are picked from the most significant slice
downward.  Their exact scores set a limit, and every row whose rough score can still reach
it is scored exactly too.  The smallest ids win ties.

Vectors that are NULL or hold a NULL or a value that is not finite take no part; shorter
vectors count as filled up with zeros.  Ids may repeat: every row is a candidate for all
others.  An empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.session import materialize

ROWS = 1 << 14  # rows of a block, which a task adds up at once
QUERIES = 1 << 11  # queries that a task puts to its block
DIGITS = 5  # leading digits of each component that are added as slices
SCALE = 256


def quantised(vector: Column) -> Column:
    return F.transform(vector, lambda x: F.floor(SCALE * x.cast("double")))


def is_finite(vector: Column) -> Column:
    """False for a NULL vector, and for one with a NULL, infinite or undefined component."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))), F.lit(False))


def _matrix(vectors: pa.ChunkedArray, width: int = 0) -> np.ndarray:
    vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), max(width, sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _bitmaps(bits: np.ndarray) -> np.ndarray:
    """Packs the last axis, one value a row, into 64-bit words."""
    packed = np.packbits(bits, axis=-1, bitorder="little")
    filled = np.pad(packed, [(0, 0)] * (bits.ndim - 1) + [(0, -packed.shape[-1] % 8)])
    return np.ascontiguousarray(filled).view(np.uint64)


def _slice_block(rows: pa.Table) -> pa.Table:
    """The index of one block; its rows are in the order of their ids."""
    rows = rows.sort_by([("id", "ascending"), ("row", "ascending")])
    values = _matrix(rows["vector"])
    least = values.min(axis=0, initial=np.iinfo(np.int64).max)
    values = (values - least).T
    step = max(int(values.max(initial=0)).bit_length() - DIGITS, 0)
    slices = np.stack([_bitmaps((values >> step + d & 1).astype(np.uint8)) for d in range(DIGITS)], axis=1)
    rest = (values & (1 << step) - 1) - ((1 << step) - 1) / 2
    return pa.table({"block": rows["block"][:1], "ids": [rows["id"].to_pylist()], "rows": [rows["row"].to_pylist()],
                     "least": [least.tolist()], "values": [values.tobytes()], "slices": [slices.tobytes()],
                     "step": pa.array([step], pa.int32()), "rest": [float(np.sqrt((rest ** 2).sum(axis=0).max(initial=0)))]})


def build_index(vectors: DataFrame) -> DataFrame:
    """One row for each block of ``vectors``, which has ``row`` (a number of its own for each
    row), ``id``, ``vector`` (whole numbers) and ``block``."""
    return vectors.groupBy("block").applyInArrow(
        lambda rows: _slice_block(rows), "block int, ids array<long>, rows array<long>, least array<long>, values binary, "
        "slices binary, step int, rest double")


def add_slices(columns: list[np.ndarray]) -> list[np.ndarray]:
    """Adds bitmaps up: ``columns[d]`` stacks all that count 2**d, and the result has one for each digit."""
    total, carried, d = [], [], 0
    while d < len(columns) or carried:
        stack = np.concatenate([c for c in ([columns[d]] if d < len(columns) else []) + carried])
        carried = []
        while len(stack) > 1:
            n = len(stack) // 3
            if n:  # three bitmaps become their sum and a carry
                a, b, c = stack[:n], stack[n:2 * n], stack[2 * n:3 * n]
                ab = a ^ b
                carried.append(a & b | ab & c)
                stack = np.concatenate([ab ^ c, stack[3 * n:]])
            else:
                carried.append(stack[:1] & stack[1:])
                stack = stack[:1] ^ stack[1:]
        total.append(stack[0] if len(stack) else np.zeros(stack.shape[1], np.uint64))
        d += 1
    return total


def _positions(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def rows_from(score: list[np.ndarray], rows: np.ndarray, limit: int) -> np.ndarray:
    """Positions of those of ``rows`` that score ``limit`` or more."""
    if limit <= 0:
        return _positions(rows)
    if limit >> len(score):
        return _positions(np.zeros_like(rows))
    above, even = np.zeros_like(rows), rows
    for d in reversed(range(len(score))):
        if limit >> d & 1:
            even = even & score[d]
        else:
            above, even = above | even & score[d], even & ~score[d]
    return _positions(above | even)


def top_rows(score: list[np.ndarray], rows: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores among the ``rows`` of a bitmap, the first ones of equal scores."""
    sure, open_ = np.zeros_like(rows), rows
    for bits in reversed(score):
        high = open_ & bits
        n = int(np.bitwise_count(high).sum())
        if n >= k:
            open_ = high
        else:
            sure, open_, k = sure | high, open_ & ~bits, k - n
    return np.concatenate([_positions(sure), _positions(open_)[:k]])


class Block:
    """A block's slices, and their complements for components that a query subtracts."""

    def __init__(self, index: dict):
        self.ids, self.rows = np.array(index["ids"], np.int64), np.array(index["rows"], np.int64)
        self.step, self.rest, least = index["step"], index["rest"], np.array(index["least"], np.int64)
        self.width, self.rough = len(least), least + ((1 << self.step) - 1) / 2
        self.vectors = np.ascontiguousarray(np.frombuffer(index["values"], np.int64).reshape(self.width, -1).T) + least
        self.everyone = _bitmaps(np.ones(len(self.ids), np.uint8))
        slices = np.frombuffer(index["slices"], np.uint64).reshape(-1, len(self.everyone))
        self.slices = np.concatenate([slices, ~slices])
        self.place = {row: i for i, row in enumerate(index["rows"])}

    def scores(self, query: np.ndarray) -> tuple[list[np.ndarray], float]:
        """Slices of the rough scores of all rows, in units of ``2**step``, and the score that 0 stands for."""
        base = float(query @ self.rough)
        # Each component as a sum of few powers of two, some of them negative.
        size = np.abs(query)
        triple = 3 * size
        parts = []
        for d in range(1, int(triple.max(initial=0)).bit_length()):
            for digits, sign in ((triple & ~size, 1), (size & ~triple, -1)):
                at = np.flatnonzero(digits >> d & 1)
                down = np.sign(query[at]) * sign < 0
                parts.append((d - 1, DIGITS * (at + self.width * down)))
                base -= int(down.sum()) * ((1 << DIGITS) - 1 << d - 1 + self.step)
        columns = []
        for d in range(max((shift for shift, _ in parts), default=0) + DIGITS):
            at = [at + d - shift for shift, at in parts if 0 <= d - shift < DIGITS]
            columns.append(self.slices[np.concatenate(at) if at else np.zeros(0, np.int64)])
        return add_slices(columns), base

    def best(self, query: np.ndarray, row: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and scores of the ``k`` best rows other than ``row``."""
        rows = self.everyone.copy()
        if row in self.place:
            at = self.place[row]
            rows[at // 64] &= ~np.uint64(1 << at % 64)
        rough, base = self.scores(query)
        least = (self.vectors[top_rows(rough, rows, k)] @ query).min(initial=np.iinfo(np.int64).max)
        reach = float(np.sqrt((query.astype(float) ** 2).sum())) * self.rest
        at = rows_from(rough, rows, int((least - reach - base) // (1 << self.step)) - 1)
        score = self.vectors[at] @ query
        first = np.lexsort((at, -score))[:k]
        return at[first], score[first]


def _search(index: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    found = {"query_row": [], "query_id": [], "id": [], "row": [], "score": []}
    if len(index) and len(queries):
        block = Block(index.to_pylist()[0])
        vectors = _matrix(queries["vector"], block.width)[:, :block.width]
        for row, query_id, vector in zip(queries["row"].to_pylist(), queries["id"].to_pylist(), vectors):
            at, score = block.best(vector, row, k)
            found["query_row"].append(np.full(len(at), row))
            found["query_id"] += [query_id] * len(at)
            found["id"].append(block.ids[at])
            found["row"].append(block.rows[at])
            found["score"].append(score)
    return pa.table({n: pa.array(v if n == "query_id" else np.concatenate([np.zeros(0, np.int64), *v]), pa.int64())
                     for n, v in found.items()})


def search(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of ``index`` with the highest inner product for each of ``queries`` (``row``,
    ``id``, ``vector``), but for the query's own row: ``query_id``, ``rank``, ``id`` and ``score``.

    Packs of queries meet blocks of rows, and only ``k`` rows for each query leave a block."""
    packs = -(-queries.count() // QUERIES)
    blocks = index.select("block").distinct().count()
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(max(n, 1) - 1)))
    left = index.withColumn("pack", each(packs)).groupBy("block", "pack")
    right = queries.withColumn("pack", F.pmod(F.hash("row"), F.lit(max(packs, 1)))).withColumn("block", each(blocks))
    found = left.cogroup(right.groupBy("block", "pack")).applyInArrow(
        lambda a, b: _search(a, b, k), "query_row long, query_id long, id long, row long, score long")
    place = Window.partitionBy("query_row").orderBy(F.desc("score"), "id", "row")
    return (found.withColumn("rank", F.row_number().over(place)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """``search`` for those of ``vectors`` (``id``, ``vector``) that ``is_query`` picks, among all."""
    usable = vectors.filter(is_finite(F.col("vector"))).select("id", quantised(F.col("vector")).alias("vector"))
    blocks = max(-(-usable.count() // ROWS), 1)
    placed = materialize(usable.repartition(blocks).select(
        F.monotonically_increasing_id().alias("row"), F.spark_partition_id().alias("block"), "id", "vector"))
    return search(materialize(build_index(placed)), placed.filter(is_query), k)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five embeddings nearest to every one whose id is divisible by 50."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select(
        F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest_vectors(vectors, F.col("id") % 50 == 0, 5).withColumnRenamed("id", "vec_id")
