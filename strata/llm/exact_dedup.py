"""Exact duplicates by deterministic block naming.

Every text is cut into blocks of a fixed number of bytes.  The distinct blocks
of the corpus are sorted and numbered, so each has an integer name of its own.
Adjacent names of a document are then named in pairs, over and over, until one
name is left; two documents with the same last name after the same number of
rounds hold the same text, without any chance of a collision.

Blocks travel once, and only distinct ones; from then on only integers move.  A
document finds the names of its blocks through a 64-bit key.  That every key
stands for one block is checked on the blocks themselves, and a clash moves all
keys to the next seed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.text import fold_case, read_documents
from strata.operators.ranking import number_rows
from strata.session import materialize

BLOCK_BYTES = 8192


def seeded_key(block: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), block)


def _blocks(data: Column, size: int) -> Column:
    """The fixed-size blocks of a binary column; an empty text is one empty block."""
    last = F.greatest(F.octet_length(data) - 1, F.lit(0))
    starts = F.sequence(F.lit(0), F.floor(last / size).cast("int"))
    return F.transform(starts, lambda i: F.substring(data, i * size + 1, F.lit(size)))


def _named(parts: DataFrame, key: list[str]) -> DataFrame:
    """``parts`` with the number of each row's ``key`` among the sorted distinct keys."""
    names = number_rows(parts.select(*key).distinct(), [F.col(k) for k in key], "name")
    return parts.join(names, key)


def name_documents(docs: DataFrame, text: str = "text", block_bytes: int = BLOCK_BYTES,
                   block_key: Callable[[Column, int], Column] = seeded_key) -> DataFrame:
    """``docs`` without ``text``, plus ``text_sha256`` and the identity of the
    text: ``rounds`` and ``name`` are equal exactly where the texts are."""
    data = F.coalesce(F.col(text), F.lit("")).cast("binary")
    seed = 0
    while True:
        # The row numbers are fixed by writing them down together with the keys.
        heads = materialize(docs.select(
            *[c for c in docs.columns if c != text],
            F.sha2(data, 256).alias("text_sha256"),
            F.transform(_blocks(data, block_bytes), lambda b: block_key(b, seed)).alias("keys"),
            F.monotonically_increasing_id().alias("row")))
        distinct = docs.select(F.explode(_blocks(data, block_bytes)).alias("block")).distinct()
        clashes = distinct.groupBy(block_key(F.col("block"), seed).alias("key")).count().filter("count > 1")
        if clashes.isEmpty():
            break
        seed += 1
    parts = _named(heads.select("row", F.posexplode("keys").alias("at", "key")), ["key"])
    rest = materialize(parts.select("row", "at", "name", F.lit(0).alias("rounds")))
    sizes = heads.select("row", F.size("keys").alias("left"))
    done = rest.join(sizes.filter("left = 1"), "row").select("row", "rounds", "name")
    rest = rest.join(sizes.filter("left > 1"), "row")
    rounds = 0
    while not rest.isEmpty():
        rounds += 1
        # An odd last name pairs with 0, which names nothing.
        pairs = (rest.groupBy("row", "left", F.floor(F.col("at") / 2).alias("at"))
                 .agg(F.max(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("first"),
                      F.coalesce(F.max(F.when(F.col("at") % 2 == 1, F.col("name"))), F.lit(0)).alias("second")))
        pairs = materialize(_named(materialize(pairs), ["first", "second"]).select(
            "row", "at", "name", F.lit(rounds).alias("rounds"), F.ceil(F.col("left") / 2).alias("left")))
        done = done.unionByName(pairs.filter("left = 1").select("row", "rounds", "name"))
        rest = pairs.filter("left > 1")
    return heads.drop("keys").join(done, "row").drop("row")


def exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES,
                     block_key: Callable[[Column, int], Column] = seeded_key) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``keep_id`` (the largest
    ``doc_id`` with the same text after lower-casing A-Z), ``group_size``,
    ``kept`` and ``text_sha256``.

    A NULL text counts as empty.  A NULL id is never the one to keep unless its
    whole group has none; rows that repeat the kept id are all ``kept``.
    """
    texts = docs.select("doc_id", fold_case(F.coalesce("text", F.lit(""))).alias("text"))
    named = materialize(name_documents(texts, block_bytes=block_bytes, block_key=block_key))
    groups = named.groupBy("rounds", "name").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return named.join(groups, ["rounds", "name"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256")


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    return exact_duplicates(read_documents(spark, folder))
