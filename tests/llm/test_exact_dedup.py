from __future__ import annotations

import hashlib
import string

from pyspark.sql import functions as F

from strata.llm.exact_dedup import exact_duplicates, seeded_key
from tests.llm.rows import SCHEMA, documents

TEXTS = ["Same text", "same TEXT", "", None, "é", "É", "ab" * 40, "ab" * 40 + "c", "AB" * 40, " same text",
         "abcdefghijklmnopq", "ijklmnopabcdefghq", "x" * 16, "x" * 8, "x" * 24, "X" * 24]


def fold(t):
    return (t or "").translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))


def expected(texts):
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(fold(t), []).append(i)
    return {(i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest())
            for t, g in groups.items() for i in g}


def test_groups_match_plain_grouping(spark):
    got = exact_duplicates(documents(spark, TEXTS), block_bytes=8)
    assert {tuple(r) for r in got.collect()} == expected(TEXTS)


def test_clashing_block_keys_move_to_the_next_seed(spark):
    def weak(block, seed):
        return F.when(F.lit(seed == 0), F.octet_length(block).cast("long")).otherwise(seeded_key(block, seed))

    got = exact_duplicates(documents(spark, TEXTS), block_bytes=8, block_key=weak)
    assert {tuple(r) for r in got.collect()} == expected(TEXTS)


def test_empty_table_null_and_repeated_ids_and_clashing_columns(spark):
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, "a"), (1, "a"), (1, "a"), (None, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("name", F.lit(1)).withColumn("row", F.lit(2))
    got = sorted((r.doc_id or -1, r.keep_id or -1, r.group_size, r.kept) for r in exact_duplicates(docs).collect())
    assert got == [(-1, -1, 1, True), (-1, 1, 3, False), (1, 1, 3, True), (1, 1, 3, True)]
