"""From raw documents to a tokenised training mix.

Each stage takes the documents that the one before it kept.  Toxic documents go
first, then exact and near copies; what is left is mixed to the sources' target
weights and encoded.  Stages decide on rows, not on ids: a document without an id,
or with that of another, is one like all others.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm import bpe, exact_dedup, near_dedup, source_mix, toxicity
from strata.llm.source_mix import ROW
from strata.llm.text import read_documents
from strata.operators.joins import bounded_broadcast
from strata.session import checkpoint_dir, materialize

FILE, SLOT, START = "__file", "__slot", "__start"


def _by_place(docs: DataFrame) -> DataFrame:
    """``docs`` with ``ROW`` from each row's place: its file's among all files and its own in the file."""
    at = docs.select("*", F.col("_metadata.file_path").alias(FILE), F.col("_metadata.row_index").alias(ROW))
    # One short row per file, as the session's own list of files has.
    files = at.select(FILE).distinct().withColumn("__file_no", F.row_number().over(Window.orderBy(FILE)).cast("long"))
    return (at.join(F.broadcast(materialize(files)), FILE)
            .withColumn(ROW, F.shiftleft("__file_no", 40) + F.col(ROW)).drop(FILE, "__file_no"))


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with ``ROW``, a number of its own for each row that stays the same whenever it is
    read.  Documents that are not simply the rows of Parquet files are written down first."""
    try:
        rows = _by_place(docs)
        if rows.groupBy(ROW).count().filter("count > 1").isEmpty():
            return rows
    except AnalysisException:  # no files behind the documents
        pass
    path = f"{checkpoint_dir(spark)}/rows-{uuid.uuid4()}"
    docs.write.parquet(path)
    return _by_place(spark.read.schema(docs.schema).parquet(path))


def _by_row(rows: DataFrame) -> DataFrame:
    """The documents with their rows' numbers for ids, which may be missing or repeated."""
    return rows.withColumn("doc_id", F.col(ROW)).drop(ROW)


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """``rows`` but those whose ``ROW`` is in ``dropped``.  Texts stay where they are if few go."""
    return rows.join(bounded_broadcast(materialize(dropped.select(ROW))), ROW, "left_anti").drop(ROW)


def _one_of_each(rows: DataFrame, groups: DataFrame, chosen: Column) -> DataFrame:
    """``rows`` with only the ``chosen`` one of each group; ``groups`` has ``ROW`` and ``group`` for all."""
    groups = materialize(groups)
    members = groups.join(groups.groupBy("group").count().filter("count > 1").select("group"), "group")
    members = materialize(members.join(rows.select(ROW, "doc_id"), ROW))
    kept = members.groupBy("group").agg(chosen.alias(ROW)).select(ROW)
    return _without(rows, members.join(kept, ROW, "left_anti"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Learns from all labelled documents and keeps those that are not rejected."""
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    rows = _numbered(spark, docs)
    scores = toxicity.score_toxicity(_by_row(rows), model)
    rejected = scores.filter(F.col("score") >= toxicity.TOXIC_FROM).select(F.col("doc_id").alias(ROW))
    return _without(rows, rejected).select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each text, that with the largest id."""
    rows = _numbered(spark, docs)
    groups = exact_dedup.exact_duplicates(_by_row(rows)).select(
        F.col("doc_id").alias(ROW), F.col("keep_id").alias("group"))
    return _one_of_each(rows, groups, F.max_by(ROW, F.struct("doc_id", ROW))).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each group of linked texts, that with the smallest id."""
    rows = _numbered(spark, docs)
    groups = near_dedup.near_duplicates(_by_row(rows)).select(
        F.col("doc_id").alias(ROW), F.col("component_id").alias("group"))
    first = F.min_by(ROW, F.struct(F.col("doc_id").isNull(), "doc_id", ROW))
    return _one_of_each(rows, groups, first).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as often as the mix takes it, to the nearest whole number, in the order of
    the schedule: any stretch of the result holds the sources close to their weights."""
    rows = _numbered(spark, docs)
    copies = materialize(source_mix.scheduled_copies(rows).select(
        ROW, F.col("slot").alias(SLOT), F.col("start").alias(START)))
    return (rows.join(copies, ROW).repartitionByRange(SLOT, START).sortWithinPartitions(SLOT, START, ROW)
            .select(*docs.columns))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id`` and the ``ids`` of its tokens."""
    return bpe.encode_documents(docs, bpe.tokenizer_file()).select("doc_id", "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies the stages to the documents; each writes its result to the shared checkpoint folder."""
    docs = read_documents(spark, sf_dir)
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
