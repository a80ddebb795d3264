"""Generic data-quality operators: filters, counts, profiles and link checks."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.text import col_of, whole_word


def null_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL (blank strings are not NULL)."""
    return df.filter(F.col(column).isNull())


def word_rows(df: DataFrame, column: str, word: str) -> DataFrame:
    """Rows whose text contains ``word`` as a whole word, case ignored."""
    return df.filter(whole_word(column, word))


def leading_space_values(df: DataFrame, column: str, trailing: bool = False) -> DataFrame:
    """The trimmed form of values that differ from it.

    Trailing spaces are ignored in the comparison unless ``trailing``, so by
    default only values with leading spaces are reported."""
    c = F.col(column)
    differs = (c != F.trim(c)) if trailing else (F.rtrim(c) != F.trim(c))
    return df.filter(differs).select(F.trim(c).alias(column))


def row_count(df: DataFrame, **labels: str) -> DataFrame:
    """One row: the labels as literal columns and ``row_count`` (0 when empty)."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        *[F.lit(v).alias(k) for k, v in labels.items()], "row_count")


def profile_columns(df: DataFrame, table: str) -> DataFrame:
    """Per column: rows, NULLs, blank strings, padded strings, exact distinct values.

    Columns are unpivoted into (column, value) pairs and counted per pair, so
    one shuffle of pre-combined pairs serves every column, whatever their
    number; a value holding most rows is combined before the shuffle.  The
    columns of an empty table have zeros.
    """
    def pairs(value: Callable[[str], Column]) -> Column:
        return F.explode(F.array(*[
            F.struct(F.lit(f.name).alias("column_name"),
                     F.lit(isinstance(f.dataType, T.StringType)).alias("is_text"),
                     value(f.name).cast("string").alias("value"))
            for f in df.schema.fields])).alias("p")

    values = df.select(pairs(F.col)).select("p.*").groupBy("column_name", "is_text", "value").agg(
        F.count(F.lit(1)).alias("n"))
    no_rows = df.sparkSession.range(1).select(pairs(lambda name: F.lit(None))).select(
        "p.*", F.lit(0).cast("long").alias("n"))
    values = values.unionByName(no_rows)
    v = F.col("value")
    blank = F.col("is_text") & v.isNotNull() & (F.rtrim(v) == F.lit(""))
    padded = F.col("is_text") & v.isNotNull() & (v.startswith(" ") | v.endswith(" "))
    out = values.groupBy("column_name").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(v.isNull(), F.col("n")).otherwise(0)).alias("null_count"),
        F.sum(F.when(blank, F.col("n")).otherwise(0)).alias("blank_count"),
        F.sum(F.when(padded, F.col("n")).otherwise(0)).alias("padded_count"),
        F.count(v).alias("distinct_count"))
    return out.select(F.lit(table).alias("table_name"), "column_name",
                      *[F.col(c).cast("long").alias(c) for c in
                        ["row_count", "null_count", "blank_count", "padded_count",
                         "distinct_count"]])


def over_width(df: DataFrame, table: str, widths: Mapping[str, int]) -> DataFrame:
    """One row per string value longer than its column's width."""
    cols = [c for c in df.columns if c in widths]
    if not cols:
        return df.sparkSession.createDataFrame(
            [], "table_name string, column_name string, value string, length int")
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"),
                 F.lit(widths[c]).alias("width")) for c in cols])).alias("p")
    return (df.select(pairs).select("p.*")
            .withColumn("length", F.length("value"))
            .filter(F.col("length") > F.col("width"))
            .select(F.lit(table).alias("table_name"), "column_name", "value",
                    F.col("length").cast("int")))


def link_check(child: DataFrame, child_key: Column | str, parent: DataFrame,
               parent_key: Column | str, link: str) -> DataFrame:
    """Rows of a child table, those with a NULL key, and those whose key
    matches no parent row.  Child rows are counted by key and parent keys
    deduplicated before the join, so it takes one row per key however many rows have it."""
    parents = (parent.select(col_of(parent_key).alias("__pk")).filter(F.col("__pk").isNotNull())
               .distinct().withColumn("__hit", F.lit(True)))
    c = child.groupBy(col_of(child_key).alias("__ck")).agg(F.count(F.lit(1)).alias("__n"))
    joined = c.join(parents, c["__ck"] == parents["__pk"], "left")
    key, n = F.col("__ck"), F.col("__n")
    total = lambda rows, name: F.coalesce(F.sum(rows), F.lit(0).cast("long")).alias(name)
    return joined.agg(
        total(n, "child_rows"), total(F.when(key.isNull(), n), "null_keys"),
        total(F.when(key.isNotNull() & F.col("__hit").isNull(), n), "orphan_rows"),
    ).select(F.lit(link).alias("link"), "child_rows", "null_keys", "orphan_rows")


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
