"""Validity ranges of versioned records (slowly changing history), and joins on them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.dedup import keep_latest
from strata.operators.ranking import number_rows


def validity_ranges(df: DataFrame, entity: Column, start: str, prefer: list[str],
                    valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """One row per (entity, start) version with the start of the entity's next
    version as its end (NULL for the current version).

    Versions with the same start keep the greatest row by ``prefer``.  Versions
    are numbered per entity with ``number_rows`` (an entity with very many
    versions is split over several tasks) and each is paired with the next
    number by an equi-join, so no window ever holds a whole entity."""
    rows = df.filter(entity.isNotNull() & F.col(start).isNotNull()).withColumn("__e", entity)
    versions = keep_latest(rows, [F.col("__e"), F.col(start)], prefer)
    numbered = number_rows(versions, [F.col(start).asc()], "__v", group=["__e"])
    nxt = numbered.select(F.col("__e").alias("__ne"), (F.col("__v") - 1).alias("__nv"),
                          F.col(start).alias(valid_to))
    joined = numbered.join(nxt, (numbered["__e"] == nxt["__ne"]) & (numbered["__v"] == nxt["__nv"]),
                           "left")
    return joined.select(*df.columns, F.col(start).alias(valid_from), valid_to,
                         F.col(valid_to).isNull().alias("is_current"))


def _quarter(day: Column) -> Column:
    return F.year(day) * 4 + F.quarter(day)


def join_valid(rows: DataFrame, versions: DataFrame, key: Column, version_key: Column, day: str,
               first: dt.date | None, last: dt.date | None) -> DataFrame:
    """Every row of ``rows`` with each version of the same key that is valid on its ``day``, or
    with NULLs where there is none.

    Both sides meet by key and quarter: a version has one copy for each quarter of its range
    between ``first`` and ``last``, the span of the rows' days, so a row is compared only with
    versions that overlap its own quarter, however many its key has."""
    start = F.greatest(F.col("valid_from"), F.lit(first).cast("timestamp_ntz"))
    end = F.least(F.col("valid_to"), F.lit(last).cast("timestamp_ntz"))
    parts = (versions.withColumn("__key", version_key).filter(start <= end)
             .withColumn("__quarter", F.explode(F.sequence(_quarter(start), _quarter(end)))))
    left = rows.withColumn("__row_key", key).withColumn("__row_quarter", _quarter(F.col(day)))
    at = left[day].cast("timestamp_ntz")
    valid = (left["__row_key"] == parts["__key"]) & (left["__row_quarter"] == parts["__quarter"]) & (
        parts["valid_from"] <= at) & (parts["valid_to"].isNull() | (at < parts["valid_to"]))
    return left.join(parts, valid, "left").drop("__key", "__quarter", "__row_key", "__row_quarter")
