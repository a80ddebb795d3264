"""Reading the raw tables of a delivery folder.

A delivery folder holds one Parquet file or directory per raw table, named
``<table>.parquet``.  Reads cast to the declared Bronze types so the jobs see
one schema whatever integer widths the files were written with; the cast is a
projection over the scan, so column pruning and filter pushdown still reach
Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.schemas import BRONZE


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A raw table with its declared Bronze column order and types."""
    df = spark.read.parquet(table_path(folder, name))
    schema = BRONZE.get(name)
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_all_raw(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: read_raw(spark, folder, name) for name in BRONZE}
