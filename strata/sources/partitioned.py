"""Partition-wise merges into Parquet tables (micro-batch and delivery sinks)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PART = "part"


def bucket_of(key: Column, buckets: int) -> Column:
    """Stable partition number of a merge key."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


class PartitionedTable:
    """A Parquet table partitioned by ``part`` that micro-batches merge into."""

    def __init__(self, spark: SparkSession, path: str, columns: list[str]):
        self.spark = spark
        self.path = path
        self.columns = columns

    def _stored(self) -> DataFrame | None:
        """The table, or None where nothing was ever written; any other failure to read is raised."""
        try:
            return self.spark.read.parquet(self.path)
        except AnalysisException as e:
            if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return None
            raise

    def read(self) -> DataFrame:
        stored = self._stored()
        if stored is None:
            raise FileNotFoundError(self.path)
        return stored.select(*self.columns)

    def merge(self, batch: DataFrame, combine: Callable[[DataFrame], DataFrame]) -> list:
        """Replaces every partition the batch touches with ``combine`` applied to
        its stored rows plus the batch rows; other partitions are not read.  Returns the touched ones.

        ``batch`` must carry the ``part`` column; ``combine`` must keep it and
        must give the same result when applied again to its own output plus the
        same batch (so replays are harmless)."""
        rows = batch.select(*self.columns, PART).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return self._merge(rows, combine)
        finally:
            rows.unpersist()

    def _merge(self, rows: DataFrame, combine: Callable[[DataFrame], DataFrame]) -> list:
        touched, stored = self.touched(rows), self._stored()
        if stored is not None:
            rows = stored.filter(F.col(PART).isin(touched)).select(*self.columns, PART).unionByName(rows)
        # Partitions are replaced when all their new files are written, so the merge may read the old ones until then.
        self.replace_partitions(combine(rows))
        return touched

    @staticmethod
    def touched(rows: DataFrame) -> list:
        """Partition numbers present in ``rows``.  There are at most as many as
        the table has partitions, so they are collected and used as a literal
        filter, which prunes the stored table when its files are listed."""
        return [r[0] for r in rows.select(PART).distinct().collect()]

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrites the partitions present in ``rows`` with exactly ``rows``."""
        (rows.select(*self.columns, PART).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(PART).parquet(self.path))
