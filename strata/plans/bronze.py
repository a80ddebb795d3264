"""Bronze: delivered feed files landed as typed raw tables.

Lines that do not fit their table are kept aside with the reason, so they can
be repaired and resent; a run may be told to fail when a file has too many.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from strata.schemas import BRONZE
from strata.sources.feeds import (
    MAX_ERRORS, all_rejects, loaded_rows, parse_lines, read_feed_files, rejected_lines, stats_of,
)
from strata.sources.sinks import Warehouse
from strata.sources.tables import read_raw


def land_feeds(lines: DataFrame, warehouse: Warehouse, max_errors: int | None = MAX_ERRORS) -> DataFrame:
    """Writes the six Bronze tables, the rejected lines and a per-file load
    log from feed lines, and returns the load log.

    Lines are parsed once and kept for the seven writes that read them."""
    warehouse.ensure_layer("bronze")
    parsed = parse_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    if max_errors is not None:
        # Fails here, before any table is replaced, when a file has too many rejects.
        stats_of(parsed, max_errors).write.format("noop").mode("overwrite").save()
    for table in BRONZE:
        warehouse.full_refresh(loaded_rows(parsed, table), "bronze", table)
    warehouse.full_refresh(rejected_lines(parsed), "bronze", "feed_rejects")
    warehouse.full_refresh(stats_of(parsed), "bronze", "feed_load_log")
    parsed.unpersist()
    return warehouse.scan("bronze", "feed_load_log")


def bronze_ingest(spark: SparkSession, folder: str, max_errors: int | None = None) -> DataFrame:
    """Lands every delivered feed file in its Bronze table; returns per-file
    line, load and reject counts."""
    return land_feeds(read_raw(spark, folder, "feed_lines"), Warehouse(spark), max_errors)


def feed_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered feed lines the Bronze load rejects, with the reason."""
    return all_rejects(read_raw(spark, folder, "feed_lines"))


def ingest_files(spark: SparkSession, paths: str | list[str], root: str | None = None,
                 max_errors: int | None = MAX_ERRORS) -> DataFrame:
    """Lands delivered feed files from storage (a path, glob or list of them);
    each file's name prefix picks its Bronze table.  Returns the load log."""
    return land_feeds(read_feed_files(spark, paths), Warehouse(spark, root), max_errors)
