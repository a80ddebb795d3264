"""Drops of feed files landed one after another.

Every landed file has a folder of its own, and a Bronze table is the folders of the files that
count.  So a file that is sent again replaces exactly the rows that it brought before, whatever
the case of its name, and no other row is touched.  The ledger lists all files ever landed.
Files, rejected lines and ledger of a drop count from one commit on, and a drop that has
been landed is not landed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.schemas import BRONZE
from strata.session import materialize
from strata.sources.feeds import REJECT_COLUMNS, loaded_rows, parse_lines, stats_of
from strata.sources.sinks import Warehouse

LEDGER = ("bronze", "feed_ledger")
REJECTS = ("bronze", "feed_drop_rejects")
UNCLAIMED = ("bronze", "feed_unclaimed_lines")


def land_drop(wh: Warehouse, lines: DataFrame, drop_no: int, max_errors: int | None = None) -> DataFrame:
    """Lands the feed ``lines`` of one drop in ``wh`` and returns the ledger: ``drop_no``, ``file_name``,
    ``table_name``, ``status`` (landed, replaced by a later drop, or unclaimed), ``rows_landed``
    and the ``folder`` of the rows.

    Files that no table claims are set aside.  With ``max_errors``, a file with more rejected
    lines than that stops the landing before anything has changed."""
    if drop_no in wh.notes().get("feed_drops", []):
        return wh.scan(*LEDGER)
    parsed = materialize(parse_lines(lines))
    stats = stats_of(parsed.withColumn("reason", F.when(F.col("table_name").isNotNull(), F.col("reason"))), max_errors)
    place = F.sha2(F.col("file_name"), 256)
    files = materialize(stats.select(
        F.lit(drop_no).alias("drop_no"), "file_name", "table_name",
        F.when(F.col("table_name").isNull(), "unclaimed").otherwise("landed").alias("status"),
        F.when(F.col("table_name").isNull(), 0).otherwise(F.col("rows_loaded")).alias("rows_landed"), place.alias("folder")))

    written = {}
    for table in [r[0] for r in files.filter("rows_landed > 0").select("table_name").distinct().collect()]:
        rows = parsed.filter(F.col("table_name") == table).withColumn("folder", place)
        written[table] = wh.write(loaded_rows(rows, table, "folder"), "bronze", table, "folder")
    where = F.create_map(*[F.lit(x) for pair in written.items() for x in pair]) if written else F.lit(None)
    files = files.withColumn("folder", F.when(F.col("rows_landed") > 0, F.concat(
        where[F.col("table_name")] if written else F.lit(""), F.lit("/folder="), F.col("folder"))))

    ledger = files
    if wh.has(*LEDGER):
        sent = files.select(F.lower("file_name").alias("sent")).distinct()
        old = wh.scan(*LEDGER).join(sent, F.lower("file_name") == F.col("sent"), "left")
        again = F.col("sent").isNotNull() & (F.col("status") == "landed")
        ledger = old.withColumn("status", F.when(again, "replaced").otherwise(F.col("status"))).select(files.columns).unionByName(files)
    ledger = materialize(ledger)
    with wh.change() as change:
        folders: dict[str, list[str]] = {}
        for r in ledger.filter("status = 'landed' AND folder IS NOT NULL").select("table_name", "folder").collect():
            folders.setdefault(r.table_name, []).append(r.folder)
        for table in BRONZE:
            if table in folders:
                change.put(sorted(folders[table]), BRONZE[table], "bronze", table)
            elif wh.has("bronze", table):
                change.replace(wh.scan("bronze", table).limit(0), "bronze", table)
        rejected = parsed.filter(F.col("reason").isNotNull()).withColumn("drop_no", F.lit(drop_no))
        change.append(rejected.filter("table_name IS NOT NULL").select("drop_no", *REJECT_COLUMNS), *REJECTS)
        change.append(rejected.filter("table_name IS NULL").select("drop_no", "file_name", "line_no", "line"), *UNCLAIMED)
        change.replace(ledger, *LEDGER)
        change.notes["feed_drops"] = sorted({*wh.notes().get("feed_drops", []), drop_no})
    return wh.scan(*LEDGER)
