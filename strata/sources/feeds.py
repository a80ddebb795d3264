"""Delimited feed deliveries to typed Bronze rows.

A delivery is a file of comma-separated lines: line 1 is a header, then one
record per line in the column order of the target table.  Fields split on every
comma, quotes are ordinary characters, spaces are kept and an empty field is
NULL.  A line is rejected when its field count is wrong, a non-empty field does
not convert to its column's type, or a string is longer than the Bronze width.

Feeds arrive as rows of ``(file_name, line_no, line)``; ``read_feed_files``
produces that shape from files on storage.  Parsing is a per-line projection,
and large files are read in splits, so both run in parallel over any number and size
of deliveries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.schemas import BRONZE, BRONZE_WIDTH
from strata.session import materialize

# How a file's name begins -> Bronze table it loads.
FEED_TABLES: dict[str, str] = {
    "cust_info": "crm_cust_info",
    "prd_info": "crm_prd_info",
    "sales_details": "crm_sales_details",
    "loc_a101": "erp_loc101",
    "cust_az12": "erp_cust_az12",
    "px_cat_g1v2": "erp_px_cat_g1v2",
}

# Rejected lines that a file may have before it is refused.
MAX_ERRORS = 10

REJECT_COLUMNS = ["file_name", "line_no", "line", "reason"]


def read_feed_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Delivered files as ``(file_name, line_no, line)`` rows.

    Large files are read in several splits.  A line's number is its place in its
    split plus the lines of the splits before, which is a table of one row a split.
    The lines are checkpointed first, so that all steps see the same splits.  A trailing
    carriage return stays on its line, as in stored feed lines.
    """
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    lines = materialize(spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("path"), name.alias("file_name"),
        F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("at"),
        F.col("value").alias("line")))
    splits = lines.groupBy("path", "start").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first"))
    before = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("path", "start", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("skip"))
    return lines.join(splits, ["path", "start"]).select(
        "file_name", (F.col("at") + F.col("skip") + 1).alias("line_no"), "line")


def feed_table(file_name: Column) -> Column:
    """Target Bronze table of a delivery file, from how its name begins in any
    case (``prd_info.csv``, ``PRD_INFO2024.csv``); NULL for an unknown name."""
    out = None
    for prefix, table in FEED_TABLES.items():
        cond = F.lower(file_name).startswith(prefix)
        out = F.when(cond, table) if out is None else out.when(cond, table)
    return out


def _convert(raw: Column, dtype: T.DataType) -> Column:
    """A non-empty field converted to ``dtype``; NULL when it does not convert."""
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return F.when(raw.rlike(r"^[+-]?[0-9]+$"), raw.try_cast(dtype))
    if isinstance(dtype, (T.DateType, T.TimestampNTZType, T.TimestampType)):
        day = F.when(raw.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(raw, "yyyy-MM-dd"))
        return day if isinstance(dtype, T.DateType) else day.cast(dtype)
    return raw


def _field(i: int) -> Column:
    raw = F.get(F.col("fields"), i)
    return F.when(raw != "", raw)


def _reason(table: str) -> Column:
    """Why a data line of ``table`` does not load, or NULL."""
    return reject_reason(BRONZE[table])


def reject_reason(schema: T.StructType, width: int = BRONZE_WIDTH) -> Column:
    """Why a line split into ``fields`` does not fit ``schema``, or NULL:
    'field_count', then 'bad_value', then 'too_long'."""
    bad, too_long = F.lit(False), F.lit(False)
    for i, field in enumerate(schema.fields):
        value = _field(i)
        if isinstance(field.dataType, T.StringType):
            too_long = too_long | F.coalesce(F.length(value) > width, F.lit(False))
        else:
            bad = bad | (value.isNotNull() & _convert(value, field.dataType).isNull())
    return (F.when(F.size("fields") != len(schema.fields), "field_count")
            .when(bad, "bad_value").when(too_long, "too_long"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every line with its target table, its fields and, for data lines that do
    not load, the reason; one projection for all tables.  All lines of a file of
    no known feed are rejected as 'unknown_file'."""
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    tagged = (lines.select("file_name", "line_no", text.alias("line"),
                           feed_table(F.col("file_name")).alias("table_name"))
              .withColumn("fields", F.split("line", ",", -1)))
    reason = None
    for table in BRONZE:
        cond = F.col("table_name") == table
        reason = F.when(cond, _reason(table)) if reason is None else reason.when(cond, _reason(table))
    reason = F.when(F.col("table_name").isNull(), "unknown_file").when(F.col("line_no") > 1, reason)
    return tagged.withColumn("reason", reason)


def typed_rows(parsed: DataFrame, schema: T.StructType) -> DataFrame:
    """Fields of accepted lines converted to ``schema``'s columns."""
    return parsed.select(*[_convert(_field(i), f.dataType).alias(f.name)
                           for i, f in enumerate(schema.fields)])


def load_delimited(spark: SparkSession, paths: str | list[str], schema: T.StructType,
                   first_row: int = 2, sep: str = ",", width: int = BRONZE_WIDTH,
                   max_errors: int | None = MAX_ERRORS) -> tuple[DataFrame, DataFrame]:
    """Delimited files read under an explicit schema: returns (rows, rejects).

    Lines before ``first_row`` are skipped in every file; fields bind by
    position; quotes are ordinary characters and spaces are kept; an empty
    field is NULL.  Rejected lines come back with file, line number, text and
    reason.  Reading the rows fails when a file has more rejected lines than
    ``max_errors``; None accepts any number."""
    lines = read_feed_files(spark, paths)
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    parsed = (lines.filter(F.col("line_no") >= first_row)
              .select("file_name", "line_no", text.alias("line"))
              .withColumn("fields", F.split("line", "\\Q" + sep + "\\E", -1))
              .withColumn("reason", reject_reason(schema, width)))
    rejects = parsed.filter(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)
    accepted = parsed.filter(F.col("reason").isNull())
    if max_errors is not None:
        counts = parsed.groupBy("file_name").agg(F.count("reason").alias("__bad"))
        over = counts.filter(F.col("__bad") > max_errors)
        guard = F.when(F.col("__bad") > max_errors, F.raise_error(F.concat(
            F.lit("too many rejected lines in "), F.col("file_name"))))
        accepted = accepted.join(over.select("file_name", "__bad"), "file_name", "left") \
            .filter(guard.isNull())
    return typed_rows(accepted, schema), rejects


def loaded_rows(parsed: DataFrame, table: str, *more: str) -> DataFrame:
    """Data lines of ``table`` that load, as typed Bronze rows followed by ``more`` columns."""
    schema = BRONZE[table]
    mine = parsed.filter((F.col("table_name") == table) & (F.col("line_no") > 1)
                         & F.col("reason").isNull())
    return mine.select(*[_convert(_field(i), f.dataType).alias(f.name)
                         for i, f in enumerate(schema.fields)], *more)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def all_rejects(lines: DataFrame) -> DataFrame:
    return rejected_lines(parse_lines(lines))


def stats_of(parsed: DataFrame, max_errors: int | None = None) -> DataFrame:
    """One row per delivered file: data lines, loaded rows, rejected lines.

    With ``max_errors``, reading the result fails when a file has more
    rejected lines than that."""
    data = F.col("line_no") > 1
    stats = parsed.groupBy("file_name", "table_name").agg(
        F.count(F.when(data, 1)).alias("data_lines"),
        F.count(F.when(data & F.col("reason").isNull(), 1)).alias("rows_loaded"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rows_rejected"))
    if max_errors is not None:
        too_many = F.col("rows_rejected") > max_errors
        msg = F.concat(F.lit("too many rejected lines in "), F.col("file_name"))
        stats = stats.withColumn("rows_rejected", F.when(too_many, F.raise_error(msg).cast("long"))
                                 .otherwise(F.col("rows_rejected")))
    return stats


def file_stats(lines: DataFrame, max_errors: int | None = None) -> DataFrame:
    return stats_of(parse_lines(lines), max_errors)
