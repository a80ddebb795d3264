"""Streaming sinks: replayed batches and restarts end equal to the batch jobs."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from strata.plans import silver
from strata.schemas import BRONZE
from strata.streaming.customers import CustomerStream, read_customer_stream
from strata.streaming.sales import SalesStream, daily_totals, read_sales_stream
from tests.conftest import assert_same_rows, data_dir, rows_of


def _slices(df, n):
    """The table cut into n groups of rows by a hash, as separate deliveries."""
    part = F.pmod(F.xxhash64(*df.columns), F.lit(n))
    return [df.filter(part == i) for i in range(n)]


def test_sales_batches_replayed_and_out_of_order(spark, scratch_dir):
    raw = spark.read.parquet(os.path.join(data_dir("odd"), "crm_sales_details.parquet"))
    sink = SalesStream(spark, os.path.join(scratch_dir, "silver"), os.path.join(scratch_dir, "daily"))
    batches = _slices(raw, 4)
    for i, b in enumerate([batches[2], batches[0], batches[0], batches[3], batches[1]]):
        sink.apply(b, i)  # batch 0 twice: a replay after a failure
    want = silver.clean_sales(raw)
    assert_same_rows(rows_of(sink.silver.read()), rows_of(want), "silver")
    assert_same_rows(rows_of(sink.daily.read()), rows_of(daily_totals(want)), "daily")


def test_sales_stream_restarts_from_its_checkpoint(spark, scratch_dir):
    raw = spark.read.parquet(os.path.join(data_dir("sf0.001"), "crm_sales_details.parquet"))
    landing = os.path.join(scratch_dir, "landing")
    sink = SalesStream(spark, os.path.join(scratch_dir, "silver"))
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    parts = _slices(raw, 4)
    for i, p in enumerate(parts[:2]):
        p.write.parquet(os.path.join(landing, f"d{i}"))
    sink.start(read_sales_stream(spark, landing + "/*"), checkpoint).awaitTermination()
    for i, p in enumerate(parts[2:], start=2):
        p.write.parquet(os.path.join(landing, f"d{i}"))
    sink.start(read_sales_stream(spark, landing + "/*"), checkpoint).awaitTermination()
    assert_same_rows(rows_of(sink.silver.read()), rows_of(silver.clean_sales(raw)), "restart")


def test_customer_stream_never_goes_back(spark, scratch_dir):
    raw = spark.read.parquet(os.path.join(data_dir("odd"), "crm_cust_info.parquet"))
    raw = raw.select(*[F.col(f.name).cast(f.dataType) for f in BRONZE["crm_cust_info"].fields])
    landing = os.path.join(scratch_dir, "landing")
    # Newest records first, older ones later: later arrivals must not win.
    newest_first = [raw.filter(F.col("cst_create_date") >= "2021-01-01"),
                    raw.filter((F.col("cst_create_date") < "2021-01-01")
                               | F.col("cst_create_date").isNull())]
    for i, p in enumerate(newest_first):
        p.write.parquet(os.path.join(landing, f"d{i}"))
    sink = CustomerStream(spark, os.path.join(scratch_dir, "customers"))
    sink.start(read_customer_stream(spark, landing + "/*"),
               os.path.join(scratch_dir, "checkpoint")).awaitTermination()
    assert_same_rows(rows_of(sink.current()), rows_of(silver.clean_customers(raw)), "customers")


def test_waiting_files_make_one_batch(spark, scratch_dir):
    raw = spark.read.parquet(os.path.join(data_dir("sf0.001"), "crm_sales_details.parquet"))
    landing = os.path.join(scratch_dir, "landing")
    raw.repartition(6).write.parquet(os.path.join(landing, "d0"))
    sink = SalesStream(spark, os.path.join(scratch_dir, "silver"))
    query = sink.start(read_sales_stream(spark, landing + "/*"), os.path.join(scratch_dir, "checkpoint"))
    query.awaitTermination()
    assert [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]] == [raw.count()]
    assert_same_rows(rows_of(sink.silver.read()), rows_of(silver.clean_sales(raw)), "one batch")


def test_a_merge_writes_its_lines_once(spark, scratch_dir):
    raw = spark.read.parquet(os.path.join(data_dir("sf0.001"), "crm_sales_details.parquet"))
    sink = SalesStream(spark, os.path.join(scratch_dir, "silver"), os.path.join(scratch_dir, "daily"))
    staged = spark._jsc.sc().getCheckpointDir().get().removeprefix("file:")
    before = os.listdir(staged)
    for i, part in enumerate(_slices(raw, 2)):
        sink.apply(part, i)
    assert os.listdir(staged) == before
    assert_same_rows(rows_of(sink.silver.read()), rows_of(silver.clean_sales(raw)), "merged")
