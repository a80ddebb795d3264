"""The warehouse run: stored layers, counts, reruns and restarts."""

from __future__ import annotations

import os

from strata.plans import gold, warehouse
from strata.plans.warehouse import Warehouse, fingerprint
from tests.conftest import data_dir, rows_of


def test_rerun_after_stop_equals_clean_run(spark, scratch_dir):
    folder = data_dir("odd")
    clean_root = os.path.join(scratch_dir, "clean")
    warehouse.build_warehouse(spark, folder, root=clean_root)
    stopped_root = os.path.join(scratch_dir, "stopped")
    counts = warehouse.rerun_after_stop(spark, folder, root=stopped_root, stop_after=2)
    assert counts.count() == 10
    assert fingerprint(Warehouse(spark, clean_root)) == fingerprint(Warehouse(spark, stopped_root))


def test_refresh_replaces_and_append_adds(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir, register=False)
    df = spark.range(5)
    wh.full_refresh(df, "silver", "t")
    wh.full_refresh(df, "silver", "t")
    assert wh.scan("silver", "t").count() == 5
    wh.append_rows(df, "silver", "t")
    assert wh.scan("silver", "t").count() == 10


def test_layer_row_counts_has_six_rows(spark):
    rows = warehouse.layer_row_counts(spark, data_dir("sf0.001")).collect()
    assert {(r.layer, r.table_name) for r in rows} == {
        (layer, t) for layer in ("bronze", "silver") for t in warehouse.RECONCILED}
    got = {(r.layer, r.table_name): r.row_count for r in rows}
    assert got[("bronze", "crm_cust_info")] >= got[("silver", "crm_cust_info")] > 0


def test_build_from_landed_feeds(spark, scratch_dir):
    counts = warehouse.build_warehouse(spark, data_dir("sf0.001"), root=scratch_dir,
                                       land_bronze=True).collect()
    assert len(counts) == 10
    landed = Warehouse(spark, scratch_dir).scan("bronze", "crm_sales_details").count()
    got = {(r.layer, r.table_name): r.row_count for r in counts}
    assert 0 < got[("silver", "crm_sales_details")] <= landed


def test_reports_over_stored_gold_equal_fresh_reports(spark, scratch_dir):
    from strata.plans import reports
    folder = data_dir("sf0.001")
    warehouse.build_warehouse(spark, folder, root=scratch_dir)
    stored = warehouse.stored_wide(Warehouse(spark, scratch_dir, register=False))
    fresh = gold.build_star(spark, folder).wide
    assert rows_of(reports.monthly_totals(stored)) == rows_of(reports.monthly_totals(fresh))
    assert rows_of(reports.country_category_totals(stored)) == rows_of(
        reports.country_category_totals(fresh))


def test_managed_tables_are_never_replaced(spark, scratch_dir):
    import pytest
    spark.sql("CREATE NAMESPACE IF NOT EXISTS guarded")
    spark.sql("CREATE TABLE IF NOT EXISTS guarded.kept (x INT) USING parquet")
    wh = Warehouse(spark, scratch_dir)
    with pytest.raises(RuntimeError, match="not replacing"):
        wh.full_refresh(spark.range(3), "guarded", "kept")
    wh.full_refresh(spark.range(3), "guarded", "mine")
    wh.full_refresh(spark.range(4), "guarded", "mine")
    assert spark.table("guarded.mine").count() == 4


def test_command_line_refresh(spark, scratch_dir, capsys):
    from strata.__main__ import main
    main(["--raw", data_dir("sf0.001"), "--root", scratch_dir, "--as-of", "2025-01-01"])
    lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) == 16 and lines[0].startswith("gold.dim_customer\t")
    assert lines[10].startswith("bronze rows of crm_cust_info\t")


def test_runs_at_once_and_readers_do_not_disturb_each_other(spark, scratch_dir):
    from concurrent.futures import ThreadPoolExecutor

    from pyspark.sql import functions as F

    from strata.sources.sinks import Warehouse

    wh = Warehouse(spark, scratch_dir, register=False)
    wh.full_refresh(spark.range(1000), "silver", "t")
    old = wh.scan("silver", "t")
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda n: wh.full_refresh(spark.range(n), "silver", "t"), (10, 20, 30, 40)))
    assert old.count() == 1000 and wh.scan("silver", "t").count() in (10, 20, 30, 40)
    failing = spark.range(5).select(F.raise_error(F.lit("stop")).cast("long").alias("id"))
    before = wh.scan("silver", "t").count()
    try:
        wh.full_refresh(failing, "silver", "t")
    except Exception:
        pass
    assert wh.scan("silver", "t").count() == before


def test_only_a_missing_table_counts_as_empty(spark, scratch_dir):
    import pytest

    from strata.sources.partitioned import PartitionedTable

    assert PartitionedTable(spark, f"{scratch_dir}/none", ["id"])._stored() is None
    with open(f"{scratch_dir}/part-0.parquet", "w") as f:
        f.write("broken on purpose for this test")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        PartitionedTable(spark, scratch_dir, ["id"]).merge(spark.range(3).selectExpr("id", "0 part"), lambda rows: rows)


def test_empty_tables_reconcile(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir, register=False)
    raw = {t: df.limit(0) for t, df in warehouse.raw_tables(spark, data_dir("odd")).items()}
    warehouse.refresh_warehouse(spark, raw, wh)
    assert {r.row_count for r in warehouse.load_counts(wh).collect()} == {0}


def test_rows_without_a_key_are_counted_as_read(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir, register=False)
    raw = {t: df.limit(0) for t, df in warehouse.raw_tables(spark, data_dir("sf0.001")).items()}
    raw["crm_cust_info"] = spark.createDataFrame([(1, None), (2, None)], "cst_id long, cst_key string").selectExpr(
        "*", *[f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in raw["crm_cust_info"].schema.fields[2:]])
    warehouse.refresh_warehouse(spark, raw, wh)
    counts = {(r.layer, r.table_name): r.row_count for r in warehouse.load_counts(wh).collect()}
    assert counts.pop(("bronze", "crm_cust_info")) == 2 and set(counts.values()) == {0}


def test_stored_tables_are_packed_tightly(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir + "/wh", register=False)
    wh.full_refresh(spark.range(5), "silver", "t")
    files = wh.scan("silver", "t").inputFiles()
    assert files and all(f.endswith(".zstd.parquet") for f in files)
    assert wh.scan("silver", "t").count() == 5
