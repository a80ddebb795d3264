"""Drops of feed files: replaced, added and unclaimed files, and repeated landings."""

from __future__ import annotations

from strata.plans.landing import land_drop
from strata.sources.sinks import Warehouse

LINES = "file_name string, line_no long, line string"


def _file(name, *rows):
    return [(name, i, line) for i, line in enumerate(["header", *rows], 1)]


def test_resent_files_replace_their_rows_only(spark, scratch_dir):
    # Made-up feed files of customer locations and products' categories.
    wh = Warehouse(spark, scratch_dir, register=False)
    first = _file("loc_a101_1.csv", "CU-1,DE", "CU-2,US") + _file("loc_a101_2.csv", "CU-3,FR", "CU-4")
    second = _file("LOC_A101_1.CSV", "CU-1,AT") + _file("px_cat_g1v2.csv", "A_B,x,y,Yes") + [("notes.txt", 1, "hello")]
    land_drop(wh, spark.createDataFrame(first, LINES), 1)
    rows = lambda table: sorted(tuple(r) for r in wh.scan("bronze", table).collect())
    assert rows("erp_loc101") == [("CU-1", "DE"), ("CU-2", "US"), ("CU-3", "FR")]
    for _ in range(2):  # landing a drop again changes nothing
        ledger = land_drop(wh, spark.createDataFrame(second, LINES), 2)
        assert rows("erp_loc101") == [("CU-1", "AT"), ("CU-3", "FR")]
        assert rows("erp_px_cat_g1v2") == [("A_B", "x", "y", "Yes")]
        assert sorted(tuple(r)[:5] for r in ledger.collect() if r.table_name) == [
            (1, "loc_a101_1.csv", "erp_loc101", "replaced", 2), (1, "loc_a101_2.csv", "erp_loc101", "landed", 1),
            (2, "LOC_A101_1.CSV", "erp_loc101", "landed", 1), (2, "px_cat_g1v2.csv", "erp_px_cat_g1v2", "landed", 1)]
        assert [tuple(r)[:5] for r in ledger.filter("table_name IS NULL").collect()] == [(2, "notes.txt", None, "unclaimed", 0)]
        assert rows("feed_drop_rejects") == [(1, "loc_a101_2.csv", 3, "CU-4", "field_count")]
        assert rows("feed_unclaimed_lines") == [(2, "notes.txt", 1, "hello")]
    land_drop(wh, spark.createDataFrame(_file("px_cat_g1v2.csv"), LINES), 3)  # resent without rows
    assert rows("erp_px_cat_g1v2") == [] and len(rows("erp_loc101")) == 2
