"""Physical plans: built-in expressions only, pruned scans, no whole-table single task."""

from __future__ import annotations

import pytest

from strata.operators.quality import link_check
from strata.plans import audits, gold, reports, silver
from strata.plans.gold import find_hot_keys
from strata.plans.history import new_sales_lines
from strata.schemas import BRONZE
from strata.sources.tables import read_raw
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [silver.silver_sales, silver.silver_customers, gold.fact_sales,
                                 reports.monthly_sales, reports.cohort_retention,
                                 audits.column_profile, audits.referential_integrity])
def test_no_python_in_plans(spark, job):
    plan = plan_of(job(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_filters_reach_the_scan(spark):
    plan = plan_of(audits.missing_customer_id_rows(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNull(cst_id)]" in plan
    plan = plan_of(silver.silver_sales(spark, data_dir("sf0.001")))
    assert "IsNotNull(sls_ord_num)" in plan and "IsNotNull(sls_cust_id)" in plan


def test_key_sketch_reads_two_columns(spark):
    raw = read_raw(spark, data_dir("sf0.001"), "crm_sales_details")
    from strata.functions import fold
    from pyspark.sql import functions as F
    df = raw.select(F.col("sls_cust_id"), fold("sls_prd_key"))
    plan = plan_of(df)
    assert "ReadSchema: struct<sls_prd_key:string,sls_cust_id:bigint>" in plan
    assert find_hot_keys(raw, share=0.5).products == []


def test_top_k_is_limited_before_the_shuffle(spark):
    df = reports.top_products_per_category(spark, data_dir("sf0.001"))
    df._jdf.queryExecution().executedPlan()
    text = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert text.count("WindowGroupLimit") >= 2


def test_merges_read_only_touched_partitions(spark, scratch_dir):
    from pyspark.sql import functions as F
    from strata.sources.partitioned import PART, PartitionedTable
    table = PartitionedTable(spark, scratch_dir + "/t", ["id"])
    table.replace_partitions(spark.range(100).withColumn(PART, (F.col("id") % 10).cast("int")))
    batch = spark.range(3).withColumn(PART, F.lit(4))
    touched = PartitionedTable.touched(batch)
    plan = plan_of(spark.read.parquet(scratch_dir + "/t").filter(F.col(PART).isin(touched)))
    import re
    pruned = re.search(r"PartitionFilters: \[([^\]]*)\]", plan)
    assert pruned and "part#" in pruned.group(1) and "4" in pruned.group(1)


@pytest.mark.parametrize("job", [silver.silver_sales, silver.silver_locations, audits.collapsed_sales_lines])
def test_equal_lines_meet_before_they_are_combined(spark, job):
    """Combining in the input tasks would sort whole input splits."""
    plan = plan_of(job(spark, data_dir("sf0.001")))
    assert "Aggregate" in plan.split("Exchange")[0] and "Aggregate" not in plan.split("Exchange")[-1]


def test_hot_keys_do_not_widen_what_is_shuffled(spark):
    folder = data_dir("sf0.001")
    sales = silver.cleanse_sales_lines(read_raw(spark, folder, "crm_sales_details"))
    s = gold.silver_tables(spark, folder)
    wide = gold.wide_sales_fact(
        sales, gold.enrich_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"]),
        gold.enrich_products(s["crm_prd_info"], s["erp_px_cat_g1v2"]), gold.HotKeys([1], ["HX-HOT0001"]))
    plan = plan_of(reports.rollup_year_country_category(wide))
    assert "sls_order_dt" in plan and "sls_ship_dt" not in plan and "sls_due_dt" not in plan


@pytest.mark.parametrize("hot", [[], [7]])
def test_one_shuffle_serves_repeats_and_customers(spark, hot):
    line = lambda order, product, customer: (order, product, customer, 20240105, 20240106, 20240107, 6, 2, 3)
    raw = spark.createDataFrame([line("S1", "P1", 7), line("s1 ", "p1", 7), line("S2", "P1", 7), line("S3", "P2", 8),
                                 line("S3", "P2", 8), line("S4", "P1", 9)], BRONZE["crm_sales_details"])
    customers = spark.createDataFrame([(7, "CU7", "France", None), (8, "CU8", None, None)],
                                      "source_customer_id long, customer_number string, country string, birthdate date")
    products = spark.createDataFrame([("P1", "Bikes", "Bike", "Road", 3), ("P2", None, "Hat", "n/a", 1)],
                                     "prd_key string, cat string, product_name string, prd_line string, prd_cost int")
    keys = gold.HotKeys(hot, [])
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        wide = gold.wide_sales_fact(gold.sales_by_customer(raw, keys), customers, products, keys)
        assert plan_of(wide).count("hashpartitioning(sls_cust_id") == 1
        assert sorted((r.order_number, r.customer_number, r.prd_key) for r in wide.collect()) == [
            ("S1", "CU7", "P1"), ("S2", "CU7", "P1"), ("S3", "CU8", "P2")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_reports_deal_their_lines_by_customer(spark):
    for job in (gold.fact_sales, reports.product_sales_summary, reports.monthly_sales, reports.yearly_category_pivot):
        assert "hashpartitioning(sls_cust_id" in plan_of(job(spark, data_dir("sf0.001")))


@pytest.mark.parametrize("most, shuffles", [(2, 0), (1, 1)])
def test_sales_lines_are_not_shuffled_to_meet_few_products(spark, monkeypatch, most, shuffles):
    monkeypatch.setattr(gold, "PRODUCT_ROWS", most)
    sales = spark.createDataFrame([("S1", "P1", 7), ("S2", "p2 ", 7), ("S3", "P3", 7)], "sls_ord_num string, sls_prd_key string, sls_cust_id long")
    sales = sales.selectExpr("*", *[f"date'2024-01-05' AS sls_{c}_dt" for c in ("order", "ship", "due")],
                             *[f"1 AS sls_{c}" for c in ("quantity", "price", "sales")])
    customers = spark.createDataFrame([(1, 7)], "customer_key long, source_customer_id long").selectExpr(
        "*", *[f"NULL AS {c}" for c in gold.WIDE_CUSTOMER])
    products = spark.createDataFrame([(1, "P1"), (2, "P2")], "product_key long, prd_key string").selectExpr(
        "*", *[f"NULL AS {c}" for c in gold.WIDE_PRODUCT if c != "prd_key"])
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fact = gold.sales_fact(sales, customers, products)
        assert plan_of(fact).count("hashpartitioning(__sk") == shuffles
        assert sorted((r.order_number, r.product_key) for r in fact.collect()) == [("S1", 1), ("S2", 2)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_what_customers_bought_needs_no_further_shuffle(spark):
    raw = read_raw(spark, data_dir("sf0.001"), "crm_sales_details")
    bought = gold.sales_by_customer(raw, gold.HotKeys.none()).groupBy("sls_cust_id", "sls_prd_key").count()
    assert plan_of(bought).count("Exchange") == 1


def test_new_lines_meet_stored_ones_in_one_shuffle(spark):
    line = lambda order, product, date=20240105: (order, product, 7, date, None, None, 6, 2, 3)
    lines = lambda *rows: spark.createDataFrame(list(rows), BRONZE["crm_sales_details"])
    stored = silver.clean_sales(lines(line("S1", "P1"), line("S2", "P1", None)))
    stored = spark.createDataFrame(stored.collect(), stored.schema)
    new = new_sales_lines(lines(line("s1", "p1 "), line("S2", "p1", None), line("S2", "P1"), line("s3", "P1"), line("S3", "p1")), stored)
    assert plan_of(new).count("Exchange") == 1
    assert sorted((r.sls_ord_num, r.sls_prd_key, r.sls_order_dt is None) for r in new.collect()) == [("S2", "P1", False), ("S3", "P1", False)]


def test_links_are_checked_once_per_key(spark):
    child = spark.createDataFrame([(1,), (1,), (2,), (None,), (3,), (3,)], "k long")
    parent = spark.createDataFrame([(1,), (1,), (2,), (None,)], "id long")
    report = link_check(child, "k", parent, "id", "a")
    assert "keys=[k#" in plan_of(report)
    assert report.collect() == [("a", 6, 1, 2)] and link_check(child.limit(0), "k", parent, "id", "a").collect() == [("a", 0, 0, 0)]


def test_items_are_not_sorted_to_find_frequent_products(spark):
    sales = spark.createDataFrame([("S1", "P1"), ("S1", "p2 "), ("S2", "P1"), ("S2", "P2"), ("S2", "P3")], "sls_ord_num string, sls_prd_key string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        pairs = reports.pair_counts(sales, min_orders=2)
        assert "ShuffledHashJoin [product" in plan_of(pairs) and "SortMergeJoin [product" not in plan_of(pairs)
        assert pairs.collect() == [("P1", "P2", 2)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


@pytest.mark.parametrize("job", [reports.product_sales_summary, reports.sales_by_product_line, reports.monthly_sales])
def test_reports_shuffle_no_lines_to_products(spark, job):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "hashpartitioning(__sk" not in plan_of(job(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
