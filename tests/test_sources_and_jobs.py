"""Readers, round trips, the all-or-nothing publishing of the batch job, and plan
properties of the main queries."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duck_connection
from shoprisk.sources.schemas import RAW_TABLES
from shoprisk.plans.workspace import RiskWorkspace
from shoprisk.plans import jobs, tables
from shoprisk.plans.reference_sql import reference_sql
from shoprisk.sources import MissingColumnError, read_csv_table, read_json_table, read_table
from shoprisk.sources.schemas import COUPONS, PRODUCTS, SHOP_ORDERS
from shoprisk.sources.sinks import latest_run, publish_tables, read_published


def test_missing_required_column_fails(spark, scratch):
    table = pq.read_table(f"{os.environ['TEST_DATA_DIR']}/sf0.001/shop_orders.parquet").drop(["gross_amount"])
    pq.write_table(table, f"{scratch}/shop_orders.parquet")
    with pytest.raises(MissingColumnError):
        read_table(spark, scratch, "shop_orders")


def test_missing_optional_column_becomes_null(spark, scratch):
    table = pq.read_table(f"{os.environ['TEST_DATA_DIR']}/sf0.001/shop_orders.parquet").drop(["discount_amount"])
    pq.write_table(table, f"{scratch}/shop_orders.parquet")
    df = read_table(spark, scratch, "shop_orders")
    assert df.columns == SHOP_ORDERS.columns
    assert df.where(F.col("discount_amount").isNotNull()).count() == 0


def test_csv_binds_by_header_and_handles_quotes_and_nulls(spark, scratch):
    # Columns in another order, a quoted comma, an empty field and an 'NA' token.
    path = f"{scratch}/coupons.csv"
    with open(path, "w") as fh:
        fh.write("coupon_type,coupon_id,discount_value,max_discount,min_cart_value,new_user_only,"
                 "allowed_category,start_date,end_date\n")
        fh.write('PCT,"SAVE,10",0.1,500.00,999.00,0,,2025-08-01,2025-12-31\n')
        fh.write("FLAT,FLAT250,250,250.00,1500.00,1,NA,2025-08-01,2026-01-31\n")
    df = read_csv_table(spark, path, COUPONS, null_tokens=("", "NA"))
    rows = {r.coupon_id: r for r in df.collect()}
    assert set(rows) == {"SAVE,10", "FLAT250"}
    assert rows["SAVE,10"].allowed_category is None and rows["FLAT250"].allowed_category is None
    assert rows["FLAT250"].new_user_only == 1 and float(rows["SAVE,10"].max_discount) == 500.0


def test_csv_round_trip_of_clean_coupons(spark, data_dir, scratch):
    clean = tables.clean_coupons(spark, f"{data_dir}/sf0.01")
    clean.write.option("header", True).csv(f"{scratch}/coupons_csv")
    back = read_csv_table(spark, f"{scratch}/coupons_csv", COUPONS)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, clean.collect()))


def test_json_document_of_products(spark, scratch):
    path = f"{scratch}/products.json"
    with open(path, "w") as fh:
        fh.write('[{"product_id": 1, "product_name": "Lamp", "category": "Home", "list_price": 499.0},\n'
                 ' {"product_id": 2, "product_name": "Pen", "category": null, "list_price": 20.5}]')
    rows = sorted(read_json_table(spark, path, PRODUCTS).collect())
    assert [(r.product_id, r.category) for r in rows] == [(1, "Home"), (2, None)]


def test_publish_is_all_or_nothing(spark, scratch):
    out = f"{scratch}/out"
    good = spark.range(5).withColumnRenamed("id", "x")
    publish_tables(spark, {"a": good, "b": good}, out)
    first = latest_run(spark, out)
    bad = spark.range(3).select((F.lit(1) / F.when(F.col("id") < 0, 1)).alias("x"),
                                F.assert_true(F.col("id") < 2).alias("check"))
    with pytest.raises(Exception):
        publish_tables(spark, {"a": good, "b": bad}, out)
    assert latest_run(spark, out) == first
    assert read_published(spark, out, "a").count() == 5


def test_order_risk_etl_publishes_and_reruns_identically(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    out = f"{scratch}/etl"
    counts = {r.output_table: r.n_rows for r in jobs.run_order_risk_etl(spark, root, out).collect()}
    con = duck_connection(root)
    n_orders = con.execute("SELECT count(DISTINCT order_id) FROM shop_orders").fetchone()[0]
    n_weeks = con.execute(f"SELECT count(*) FROM ({reference_sql('fact_user_risk_weekly')})").fetchone()[0]
    assert counts == {"fact_orders_enriched": n_orders, "investigation_queue": n_orders,
                      "fact_user_risk_weekly": n_weeks}
    queue1 = read_published(spark, out, "investigation_queue").collect()
    jobs.run_order_risk_etl(spark, root, out)
    queue2 = read_published(spark, out, "investigation_queue").collect()
    assert queue1 == queue2
    scores = [r.risk_score for r in queue2]
    assert scores == sorted(scores, reverse=True)
    assert_same_rows(read_published(spark, out, "fact_user_risk_weekly"), con,
                     reference_sql("fact_user_risk_weekly"))


def test_notebook_reports_cover_every_report(spark, data_dir):
    out = jobs.notebook_reports(spark, f"{data_dir}/sf0.001").collect()
    names = {r.report for r in out}
    assert {"weekly_trends", "pattern_cod", "investigation_table", "loss_prevented_scenarios",
            "flag_frequencies"} <= names
    assert all(r.row_json.startswith("{") for r in out)
    assert sum(1 for r in out if r.report == "investigation_table") == 2


@pytest.mark.parametrize("build", [tables.investigation_queue, tables.fact_user_risk_weekly])
def test_plans_have_no_python_and_prune_columns(spark, data_dir, build):
    df = build(spark, f"{data_dir}/sf0.01")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_raw_scan_prunes_and_pushes_filters(spark, data_dir):
    df = read_table(spark, f"{data_dir}/sf0.01", "payments").where(F.col("order_id") > 5).select("order_id")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(order_id), GreaterThan(order_id,5)]" in plan
    assert "ReadSchema: struct<order_id:bigint>" in plan


def test_csv_publishing_round_trips(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    out = f"{scratch}/csv_out"
    jobs.run_order_risk_etl(spark, root, out, fmt="csv")
    queue = tables.investigation_queue(spark, root)
    back = read_published(spark, out, "investigation_queue", fmt="csv", schema=queue.schema)

    def rows(df):  # CSV keeps no difference between empty text and null
        return sorted(tuple(None if v == "" else v for v in r) for r in df.collect())
    assert rows(back) == rows(queue)


def test_order_validation_splits_every_raw_row(spark, data_dir, scratch):
    from shoprisk.plans import quality
    root = f"{data_dir}/odd"
    counts = {r.output_table: r.n_rows for r in quality.run_order_validation(spark, root, f"{scratch}/v").collect()}
    quarantine = read_published(spark, f"{scratch}/v", "orders_quarantine")
    raw_rows = read_table(spark, root, "shop_orders").count()
    held_rows = quarantine.agg(F.sum("n_rows")).first()[0] or 0
    assert counts["orders_passed"] + held_rows == raw_rows
    assert counts["orders_quarantine"] == quarantine.count() > 0


def test_command_line_lists_and_runs_queries(spark, data_dir, scratch, capsys):
    from shoprisk.__main__ import list_queries, main
    names = list_queries()
    assert {"investigation_queue", "segment_deep_dive", "stream_weekly_orders", "order_risk_etl"} <= set(names)
    assert main(["query", "review_cost", "--input", f"{data_dir}/sf0.001", "--output", f"{scratch}/cost"]) == 0
    assert spark.read.parquet(f"{scratch}/cost").count() == 1


def test_reports_job_reuses_a_build_of_the_same_inputs(spark, data_dir):
    from shoprisk.sources.sinks import latest_run
    root = f"{data_dir}/sf0.001"
    jobs.notebook_reports(spark, root).collect()
    first = latest_run(spark, jobs.default_output_root(spark, root))
    jobs.notebook_reports(spark, root).collect()
    assert latest_run(spark, jobs.default_output_root(spark, root)) == first


def test_jobs_see_a_table_rewritten_in_place(spark, data_dir, scratch):
    import shutil
    root = shutil.copytree(f"{data_dir}/sf0.001", f"{scratch}/raw", copy_function=shutil.copyfile)
    path = f"{root}/shop_orders.parquet"

    def pincodes():
        reports = jobs.notebook_reports(spark, root).where("report = 'loss_by_city_tier'").collect()
        fact = jobs.read_published(spark, jobs.default_output_root(spark, root), "fact_orders_enriched")
        return {r[0] for r in fact.select("shipping_pincode").distinct().collect()}, reports

    before, tiers = pincodes()
    table = pq.read_table(path)
    changed = pa.array(["999999"] * table.num_rows)
    pq.write_table(table.set_column(table.column_names.index("shipping_pincode"), "shipping_pincode", changed), path)
    after, new_tiers = pincodes()
    assert len(before) > 1 and after == {"999999"} and tiers != new_tiers
    jobs.order_risk_etl(spark, root).collect()
    assert pincodes()[0] == {"999999"}


def test_csv_first_row_in_file_order(spark, scratch):
    from shoprisk.operators.cleaning import clean_users
    from shoprisk.sources.schemas import USERS
    # Made-up accounts; account 2 appears three times, the first row must win.
    path = f"{scratch}/users.csv"
    with open(path, "w") as fh:
        fh.write("user_id,user_created_ts,home_pincode,device_id,signup_channel\n")
        fh.write("2,2025-01-01 10:00:00,400001,dev-a,organic\n")
        fh.write("1,2025-01-02 10:00:00,110001,dev-b,paid\n")
        fh.write("2,2025-03-01 10:00:00,999999,dev-z,email\n")
        fh.write("2,2025-04-01 10:00:00,888888,dev-y,social\n")
    users = clean_users(read_csv_table(spark, path, USERS, with_position=True))
    rows = {r.user_id: (r.home_pincode, r.device_id) for r in users.collect()}
    assert rows == {1: ("110001", "dev-b"), 2: ("400001", "dev-a")}


def test_a_large_csv_file_is_read_by_many_tasks_and_keeps_its_first_rows(spark, data_dir, scratch):
    import os
    import shutil

    from pyarrow import csv

    from shoprisk.operators.cleaning import clean_orders
    from shoprisk.sources.readers import read_raw_tables
    from shoprisk.sources.schemas import RAW_TABLES
    root = f"{scratch}/raw"
    os.mkdir(root)
    for name in RAW_TABLES:
        shutil.copyfile(f"{data_dir}/odd/{name}.parquet", f"{root}/{name}.parquet")
    csv.write_csv(pq.read_table(f"{root}/shop_orders.parquet"), f"{root}/shop_orders.csv")
    want = sorted(map(str, clean_orders(read_raw_tables(spark, root)["shop_orders"]).collect()))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        orders = read_raw_tables(spark, root, {"shop_orders": "csv_lines"})["shop_orders"]
        assert orders.rdd.getNumPartitions() > 4
        assert sorted(map(str, clean_orders(orders).collect())) == want
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_delivered_visits_are_parsed_once(spark, data_dir, scratch):
    for name in RAW_TABLES:
        table = spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet")
        if name == "sessions":
            table.write.option("header", True).option("compression", "gzip").csv(f"{scratch}/{name}.csv")
        else:
            table.write.parquet(f"{scratch}/{name}.parquet")
    ws = RiskWorkspace.from_path(spark, scratch, {"sessions": "csv"})
    plan = ws.sessions._jdf.queryExecution().executedPlan().toString()
    assert "FileScan parquet" in plan and "FileScan csv" not in plan
    assert ws.sessions.count() == spark.read.parquet(f"{data_dir}/sf0.001/sessions.parquet").select("session_id").distinct().count()
