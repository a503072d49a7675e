"""Plan properties: no Python evaluation anywhere in the build, and every window
without a partition key runs over the one-row-per-range offsets table only."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shoprisk.operators.scoring import MODEL_V1, band_by_rank
from shoprisk.plans import controls, kpis, reports, tables
from shoprisk.plans.controls import coupon_cap_touched
from shoprisk.plans.workspace import RiskWorkspace, workspace_for


def _executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def _windows(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if re.search(r"\bWindow \[", line)]


def _single_partition_windows(plan: str) -> list[str]:
    """Window operators fed by a single-partition exchange (no partition key)."""
    lines = plan.splitlines()
    out = []
    for i, line in enumerate(lines):
        below = lines[i + 1:i + 3]  # the exchange, possibly under a sort
        if re.search(r"\bWindow \[", line) and any("Exchange SinglePartition" in b for b in below):
            out.append(line)
    return out


def test_fact_build_has_no_python_and_no_global_window_over_orders(spark, data_dir):
    ws = RiskWorkspace.from_path(spark, f"{data_dir}/sf0.01")
    try:
        enriched_plan = _executed(ws.signals_of(ws.enriched))
        assert "Python" not in enriched_plan
        ranked = band_by_rank(ws.risk_v2.withColumn("risk_score_v1", MODEL_V1.score()), "risk_score_v1")
        plan = _executed(ranked)
        assert "Python" not in plan
        windows = _single_partition_windows(plan)
        assert windows, "the rank offsets use one small unpartitioned window"
        # ... and it only ever sees one row per range partition.
        assert all("_part" in w and "sum(_n" in w for w in windows)
        # The numbered rows are read from their checkpoint, never sampled and numbered again.
        assert re.search(r"Scan ExistingRDD\[order_id.*_part", plan) and "rangepartitioning" not in plan
    finally:
        ws.release()


@pytest.mark.parametrize("build", [tables.investigation_queue, tables.fact_user_risk_weekly, reports.weekly_trends,
                                   kpis.segment_deep_dive, kpis.conversion_guardrail, controls.control_coupon_cap,
                                   controls.control_failure_block])
def test_reports_have_no_python_and_no_unpartitioned_window(spark, data_dir, build):
    plan = _executed(build(spark, f"{data_dir}/sf0.01"))
    assert "Python" not in plan
    assert all("_part" in w for w in _single_partition_windows(plan))


def test_dedup_combines_before_the_shuffle(spark, data_dir):
    from shoprisk.operators.rollups import payment_rollup
    ws = RiskWorkspace.from_path(spark, f"{data_dir}/sf0.01")
    # An extra column keeps the plan from matching a cached copy of the same rollup.
    plan = _executed(payment_rollup(ws.payments.withColumn("_probe", F.lit(1))))
    # Partial aggregation below each exchange: exact copies and per-order counts are
    # reduced map-side, so no key sends all its rows through the shuffle.
    assert plan.count("partial_") >= 1
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 2
    ws.release()


def test_visits_are_not_sorted_to_find_copies(spark, data_dir):
    ws = RiskWorkspace.from_path(spark, f"{data_dir}/sf0.01")
    plan = ws.sessions._jdf.queryExecution().sparkPlan().toString().splitlines()
    # Whole rows are aggregated only where their key repeats; the others go straight from the scan to the result.
    assert any("LeftAnti" in line for line in plan)
    sorts = [i for i, line in enumerate(plan) if "SortAggregate" in line and "partial_min_by" in line]
    assert sorts and all(any("LeftSemi" in line for line in plan[i:i + 4]) for i in sorts)
    ws.release()


def test_raw_reads_only_needed_columns(spark, data_dir):
    ws = RiskWorkspace.from_path(spark, f"{data_dir}/sf0.01")
    plan = _executed(ws.device_reuse)
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("_metadata" not in s or "row_index" in s for s in scans)
    plan = _executed(ws.pincode_reuse.where(F.col("pincode_reuse_count") > 1))
    assert "ReadSchema: struct<order_id:bigint,user_id:bigint" in plan
    ws.release()


def test_ranks_and_coupon_cap_equal_plain_windows(spark, data_dir):
    fact = workspace_for(spark, f"{data_dir}/sf0.1").fact
    rank = F.row_number().over(Window.orderBy("risk_score_v1", F.col("order_ts").asc_nulls_last(), "order_id"))
    assert fact.select("risk_rank", rank.alias("want")).where("risk_rank != want").count() == 0
    by_time = [F.col("order_ts").asc_nulls_last(), F.col("order_id").asc()]
    past = [F.col(k).isNotNull() & (F.row_number().over(Window.partitionBy("coupon_id", k).orderBy(*by_time)) > 2)
            for k in ("device_id", "shipping_pincode")]
    want = fact.where("coupon_id != 'NO_COUPON'").select("order_id", (past[0] | past[1]).alias("hit")).where("hit")
    got = coupon_cap_touched(fact)
    assert got.count() == want.count() == got.join(want, "order_id").count()
