"""Streaming jobs against their batch answers, with the raw table split into many
files arriving one per micro-batch, plus stop/restart and replay of a micro-batch."""

import os
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from compare import assert_same_rows, duck_connection
from shoprisk.plans.reference_sql import reference_sql
from shoprisk.streaming import jobs as S


def split_table(src_root, name, dest, parts, start=0, stop=None):
    """Write ``name`` from ``src_root`` as ``parts`` files in row order, with increasing
    modification times; only files start..stop-1 are written."""
    table = pq.read_table(f"{src_root}/{name}.parquet")
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    os.makedirs(dest, exist_ok=True)
    base = time.time() - 10_000
    for i in range(start, parts if stop is None else stop):
        path = f"{dest}/part-{i:05d}.parquet"
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), path)
        os.utime(path, (base + i, base + i))
    return dest


CASES = [
    ("stream_device_reuse", "sessions", S.run_stream_device_reuse),
    ("incremental_order_upsert", "shop_orders", S.run_incremental_order_upsert),
    ("stream_weekly_orders", "shop_orders", S.run_stream_weekly_orders),
    ("stream_payment_failure_alerts", "payments", S.run_stream_payment_failure_alerts),
    ("stream_device_ring_alerts", "sessions", S.run_stream_device_ring_alerts),
]


def test_streamed_scores_equal_batch_scores(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    src = split_table(root, "shop_orders", f"{scratch}/in", parts=4)
    got = S.run_stream_order_risk_scoring(spark, root, f"{scratch}/work", source=src, max_files_per_trigger=1)
    from shoprisk.plans.workspace import workspace_for
    fact = workspace_for(spark, root).fact
    batch = {r.order_id: (r.risk_score_v1, r.risk_score, r.risk_band, r.top_3_drivers)
             for r in fact.select("order_id", "risk_score_v1", "risk_score", "risk_band", "top_3_drivers").collect()}
    streamed = {r.order_id: (r.risk_score_v1, r.risk_score, r.risk_band, r.top_3_drivers) for r in got.collect()}
    assert streamed == batch


@pytest.mark.parametrize("run,key", [(S.run_stream_payment_failure_alerts, "order_id"),
                                     (S.run_stream_device_ring_alerts, "device_id")])
def test_each_alert_is_emitted_once(spark, data_dir, scratch, run, key):
    root = f"{data_dir}/odd"
    table = "payments" if key == "order_id" else "sessions"
    src = f"{scratch}/in"
    work = f"{scratch}/work"
    split_table(root, table, src, parts=5, stop=2)
    run(spark, root, work, source=src, max_files_per_trigger=1)
    split_table(root, table, src, parts=5, start=2)
    # Forget the last committed micro-batch of the counting query: it runs again.
    commits = sorted(int(f) for f in os.listdir(f"{work}/count_checkpoint/commits") if f.isdigit())
    for leftover in (f"{commits[-1]}", f".{commits[-1]}.crc"):
        os.remove(f"{work}/count_checkpoint/commits/{leftover}")
    final = run(spark, root, work, source=src, max_files_per_trigger=1)
    alerts = spark.read.parquet(f"{work}/alerts")
    keys = [r[key] for r in alerts.select(key).collect()]
    assert len(keys) == len(set(keys))
    assert set(keys) == {r[key] for r in final.select(key).collect()}


def test_batch_and_stream_keep_the_same_first_rows(spark, data_dir, scratch):
    # Raw orders split into files whose arrival order is their modification order.
    root = f"{data_dir}/odd"
    src = split_table(root, "shop_orders", f"{scratch}/shop_orders.parquet", parts=5)
    from shoprisk.operators.cleaning import clean_orders
    from shoprisk.sources import read_table
    batch = clean_orders(read_table(spark, scratch, "shop_orders", with_position=True))
    streamed = S.run_incremental_order_upsert(spark, root, f"{scratch}/work", source=src, max_files_per_trigger=2)
    assert sorted(map(tuple, batch.collect())) == sorted(map(tuple, streamed.collect()))


@pytest.mark.parametrize("first", ["shop_orders", "refunds", "shipments"])
def test_outcomes_do_not_depend_on_how_the_streams_interleave(spark, data_dir, scratch, first):
    root, tables = f"{data_dir}/odd", ("shop_orders", "refunds", "shipments")
    sources = {t: f"{scratch}/{t}" for t in tables}
    for t in tables:  # one table is complete before the others have more than a quarter of their files
        split_table(root, t, sources[t], parts=4, stop=None if t == first else 1)
    for stop in (3, None):
        got = S.run_stream_order_outcomes(spark, root, f"{scratch}/work", sources, max_files_per_trigger=2)
        for t in set(tables) - {first}:
            split_table(root, t, sources[t], parts=4, start=1, stop=stop)
    # Forget that the last micro-batch was committed: a restart re-reads it.
    commits = sorted(int(f) for f in os.listdir(f"{scratch}/work/checkpoint/commits") if f.isdigit())
    for leftover in (f"{commits[-1]}", f".{commits[-1]}.crc"):
        os.remove(f"{scratch}/work/checkpoint/commits/{leftover}")
    got = S.run_stream_order_outcomes(spark, root, f"{scratch}/work", sources, max_files_per_trigger=1)
    assert_same_rows(got, duck_connection(root), reference_sql("stream_order_outcomes"))


def test_a_rewritten_file_starts_over_and_a_new_one_does_not(spark, data_dir, scratch):
    src = split_table(f"{data_dir}/sf0.001", "shop_orders", f"{scratch}/shop_orders.parquet", parts=3, stop=2)
    orders = S.incremental_order_upsert(spark, scratch)
    work = S.work_dir_for(spark, "order_upsert", scratch, "shop_orders")
    split_table(f"{data_dir}/sf0.001", "shop_orders", src, parts=3, start=2)
    assert S.work_dir_for(spark, "order_upsert", scratch, "shop_orders") == work
    assert S.incremental_order_upsert(spark, scratch).count() > orders.count()
    before = S.incremental_order_upsert(spark, scratch).selectExpr("sum(gross_amount)").first()[0]
    for name in os.listdir(src):
        table = pq.read_table(f"{src}/{name}")
        place = table.column_names.index("gross_amount")
        doubled = pc.cast(pc.add(table["gross_amount"], table["gross_amount"]), table["gross_amount"].type)
        pq.write_table(table.set_column(place, "gross_amount", doubled), f"{src}/{name}")
    assert S.incremental_order_upsert(spark, scratch).selectExpr("sum(gross_amount)").first()[0] == 2 * before
