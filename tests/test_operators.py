"""Skew-safe operators against brute-force versions, on rows built here (including a
hot key holding a large share of the rows, null keys and repeated rows)."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shoprisk.operators.dedup import (count_rarely_repeated_keys, distinct_rows, first_per_key,
                                       first_per_rarely_repeated_key)
from shoprisk.operators.rollups import order_item_rollup, payment_rollup
from shoprisk.operators.stats import global_rank, rank_within_groups, running_within_groups
from shoprisk.plans.controls import failure_run_orders
from shoprisk.plans.workspace import RiskWorkspace


def _skewed_rows(n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        g = 0 if rnd.random() < 0.4 else rnd.randint(1, 40)   # one group holds ~40% of rows
        g = None if rnd.random() < 0.02 else g
        rows.append((i, g, rnd.randint(0, 5)))
    return rows


def test_global_rank_matches_sorted_position(spark):
    rows = _skewed_rows()
    df = spark.createDataFrame(rows, "id bigint, g bigint, s int").repartition(7)
    got = {r.id: r.rank for r in global_rank(df, [F.col("s").asc(), F.col("id").desc()]).collect()}
    expected = sorted(rows, key=lambda r: (r[2], -r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(expected)}


def test_rank_within_groups_matches_window(spark):
    df = spark.createDataFrame(_skewed_rows(), "id bigint, g bigint, s int").repartition(5)
    order = [F.col("s").asc(), F.col("id").asc()]
    got = {r.id: r.rank for r in rank_within_groups(df, ["g"], order).collect()}
    w = Window.partitionBy("g").orderBy(*order)
    want = {r.id: r.n for r in df.select("id", F.row_number().over(w).alias("n")).collect()}
    assert got == want


def test_first_per_key_keeps_smallest_position(spark):
    rows = [(1, "a", 5), (1, "b", 2), (2, "c", 9), (2, "c", 9), (None, "d", 1), (None, "e", 0)]
    df = spark.createDataFrame(rows, "k bigint, v string, _pos bigint")
    got = sorted((r.k if r.k is not None else -1, r.v) for r in first_per_key(df, ["k"]).collect())
    assert got == [(-1, "e"), (1, "b"), (2, "c")]


def test_first_per_rarely_repeated_key_gives_the_same_rows(spark, monkeypatch):
    rows = [(1, "a", 5), (1, "b", 2), (2, "c", 9), (2, "c", 9), (None, "d", 1), (None, "e", 0), (3, None, 4), (4, "f", 3)]
    for keys, most in (([*rows], 10), ([*rows], 0), (rows[5:], 10)):
        monkeypatch.setattr("shoprisk.operators.dedup.BROADCAST_KEYS_MAX", most)
        df = spark.createDataFrame(keys, "k bigint, v string, _pos bigint").repartition(3)
        got, want = first_per_rarely_repeated_key(df, ["k"]), first_per_key(df, ["k"])
        assert got.columns == want.columns
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_keys_are_counted_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr("shoprisk.operators.dedup.COUNTED_PER_TASK", 100)
    df = spark.range(5000).select((F.col("id") % 4999).alias("k"))
    counts = count_rarely_repeated_keys(df, ["k"]).withColumn("task", F.spark_partition_id())
    assert counts.groupBy("task").count().agg(F.max("count")).first()[0] < 200
    assert [(r.k, r["_n"]) for r in counts.where("_n > 1").collect()] == [(0, 2)]


def test_distinct_rows_ignores_position_and_is_idempotent(spark):
    rows = [(1, "x", 0), (1, "x", 1), (1, "X", 2)]
    df = spark.createDataFrame(rows, "k bigint, v string, _pos bigint")
    out = distinct_rows(df)
    assert out.count() == 2 and distinct_rows(out.unionByName(out)).count() == 2


def test_top_category_ties_and_nulls(spark):
    items = spark.createDataFrame([(1, 10, 1), (1, 11, 5), (1, 12, 1), (1, 13, 1), (2, 12, 1), (3, 99, 2)],
                                  "order_id bigint, product_id bigint, quantity bigint")
    products = spark.createDataFrame([(10, "b"), (11, "a"), (12, None), (13, None)],
                                     "product_id bigint, category string")
    got = {r.order_id: (r.item_count, r.total_qty, r.top_category)
           for r in order_item_rollup(items, products).collect()}
    assert got == {1: (4, 8, "a"), 2: (1, 1, None), 3: (1, 2, None)}


def test_payment_rollup_counts_every_failure_and_takes_last_method(spark):
    import datetime as dt
    t = dt.datetime(2025, 9, 1)
    rows = [(1, 7, t, "card", "failed"), (2, 7, t + dt.timedelta(minutes=1), "upi", "success"),
            (3, 7, t + dt.timedelta(minutes=2), "cod", "failed"), (4, 7, t + dt.timedelta(minutes=2), "wallet",
                                                                  "failed")]
    df = spark.createDataFrame(rows, "payment_id bigint, order_id bigint, attempt_ts timestamp_ntz, "
                                     "payment_method string, payment_status string")
    r = payment_rollup(df).first()
    assert r.payment_fail_count_before_success == 3 and r.payment_method == "wallet"


def test_zscore_example(spark):
    values = [10, 10, 10, 10, 10, 70]
    ws = RiskWorkspace(spark, {})
    ws.orders = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)] + [(9, 5.0), (10, 3.0)],
                                      "order_id bigint, net_amount double")
    ws.item_rollup = spark.createDataFrame([(i, "c") for i in range(len(values))] + [(9, "solo")],
                                           "order_id bigint, top_category string")
    z = {r.order_id: r.order_value_zscore_by_category for r in ws.category_zscore.collect()}
    assert abs(z[5] - 2.0412414523193148) < 1e-9 and z[9] == 0.0 and z[10] == 0.0
    ws.release()


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_ranks_are_complete_on_many_rows_with_few_scores(spark, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        n = 1_000_000
        rows = spark.range(n).select("id", F.pmod(F.xxhash64("id"), F.lit(7)).alias("score"))
        ranked = global_rank(rows, [F.col("score").asc(), F.col("id").asc()], "rank")
        want = Window.orderBy("score", "id")
        wrong = ranked.withColumn("want", F.row_number().over(want)).where("rank != want").count()
        assert ranked.count() == n and wrong == 0
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_failure_runs_against_brute_force(spark):
    import datetime as dt
    rnd = random.Random(3)
    t = dt.datetime(2025, 9, 1)
    rows, pid = [], 0
    for order in range(200):
        for k in range(rnd.randint(0, 8)):
            pid += 1
            rows.append((pid, order, t + dt.timedelta(minutes=k), "upi",
                         rnd.choice(["failed", "failed", "success", "pending"]), None))
    # one hot order with many attempts
    for k in range(400):
        pid += 1
        rows.append((pid, 999, t + dt.timedelta(seconds=k), "card", "failed" if k % 4 else "success", None))
    df = spark.createDataFrame(rows, "payment_id bigint, order_id bigint, attempt_ts timestamp_ntz, "
                                     "payment_method string, payment_status string, amount decimal(18,2)")
    got = {r.order_id for r in failure_run_orders(df).collect()}
    want = set()
    by_order = {}
    for r in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        by_order.setdefault(r[1], []).append(r[4])
    for order, statuses in by_order.items():
        run = 0
        for s in statuses:
            run = run + 1 if s == "failed" else 0
            if run >= 3:
                want.add(order)
    assert got == want and 999 in got


@pytest.mark.parametrize("parts", [1, 4, 23])
def test_running_totals_match_windows(spark, parts):
    rows = [(i, g, s, s if i % 3 else None, (s * 7 + i) % 11) for i, g, s in _skewed_rows() if g is not None]
    df = spark.createDataFrame(rows, "id bigint, g bigint, s int, part int, top int").repartition(5)
    order = [F.col("s").asc(), F.col("id").asc()]
    so_far = Window.partitionBy("g").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumns({"part": F.sum("part").over(so_far), "top": F.max("top").over(so_far)})
    got = running_within_groups(df, ["g"], order, sums=["part"], highest=["top"], num_partitions=parts)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_conflicting_copies_of_an_attempt_give_one_method(spark):
    import datetime as dt
    t = dt.datetime(2025, 9, 1)
    rows = [(1, 7, t, method, status) for method in ("upi", "card", "cod") for status in ("failed", "success")]
    schema = "payment_id bigint, order_id bigint, attempt_ts timestamp_ntz, payment_method string, payment_status string"
    for parts in (rows, rows[::-1], rows[3:] + rows[:3]):
        found = payment_rollup(spark.createDataFrame(parts, schema).repartition(3)).first()
        assert found.payment_method == "upi"
