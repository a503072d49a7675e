"""End-to-end boundary cases on a tiny shop built here (all rows are made up for the
test): each case isolates one rule of the build."""

import datetime as dt
import re
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from shoprisk.plans import reports
from shoprisk.plans.workspace import RiskWorkspace
from shoprisk.sources.schemas import RAW_TABLES

T0 = dt.datetime(2025, 9, 1, 12, 0, 0)


def _frame(spark, name, rows):
    spec = RAW_TABLES[name]
    df = spark.createDataFrame(rows, spec.schema)
    if name in ("users", "sessions", "shop_orders", "coupons", "products"):
        df = df.withColumn("_pos", F.struct(F.lit(0).cast("long").alias("mtime"), F.lit("f").alias("file"),
                                            F.monotonically_increasing_id().alias("row")))
    return df


@pytest.fixture(scope="module")
def shop(spark):
    users = [(u, T0 - dt.timedelta(days=30), "400001", f"dev-{u}", "organic") for u in range(1, 9)]
    users.append((9, T0 - dt.timedelta(days=7, hours=23), "110001", "dev-9", "paid"))   # 7 days 23 h old
    users.append((10, T0 + dt.timedelta(hours=1), "560001", "dev-10", "paid"))          # signs up after ordering
    sessions = [(100 + o, u, "shared-dev" if o <= 4 else f"dev-{u}", T0, "mobile", "Organic ")
                for o, u in [(1, 1), (2, 2), (3, 3), (4, 4), (5, 5), (6, 6), (7, 7), (8, 8), (9, 9), (10, 10)]]
    orders = [
        # order, user, session, ts, coupon, gross, discount, stored net, pincode
        (1, 1, 101, T0, "C1", D("100.00"), D("30.00"), D("70.00"), "400001"),
        (2, 2, 102, T0, "C2", D("100.00"), D("29.99"), D("1.00"), "400001"),
        (3, 3, 103, T0.replace(hour=23), None, D("0.00"), None, D("0.00"), None),
        (4, 4, 104, T0.replace(hour=6), "C1", D("0.00"), D("5.00"), D("-5.00"), "401001"),
        (5, 5, 105, T0.replace(hour=5, minute=59, second=59), "C2", D("50.00"), D("0.00"), D("50.00"), "400001"),
        (6, 5, 106, T0, "C3", D("50.00"), D("0.00"), D("50.00"), "400001"),
        (7, 5, 107, T0, None, D("50.00"), None, D("50.00"), "400001"),
        (8, 5, 108, T0, "C1", D("50.00"), D("0.00"), D("50.00"), "400001"),
        (9, 9, 109, T0, None, D("80.00"), None, D("80.00"), "400001"),
        (10, 10, 110, T0, None, D("80.00"), None, D("80.00"), "400001"),
        (1, 1, 101, T0, "C9", D("999.00"), D("0.00"), D("999.00"), "999999"),   # later correction row
    ]
    items = [(1, 1, 1, 2, D("50.00")), (1, 2, 2, 1, D("50.00")), (2, 1, 1, 1, D("100.00")),
             (2, 1, 1, 1, D("100.00"))]                                          # exact copy
    pays = [
        (1, 1, T0, "COD", "failed", D("70.00")), (2, 1, T0 + dt.timedelta(minutes=1), "upi", "success", D("70.00")),
        (3, 1, T0 + dt.timedelta(minutes=2), "upi", "failed", D("70.00")),
        (4, 1, T0 + dt.timedelta(minutes=3), "Card", "FAILED", D("70.00")),
        (5, 2, T0, "cod", "pending", D("1.00")), (6, 2, T0 + dt.timedelta(minutes=1), None, "Failed", D("1.00")),
        (7, 3, T0, "COD", "pending", D("0.00")),
    ]
    ships = [(1, 1, "delivered", "x", "Pune", "400001", "2025-09-03 10:00:00"),
             (2, 1, "RTO", "x", "Pune", "400001", "N/A"),
             (3, 2, "delivered", "x", None, "400001", "2025-09-03T10:00:00")]
    refunds = [(1, 1, T0 + dt.timedelta(days=3), "Rejected", None, D("10.00")),
               (2, 1, T0 + dt.timedelta(days=4), "approved", "late", D("20.00"))]
    coupons = [(c, "PCT", 0.3, D("500.00"), D("0.00"), 0, None, dt.date(2025, 1, 1), dt.date(2026, 12, 31))
               for c in ("C1", "C2", "C3")]
    products = [(1, "Lamp", "Home", D("50.00")), (2, "Pen", "Office", D("5.00")),
                (1, "Lamp", "Home", D("50.00"))]                                  # exact copy
    raw = {"users": users, "sessions": sessions, "shop_orders": orders, "order_items": items, "payments": pays,
           "shipments": ships, "refunds": refunds, "coupons": coupons, "products": products}
    ws = RiskWorkspace(spark, {n: _frame(spark, n, r) for n, r in raw.items()})
    fact = {r.order_id: r for r in ws.fact.collect()}
    yield ws, fact
    ws.release()


def test_first_row_wins_and_net_is_recomputed(shop):
    _, fact = shop
    assert len(fact) == 10
    assert fact[1].coupon_id == "C1" and fact[1].net_amount == D("70.00")
    assert fact[2].net_amount == D("70.01") and fact[3].coupon_id == "NO_COUPON"
    assert fact[3].discount_amount == D("0.00")


def test_high_discount_edges(shop):
    _, fact = shop
    assert [fact[o].high_discount_flag for o in (1, 2, 3, 4)] == [1, 0, 0, 1]


def test_failures_counted_in_any_position_and_case(shop):
    _, fact = shop
    assert fact[1].payment_fail_count_before_success == 3
    assert fact[1].payment_failure_flag == 1
    assert fact[2].payment_method == "unknown" and fact[2].cod_flag == 0
    assert fact[3].cod_flag == 1
    assert fact[4].payment_method is None and fact[4].payment_fail_count_before_success is None


def test_shipments_and_refunds_keep_one_row_per_order(shop):
    _, fact = shop
    assert (fact[1].shipment_count, fact[1].rto_flag, fact[1].refund_count, fact[1].refund_amount) == (
        2, 1, 2, D("30.00"))
    assert fact[2].rto_flag == 0 and fact[2].refund_flag == 0 and fact[2].refund_amount == D("0.00")


def test_lines_rollup_with_copies_and_missing_lines(shop):
    _, fact = shop
    assert (fact[1].item_count, fact[1].total_qty, fact[1].top_category) == (2, 3, "Home")
    assert (fact[2].item_count, fact[2].total_qty) == (1, 1)
    assert fact[3].total_qty is None and fact[3].qty_outlier_flag == 0
    assert fact[3].order_value_zscore_by_category == 0.0


def test_late_night_and_new_user_edges(shop):
    _, fact = shop
    assert [fact[o].late_night_order_flag for o in (3, 4, 5)] == [1, 0, 1]
    assert (fact[9].account_age_days, fact[9].new_user_flag) == (7, 1)
    assert (fact[10].account_age_days, fact[10].new_user_flag) == (-1, 1)
    assert fact[1].new_user_flag == 0


def test_coupon_variety_counts_no_coupon_as_a_code(shop):
    _, fact = shop
    # User 5: C2, C3, no coupon, C1 -> four codes, more than three.
    assert fact[5].coupon_variety == 4 and fact[5].multi_coupon_user_flag == 1
    assert fact[1].coupon_variety == 1


def test_device_and_pincode_reuse_thresholds(shop):
    _, fact = shop
    assert fact[1].device_reuse_count == 4 and fact[1].device_reuse_flag == 1
    assert fact[5].device_reuse_count == 1 and fact[5].device_reuse_flag == 0
    # Pincode 400001: users 1, 2, 5, 9, 10 -> five accounts, not more than five.
    assert fact[1].pincode_reuse_count == 5 and fact[1].pincode_reuse_flag == 0


def test_city_tier_and_evidence(shop):
    _, fact = shop
    assert fact[3].shipping_city_tier == "Tier 2/3" and fact[4].shipping_city_tier == "Tier 2/3"
    assert fact[1].evidence_fields == "discount_pct=0.3; payment_failures=3; device_reuse=4; total_qty=3"
    assert fact[3].evidence_fields == "discount_pct=0.0; payment_failures=0; device_reuse=4; total_qty=nan"


def test_scores_within_range_and_queue_actions(shop):
    _, fact = shop
    assert all(0 <= r.risk_score_v1 <= 110 and 0 <= r.risk_score <= 105 for r in fact.values())
    ranks = sorted(r.risk_rank for r in fact.values())
    assert ranks == list(range(1, 11))
    for r in fact.values():
        expected = {"High": "Hold for manual review", "Medium": "Call verification", "Low": "Auto process"}
        assert r.recommended_action == expected[r.risk_band_v1]


def test_empty_pattern_keeps_its_total_row(shop):
    ws, _ = shop
    nothing = F.col("order_id") < 0
    rows = reports.pattern_report(ws.fact, nothing).collect()
    assert [(r.shipping_city_tier, r.orders, r.loss_proxy) for r in rows] == [("All", 0, D("0.00"))]
    table = {r.pattern: r for r in reports.investigation_table_of(ws.fact.where(nothing)).collect()}
    assert {p: (r.orders, r.loss_proxy, r.main_segment) for p, r in table.items()} == {
        "High discount + new users": (0, D("0.00"), "No Data"),
        "Multiple payment failures": (0, D("0.00"), "No Data")}


def test_visits_are_narrowed_to_the_orders_before_they_are_sorted(shop, monkeypatch):
    ws, _ = shop
    stored, store = [], ws._keep
    monkeypatch.setattr(ws, "_keep", lambda df: stored.append(df) or store(df))
    enriched = ws.enrich(ws.orders.where("order_id <= 3"))
    visits, = stored
    assert {(r.session_id, r.device_id) for r in visits.collect()} == {(o, "shared-dev") for o in (101, 102, 103)}
    # All visits stream past the hashed visit ids of the orders.
    assert re.search(r"ShuffledHashJoin .*LeftSemi, BuildRight", visits._jdf.queryExecution().sparkPlan().toString())
    assert sorted((r.order_id, r.device_reuse_count) for r in enriched.collect()) == [(1, 4), (2, 4), (3, 4)]


def test_device_counts_are_joined_to_visits_not_to_orders(shop):
    ws, _ = shop
    plan = ws.enrich(ws.orders)._jdf.queryExecution().analyzed()
    joined = [line for line in plan.toString().splitlines() if re.search(r"Join .*device_id", line)]
    assert len(joined) == 1
    tree = plan.toString().splitlines()
    at = tree.index(joined[0])
    left = tree[at + 1]
    assert "session_device" in left and "net_amount" not in left
