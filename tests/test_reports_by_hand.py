"""Reports over the hand-built shop against figures worked out by hand.

Ten orders in one week: order 1 (70.00, refunded 30.00, returned once) is the only bad one.
"""

import datetime as dt
from decimal import Decimal as D

import pytest
from test_boundaries import shop

from shoprisk.plans import controls, kpis, monitoring, reports, tables

WEEK = dt.date(2025, 9, 1)
THIRD = 1 / 3

EXPECTED = {
    reports.weekly_trends: [(WEEK, 10, 1, 2, 6, 4, 17.5, 0.1)],
    reports.loss_by_city_tier: [("Tier 1", D("500.01"), D("70.00")), ("Tier 2/3", D("-5.00"), D("0.00"))],
    reports.loss_by_user_type: [(0, D("335.01"), D("70.00")), (1, D("160.00"), D("0.00"))],
    reports.loss_by_cod: [(0, D("495.01"), D("70.00")), (1, D("0.00"), D("0.00"))],
    reports.risk_by_city_tier: [("Tier 2/3", 30.0, 2), ("Tier 1", 14.375, 8)],
    reports.risk_by_user_type: [(0, 19.375, 8), (1, 10.0, 2)],
    reports.risk_by_category: [("Home", 35.0, 2)],
    reports.refunded_loss: [(D("70.00"),)],
    reports.high_risk_exposure: [(D("70.00"), 1)],
    reports.loss_prevented_scenarios: [("worst", 0.2, D("14.00")), ("base", 0.4, D("28.00")), ("best", 0.6, D("42.00"))],
    reports.review_cost: [(1, 20, 20)],
    kpis.monthly_loss: [(WEEK, 10, 1, D("30.00"), 1, D("30.00"))],
    # Refund rate and amount, returns of cash orders, coupons, discount, failures, flagged, flagged
    # and new-account share of bad orders, shared devices, late nights, value.
    kpis.kpi_summary: [(10, 0.1, D("30.00"), 0.0, 0.6, 0.05999, 0.4, 0.1, 1.0, 0.0, 0.4, 0.2, 49.501)],
    kpis.conversion_guardrail: [(WEEK, 10, 10, 1.0, 10, D("560.00"))],
    kpis.coupon_risk: [("C1", 3, 1, THIRD, 1, THIRD, True), ("C2", 2, 0, 0.0, 0, 0.0, True), ("C3", 1, 0, 0.0, 0, 0.0, True)],
    kpis.payment_method_risk: [("card", 1, 1, 1.0, 1, 55.0), ("upi", 2, 1, 0.5, 0, None), ("unknown", 1, 1, 1.0, 1, 15.0),
                               ("cod", 3, 1, THIRD, 1, 30.0)],
    kpis.new_user_loss_share: [(10, 2, 0.2, D("30.00"), D("0.00"), 0.0)],
    kpis.band_outcomes: [("Low", 7, 0, 0.0, D("0.00")), ("Medium", 2, 0, 0.0, D("0.00")), ("High", 1, 1, 1.0, D("30.00"))],
    controls.control_manual_hold: [(1, D("70.00"), D("30.00"), D("30.00"), 1.0)],
    controls.control_cod_otp: [(0, D("0.00"), D("0.00"), D("30.00"), 0.0)],
    controls.control_device_verification: [(4, D("135.01"), D("30.00"), D("30.00"), 1.0)],
    controls.control_coupon_cap: [(0, D("0.00"), D("0.00"), D("30.00"), 0.0)],
    controls.control_failure_block: [(0, D("0.00"), D("0.00"), D("30.00"), 0.0)],
    tables.flag_frequencies: [("risk_band", "Low", 7), ("risk_band", "Medium", 2), ("risk_band", "High", 1),
                              ("shipping_city_tier", "Tier 1", 8), ("shipping_city_tier", "Tier 2/3", 2),
                              ("high_discount_flag", "0", 8), ("high_discount_flag", "1", 2)],
    monitoring.review_cutoff_tradeoff: [
        ("first", 60, 1, 1, 1.0, 1.0, 0.0, D("30.00"), 20), ("first", 30, 3, 1, THIRD, 1.0, 2 / 9, D("30.00"), 60),
        ("first", 15, 5, 1, 0.2, 1.0, 4 / 9, D("30.00"), 100), ("first", 10, 10, 1, 0.1, 1.0, 1.0, D("30.00"), 200),
        ("second", 55, 1, 1, 1.0, 1.0, 0.0, D("30.00"), 20), ("second", 30, 3, 1, THIRD, 1.0, 2 / 9, D("30.00"), 60),
        ("second", 15, 4, 1, 0.25, 1.0, THIRD, D("30.00"), 80), ("second", 10, 7, 1, 1 / 7, 1.0, 2 / 3, D("30.00"), 140),
        ("second", 5, 10, 1, 0.1, 1.0, 1.0, D("30.00"), 200)],
}


def _close(got, want):
    return got == want or isinstance(want, float) and got == pytest.approx(want)


@pytest.mark.parametrize("report", EXPECTED, ids=lambda f: f.__name__)
def test_report(spark, shop, monkeypatch, report):
    ws, _ = shop
    for module in (controls, kpis, monitoring, reports, tables):
        monkeypatch.setattr(module, "workspace_for", lambda *_: ws)
    got = sorted((tuple(r) for r in report(spark, "unused").collect()), key=str)
    want = sorted(EXPECTED[report], key=str)
    assert len(got) == len(want)
    for a, b in zip(sorted(got, key=lambda r: str(r[:2])), sorted(want, key=lambda r: str(r[:2]))):
        assert len(a) == len(b) and all(map(_close, a, b)), (a, b)


def test_dashboard_cube_counts_each_order_once(shop):
    cube = monitoring.dashboard_cube_of(shop[0].fact).collect()
    assert sum(r.orders for r in cube) == 10 and sum(r.net_amount for r in cube) == D("495.01")
    assert {r.channel for r in cube} == {"organic"} and sum(r.risk_score_sum for r in cube) == 175
    bad, = (r for r in cube if r.bad_orders)
    assert tuple(bad) == (WEEK, "High", "Tier 1", "card", "organic", "Home", 0, 1, D("100.00"), D("30.00"), D("70.00"), 1,
                          D("30.00"), 1, 1, D("30.00"), 3, 55)


def test_trials_are_read_out_as_observed(spark, shop):
    ws, _ = shop
    arms = spark.createDataFrame([(u, "control" if u % 2 else "treatment") for u in range(1, 11)], "user_id long, arm string")
    got = {r.control_name: r for r in controls.observed_readout_of(ws.fact, ws.sessions, ws.payments, arms).collect()}
    assert {k: r.verdict for k, r in got.items()} == {
        "manual_hold": "pass", "cod_otp": "no data", "coupon_cap": "fail", "failure_block": "no data", "device_verification": "pass"}
    # Order 1, of account 1, has all the loss; the five control accounts spent 380.00, the treated ones 180.00.
    held, capped = got["manual_hold"], got["coupon_cap"]
    assert (held.control_metric, held.treatment_metric, held.reduction, held.guardrail_drop) == (6.0, 0.0, 1.0, 0.0)
    assert (capped.control_guardrail, capped.treatment_guardrail) == (76.0, 36.0)
