"""Queries without a plain-SQL form, checked against brute force: rings against a
union-find, the learned model against Newton's method in numpy, and the sketches
against the exact answers within their stated error."""

import math

import numpy as np
import pytest

from compare import duck_connection
from shoprisk.plans import approx, learned, rings
from shoprisk.plans.reference_sql import reference_sql
from shoprisk.plans.workspace import workspace_for

PLACEHOLDER = "00000000-0000-0000-0000-000000000000"
FLAGS = ["high_discount_flag", "new_user_flag", "cod_flag", "late_night_order_flag", "qty_outlier_flag",
         "multi_coupon_user_flag", "payment_failure_flag", "device_reuse_flag", "value_anomaly_flag",
         "pincode_reuse_flag"]


def _sql(con, name_or_body, body=None):
    sql = reference_sql(name_or_body) if body is None else reference_sql("clean_users").replace(
        "SELECT * FROM c_users", body)
    return con.execute(sql).fetchall()


def _union_find_rings(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_device = {}
    for u, d in pairs:
        by_device.setdefault(d, []).append(u)
        find(u)
    for users in by_device.values():
        for other in users[1:]:
            a, b = find(users[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for u in parent:
        groups.setdefault(find(u), set()).add(u)
    out = {}
    for members in groups.values():
        if len(members) >= 2:
            for u in members:
                out[u] = (min(members), len(members))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rings_match_union_find(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    con = duck_connection(root)
    pairs = _sql(con, None, "SELECT user_id, device_id FROM c_users UNION ALL SELECT user_id, device_id FROM c_sessions")
    pairs = [(u, d) for u, d in pairs if u is not None and d is not None and d != PLACEHOLDER]
    want = _union_find_rings(pairs)
    got = {r.user_id: (r.ring_id, r.ring_size) for r in rings.shared_device_rings(spark, root).collect()}
    assert got == want
    exposure = rings.ring_exposure(spark, root).collect()
    assert {r.ring_id for r in exposure} == {rid for rid, size in want.values() if size >= 4}


def _newton_logistic(X, y, l2, iters=100):
    n, k = X.shape
    A = np.hstack([np.ones((n, 1)), X])
    w = np.zeros(k + 1)
    penalty = np.full(k + 1, 2 * l2)
    penalty[0] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-A @ w))
        grad = A.T @ (p - y) / n + penalty * w
        hess = (A.T * (p * (1 - p))) @ A / n + np.diag(penalty)
        step = np.linalg.solve(hess, grad)
        w -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    return w


def test_learned_model_matches_newton(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    con = duck_connection(root)
    rows = con.execute(reference_sql("order_signals")).fetchall()
    labels = dict(con.execute(reference_sql("order_refund_flags").replace(
        "SELECT order_id, refund_flag, refund_count, refund_amount FROM joined",
        "SELECT order_id, CASE WHEN refund_flag = 1 OR rto_flag = 1 THEN 1 ELSE 0 END FROM joined")).fetchall())
    X = np.array([r[1:] for r in rows], dtype=float)
    y = np.array([labels[r[0]] for r in rows], dtype=float)
    w = _newton_logistic(X, y, 0.005)
    got = {r.term: r.weight for r in learned.bad_outcome_model(spark, root).collect()}
    want = {"intercept": w[0], **{f: w[i + 1] for i, f in enumerate(FLAGS)}}
    for term, value in want.items():
        assert abs(got[term] - value) <= max(1e-3, 0.01 * abs(value)), term
    scores = learned.learned_risk_scores(spark, root).collect()
    assert len(scores) == len(rows)
    assert all(0.0 < r.p_bad < 1.0 and r.learned_band in ("High", "Other") for r in scores)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_device_reuse_within_error(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    con = duck_connection(root)
    exact = dict(con.execute(reference_sql("device_reuse_counts")).fetchall())
    got = {r.device_id: r.approx_reuse_count for r in approx.approx_device_reuse(spark, root).collect()}
    assert set(got) == set(exact)
    for d, e in exact.items():
        if e <= 3:
            assert got[d] == e
        assert abs(got[d] - e) <= 0.10 * e


def test_approx_quantiles_rank_error(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    con = duck_connection(root)
    qty = [r[0] for r in con.execute(reference_sql("order_item_rollup").replace(
        "SELECT order_id, item_count, total_qty, top_category FROM item_rollup",
        "SELECT total_qty FROM item_rollup")).fetchall()]
    scores = [r[1] for r in con.execute(reference_sql("order_risk_v2")).fetchall()]
    got = approx.approx_score_quantiles(spark, root).first()

    def ok(values, v, p):
        n = len(values)
        return sum(x <= v for x in values) >= (p - 0.01) * n and sum(x >= v for x in values) >= (1 - p - 0.01) * n

    assert ok(qty, got.qty_p95, 0.95) and ok(scores, got.score_p70, 0.7) and ok(scores, got.score_p90, 0.9)


def test_approx_weekly_active_users(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    con = duck_connection(root)
    exact = {w: (o, u) for w, o, u in con.execute(reference_sql("clean_orders").replace(
        "SELECT order_id, user_id, session_id, order_ts, coupon_id, gross_amount, discount_amount, net_amount, "
        "shipping_pincode\nFROM c_orders",
        "SELECT CAST(date_trunc('week', order_ts) AS DATE), count(*), count(DISTINCT user_id) FROM c_orders "
        "WHERE order_ts IS NOT NULL GROUP BY 1")).fetchall()}
    got = {r.week_start: (r.orders, r.approx_active_users) for r in
           approx.approx_weekly_active_users(spark, root).collect()}
    assert set(got) == set(exact)
    for w, (orders, users) in exact.items():
        assert got[w][0] == orders
        assert got[w][1] <= orders and math.isclose(got[w][1], users, rel_tol=0.05, abs_tol=0.5)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_monthly_backtest_equals_a_plain_loop(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    rows = workspace_for(spark, root).fact.where("order_ts is not null").selectExpr(
        "date(trunc(order_ts, 'month')) as month", *FLAGS, "risk_score_v1", "risk_score",
        "int(refund_flag = 1 or rto_flag = 1) as bad").toPandas()

    def auc(score, bad):
        good, bad = score[bad == 0], score[bad == 1]
        if not len(good) or not len(bad):
            return None
        return float(np.mean((bad[:, None] > good[None]) + 0.5 * (bad[:, None] == good[None])))

    want = {}
    for month in sorted(rows.month.unique())[1:]:
        past, now = rows[rows.month < month], rows[rows.month == month]
        x, y = np.column_stack((np.ones(len(past)), past[FLAGS].to_numpy(float))), past.bad.to_numpy(float)
        w, learned_auc, loss = np.zeros(11), None, None
        if 0 < y.sum() < len(y):
            for _ in range(50):  # Newton's method on the mean log loss with the penalty
                p = 1 / (1 + np.exp(-x @ w))
                pull = np.r_[0, np.full(10, 0.01)]
                w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x / len(y) + np.diag(pull), x.T @ (p - y) / len(y) + pull * w)
            p, bad = 1 / (1 + np.exp(-(w[0] + now[FLAGS].to_numpy(float) @ w[1:]))), now.bad.to_numpy()
            learned_auc, loss = auc(p.round(9), bad), float(-np.mean(np.log(np.where(bad == 1, p, 1 - p))))
        want[month] = (len(now), int(now.bad.sum()), auc(now.risk_score_v1.to_numpy(), now.bad.to_numpy()),
                       auc(now.risk_score.to_numpy(), now.bad.to_numpy()), learned_auc, loss)
    got = {r.month_start: tuple(r)[1:] for r in learned.monthly_model_backtest(spark, root).collect()}
    assert got.keys() == want.keys() and len(got) > 3
    for month, figures in got.items():
        assert figures[:2] == want[month][:2]
        assert figures[2:] == pytest.approx(want[month][2:], abs=1e-4)


def test_backtest_without_orders_has_no_months(spark, data_dir):
    fact = workspace_for(spark, f"{data_dir}/sf0.001").fact
    assert learned.monthly_model_backtest_of(fact.limit(0)).count() == 0
    assert learned.monthly_model_backtest_of(fact.limit(1)).count() == 0
