"""The experiment readout against a plain-Python recomputation from the fact rows."""

from shoprisk.plans import controls
from shoprisk.plans.kpis import with_outcomes
from shoprisk.plans.workspace import workspace_for


def test_manual_hold_readout_matches_brute_force(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    ws = workspace_for(spark, root)
    fact = ws.fact
    assignment = controls.hashed_assignment(fact.select("user_id").distinct())
    arms = {r.user_id: r.arm for r in assignment.collect()}
    rows = with_outcomes(fact).select("user_id", "risk_band", "order_loss").collect()
    stats = {"treatment": [0, 0.0, 0.0], "control": [0, 0.0, 0.0]}
    for r in rows:
        arm = arms[r.user_id]
        stopped = arm == "treatment" and r.risk_band == "High"
        s = stats[arm]
        s[0] += 1
        s[1] += 0.0 if stopped else float(r.order_loss)
        s[2] += 0.0 if stopped else 1.0
    t_loss, c_loss = stats["treatment"][1] / stats["treatment"][0], stats["control"][1] / stats["control"][0]
    t_conv, c_conv = stats["treatment"][2] / stats["treatment"][0], stats["control"][2] / stats["control"][0]
    got = controls.experiment_readout_of(fact, assignment, controls.touched_orders(ws, "manual_hold"),
                                         "manual_hold", 0.25, 0.05).first()
    assert (got.treatment_orders, got.control_orders) == (stats["treatment"][0], stats["control"][0])
    assert abs(got.loss_reduction - (1 - t_loss / c_loss)) < 1e-9
    assert abs(got.guardrail_drop - (1 - t_conv / c_conv)) < 1e-9
    expected = "pass" if (1 - t_loss / c_loss) >= 0.25 and (1 - t_conv / c_conv) <= 0.05 else "fail"
    assert got.verdict == expected


def test_assignment_is_a_stable_half_split(spark, data_dir):
    ws = workspace_for(spark, f"{data_dir}/sf0.01")
    users = ws.fact.select("user_id").distinct()
    a = {r.user_id: r.arm for r in controls.hashed_assignment(users).collect()}
    b = {r.user_id: r.arm for r in controls.hashed_assignment(users.repartition(3)).collect()}
    assert a == b and set(a.values()) == {"treatment", "control"}
    share = sum(1 for v in a.values() if v == "treatment") / len(a)
    assert 0.4 < share < 0.6


def test_readout_covers_every_control(spark, data_dir):
    out = controls.experiment_readout(spark, f"{data_dir}/sf0.001").collect()
    assert [r.control for r in out] == list(controls.EXPERIMENT_THRESHOLDS)
    assert all(r.verdict in ("pass", "fail") for r in out)
