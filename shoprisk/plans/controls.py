"""What-if reports for operational risk controls, and an experiment readout.

Each control report states which orders a control would touch and how much revenue
and loss that is: ``touched_orders``, ``touched_net_amount``, ``touched_loss``,
``total_loss`` and ``loss_share`` (touched loss over all loss).  Loss follows the
loss proxy of the KPI reports (refund amount, or net amount for a return that was not
refunded).

The two order-dependent controls avoid per-key windows, so a hot coupon, device,
pincode or order cannot pile into one task:

* coupon cap: an order's redemption number inside its (coupon, device) and (coupon,
  pincode) groups comes from ``rank_within_groups``;
* failure block: three failed attempts in a row are found as "islands": with every
  attempt ranked globally (G) and every failed attempt ranked among failed attempts
  (F), consecutive failures of one order share the same ``G - F``, so an island of
  three or more is a run of three or more.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import flag, money_sum, safe_ratio
from ..operators.stats import global_rank, rank_within_groups
from .kpis import with_outcomes
from .workspace import workspace_for

COD_OTP_MIN_AMOUNT = Decimal("2000.00")
COUPON_CAP = 2
FAILURE_RUN = 3


def control_impact(fact: DataFrame, touched: Column) -> DataFrame:
    """One row: orders, revenue and loss a control touching ``touched`` orders would hit."""
    f = with_outcomes(fact)
    t = F.coalesce(touched, F.lit(False))
    one = f.agg(F.count_if(t).alias("touched_orders"),
                money_sum(F.when(t, F.col("net_amount"))).alias("touched_net_amount"),
                money_sum(F.when(t, F.col("order_loss"))).alias("touched_loss"),
                money_sum("order_loss").alias("total_loss"))
    return one.withColumn("loss_share", safe_ratio(F.col("touched_loss"), F.col("total_loss")))


def _fact(spark: SparkSession, root: str) -> DataFrame:
    return workspace_for(spark, root).fact


def control_manual_hold(spark: SparkSession, root: str) -> DataFrame:
    """Holding every High-band order for manual review."""
    return control_impact(_fact(spark, root), F.col("risk_band") == "High")


def control_cod_otp(spark: SparkSession, root: str) -> DataFrame:
    """A one-time-password check on cash-on-delivery orders above 2,000 rupees."""
    return control_impact(_fact(spark, root),
                          (F.col("cod_flag") == 1) & (F.col("net_amount") > F.lit(COD_OTP_MIN_AMOUNT)))


def control_device_verification(spark: SparkSession, root: str) -> DataFrame:
    """Extra verification on devices shared by more than three accounts."""
    return control_impact(_fact(spark, root), F.col("device_reuse_flag") == 1)


def coupon_cap_touched(fact: DataFrame, cap: int = COUPON_CAP) -> DataFrame:
    """Order ids past the ``cap``-th redemption of their coupon on the same device or to
    the same pincode (null device or pincode forms no group).  Only groups with more than
    ``cap`` redemptions are ranked."""
    coupon_orders = fact.where(F.col("coupon_id") != "NO_COUPON").select(
        "order_id", "coupon_id", "device_id", "shipping_pincode", "order_ts")
    order = [F.col("order_ts").asc_nulls_last(), F.col("order_id").asc()]
    touched = None
    for key in ("device_id", "shipping_pincode"):
        grouped = coupon_orders.where(F.col(key).isNotNull())
        above = grouped.groupBy("coupon_id", key).agg(F.count("*").alias("n")).where(F.col("n") > cap)
        ranked = rank_within_groups(grouped.join(above, ["coupon_id", key], "left_semi"), ["coupon_id", key], order, "_n")
        hit = ranked.where(F.col("_n") > cap).select("order_id")
        touched = hit if touched is None else touched.unionByName(hit)
    return touched.distinct()


def control_coupon_cap(spark: SparkSession, root: str) -> DataFrame:
    """Capping each coupon at two redemptions per device and per pincode."""
    fact = _fact(spark, root)
    hit = coupon_cap_touched(fact).withColumn("_touched", F.lit(True))
    return control_impact(fact.join(hit, "order_id", "left"), F.col("_touched"))


def failure_run_orders(payments: DataFrame, run: int = FAILURE_RUN) -> DataFrame:
    """Order ids with ``run`` failed attempts in a row (attempts ordered by time, then
    id; any other status breaks the run).  Expects clean payments; only orders with that
    many failures at all are ranked."""
    # Attempts sharing time and id (conflicting copies) are ordered by their remaining
    # columns so that the order, and therefore the result, is total and repeatable.
    order = [F.col("order_id").asc(), F.col("attempt_ts").asc_nulls_last(), F.col("payment_id").asc(),
             F.col("payment_status").asc_nulls_last(), F.col("payment_method").asc_nulls_last(),
             F.col("amount").asc_nulls_last()]
    enough = (payments.where(F.col("payment_status") == "failed").groupBy("order_id")
              .agg(F.count("*").alias("n")).where(F.col("n") >= run))
    payments = payments.join(enough, "order_id", "left_semi")
    all_ranked = global_rank(payments.select("order_id", "attempt_ts", "payment_id", "payment_status",
                                             "payment_method", "amount"), order, "_g")
    failed = all_ranked.where(F.col("payment_status") == "failed")
    both = global_rank(failed.select("order_id", "attempt_ts", "payment_id", "payment_status", "payment_method",
                                     "amount", "_g"), order, "_f")
    islands = both.groupBy("order_id", (F.col("_g") - F.col("_f")).alias("_island")).agg(F.count("*").alias("_n"))
    return islands.where(F.col("_n") >= run).select("order_id").distinct()


def control_failure_block(spark: SparkSession, root: str) -> DataFrame:
    """Blocking checkout after three consecutive failed payment attempts."""
    ws = workspace_for(spark, root)
    hit = failure_run_orders(ws.payments).withColumn("_touched", F.lit(True))
    return control_impact(ws.fact.join(hit, "order_id", "left"), F.col("_touched"))


def control_combinations_of(fact: DataFrame, payments: DataFrame) -> DataFrame:
    """Every set of the five controls: orders and good orders it touches, and the loss it covers.

    Each order gets a bit per control that touches it.  Orders are summed per combination of bits,
    of which there are at most 32, and each set then adds up the combinations that share a bit with
    it, so the orders are read once.
    """
    capped = coupon_cap_touched(fact).withColumn("coupon_cap", F.lit(True))
    blocked = failure_run_orders(payments).withColumn("failure_block", F.lit(True))
    touched = {"manual_hold": F.col("risk_band") == "High",
               "cod_otp": (F.col("cod_flag") == 1) & (F.col("net_amount") > F.lit(COD_OTP_MIN_AMOUNT)),
               "coupon_cap": F.col("coupon_cap"), "failure_block": F.col("failure_block"),
               "device_verification": F.col("device_reuse_flag") == 1}
    bits = sum((flag(c) * (1 << i) for i, c in enumerate(touched.values())), F.lit(0))
    orders = with_outcomes(fact).join(capped, "order_id", "left").join(blocked, "order_id", "left")
    sums = orders.groupBy(bits.alias("bits")).agg(F.count("*").alias("orders"), F.count_if(F.col("is_bad") == 0).alias("good"),
                                                  F.sum("order_loss").alias("loss"))
    none = fact.sparkSession.range(1).select(F.lit(0), F.lit(0), F.lit(0), F.lit(0))  # all sets are listed without orders too
    chosen = F.explode(F.sequence(F.lit(1), F.lit((1 << len(touched)) - 1))).alias("chosen")
    hit = F.col("chosen").bitwiseAND(F.col("bits")) != 0
    sets = sums.union(none).select("*", chosen).groupBy("chosen").agg(
        *[F.sum(F.when(hit, F.col(c)).otherwise(0)).alias(c) for c in ("orders", "good", "loss")],
        F.sum("good").alias("all_good"), F.sum("loss").alias("all_loss"))
    names = [F.when(F.col("chosen").bitwiseAND(F.lit(1 << i)) != 0, name) for i, name in enumerate(touched)]
    return sets.select(
        F.concat_ws("+", *names).alias("controls"), F.col("orders").cast("long").alias("touched_orders"),
        F.col("good").cast("long").alias("good_orders"), safe_ratio(F.col("good"), F.col("all_good")).alias("good_share"),
        F.col("loss").cast("decimal(28,2)").alias("touched_loss"),
        safe_ratio(F.col("loss"), F.col("all_loss")).alias("loss_share"))


def control_combinations(spark: SparkSession, root: str) -> DataFrame:
    """Which set of the five controls covers most loss while touching the fewest good orders."""
    ws = workspace_for(spark, root)
    return control_combinations_of(ws.fact, ws.payments)


# Experiment thresholds per control: (minimum relative loss reduction, maximum relative
# drop of the conversion guardrail, None when the control has no numeric guardrail).
EXPERIMENT_THRESHOLDS = {
    "manual_hold": (0.25, 0.05),
    "cod_otp": (0.20, 0.03),
    "coupon_cap": (0.30, 0.05),
    "failure_block": (0.40, None),
    "device_verification": (0.25, None),
}


def touched_orders(ws, control: str) -> DataFrame:
    """Order ids a control touches, for the experiment readout."""
    fact = ws.fact
    if control == "manual_hold":
        return fact.where(F.col("risk_band") == "High").select("order_id")
    if control == "cod_otp":
        return fact.where((F.col("cod_flag") == 1) & (F.col("net_amount") > F.lit(COD_OTP_MIN_AMOUNT))) \
            .select("order_id")
    if control == "device_verification":
        return fact.where(F.col("device_reuse_flag") == 1).select("order_id")
    if control == "coupon_cap":
        return coupon_cap_touched(fact)
    if control == "failure_block":
        return failure_run_orders(ws.payments)
    raise ValueError(f"unknown control {control!r}")


def experiment_readout_of(fact: DataFrame, assignment: DataFrame, touched: DataFrame, control: str,
                          min_loss_reduction: float, max_guardrail_drop: float | None,
                          stop_rate: float = 1.0) -> DataFrame:
    """Treatment against control arm for one risk control.

    ``assignment`` maps ``user_id`` to ``arm`` ('treatment' or 'control').  In the
    treatment arm the control stops ``stop_rate`` of the touched orders: their loss is
    prevented and, being stopped, they no longer convert.  Primary metric: loss per
    order; guardrail: completed orders per order attempted.  The verdict passes when
    loss per order falls by at least ``min_loss_reduction`` and the guardrail falls by
    at most ``max_guardrail_drop``.
    """
    f = with_outcomes(fact).join(assignment, "user_id", "inner") \
        .join(touched.withColumn("_touched", F.lit(1)), "order_id", "left")
    stopped = (F.col("arm") == "treatment") & (F.col("_touched") == 1)
    kept = F.lit(1.0) - F.when(stopped, F.lit(stop_rate)).otherwise(F.lit(0.0))
    arms = f.groupBy("arm").agg(
        F.count("*").alias("orders"),
        F.sum(F.col("order_loss").cast("double") * kept).alias("loss"),
        F.sum(kept).alias("completed"))
    per = arms.select(
        F.lit(1).alias("_k"),
        F.when(F.col("arm") == "treatment", F.col("loss") / F.col("orders")).alias("t_loss"),
        F.when(F.col("arm") == "control", F.col("loss") / F.col("orders")).alias("c_loss"),
        F.when(F.col("arm") == "treatment", F.col("completed") / F.col("orders")).alias("t_conv"),
        F.when(F.col("arm") == "control", F.col("completed") / F.col("orders")).alias("c_conv"),
        F.when(F.col("arm") == "treatment", F.col("orders")).alias("t_orders"),
        F.when(F.col("arm") == "control", F.col("orders")).alias("c_orders"),
    ).groupBy("_k").agg(*[F.max(c).alias(c) for c in
                          ("t_loss", "c_loss", "t_conv", "c_conv", "t_orders", "c_orders")])
    loss_reduction = F.lit(1.0) - F.try_divide(F.col("t_loss"), F.when(F.col("c_loss") != 0, F.col("c_loss")))
    guardrail_drop = F.lit(1.0) - F.try_divide(F.col("t_conv"), F.when(F.col("c_conv") != 0, F.col("c_conv")))
    guard_ok = F.lit(True) if max_guardrail_drop is None else (guardrail_drop <= max_guardrail_drop)
    verdict = F.when(F.coalesce((loss_reduction >= min_loss_reduction) & guard_ok, F.lit(False)), "pass") \
        .otherwise("fail")
    return per.select(
        F.lit(control).alias("control"),
        F.coalesce("t_orders", F.lit(0)).cast("long").alias("treatment_orders"),
        F.coalesce("c_orders", F.lit(0)).cast("long").alias("control_orders"),
        F.col("t_loss").alias("treatment_loss_per_order"), F.col("c_loss").alias("control_loss_per_order"),
        loss_reduction.alias("loss_reduction"),
        F.col("t_conv").alias("treatment_conversion"), F.col("c_conv").alias("control_conversion"),
        guardrail_drop.alias("guardrail_drop"),
        F.lit(min_loss_reduction).alias("min_loss_reduction"),
        F.lit(max_guardrail_drop).cast("double").alias("max_guardrail_drop"),
        verdict.alias("verdict"))


def hashed_assignment(users: DataFrame, salt: str = "risk-controls") -> DataFrame:
    """A stable 50/50 split of accounts into treatment and control by hashing the id."""
    bucket = F.pmod(F.xxhash64(F.lit(salt), F.col("user_id")), F.lit(2))
    return users.select("user_id", F.when(bucket == 0, "treatment").otherwise("control").alias("arm"))


def experiment_readout(spark: SparkSession, root: str) -> DataFrame:
    """Readout of every control on a hashed 50/50 split of ordering accounts."""
    ws = workspace_for(spark, root)
    assignment = hashed_assignment(ws.fact.select("user_id").distinct())
    out = None
    for control, (min_red, max_drop) in EXPERIMENT_THRESHOLDS.items():
        one = experiment_readout_of(ws.fact, assignment, touched_orders(ws, control), control, min_red, max_drop)
        out = one if out is None else out.unionByName(one)
    return out


def observed_readout_of(fact: DataFrame, sessions: DataFrame, payments: DataFrame, arms: DataFrame) -> DataFrame:
    """What trials of the five controls showed, one row per control, from outcomes as they happened.

    ``arms`` maps each account (``user_id``) to ``treatment`` or ``control``.  ``reduction`` is how much
    lower the control's own metric is among treated accounts, ``guardrail_drop`` how much their
    conversion or revenue fell.  Without a figure for either there is no verdict.
    """
    arms = arms.select("user_id", "arm").distinct()
    accounts = arms.groupBy("arm").agg(F.count("*").alias("accounts"))
    failed = failure_run_orders(payments).withColumn("in_run", F.lit(True))
    orders = with_outcomes(fact).join(arms, "user_id").join(failed, "order_id", "left")
    cod = (F.col("cod_flag") == 1) & (F.col("net_amount") > F.lit(COD_OTP_MIN_AMOUNT))

    def total(column: str, where: Column) -> Column:
        return F.sum(F.when(where, F.col(column)).otherwise(0)).cast("double")

    sums = orders.groupBy("arm").agg(
        total("order_loss", F.col("risk_band") == "High").alias("held_loss"),
        safe_ratio(F.count_if(cod & (F.col("rto_flag") == 1)), F.count_if(cod)).alias("cod_returns"),
        total("refund_amount", F.col("coupon_id") != "NO_COUPON").alias("coupon_refunds"),
        F.count_if(F.col("in_run")).cast("double").alias("failure_runs"),
        total("order_loss", F.col("device_reuse_flag") == 1).alias("device_loss"),
        total("gross_amount", F.lit(True)).alias("revenue"))
    bought = fact.where(F.col("session_id").isNotNull()).select("session_id", F.lit(True).alias("bought")).distinct()
    visits = (sessions.select("session_id", "user_id").join(arms, "user_id").join(bought, "session_id", "left")
              .groupBy("arm").agg(safe_ratio(F.count("bought"), F.count("*")).alias("conversion")))
    found = accounts.join(sums, "arm", "left").join(visits, "arm", "left")
    per_account = {c: F.coalesce(c, F.lit(0.0)) / F.col("accounts")
                   for c in ("held_loss", "coupon_refunds", "failure_runs", "device_loss", "revenue")}
    measures = found.withColumns(per_account)
    metrics = {"manual_hold": ("held_loss", "conversion"), "cod_otp": ("cod_returns", "revenue"),
               "coupon_cap": ("coupon_refunds", "revenue"), "failure_block": ("failure_runs", "conversion"),
               "device_verification": ("device_loss", "conversion")}
    rows = [F.struct(F.lit(name).alias("control_name"), F.col(metric).alias("metric"), F.col(guard).alias("guardrail"),
                     F.lit(EXPERIMENT_THRESHOLDS[name][0]).alias("least"),
                     F.lit(EXPERIMENT_THRESHOLDS[name][1]).cast("double").alias("most"))
            for name, (metric, guard) in metrics.items()]
    sides = measures.select("arm", "accounts", F.explode(F.array(*rows)).alias("c")).select("arm", "accounts", "c.*")

    def side(arm: str, column: str) -> Column:
        return F.max(F.when(F.col("arm") == arm, F.col(column)))

    both = sides.groupBy("control_name", "least", "most").agg(
        *[F.coalesce(side(arm, "accounts"), F.lit(0)).alias(f"{arm}_accounts") for arm in ("treatment", "control")],
        *[side(arm, c).alias(f"{arm}_{c}") for c in ("metric", "guardrail") for arm in ("treatment", "control")])
    drop = {out: 1 - safe_ratio(F.col(f"treatment_{c}"), F.col(f"control_{c}"))
            for out, c in (("reduction", "metric"), ("guardrail_drop", "guardrail"))}
    holds = (F.col("reduction") >= F.col("least")) & (F.col("most").isNull() | (F.col("guardrail_drop") <= F.col("most")))
    verdict = F.when(F.col("reduction").isNull() | F.col("guardrail_drop").isNull(), "no data").when(holds, "pass").otherwise("fail")
    return both.withColumns(drop).select(
        "control_name", "treatment_accounts", "control_accounts", "treatment_metric", "control_metric", "reduction",
        "treatment_guardrail", "control_guardrail", "guardrail_drop", verdict.alias("verdict"))
