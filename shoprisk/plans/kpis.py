"""Business KPIs and the stakeholder questions: loss, conversion, coupons, payment
methods, new accounts, return hotspots, signal lift, band outcomes, spikes, segments.

Loss proxy.  An order is *bad* when it was refunded or returned to origin; its loss is
the requested refund amount, plus its net amount when it was returned but not
refunded.  *Flagged* means the final band is High.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import money_sum, month_start, normalised_text, safe_ratio, week_start
from ..operators.scoring import SIGNALS
from ..operators.stats import join_small
from .reports import pattern, pattern_report
from .workspace import workspace_for


def with_outcomes(fact: DataFrame) -> DataFrame:
    """Add ``is_bad`` (0/1) and ``order_loss`` (decimal) to the fact table."""
    bad = (F.col("refund_flag") == 1) | (F.col("rto_flag") == 1)
    rto_only = (F.col("rto_flag") == 1) & (F.col("refund_flag") == 0)
    loss = F.col("refund_amount") + F.when(rto_only, F.col("net_amount")).otherwise(F.lit(0))
    return fact.withColumns({"is_bad": F.when(bad, 1).otherwise(0),
                             "order_loss": loss.cast("decimal(28,2)")})


def _outcomes(spark: SparkSession, root: str) -> DataFrame:
    return with_outcomes(workspace_for(spark, root).fact)


# ----------------------------------------------------------------- monthly loss
def monthly_loss(spark: SparkSession, root: str) -> DataFrame:
    """Per calendar month of order time: orders, bad orders, loss, and the part on
    High-band orders (the loss that holding them could prevent)."""
    f = _outcomes(spark, root).where(F.col("order_ts").isNotNull())
    high = F.col("risk_band") == "High"
    return (f.groupBy(month_start("order_ts").alias("month_start"))
            .agg(F.count("*").alias("orders"),
                 F.sum("is_bad").cast("long").alias("bad_orders"),
                 money_sum("order_loss").alias("loss"),
                 F.count_if(high).alias("flagged_orders"),
                 money_sum(F.when(high, F.col("order_loss"))).alias("flagged_loss")))


# ------------------------------------------------------------------------- KPIs
def _kpi_aggs() -> list[Column]:
    high = F.col("risk_band") == "High"
    cod = F.col("cod_flag") == 1
    new = F.col("new_user_flag") == 1
    bad = F.col("is_bad") == 1
    return [
        F.count("*").alias("orders"),
        F.count_if(F.col("refund_flag") == 1).alias("_refunded"),
        money_sum("refund_amount").alias("refund_amount"),
        F.count_if(cod).alias("_cod"),
        F.count_if(cod & (F.col("rto_flag") == 1)).alias("_cod_rto"),
        F.count_if(F.col("coupon_id") != "NO_COUPON").alias("_coupon"),
        F.avg("coupon_discount_pct").alias("avg_discount_pct"),
        F.coalesce(F.sum("payment_fail_count_before_success"), F.lit(0)).alias("_failures"),
        F.count_if(high).alias("_high"),
        F.count_if(high & bad).alias("_high_bad"),
        F.count_if(new).alias("_new"),
        F.count_if(new & bad).alias("_new_bad"),
        F.count_if(F.col("device_reuse_flag") == 1).alias("_shared"),
        F.count_if(F.col("late_night_order_flag") == 1).alias("_late"),
        F.avg(F.col("net_amount").cast("double")).alias("avg_order_value"),
    ]


def _kpi_ratios(keys: list[str]) -> list[Column]:
    o = F.col("orders")
    return [*[F.col(k) for k in keys], o,
            safe_ratio(F.col("_refunded"), o).alias("refund_rate"),
            F.col("refund_amount"),
            safe_ratio(F.col("_cod_rto"), F.col("_cod")).alias("cod_rto_rate"),
            safe_ratio(F.col("_coupon"), o).alias("coupon_usage_rate"),
            F.col("avg_discount_pct"),
            safe_ratio(F.col("_failures"), o).alias("payment_failures_per_order"),
            safe_ratio(F.col("_high"), o).alias("flagged_rate"),
            safe_ratio(F.col("_high_bad"), F.col("_high")).alias("flagged_bad_share"),
            safe_ratio(F.col("_new_bad"), F.col("_new")).alias("new_user_bad_share"),
            safe_ratio(F.col("_shared"), o).alias("shared_device_share"),
            safe_ratio(F.col("_late"), o).alias("late_night_share"),
            F.col("avg_order_value")]


def kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    """The twelve business KPIs over all orders (one row)."""
    return _outcomes(spark, root).agg(*_kpi_aggs()).select(*_kpi_ratios([]))


def kpi_weekly(spark: SparkSession, root: str) -> DataFrame:
    """The twelve business KPIs per order week."""
    f = _outcomes(spark, root).where(F.col("order_ts").isNotNull())
    return f.groupBy("week_start").agg(*_kpi_aggs()).select(*_kpi_ratios(["week_start"]))


# ----------------------------------------------------------------- conversion
def _sessions_with_conversion(spark: SparkSession, root: str) -> DataFrame:
    ws = workspace_for(spark, root)
    ordered = (ws.orders.where(F.col("session_id").isNotNull()).select("session_id").distinct()
               .withColumn("_converted", F.lit(1)))
    return ws.sessions.join(ordered, "session_id", "left").withColumn(
        "converted", F.coalesce(F.col("_converted"), F.lit(0))).drop("_converted")


def conversion_guardrail(spark: SparkSession, root: str) -> DataFrame:
    """Weekly share of visits that led to an order, with the week's gross revenue."""
    ws = workspace_for(spark, root)
    s = (_sessions_with_conversion(spark, root).where(F.col("session_ts").isNotNull())
         .groupBy(week_start("session_ts").alias("week_start"))
         .agg(F.count("*").alias("sessions"), F.sum("converted").cast("long").alias("converting_sessions")))
    o = (ws.orders.where(F.col("order_ts").isNotNull())
         .groupBy(week_start("order_ts").alias("week_start"))
         .agg(F.count("*").alias("orders"), money_sum("gross_amount").alias("gross_revenue")))
    j = s.join(o, "week_start", "full")
    return j.select(
        "week_start",
        F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions"),
        F.coalesce("converting_sessions", F.lit(0)).cast("long").alias("converting_sessions"),
        safe_ratio(F.col("converting_sessions"), F.col("sessions")).alias("conversion_rate"),
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("gross_revenue", F.lit(0)).cast("decimal(28,2)").alias("gross_revenue"))


def channel_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Visits, converting visits and conversion rate per acquisition channel."""
    s = _sessions_with_conversion(spark, root)
    return (s.groupBy(normalised_text("channel").alias("channel"))
            .agg(F.count("*").alias("sessions"), F.sum("converted").cast("long").alias("converting_sessions"))
            .withColumn("conversion_rate", safe_ratio(F.col("converting_sessions"), F.col("sessions"))))


# ---------------------------------------------------------- stakeholder questions
def coupon_risk(spark: SparkSession, root: str) -> DataFrame:
    """Per coupon code used on orders: orders, refund rate and High-band rate, and
    whether the exact code is in the coupon list."""
    ws = workspace_for(spark, root)
    listed = ws.coupons.select("coupon_id").withColumn("in_coupon_list", F.lit(True))
    per = (ws.fact.where(F.col("coupon_id") != "NO_COUPON")
           .groupBy("coupon_id")
           .agg(F.count("*").alias("orders"),
                F.count_if(F.col("refund_flag") == 1).alias("refunded_orders"),
                F.count_if(F.col("risk_band") == "High").alias("flagged_orders")))
    return (join_small(per, listed, "coupon_id")
            .select("coupon_id", "orders", "refunded_orders",
                    safe_ratio(F.col("refunded_orders"), F.col("orders")).alias("refund_rate"),
                    "flagged_orders",
                    safe_ratio(F.col("flagged_orders"), F.col("orders")).alias("flagged_rate"),
                    F.coalesce("in_coupon_list", F.lit(False)).alias("in_coupon_list"))
            .orderBy(F.desc("refund_rate"), F.asc("coupon_id")))


def payment_method_risk(spark: SparkSession, root: str) -> DataFrame:
    """Per payment method: attempt failure rate, and the mean final score of orders
    whose final attempt used it."""
    ws = workspace_for(spark, root)
    attempts = ws.payments.groupBy("payment_method").agg(
        F.count("*").alias("attempts"),
        F.count_if(F.col("payment_status") == "failed").alias("failed_attempts"))
    orders = (ws.fact.where(F.col("payment_method").isNotNull()).groupBy("payment_method")
              .agg(F.count("*").alias("orders"), F.avg("risk_score").alias("avg_risk_score")))
    return attempts.join(orders, "payment_method", "left").select(
        "payment_method", "attempts", "failed_attempts",
        safe_ratio(F.col("failed_attempts"), F.col("attempts")).alias("failure_rate"),
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"), "avg_risk_score")


def new_user_loss_share(spark: SparkSession, root: str) -> DataFrame:
    """New accounts' share of loss against their share of orders."""
    f = _outcomes(spark, root)
    new = F.col("new_user_flag") == 1
    one = f.agg(F.count("*").alias("orders"), F.count_if(new).alias("new_user_orders"),
                money_sum("order_loss").alias("loss"),
                money_sum(F.when(new, F.col("order_loss"))).alias("new_user_loss"))
    return one.select("orders", "new_user_orders",
                      safe_ratio(F.col("new_user_orders"), F.col("orders")).alias("new_user_order_share"),
                      "loss", "new_user_loss",
                      safe_ratio(F.col("new_user_loss"), F.col("loss")).alias("new_user_loss_share"))


HOTSPOT_MIN_ORDERS = 10
HOTSPOT_RATE_FACTOR = 2


def pincode_rto_hotspots_of(orders_with_rto: DataFrame) -> DataFrame:
    """Pincodes (at least ten orders, at least one return) whose return-to-origin rate is
    at least twice the rate over all orders with a pincode."""
    with_pin = orders_with_rto.where(F.col("shipping_pincode").isNotNull())
    overall = with_pin.select(safe_ratio(F.sum("rto_flag"), F.count("*")).alias("r")).scalar()
    per = (with_pin.groupBy("shipping_pincode")
           .agg(F.count("*").alias("orders"), F.sum("rto_flag").cast("long").alias("rto_orders"))
           .withColumn("rto_rate", safe_ratio(F.col("rto_orders"), F.col("orders")))
           .withColumn("overall_rto_rate", overall))
    return (per.where((F.col("orders") >= HOTSPOT_MIN_ORDERS) & (F.col("rto_orders") >= 1)
                      & (F.col("rto_rate") >= F.col("overall_rto_rate") * HOTSPOT_RATE_FACTOR))
            .orderBy(F.desc("rto_rate"), F.asc("shipping_pincode")))


def pincode_rto_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """Delivery pincodes with an abnormal return-to-origin rate."""
    ws = workspace_for(spark, root)
    return pincode_rto_hotspots_of(ws.orders.select("order_id", "shipping_pincode")
                                   .join(ws.rto_flags, "order_id", "left"))


def pattern_cod_high_rto(spark: SparkSession, root: str) -> DataFrame:
    """Pattern report for cash-on-delivery orders shipped to return hotspots."""
    ws = workspace_for(spark, root)
    hot = (pincode_rto_hotspots_of(ws.fact.select("shipping_pincode", "rto_flag"))
           .select("shipping_pincode").withColumn("_hotspot", F.lit(1)))
    f = ws.fact.join(hot, "shipping_pincode", "left")
    return pattern_report(f, pattern("cod") & (F.col("_hotspot") == 1))


def signal_lift(spark: SparkSession, root: str) -> DataFrame:
    """Per signal: bad-outcome rate with and without it, and their ratio.  One global
    aggregate computes all ten signals at once; its single row is then unpivoted."""
    f = _outcomes(spark, root)
    bad = F.col("is_bad") == 1
    aggs = []
    for i, s in enumerate(SIGNALS):
        on, off = F.col(s) == 1, F.col(s) == 0
        aggs += [F.count_if(on).alias(f"w{i}"), F.count_if(on & bad).alias(f"bw{i}"),
                 F.count_if(off).alias(f"o{i}"), F.count_if(off & bad).alias(f"bo{i}")]
    one = f.agg(*aggs)
    rows = F.array(*[F.struct(
        F.lit(s).alias("signal"),
        F.col(f"w{i}").alias("orders_with"),
        safe_ratio(F.col(f"bw{i}"), F.col(f"w{i}")).alias("bad_rate_with"),
        F.col(f"o{i}").alias("orders_without"),
        safe_ratio(F.col(f"bo{i}"), F.col(f"o{i}")).alias("bad_rate_without"),
    ) for i, s in enumerate(SIGNALS)])
    return one.select(F.inline(rows)).withColumn(
        "lift", F.try_divide(F.col("bad_rate_with"), F.when(F.col("bad_rate_without") != 0,
                                                            F.col("bad_rate_without"))))


def band_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per final band: orders, bad orders, bad rate and loss."""
    f = _outcomes(spark, root)
    return (f.groupBy("risk_band")
            .agg(F.count("*").alias("orders"), F.sum("is_bad").cast("long").alias("bad_orders"),
                 money_sum("order_loss").alias("loss"))
            .select("risk_band", "orders", "bad_orders",
                    safe_ratio(F.col("bad_orders"), F.col("orders")).alias("bad_rate"), "loss"))


SPIKE_Z = 2.0
SPIKE_METRICS = ("refunds", "rto_orders", "coupon_orders", "payment_failures", "avg_risk_score")


def spike_weeks(spark: SparkSession, root: str, z: float = SPIKE_Z) -> DataFrame:
    """Weeks where a weekly figure sits more than ``z`` sample deviations above that
    figure's mean over all weeks."""
    f = workspace_for(spark, root).fact.where(F.col("order_ts").isNotNull())
    weekly = f.groupBy("week_start").agg(
        F.sum("refund_flag").cast("double").alias("refunds"),
        F.sum("rto_flag").cast("double").alias("rto_orders"),
        F.count_if(F.col("coupon_id") != "NO_COUPON").cast("double").alias("coupon_orders"),
        F.coalesce(F.sum("payment_fail_count_before_success"), F.lit(0)).cast("double").alias("payment_failures"),
        F.avg("risk_score").alias("avg_risk_score"))
    long = weekly.unpivot("week_start", list(SPIKE_METRICS), "metric", "value")
    stats = long.groupBy("metric").agg(F.avg("value").alias("_mean"), F.stddev_samp("value").alias("_sd"))
    scored = long.join(stats, "metric").where(F.col("_sd") > 0).withColumn(
        "z", (F.col("value") - F.col("_mean")) / F.col("_sd"))
    return scored.where(F.col("z") > z).select("week_start", "metric", "value", "z")


SEGMENT_DIMENSIONS = ("payment_method", "shipping_city_tier", "new_user_flag", "device", "channel",
                      "top_category")


def segment_deep_dive(spark: SparkSession, root: str, top: int = 3) -> DataFrame:
    """Top segments by refunded net amount and by mean final score in six dimensions."""
    f = workspace_for(spark, root).fact
    values = {
        "payment_method": F.col("payment_method"),
        "shipping_city_tier": F.col("shipping_city_tier"),
        "new_user_flag": F.col("new_user_flag").cast("string"),
        "device": F.col("session_device"),
        "channel": normalised_text("session_channel"),
        "top_category": F.col("top_category"),
    }
    long = f.select(
        F.col("net_amount"), F.col("refund_flag"), F.col("risk_score"),
        F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), values[d].alias("value"))
                            for d in SEGMENT_DIMENSIONS])).alias("seg"),
    ).select("seg.dimension", "seg.value", "net_amount", "refund_flag", "risk_score")
    per = (long.where(F.col("value").isNotNull())
           .groupBy("dimension", "value")
           .agg(F.count("*").alias("orders"),
                money_sum(F.when(F.col("refund_flag") == 1, F.col("net_amount"))).alias("refunded_net_amount"),
                F.avg("risk_score").alias("avg_risk_score")))
    # The aggregated table has one row per segment value, so these windows are small.
    by_loss = Window.partitionBy("dimension").orderBy(F.desc("refunded_net_amount"), F.asc("value"))
    by_score = Window.partitionBy("dimension").orderBy(F.desc("avg_risk_score"), F.asc("value"))
    ranked = per.withColumns({"rank_loss": F.row_number().over(by_loss),
                              "rank_score": F.row_number().over(by_score)})
    return ranked.where((F.col("rank_loss") <= top) | (F.col("rank_score") <= top))


def refund_status_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Per refund status: requests, refunded orders, requested amount, missing reasons."""
    r = workspace_for(spark, root).refunds
    return (r.groupBy(normalised_text("refund_status").alias("refund_status"))
            .agg(F.count("*").alias("requests"), F.count_distinct("order_id").alias("orders"),
                 money_sum("refund_amount").alias("refund_amount"),
                 F.count_if(F.col("refund_reason").isNull()).alias("missing_reason")))


def user_risk_profile(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime risk profile per ordering account."""
    f = workspace_for(spark, root).fact
    return (f.groupBy("user_id")
            .agg(F.count("*").alias("orders"),
                 F.min("order_ts").alias("first_order_ts"), F.max("order_ts").alias("last_order_ts"),
                 money_sum("net_amount").alias("net_amount"),
                 F.sum("refund_flag").cast("long").alias("refunded_orders"),
                 F.sum("rto_flag").cast("long").alias("rto_orders"),
                 F.coalesce(F.sum("payment_fail_count_before_success"), F.lit(0)).cast("long")
                 .alias("payment_failures"),
                 F.count_distinct("device_id").alias("distinct_devices"),
                 F.count_distinct("shipping_pincode").alias("distinct_pincodes"),
                 F.count_distinct("coupon_id").alias("coupon_variety"),
                 F.max("risk_score").alias("max_risk_score"),
                 F.count_if(F.col("risk_band") == "High").alias("high_band_orders")))


def refund_timing_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per refund status: how many whole days after the order refunds are requested
    (mean, median, 90th percentile, range), and how many were requested before the order
    was delivered or for orders never delivered.  Days are whole days, so the exact
    percentiles keep one counter per day value."""
    ws = workspace_for(spark, root)
    delivered = (ws.shipments.where((F.col("shipment_status") == "delivered") & F.col("shipment_ts").isNotNull())
                 .groupBy("order_id").agg(F.min("shipment_ts").alias("delivered_ts")))
    r = (ws.refunds.join(ws.orders.select("order_id", "order_ts"), "order_id", "inner")
         .join(delivered, "order_id", "left"))
    days = F.floor(F.timestamp_diff("SECOND", F.col("order_ts"), F.col("refund_ts")) / 86400).cast("int")
    r = r.withColumn("days", days)
    return (r.groupBy(normalised_text("refund_status").alias("refund_status"))
            .agg(F.count("*").alias("requests"),
                 F.avg("days").alias("avg_days"),
                 F.percentile(F.col("days").cast("double"), F.lit(0.5)).alias("p50_days"),
                 F.percentile(F.col("days").cast("double"), F.lit(0.9)).alias("p90_days"),
                 F.min("days").alias("min_days"), F.max("days").alias("max_days"),
                 F.count_if(F.col("refund_ts") < F.col("delivered_ts")).alias("before_delivery"),
                 F.count_if(F.col("delivered_ts").isNull()).alias("never_delivered")))
