"""Tables for watching and tuning the scoring once it is in use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from ..functions.columns import money_sum, normalised_text, safe_ratio
from ..sources.sinks import publish_one
from .kpis import with_outcomes
from .workspace import workspace_for

REVIEW_COST = 20  # rupees for looking at one order
CUBE_SEGMENTS = ("week_start", "risk_band", "shipping_city_tier", "payment_method", "channel", "top_category", "new_user_flag")


def dashboard_cube_of(fact: DataFrame) -> DataFrame:
    """Additive measures per week and segment; texts that are missing are 'unknown'."""
    def known(column: str, text=None):
        return F.coalesce(text if text is not None else F.col(column), F.lit("unknown")).alias(column)

    orders = with_outcomes(fact).withColumns({
        "shipping_city_tier": known("shipping_city_tier"), "payment_method": known("payment_method"),
        "channel": known("channel", normalised_text("session_channel")), "top_category": known("top_category"),
        "risk_band": known("risk_band")})
    return orders.groupBy(*CUBE_SEGMENTS).agg(
        F.count("*").alias("orders"), *[money_sum(c).alias(c) for c in ("gross_amount", "discount_amount", "net_amount")],
        F.count_if(F.col("refund_flag") == 1).alias("refunded_orders"), money_sum("refund_amount").alias("refund_amount"),
        F.count_if(F.col("rto_flag") == 1).alias("rto_orders"), F.count_if(F.col("is_bad") == 1).alias("bad_orders"),
        money_sum("order_loss").alias("loss"),
        F.coalesce(F.sum("payment_fail_count_before_success"), F.lit(0)).cast("long").alias("payment_failures"),
        F.sum("risk_score").cast("long").alias("risk_score_sum"))


def dashboard_cube(spark: SparkSession, root: str) -> DataFrame:
    """Weekly additive measures per segment and risk band, published for the monitoring dashboard."""
    return publish_one(spark, "dashboard_cube", root, dashboard_cube_of(workspace_for(spark, root).fact))


def review_cutoffs_of(fact: DataFrame) -> DataFrame:
    """What reviewing all orders from each score on would catch, disturb and cost, per model.

    Orders are first counted per score; a score has about a hundred values, so the running
    sums over them are small.
    """
    scored = with_outcomes(fact).select(
        F.explode(F.array(F.struct(F.lit("first").alias("model"), F.col("risk_score_v1").alias("cutoff")),
                          F.struct(F.lit("second").alias("model"), F.col("risk_score").alias("cutoff")))).alias("m"),
        "is_bad", "order_loss")
    per_score = scored.groupBy("m.model", F.col("m.cutoff").cast("int").alias("cutoff")).agg(
        F.count("*").alias("n"), F.count_if(F.col("is_bad") == 1).alias("bad"), money_sum("order_loss").alias("score_loss"))
    above, every = Window.partitionBy("model").orderBy(F.desc("cutoff")), Window.partitionBy("model")
    reviewed, bad = F.sum("n").over(above), F.sum("bad").over(above)
    all_bad = F.sum("bad").over(every)
    return per_score.select(
        "model", "cutoff", reviewed.alias("reviewed_orders"), bad.alias("bad_orders"), safe_ratio(bad, reviewed).alias("precision"),
        safe_ratio(bad, all_bad).alias("recall"), safe_ratio(reviewed - bad, F.sum("n").over(every) - all_bad).alias("good_share"),
        F.sum("score_loss").over(above).cast("decimal(28,2)").alias("loss"), (reviewed * REVIEW_COST).alias("review_cost"))


def review_cutoff_tradeoff(spark: SparkSession, root: str) -> DataFrame:
    """Bad orders caught, good orders disturbed, loss covered and review cost at every cut-off of both models."""
    return review_cutoffs_of(workspace_for(spark, root).fact)
