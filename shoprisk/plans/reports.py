"""Trend, pattern, segment and impact reports over the order fact table.

Every report reads the fact table (one row per clean order, final band and score from
the second model) and returns a small DataFrame.  Each is one or two aggregations
that Spark combines map-side, so none of them moves order rows to one place; the
always-present total rows come from a global aggregate, which yields a row even over
no matching orders.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import money_sum, safe_ratio
from .workspace import workspace_for


def _fact(spark: SparkSession, root: str) -> DataFrame:
    return workspace_for(spark, root).fact


# ------------------------------------------------------------------ weekly trend
def weekly_trends_of(fact: DataFrame) -> DataFrame:
    return (fact.where(F.col("order_ts").isNotNull())
            .groupBy("week_start")
            .agg(F.count("*").alias("orders"),
                 F.sum("refund_flag").cast("long").alias("refunds"),
                 F.sum("high_discount_flag").cast("long").alias("coupon_usage"),
                 F.count_if(F.col("coupon_id") != "NO_COUPON").alias("coupon_orders"),
                 F.coalesce(F.sum("payment_fail_count_before_success"), F.lit(0)).cast("long")
                 .alias("payment_failures"),
                 F.avg("risk_score").alias("avg_risk_score"))
            .withColumn("refund_rate", safe_ratio(F.col("refunds"), F.col("orders"))))


def weekly_trends(spark: SparkSession, root: str) -> DataFrame:
    """Per order week: orders, refunds, heavy discounts, coupon orders, payment
    failures, mean final score and refund rate."""
    return weekly_trends_of(_fact(spark, root))


# --------------------------------------------------------------- pattern reports
# Fact-table flags that define each pattern (all must be 1).
PATTERN_FLAGS: dict[str, tuple[str, ...]] = {
    "discount_new_user": ("high_discount_flag", "new_user_flag"),
    "payment_failures": ("payment_failure_flag",),
    "cod": ("cod_flag",),
    "device_reuse": ("device_reuse_flag",),
    "value_anomaly": ("value_anomaly_flag",),
}


def pattern(name: str) -> Column:
    cond = F.lit(True)
    for f in PATTERN_FLAGS[name]:
        cond = cond & (F.col(f) == 1)
    return cond


def pattern_report(fact: DataFrame, matches: Column) -> DataFrame:
    """Matching orders and their net amount per city tier (tiers with a match), plus an
    'All' row that is always present."""
    hit = fact.where(matches)
    per_tier = hit.groupBy("shipping_city_tier").agg(
        F.count("*").alias("orders"), money_sum("net_amount").alias("loss_proxy"))
    total = fact.agg(F.count_if(matches).alias("orders"),
                     money_sum(F.when(matches, F.col("net_amount"))).alias("loss_proxy")) \
        .select(F.lit("All").alias("shipping_city_tier"), "orders", "loss_proxy")
    return per_tier.unionByName(total)


def pattern_discount_new_user(spark: SparkSession, root: str) -> DataFrame:
    """Heavy discounts taken by accounts at most a week old."""
    return pattern_report(_fact(spark, root), pattern("discount_new_user"))


def pattern_payment_failures(spark: SparkSession, root: str) -> DataFrame:
    """Orders with more than two failed payment attempts."""
    return pattern_report(_fact(spark, root), pattern("payment_failures"))


def pattern_cod(spark: SparkSession, root: str) -> DataFrame:
    """Cash-on-delivery orders."""
    return pattern_report(_fact(spark, root), pattern("cod"))


def pattern_device_reuse(spark: SparkSession, root: str) -> DataFrame:
    """Orders from devices seen with more than three accounts."""
    return pattern_report(_fact(spark, root), pattern("device_reuse"))


def pattern_value_anomaly(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose value is more than two deviations from their category's mean."""
    return pattern_report(_fact(spark, root), pattern("value_anomaly"))


# ---------------------------------------------------------------- segment reports
def loss_by(fact: DataFrame, dim: str, top: int | None = None) -> DataFrame:
    """Net amount (all revenue, the report's 'loss') and refunded net amount per value
    of ``dim``, largest first; ``top`` keeps only the largest rows."""
    out = fact.groupBy(dim).agg(
        money_sum("net_amount").alias("net_amount"),
        money_sum(F.when(F.col("refund_flag") == 1, F.col("net_amount"))).alias("refunded_net_amount"))
    out = out.orderBy(F.desc("net_amount"), F.asc(dim))
    return out.limit(top) if top else out


def risk_by(fact: DataFrame, dim: str, top: int | None = None) -> DataFrame:
    """Mean final score and order count per value of ``dim``, highest first."""
    out = fact.groupBy(dim).agg(F.avg("risk_score").alias("avg_risk_score"), F.count("*").alias("orders"))
    out = out.orderBy(F.desc("avg_risk_score"), F.asc(dim))
    return out.limit(top) if top else out


def loss_by_city_tier(spark: SparkSession, root: str) -> DataFrame:
    """Net and refunded net amount per city tier, largest three."""
    return loss_by(_fact(spark, root), "shipping_city_tier", top=3)


def loss_by_user_type(spark: SparkSession, root: str) -> DataFrame:
    """Net and refunded net amount for new and established accounts."""
    return loss_by(_fact(spark, root), "new_user_flag")


def loss_by_cod(spark: SparkSession, root: str) -> DataFrame:
    """Net and refunded net amount for cash-on-delivery and prepaid orders."""
    return loss_by(_fact(spark, root), "cod_flag")


def risk_by_city_tier(spark: SparkSession, root: str) -> DataFrame:
    """Mean final score per city tier, highest three."""
    return risk_by(_fact(spark, root), "shipping_city_tier", top=3)


def risk_by_user_type(spark: SparkSession, root: str) -> DataFrame:
    """Mean final score for new and established accounts."""
    return risk_by(_fact(spark, root), "new_user_flag")


def risk_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Mean final score per top product category, highest three."""
    fact = _fact(spark, root)
    return risk_by(fact.where(F.col("top_category").isNotNull()), "top_category", top=3)


# --------------------------------------------------------------- investigation
INVESTIGATED_PATTERNS = (
    ("High discount + new users", "discount_new_user"),
    ("Multiple payment failures", "payment_failures"),
)


def investigation_table_of(fact: DataFrame) -> DataFrame:
    """One row per investigated pattern, always present: matching orders, their net
    amount and the city tier with most matches ('No Data' when none)."""
    aggs = []
    for i, (_, key) in enumerate(INVESTIGATED_PATTERNS):
        matches = pattern(key)
        aggs += [F.count_if(matches).alias(f"n{i}"),
                 money_sum(F.when(matches, F.col("net_amount"))).alias(f"l{i}"),
                 F.mode(F.when(matches, F.col("shipping_city_tier")), True).alias(f"m{i}")]
    one = fact.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(name).alias("pattern"), F.col(f"n{i}").alias("orders"), F.col(f"l{i}").alias("loss_proxy"),
                 F.coalesce(F.col(f"m{i}"), F.lit("No Data")).alias("main_segment"))
        for i, (name, _) in enumerate(INVESTIGATED_PATTERNS)])
    return one.select(F.inline(rows))


def investigation_table(spark: SparkSession, root: str) -> DataFrame:
    """Two-row summary of the main fraud patterns."""
    return investigation_table_of(_fact(spark, root))


# ------------------------------------------------------------------ impact
def refunded_loss_of(fact: DataFrame) -> DataFrame:
    return fact.agg(money_sum(F.when(F.col("refund_flag") == 1, F.col("net_amount"))).alias("refunded_loss"))


def refunded_loss(spark: SparkSession, root: str) -> DataFrame:
    """Net amount of refunded orders (any refund status) over the whole period."""
    return refunded_loss_of(_fact(spark, root))


def high_risk_exposure_of(fact: DataFrame) -> DataFrame:
    high = F.col("risk_band") == "High"
    return fact.agg(money_sum(F.when(high, F.col("net_amount"))).alias("high_risk_exposure"),
                    F.count_if(high).alias("high_risk_orders"))


def high_risk_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Net amount and count of High-band orders."""
    return high_risk_exposure_of(_fact(spark, root))


# Share of High-band value that holding those orders would stop, per scenario.
PREVENTION_SCENARIOS = (("worst", "0.20"), ("base", "0.40"), ("best", "0.60"))


def loss_prevented_of(exposure: DataFrame) -> DataFrame:
    rows = F.array(*[
        F.struct(F.lit(name).alias("scenario"), F.lit(float(rate)).alias("prevention_rate"),
                 F.bround(F.col("high_risk_exposure") * F.lit(Decimal(rate)), 2).cast("decimal(28,2)")
                 .alias("loss_prevented"))
        for name, rate in PREVENTION_SCENARIOS])
    return exposure.select(F.inline(rows))


def loss_prevented_scenarios(spark: SparkSession, root: str) -> DataFrame:
    """Loss prevented if holds stopped 20, 40 or 60 percent of High-band value; the
    product is exact in decimals and rounded half to even."""
    return loss_prevented_of(high_risk_exposure_of(_fact(spark, root)))


REVIEW_UNIT_COST = 20  # rupees per manually reviewed order


def review_cost_of(exposure: DataFrame) -> DataFrame:
    return exposure.select("high_risk_orders", F.lit(REVIEW_UNIT_COST).cast("long").alias("unit_cost"),
                           (F.col("high_risk_orders") * REVIEW_UNIT_COST).cast("long").alias("review_cost"))


def review_cost(spark: SparkSession, root: str) -> DataFrame:
    """Manual review workload and cost for High-band orders."""
    return review_cost_of(high_risk_exposure_of(_fact(spark, root)))
