"""Cleaned tables, rollups, signals and model outputs, one function per table.

Each function takes the session and the folder holding the raw tables and returns a
lazy DataFrame; they share one ``RiskWorkspace`` per folder, so asking for several
tables builds each stage once.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cleaning import unparsed_shipment_times
from ..operators.scoring import SIGNALS
from ..sources.schemas import SHOP_ORDERS
from ..sources.sinks import publish_one
from .workspace import FACT_COLUMNS, workspace_for

log = logging.getLogger(__name__)


def clean_orders(spark: SparkSession, root: str) -> DataFrame:
    """One row per order: first stored row, coupon/discount defaults, net recomputed."""
    return workspace_for(spark, root).orders.select(*SHOP_ORDERS.columns)


def clean_users(spark: SparkSession, root: str) -> DataFrame:
    """One row per account: the first stored row."""
    return workspace_for(spark, root).users


def clean_sessions(spark: SparkSession, root: str) -> DataFrame:
    """One row per visit: the first stored row, text left as stored."""
    return workspace_for(spark, root).sessions


def clean_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Order lines without exact copies."""
    return workspace_for(spark, root).order_items


def clean_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payment attempts without exact copies; method and status lower-cased."""
    return workspace_for(spark, root).payments


def clean_shipments(spark: SparkSession, root: str) -> DataFrame:
    """Shipments without exact copies; status and city lower-cased, carrier time parsed."""
    ws = workspace_for(spark, root)
    log.info("clean_shipments times %s", unparsed_shipment_times(ws.raw["shipments"]).first().asDict())
    return ws.shipments


def clean_refunds(spark: SparkSession, root: str) -> DataFrame:
    """Refund requests without exact copies; status lower-cased."""
    return workspace_for(spark, root).refunds


def clean_coupons(spark: SparkSession, root: str) -> DataFrame:
    """One row per coupon code: the first stored row."""
    return workspace_for(spark, root).coupons


def order_item_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per order with lines: line count, total quantity, most frequent category."""
    return workspace_for(spark, root).item_rollup


def payment_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per order with attempts: failed attempts and the final attempt's method."""
    return workspace_for(spark, root).payment_rollup


def device_reuse_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct accounts per device over all visits."""
    return workspace_for(spark, root).device_reuse


def pincode_reuse_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ordering accounts per delivery pincode."""
    return workspace_for(spark, root).pincode_reuse


def user_coupon_variety(spark: SparkSession, root: str) -> DataFrame:
    """Distinct coupon codes per account ('NO_COUPON' counts as one)."""
    return workspace_for(spark, root).coupon_variety


def order_refund_flags(spark: SparkSession, root: str) -> DataFrame:
    """Per order: any refund request, how many, and the requested amount."""
    return workspace_for(spark, root).refund_flags


def order_rto_flags(spark: SparkSession, root: str) -> DataFrame:
    """Per order: shipments and whether any returned to origin."""
    return workspace_for(spark, root).rto_flags


def category_value_zscore(spark: SparkSession, root: str) -> DataFrame:
    """Per order: net amount standardised within its top product category."""
    return workspace_for(spark, root).category_zscore


def signal_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """The global cut-offs: quantity p95 and second-model score p70 / p90."""
    return workspace_for(spark, root).score_quantiles


def order_signals(spark: SparkSession, root: str) -> DataFrame:
    """The ten zero-or-one risk signals per order."""
    return workspace_for(spark, root).signals.select("order_id", *SIGNALS)


def order_risk_v1(spark: SparkSession, root: str) -> DataFrame:
    """First model: score, global rank and rank-based band per order."""
    return workspace_for(spark, root).fact.select("order_id", "risk_score_v1", "risk_rank", "risk_band_v1")


def order_risk_v2(spark: SparkSession, root: str) -> DataFrame:
    """Second model: score, percentile band and top drivers per order."""
    return workspace_for(spark, root).risk_v2.select("order_id", "risk_score", "risk_band", "top_3_drivers")


def investigation_queue_of(fact: DataFrame) -> DataFrame:
    """The review queue: every order on the first model, highest score first."""
    return (fact.select("order_id", F.col("risk_score_v1").alias("risk_score"),
                        F.col("risk_band_v1").alias("risk_band"), "top_3_risk_reasons",
                        "recommended_action", "evidence_fields")
            .orderBy(F.desc("risk_score"), F.asc("order_id")))


def investigation_queue(spark: SparkSession, root: str) -> DataFrame:
    """Ranked review queue, published as a table: score, band, reasons, action and evidence per order."""
    stored = publish_one(spark, "investigation_queue", root, investigation_queue_of(workspace_for(spark, root).fact))
    return stored.orderBy(F.desc("risk_score"), F.asc("order_id"))


def fact_orders_enriched(spark: SparkSession, root: str) -> DataFrame:
    """The order-level fact table (final score and band from the second model)."""
    return workspace_for(spark, root).fact.select(*FACT_COLUMNS)


def user_risk_weekly_of(fact: DataFrame) -> DataFrame:
    """Per account and order week: volume, money, refunds, discounts, payment
    behaviour, returns and the mean first-model score."""
    return (fact.where(F.col("order_ts").isNotNull())
            .groupBy("user_id", "week_start")
            .agg(F.count("*").alias("orders_count"),
                 F.sum("net_amount").cast("decimal(28,2)").alias("net_revenue"),
                 F.sum("refund_flag").cast("long").alias("refunds_count"),
                 F.sum("refund_amount").cast("decimal(28,2)").alias("refund_amount"),
                 F.sum("discount_amount").cast("decimal(28,2)").alias("discount_total"),
                 F.count_if(F.col("coupon_id") != "NO_COUPON").alias("coupon_orders_count"),
                 F.avg("coupon_discount_pct").alias("avg_discount_pct"),
                 F.sum("cod_flag").cast("long").alias("cod_orders_count"),
                 F.coalesce(F.sum("payment_fail_count_before_success"), F.lit(0)).cast("long")
                 .alias("payment_failures_count"),
                 F.avg("risk_score_v1").alias("risk_score_avg"),
                 F.sum("rto_flag").cast("long").alias("rto_count")))


def fact_user_risk_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Weekly per-account risk summary on the first model, published as a table."""
    return publish_one(spark, "fact_user_risk_weekly", root, user_risk_weekly_of(workspace_for(spark, root).fact))


def order_grain_check(spark: SparkSession, root: str) -> DataFrame:
    """Whether the fact table holds exactly one row per raw order id."""
    ws = workspace_for(spark, root)
    fact = ws.fact.agg(F.count("*").alias("n_rows"), F.count_distinct("order_id").alias("n_keys"))
    raw_keys = ws.raw["shop_orders"].select(F.count_distinct("order_id")).scalar()
    return fact.select(
        "n_rows", "n_keys", raw_keys.alias("n_raw_keys"),
        ((F.col("n_rows") == F.col("n_keys")) & (F.col("n_keys") == raw_keys)).alias("ok"))


def flag_frequencies_of(fact: DataFrame) -> DataFrame:
    """Order counts per value of city tier, high-discount flag and final band."""
    cols = ["shipping_city_tier", "high_discount_flag", "risk_band"]
    long = fact.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols
    ])).alias("kv")).select("kv.*")
    return long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count("*").alias("n"))


def flag_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Order counts per city tier, high-discount flag value and final band."""
    return flag_frequencies_of(workspace_for(spark, root).fact)
