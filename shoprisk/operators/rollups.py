"""Per-entity rollups that feed the order-level signals.

Each rollup is a ``groupBy`` whose aggregates combine partially before the shuffle
(counts, sums, ``min_by``/``max_by``, distinct counts planned as a two-level
aggregation), so a hot key (the placeholder device on a tenth of all visits, a
forwarding pincode, an order with many lines) never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import flag


def order_item_rollup(items: DataFrame, products: DataFrame) -> DataFrame:
    """Per order with lines: ``item_count`` (lines), ``total_qty`` (sum of quantity) and
    ``top_category``: the category on most lines, ties to the smallest text, ignoring
    lines whose product is unknown or has no category; null when no line has one.

    ``items`` are clean lines; ``products`` must be unique per product_id.
    """
    lines = items.select("order_id", "product_id", "quantity").join(
        products.select("product_id", "category"), "product_id", "left")
    per_category = (lines.groupBy("order_id", "category")
                    .agg(F.count("*").alias("n_lines"), F.sum("quantity").alias("qty")))
    best = F.when(F.col("category").isNotNull(), F.struct(-F.col("n_lines"), F.col("category")))
    return per_category.groupBy("order_id").agg(
        F.sum("n_lines").cast("long").alias("item_count"),
        F.sum("qty").cast("long").alias("total_qty"),
        F.min_by("category", best).alias("top_category"),
    )


def payment_rollup(payments: DataFrame) -> DataFrame:
    """Per order with attempts: failed attempts in any position and the method of the final
    attempt (latest ``attempt_ts``, ties to the larger ``payment_id``, then by the other columns, so that
    conflicting copies of an attempt give the same method every time).  Expects clean
    payments (status and method lower-cased, null method 'unknown')."""
    return payments.groupBy("order_id").agg(
        F.count_if(F.col("payment_status") == "failed").cast("long").alias("payment_fail_count_before_success"),
        F.max_by("payment_method", F.struct("attempt_ts", "payment_id", "payment_status", "payment_method")).alias("payment_method"),
    )


def device_reuse_counts(sessions: DataFrame) -> DataFrame:
    """Distinct non-null accounts per non-null device over all visits."""
    return (sessions.where(F.col("device_id").isNotNull())
            .groupBy("device_id")
            .agg(F.count_distinct("user_id").alias("device_reuse_count")))


def pincode_reuse_counts(orders: DataFrame) -> DataFrame:
    """Distinct ordering accounts per non-null delivery pincode (exact text)."""
    return (orders.where(F.col("shipping_pincode").isNotNull())
            .groupBy("shipping_pincode")
            .agg(F.count_distinct("user_id").alias("pincode_reuse_count")))


def user_coupon_variety(orders: DataFrame) -> DataFrame:
    """Distinct coupon codes per account, 'NO_COUPON' counting as one code."""
    return orders.groupBy("user_id").agg(F.count_distinct("coupon_id").alias("coupon_variety"))


def refund_totals(refunds: DataFrame) -> DataFrame:
    """Per refunded order: number of refund rows (any status) and their amount."""
    return refunds.groupBy("order_id").agg(
        F.count("*").alias("refund_count"),
        F.sum("refund_amount").cast("decimal(28,2)").alias("refund_amount"),
    )


def order_refund_flags(orders: DataFrame, refunds: DataFrame) -> DataFrame:
    """One row per clean order: refund flag, count and requested amount (0.00 if none)."""
    r = refund_totals(refunds)
    return orders.select("order_id").join(r, "order_id", "left").select(
        "order_id",
        flag(F.col("refund_count") > 0).alias("refund_flag"),
        F.coalesce("refund_count", F.lit(0)).cast("long").alias("refund_count"),
        F.coalesce("refund_amount", F.lit(0)).cast("decimal(28,2)").alias("refund_amount"),
    )


def shipment_totals(shipments: DataFrame) -> DataFrame:
    """Per shipped order: number of shipments and whether any returned to origin."""
    return shipments.groupBy("order_id").agg(
        F.count("*").alias("shipment_count"),
        F.max(flag(F.col("shipment_status") == "rto")).alias("rto_flag"),
    )


def order_rto_flags(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """One row per clean order: shipment count and return-to-origin flag (0 if none)."""
    s = shipment_totals(shipments)
    return orders.select("order_id").join(s, "order_id", "left").select(
        "order_id",
        F.coalesce("shipment_count", F.lit(0)).cast("long").alias("shipment_count"),
        F.coalesce("rto_flag", F.lit(0)).cast("int").alias("rto_flag"),
    )
