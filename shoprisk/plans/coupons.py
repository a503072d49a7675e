"""Coupon abuse: orders that break the terms of the coupon they used.

The coupon list carries each code's terms (validity dates, minimum cart value,
discount cap, new-account-only, allowed category); this report checks every coupon
order against them.  Codes are compared as exact text, so a code in other case or with
spaces counts as unknown.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .workspace import workspace_for

# Coupon terms in the order breaches are listed.
COUPON_RULES = ("unknown_coupon", "outside_validity", "below_min_cart", "discount_above_cap", "not_new_user",
                "category_not_allowed")


def coupon_rule_breaches_of(fact: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """One row per coupon order breaking at least one term: the broken terms in rule
    order and their number.  ``fact`` carries the coupon attributes of each order."""
    coupon_orders = fact.where(F.col("coupon_id") != "NO_COUPON")
    with_category = (coupon_orders.where(F.col("allowed_category").isNotNull())
                     .select("order_id", "allowed_category")
                     .join(items.select("order_id", "product_id"), "order_id")
                     .join(products.select("product_id", "category"), "product_id")
                     .where(F.col("category") == F.col("allowed_category"))
                     .select("order_id").distinct().withColumn("_has_allowed_line", F.lit(True)))
    o = coupon_orders.join(with_category, "order_id", "left")
    known = F.col("coupon_type").isNotNull()
    order_day = F.to_date("order_ts")
    rules: dict[str, Column] = {
        "unknown_coupon": ~known,
        "outside_validity": known & ((order_day < F.col("start_date")) | (order_day > F.col("end_date"))),
        "below_min_cart": known & (F.col("gross_amount") < F.col("min_cart_value")),
        "discount_above_cap": known & (F.col("discount_amount") > F.col("max_discount")),
        "not_new_user": known & (F.col("new_user_only") == 1) & (F.col("new_user_flag") == 0),
        "category_not_allowed": known & F.col("allowed_category").isNotNull()
        & F.col("_has_allowed_line").isNull(),
    }
    breaches = F.array_compact(F.array(*[F.when(F.coalesce(rules[r], F.lit(False)), F.lit(r))
                                         for r in COUPON_RULES]))
    return (o.select("order_id", "coupon_id", breaches.alias("breaches"))
            .withColumn("n_breaches", F.size("breaches"))
            .where(F.col("n_breaches") > 0))


def coupon_rule_breaches(spark: SparkSession, root: str) -> DataFrame:
    """Coupon orders that break their coupon's terms, with the terms broken."""
    ws = workspace_for(spark, root)
    return coupon_rule_breaches_of(ws.fact, ws.order_items, ws.products)
