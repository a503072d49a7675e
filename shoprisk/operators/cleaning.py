"""Cleaning of each raw table into its one-row-per-entity form.

Rules per table:

* users, sessions, coupons, products, shop_orders: one row per key, the first in file
  order (later copies and corrections are dropped);
* order_items, payments, shipments, refunds: exact copies removed, comparing the
  stored values before any normalising;
* text normalising only where downstream rules compare text: payment method and
  status, shipment status and city, refund status are lower-cased (not trimmed);
* defaults: no coupon -> 'NO_COUPON', no discount -> 0, no payment method ->
  'unknown'; the order's net amount is recomputed as gross minus discount.

Every function takes a raw DataFrame that may carry the reader's file position column
and returns the cleaned columns only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import NO_COUPON, parse_carrier_ts
from ..sources.readers import POSITION
from ..sources.schemas import COUPONS, ORDER_ITEMS, PAYMENTS, PRODUCTS, REFUNDS, SESSIONS, SHIPMENTS, USERS
from .dedup import distinct_rows, first_per_key, first_per_rarely_repeated_key


def _position_or_fail(df: DataFrame, table: str) -> None:
    if POSITION not in df.columns:
        raise ValueError(f"{table}: keeping the first row in file order needs the reader's file position; "
                         f"read it with with_position=True")


def clean_users(users: DataFrame) -> DataFrame:
    _position_or_fail(users, "users")
    return first_per_key(users, ["user_id"]).select(*USERS.columns)


def clean_sessions(sessions: DataFrame) -> DataFrame:
    _position_or_fail(sessions, "sessions")
    return first_per_rarely_repeated_key(sessions, ["session_id"]).select(*SESSIONS.columns)


def clean_coupons(coupons: DataFrame) -> DataFrame:
    _position_or_fail(coupons, "coupons")
    return first_per_key(coupons, ["coupon_id"]).select(*COUPONS.columns)


def clean_products(products: DataFrame) -> DataFrame:
    _position_or_fail(products, "products")
    return first_per_key(products, ["product_id"]).select(*PRODUCTS.columns)


def clean_orders(orders: DataFrame) -> DataFrame:
    """First row per order_id in file order, with coupon/discount defaults and
    ``net_amount = gross_amount - discount_amount``."""
    _position_or_fail(orders, "shop_orders")
    first = first_per_key(orders, ["order_id"])
    discount = F.coalesce(F.col("discount_amount"), F.lit(0).cast("decimal(18,2)"))
    return first.select(
        "order_id", "user_id", "session_id", "order_ts",
        F.coalesce(F.col("coupon_id"), F.lit(NO_COUPON)).alias("coupon_id"),
        "gross_amount",
        discount.alias("discount_amount"),
        (F.col("gross_amount") - discount).cast("decimal(18,2)").alias("net_amount"),
        "shipping_pincode",
    )


def clean_order_items(items: DataFrame) -> DataFrame:
    return distinct_rows(items).select(*ORDER_ITEMS.columns)


def clean_payments(payments: DataFrame) -> DataFrame:
    d = distinct_rows(payments)
    return d.select(
        "payment_id", "order_id", "attempt_ts",
        F.coalesce(F.lower("payment_method"), F.lit("unknown")).alias("payment_method"),
        F.lower("payment_status").alias("payment_status"),
        "amount",
    ).select(*PAYMENTS.columns)


def clean_shipments(shipments: DataFrame) -> DataFrame:
    d = distinct_rows(shipments)
    return d.select(
        "shipment_id", "order_id",
        F.lower("shipment_status").alias("shipment_status"),
        "carrier",
        F.lower("shipping_city").alias("shipping_city"),
        F.col("shipping_pincode").cast("string").alias("shipping_pincode"),
        parse_carrier_ts("shipment_ts").alias("shipment_ts"),
    ).select(*SHIPMENTS.columns)


def unparsed_shipment_times(shipments: DataFrame) -> DataFrame:
    """One row: shipments (after removing exact copies) whose carrier time text did not
    parse, split into null text and unreadable text."""
    d = distinct_rows(shipments)
    parsed = parse_carrier_ts("shipment_ts")
    return d.agg(
        F.count_if(parsed.isNull()).alias("n_unparsed"),
        F.count_if(F.col("shipment_ts").isNull()).alias("n_null_text"),
        F.count("*").alias("n_rows"),
    )


def clean_refunds(refunds: DataFrame) -> DataFrame:
    d = distinct_rows(refunds)
    return d.select(
        "refund_id", "order_id", "refund_ts",
        F.lower("refund_status").alias("refund_status"),
        "refund_reason", "refund_amount",
    ).select(*REFUNDS.columns)


CLEANERS = {
    "users": clean_users,
    "sessions": clean_sessions,
    "shop_orders": clean_orders,
    "order_items": clean_order_items,
    "payments": clean_payments,
    "shipments": clean_shipments,
    "refunds": clean_refunds,
    "coupons": clean_coupons,
    "products": clean_products,
}

__all__ = ["CLEANERS", "clean_coupons", "clean_order_items", "clean_orders", "clean_payments",
           "clean_products", "clean_refunds", "clean_sessions", "clean_shipments", "clean_users",
           "unparsed_shipment_times"]
