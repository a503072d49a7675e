"""Declared schemas of the nine raw shop tables.

Columns are bound by name; a required column that is missing makes the read fail,
an optional one is added as null.  Money is ``decimal(18,2)`` rupees, times are
``timestamp_ntz`` meant as shop-local time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
TS = T.TimestampNTZType()


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    optional: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    # Other names that a delivery may use for a column, taken where the column itself is absent.
    other_names: tuple[tuple[str, str], ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def required(self) -> list[str]:
        return [c for c in self.columns if c not in self.optional]


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


USERS = TableSpec("users", _struct(
    ("user_id", T.LongType()), ("user_created_ts", TS), ("home_pincode", T.StringType()),
    ("device_id", T.StringType()), ("signup_channel", T.StringType()),
), optional=("user_created_ts", "home_pincode", "signup_channel"), key=("user_id",))

SESSIONS = TableSpec("sessions", _struct(
    ("session_id", T.LongType()), ("user_id", T.LongType()), ("device_id", T.StringType()),
    ("session_ts", TS), ("device", T.StringType()), ("channel", T.StringType()),
), optional=("session_ts", "device", "channel"), key=("session_id",))

SHOP_ORDERS = TableSpec("shop_orders", _struct(
    ("order_id", T.LongType()), ("user_id", T.LongType()), ("session_id", T.LongType()),
    ("order_ts", TS), ("coupon_id", T.StringType()), ("gross_amount", MONEY),
    ("discount_amount", MONEY), ("net_amount", MONEY), ("shipping_pincode", T.StringType()),
), optional=("discount_amount", "net_amount"), key=("order_id",), other_names=(("gross_amount", "order_amount"),))

ORDER_ITEMS = TableSpec("order_items", _struct(
    ("order_id", T.LongType()), ("line_no", T.IntegerType()), ("product_id", T.LongType()),
    ("quantity", T.LongType()), ("unit_price", MONEY),
), optional=("unit_price",), key=("order_id", "line_no"))

PAYMENTS = TableSpec("payments", _struct(
    ("payment_id", T.LongType()), ("order_id", T.LongType()), ("attempt_ts", TS),
    ("payment_method", T.StringType()), ("payment_status", T.StringType()), ("amount", MONEY),
), optional=("amount",), key=("payment_id",))

SHIPMENTS = TableSpec("shipments", _struct(
    ("shipment_id", T.LongType()), ("order_id", T.LongType()), ("shipment_status", T.StringType()),
    ("carrier", T.StringType()), ("shipping_city", T.StringType()),
    ("shipping_pincode", T.StringType()), ("shipment_ts", T.StringType()),
), optional=("carrier", "shipping_city", "shipping_pincode", "shipment_ts"), key=("shipment_id",))

REFUNDS = TableSpec("refunds", _struct(
    ("refund_id", T.LongType()), ("order_id", T.LongType()), ("refund_ts", TS),
    ("refund_status", T.StringType()), ("refund_reason", T.StringType()),
    ("refund_amount", MONEY),
), optional=("refund_ts", "refund_reason"), key=("refund_id",))

COUPONS = TableSpec("coupons", _struct(
    ("coupon_id", T.StringType()), ("coupon_type", T.StringType()), ("discount_value", T.DoubleType()),
    ("max_discount", MONEY), ("min_cart_value", MONEY), ("new_user_only", T.IntegerType()),
    ("allowed_category", T.StringType()), ("start_date", T.DateType()), ("end_date", T.DateType()),
), optional=("coupon_type", "discount_value", "max_discount", "min_cart_value", "new_user_only",
             "allowed_category", "start_date", "end_date"), key=("coupon_id",))

PRODUCTS = TableSpec("products", _struct(
    ("product_id", T.LongType()), ("product_name", T.StringType()), ("category", T.StringType()),
    ("list_price", MONEY),
), optional=("product_name", "list_price"), key=("product_id",))

RAW_TABLES: dict[str, TableSpec] = {t.name: t for t in (
    USERS, SESSIONS, SHOP_ORDERS, ORDER_ITEMS, PAYMENTS, SHIPMENTS, REFUNDS, COUPONS, PRODUCTS)}
