"""What was known about an order, its account and its device at a point in time.

Counting over the whole period lets later orders, visits and refunds leak into an order's
signals, so a score can't be judged fairly afterwards.  Here every figure only uses what lay
before the order.  Events and orders are put into one sequence per account, device or pincode,
and each order reads the totals that have run up to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.rollups import device_reuse_counts
from ..operators.scoring import ACTIONS
from ..operators.stats import rank_within_groups, running_within_groups
from .workspace import workspace_for

_COUNTS = ["seen", "orders", "failures", "refunds"]
# Rows of one moment: what counts for an order at that moment, the order's question, what doesn't.
_BEFORE, _ASKED, _AFTER = 0, 1, 2


def _entries(rows: DataFrame, subject: str, key: str, ts: str, turn: int, counted: str | None = None,
             order_id: Column | None = None) -> DataFrame:
    """Rows of the common sequence: one of ``_COUNTS`` is 1, or none for an order's question."""
    return rows.where(F.col(key).isNotNull() & F.col(ts).isNotNull()).select(
        F.lit(subject).alias("subject"), F.col(key).cast("string").alias("key"), F.col(ts).alias("ts"),
        F.lit(turn).alias("turn"), (F.lit(None) if order_id is None else order_id).cast("long").alias("order_id"),
        *[F.lit(int(c == counted)).cast("long").alias(c) for c in _COUNTS])


def _first_seen(rows: DataFrame, subject: str, key: str, value: str, ts: str) -> DataFrame:
    """The moment from which each different ``value`` counts for its ``key``."""
    known = rows.where(F.col(value).isNotNull() & F.col(ts).isNotNull())
    return _entries(known.groupBy(key, value).agg(F.min(ts).alias("ts")), subject, key, "ts", _BEFORE, "seen")


def point_in_time_signals_of(orders: DataFrame, sessions: DataFrame, payments: DataFrame, refunds: DataFrame) -> DataFrame:
    """Per clean order, counts as of its ``order_ts``, which all are null without one.

    ``device_accounts``, ``pincode_accounts`` and ``coupon_variety`` count different accounts or codes
    up to that moment, the order's own included; ``prior_orders``, ``prior_payment_failures`` and
    ``prior_refunds`` count what the account had before it.  Events without a time never count.
    """
    placed = orders.join(sessions.select("session_id", "device_id"), "session_id", "left")
    buyers = orders.select("order_id", "user_id")
    failures = payments.where("payment_status = 'failed'").select("order_id", "attempt_ts").join(buyers, "order_id")
    returned = refunds.select("order_id", "refund_ts").join(buyers, "order_id")
    sequence = [
        _first_seen(sessions, "device", "device_id", "user_id", "session_ts"),
        _first_seen(orders, "pincode", "shipping_pincode", "user_id", "order_ts"),
        _first_seen(orders, "account", "user_id", "coupon_id", "order_ts"),
        *[_entries(placed, subject, key, "order_ts", _ASKED, order_id=F.col("order_id"))
          for subject, key in (("device", "device_id"), ("pincode", "shipping_pincode"), ("account", "user_id"))],
        _entries(orders, "account", "user_id", "order_ts", _AFTER, "orders"),
        _entries(failures, "account", "user_id", "attempt_ts", _AFTER, "failures"),
        _entries(returned, "account", "user_id", "refund_ts", _AFTER, "refunds")]
    together = sequence[0]
    for part in sequence[1:]:
        together = together.union(part)
    totals = running_within_groups(together, ["subject", "key"], [F.asc("ts"), F.asc("turn")], sums=_COUNTS)

    def answer(subject: str, count: str, name: str) -> Column:
        return F.max(F.when(F.col("subject") == subject, F.col(count))).alias(name)

    answers = totals.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        answer("device", "seen", "device_accounts"), answer("pincode", "seen", "pincode_accounts"),
        answer("account", "seen", "coupon_variety"), answer("account", "orders", "prior_orders"),
        answer("account", "failures", "prior_payment_failures"), answer("account", "refunds", "prior_refunds"))
    return orders.select("order_id").join(answers, "order_id", "left")


def point_in_time_signals(spark: SparkSession, root: str) -> DataFrame:
    """Risk history of each order as it stood when the order was placed."""
    ws = workspace_for(spark, root)
    return point_in_time_signals_of(ws.orders, ws.sessions, ws.payments, ws.refunds)


def order_device_attribution_of(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per clean order its likely device: that of its own visit, or else of the account's latest
    earlier visit with a device (equal times: the larger ``session_id``)."""
    own = orders.select("order_id", "user_id", "session_id", "order_ts").join(
        sessions.select("session_id", F.col("device_id").alias("visit_device_id")), "session_id", "left")
    unknown = own.where(F.col("visit_device_id").isNull() & F.col("order_ts").isNotNull())
    visit = F.struct("session_ts", "session_id", "device_id")
    visits = (sessions.where(F.col("device_id").isNotNull() & F.col("session_ts").isNotNull())
              .join(unknown.select("user_id").distinct(), "user_id", "left_semi")
              .select("user_id", F.col("session_ts").alias("ts"), F.lit(_BEFORE).alias("turn"),
                      F.lit(None).cast("long").alias("order_id"), visit.alias("latest")))
    asked = unknown.select("user_id", F.col("order_ts").alias("ts"), F.lit(_ASKED).alias("turn"), "order_id",
                           F.lit(None).cast(visits.schema["latest"].dataType).alias("latest"))
    earlier = (running_within_groups(visits.union(asked), ["user_id"], [F.asc("ts"), F.asc("turn")], highest=["latest"])
               .where(F.col("order_id").isNotNull()).select("order_id", F.col("latest.device_id").alias("earlier")))
    found = own.join(earlier, "order_id", "left")
    source = F.when(F.col("visit_device_id").isNotNull(), "order visit").when(F.col("earlier").isNotNull(), "earlier visit")
    return (found.select("order_id", "visit_device_id", F.coalesce("visit_device_id", "earlier").alias("device_id"),
                         source.alias("device_source"))
            .join(device_reuse_counts(sessions), "device_id", "left")
            .select("order_id", "visit_device_id", "device_id", "device_source", "device_reuse_count"))


def order_device_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Likely device of every order, also where its visit is unknown or has no device."""
    ws = workspace_for(spark, root)
    return order_device_attribution_of(ws.orders, ws.sessions)


# Event types in the order in which events of one moment are listed, with each one's own id,
# time, detail and amount.
CASE_EVENTS = {
    "visit": ("session_id", "session_ts", "device", None),
    "order": ("order_id", "order_ts", "coupon_id", "net_amount"),
    "payment": ("payment_id", "attempt_ts", "payment_status", "amount"),
    "shipment": ("shipment_id", "shipment_ts", "shipment_status", None),
    "refund": ("refund_id", "refund_ts", "refund_status", "refund_amount"),
}


def case_files_of(held: DataFrame, orders: DataFrame, sessions: DataFrame, payments: DataFrame, shipments: DataFrame,
                  refunds: DataFrame) -> DataFrame:
    """Everything that happened on the orders in ``held`` (``order_id``), numbered per order by time.

    Events without a time come last; those of one moment by type, then by id.
    """
    held = held.select("order_id").distinct()
    own = orders.join(held, "order_id", "left_semi")
    tables = {"visit": own.select("order_id", "session_id").join(sessions, "session_id"), "order": own,
              "payment": payments.join(held, "order_id", "left_semi"),
              "shipment": shipments.join(held, "order_id", "left_semi"),
              "refund": refunds.join(held, "order_id", "left_semi")}
    events = None
    for place, (kind, (event_id, ts, detail, amount)) in enumerate(CASE_EVENTS.items()):
        rows = tables[kind].select(
            "order_id", F.lit(kind).alias("event_type"), F.col(event_id).alias("event_id"), F.col(ts).alias("event_ts"),
            F.col(detail).alias("detail"), (F.col(amount) if amount else F.lit(None)).cast("decimal(18,2)").alias("amount"),
            F.lit(place).alias("_place"))
        events = rows if events is None else events.union(rows)
    order = [F.asc_nulls_last("event_ts"), F.asc("_place"), F.asc("event_id"), F.asc_nulls_last("detail"),
             F.asc_nulls_last("amount")]
    return rank_within_groups(events, ["order_id"], order, "seq").select(
        "order_id", F.col("seq").cast("int").alias("seq"), "event_type", "event_id", "event_ts", "detail", "amount")


def investigation_case_files(spark: SparkSession, root: str) -> DataFrame:
    """Case file for reviewers: the events of every order held for manual review, in time order."""
    ws = workspace_for(spark, root)
    held = ws.fact.where(F.col("recommended_action") == ACTIONS["High"])
    return case_files_of(held, ws.orders, ws.sessions, ws.payments, ws.shipments, ws.refunds)
