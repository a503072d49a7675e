"""Streaming jobs: results kept current as raw rows arrive, safe to stop and restart.

Each job reads a raw table as a file stream, keeps its per-key state in a built-in
stateful operator (checkpointed), and writes micro-batch output through the
idempotent changelog sink (see ``changelog``).  ``run_*`` functions take an explicit
work folder (checkpoint, changelog, alert log) and an optional source folder; the
``(spark, root)`` functions use a stable work folder per job and input under the
session's shared folder, so calling them again resumes instead of starting over.

Alerts are emitted once: a counting query keeps the running count per key in the state
store; after each of its micro-batches, keys it reports at or above the threshold that
have no earlier alert are appended to the alert log under the same ``batch_id`` (a
retried micro-batch rewrites its own alerts only).  No micro-batch re-reads history.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import NO_COUPON, flag, week_start
from ..operators.scoring import MODEL_V1, MODEL_V2, band_by_quantile
from ..operators.stats import rank_within_groups
from ..plans.workspace import workspace_for
from ..session import shared_dir
from .changelog import (ARRIVAL, changelog_writer, current_rows, read_or_empty, run_available, state_folder,
                        table_stream)

PAYMENT_ALERT_FAILURES = 3
RING_ALERT_USERS = 4
# Bumped whenever the layout of a job's state or changelog changes, so that state
# written by another layout is never resumed.
STATE_LAYOUT = "5"


def work_dir_for(spark: SparkSession, job: str, root: str, *tables: str) -> str:
    """Where a job over ``tables`` of a folder keeps its state, until one of their files is rewritten."""
    tag = hashlib.sha1(f"{root.rstrip('/')}|{STATE_LAYOUT}".encode()).hexdigest()[:12]
    return state_folder(spark, f"{shared_dir(spark)}/streams/{job}/{tag}", root, tables)


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return read_or_empty(spark, path, schema + ", batch_id bigint")


# ------------------------------------------------------------ device reuse
DEVICE_REUSE_SCHEMA = "device_id string, device_reuse_count bigint"


def run_stream_device_reuse(spark: SparkSession, root: str, work: str, source: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct accounts per device over all visits streamed so far."""
    s = table_stream(spark, root, "sessions", max_files_per_trigger, source=source)
    counts = (s.where(F.col("device_id").isNotNull())
              .dropDuplicates(["device_id", "user_id"])
              .groupBy("device_id").agg(F.count("user_id").alias("device_reuse_count")))
    run_available(counts, "update", f"{work}/checkpoint", changelog_writer(f"{work}/changes"))
    return current_rows(spark, work, "changes", ["device_id"], DEVICE_REUSE_SCHEMA)


def stream_device_reuse(spark: SparkSession, root: str) -> DataFrame:
    """Device reuse counts kept current as visits stream in."""
    return run_stream_device_reuse(spark, root, work_dir_for(spark, "device_reuse", root, "sessions"))


# ----------------------------------------------------- first row per order
ORDER_FIELDS = ["user_id", "session_id", "order_ts", "coupon_id", "gross_amount", "discount_amount",
                "net_amount", "shipping_pincode"]
FIRST_ORDER_SCHEMA = ("order_id bigint, first struct<user_id:bigint, session_id:bigint, order_ts:timestamp_ntz, "
                      "coupon_id:string, gross_amount:decimal(18,2), discount_amount:decimal(18,2), "
                      "net_amount:decimal(18,2), shipping_pincode:string>")


def first_order_rows(orders_stream: DataFrame) -> DataFrame:
    """Streaming state: per order id, the earliest-arriving stored row."""
    return orders_stream.groupBy("order_id").agg(
        F.min_by(F.struct(*ORDER_FIELDS), F.col(ARRIVAL)).alias("first"))


def cleaned_first_rows(current: DataFrame, *others: str | Column) -> DataFrame:
    """The current first rows, cleaned as in the batch order cleaning, with ``others`` of their columns."""
    discount = F.coalesce(F.col("first.discount_amount"), F.lit(0).cast("decimal(18,2)"))
    return current.select(
        "order_id", "first.user_id", "first.session_id", "first.order_ts",
        F.coalesce(F.col("first.coupon_id"), F.lit(NO_COUPON)).alias("coupon_id"),
        "first.gross_amount", discount.alias("discount_amount"),
        (F.col("first.gross_amount") - discount).cast("decimal(18,2)").alias("net_amount"),
        "first.shipping_pincode", *others)


def run_incremental_order_upsert(spark: SparkSession, root: str, work: str, source: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge arriving raw order rows into the cleaned order table by order id: the
    first row seen for an id is kept, later copies and corrections never replace it."""
    o = table_stream(spark, root, "shop_orders", max_files_per_trigger, with_arrival=True, source=source)
    run_available(first_order_rows(o), "update", f"{work}/checkpoint", changelog_writer(f"{work}/changes"))
    return cleaned_first_rows(current_rows(spark, work, "changes", ["order_id"], FIRST_ORDER_SCHEMA))


def incremental_order_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned order table, kept current as raw order rows arrive."""
    return run_incremental_order_upsert(spark, root, work_dir_for(spark, "order_upsert", root, "shop_orders"))


def stream_weekly_orders(spark: SparkSession, root: str) -> DataFrame:
    """Weekly order counts and net revenue kept current as raw orders stream in."""
    return run_stream_weekly_orders(spark, root, work_dir_for(spark, "weekly_orders", root, "shop_orders"))


# ---------------------------------------------------------------- alerts
def _alert_once(spark: SparkSession, alerts_dir: str, candidates: DataFrame, key: str, batch_id: int,
                schema: str) -> None:
    earlier = _read_or_empty(spark, alerts_dir, schema).where(F.col("batch_id") < batch_id).select(key)
    fresh = candidates.join(earlier, key, "left_anti")
    (fresh.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
     .parquet(alerts_dir))


FAILED_SCHEMA = ("payment_id bigint, order_id bigint, attempt_ts timestamp_ntz, payment_method string, "
                 "payment_status string, amount decimal(18,2)")
FAILED_COUNT_SCHEMA = "order_id bigint, failed_attempts bigint"
PAYMENT_ALERT_SCHEMA = "order_id bigint, failed_attempts bigint"


def _alert_when(spark: SparkSession, alerts_dir: str, key: str, count_col: str, threshold: int,
                schema: str):
    """``after`` hook: alert keys whose running count (emitted by the state store for
    keys touched in this micro-batch) reaches ``threshold`` for the first time."""
    def after(batch: DataFrame, batch_id: int) -> None:
        reached = batch.where(F.col(count_col) >= threshold).select(key, count_col)
        _alert_once(spark, alerts_dir, reached, key, batch_id, schema)
    return after


def run_stream_payment_failure_alerts(spark: SparkSession, root: str, work: str, source: str | None = None,
                                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Alert once per order when it reaches three failed attempts; the result holds the
    final failure count and the time of the third failure (by time, then id).

    Two streaming queries share the source.  One keeps the failure count per order in
    the state store; its update output (touched orders with their current count)
    drives the alerts, so a micro-batch never re-reads history.  The other appends the
    distinct failed attempts, from which the third failure's time is ranked when the
    result is read.
    """
    def failed_attempts() -> DataFrame:
        p = table_stream(spark, root, "payments", max_files_per_trigger, source=source)
        return (p.where(F.lower("payment_status") == "failed")
                .dropDuplicates(["payment_id", "order_id", "attempt_ts", "payment_method", "payment_status", "amount"]))

    counts = failed_attempts().groupBy("order_id").agg(F.count("*").alias("failed_attempts"))
    run_available(counts, "update", f"{work}/count_checkpoint",
                  changelog_writer(f"{work}/counts", _alert_when(spark, f"{work}/alerts", "order_id",
                                                                 "failed_attempts", PAYMENT_ALERT_FAILURES,
                                                                 PAYMENT_ALERT_SCHEMA)))
    run_available(failed_attempts(), "append", f"{work}/checkpoint", changelog_writer(f"{work}/changes"))

    current = current_rows(spark, work, "counts", ["order_id"], FAILED_COUNT_SCHEMA)
    alerted = current.where(F.col("failed_attempts") >= PAYMENT_ALERT_FAILURES)
    attempts = (_read_or_empty(spark, f"{work}/changes", FAILED_SCHEMA).drop("batch_id")
                .join(alerted.select("order_id"), "order_id", "left_semi"))
    order = [F.col("attempt_ts").asc_nulls_last(), F.col("payment_id").asc(), F.col("payment_status").asc(),
             F.col("payment_method").asc_nulls_last(), F.col("amount").asc_nulls_last()]
    third = (rank_within_groups(attempts, ["order_id"], order, "_n")
             .where(F.col("_n") == PAYMENT_ALERT_FAILURES).select("order_id", F.col("attempt_ts").alias("alert_ts")))
    return alerted.join(third, "order_id", "left").select("order_id", "failed_attempts", "alert_ts")


def stream_payment_failure_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Orders alerted for three failed payment attempts, as attempts stream in."""
    return run_stream_payment_failure_alerts(spark, root, work_dir_for(spark, "payment_alerts", root, "payments"))


FIRST_VISIT_SCHEMA = "device_id string, user_id bigint, first struct<session_ts:timestamp_ntz, session_id:bigint>"
DEVICE_USERS_SCHEMA = "device_id string, distinct_users bigint"
RING_ALERT_SCHEMA = "device_id string, distinct_users bigint"


def run_stream_device_ring_alerts(spark: SparkSession, root: str, work: str, source: str | None = None,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Alert once per device when a fourth distinct account appears on it; the result
    holds the final account count and the time of the visit that brought the fourth.

    As for payment alerts: one streaming query counts distinct accounts per device in
    the state store and drives the alerts; the other keeps each account's first visit
    per device, from which the fourth account's visit time is ranked when read.
    """
    def visits() -> DataFrame:
        s = table_stream(spark, root, "sessions", max_files_per_trigger, source=source)
        return s.where(F.col("device_id").isNotNull() & F.col("user_id").isNotNull()
                       & F.col("session_ts").isNotNull())

    users = (visits().dropDuplicates(["device_id", "user_id"])
             .groupBy("device_id").agg(F.count("*").alias("distinct_users")))
    run_available(users, "update", f"{work}/count_checkpoint",
                  changelog_writer(f"{work}/counts", _alert_when(spark, f"{work}/alerts", "device_id",
                                                                 "distinct_users", RING_ALERT_USERS,
                                                                 RING_ALERT_SCHEMA)))
    firsts = (visits().groupBy("device_id", "user_id")
              .agg(F.min(F.struct("session_ts", "session_id")).alias("first")))
    run_available(firsts, "update", f"{work}/checkpoint", changelog_writer(f"{work}/changes"))

    current = current_rows(spark, work, "counts", ["device_id"], DEVICE_USERS_SCHEMA)
    alerted = current.where(F.col("distinct_users") >= RING_ALERT_USERS)
    first_visits = current_rows(spark, work, "changes", ["device_id", "user_id"], FIRST_VISIT_SCHEMA) \
        .join(alerted.select("device_id"), "device_id", "left_semi")
    flat = first_visits.select("device_id", "user_id", F.col("first.session_ts").alias("ts"),
                               F.col("first.session_id").alias("sid"))
    fourth = (rank_within_groups(flat, ["device_id"], [F.col("ts").asc(), F.col("sid").asc(),
                                                       F.col("user_id").asc()], "_n")
              .where(F.col("_n") == RING_ALERT_USERS).select("device_id", F.col("ts").alias("alert_ts")))
    return alerted.join(fourth, "device_id", "left").select("device_id", "distinct_users", "alert_ts")


def stream_device_ring_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Devices alerted when a fourth distinct account appears, as visits stream in."""
    return run_stream_device_ring_alerts(spark, root, work_dir_for(spark, "ring_alerts", root, "sessions"))


# --------------------------------------------------------------- scoring
SCORED_SCHEMA = ("order_id bigint, order_ts timestamp_ntz, risk_score_v1 int, risk_score int, risk_band string, "
                 "top_3_risk_reasons string, top_3_drivers string")


def run_stream_order_risk_scoring(spark: SparkSession, root: str, work: str, source: str | None = None,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Score orders as they arrive with both models.

    Each micro-batch's new first rows are enriched against the lookups of the latest
    batch build over ``root`` (reuse counts, rollups, category statistics, percentile
    cut-offs), so a streamed order gets the score it has in the batch fact table.  The
    lookups are first narrowed to the micro-batch's keys by broadcast semi-joins, so a
    micro-batch scans them once and never shuffles them.  The
    second model's band uses the batch percentile cut-offs; the first model's band is
    rank-based over all orders and stays with the batch job.
    """
    ws = workspace_for(spark, root)
    cutoffs = ws.score_quantiles
    o = table_stream(spark, root, "shop_orders", max_files_per_trigger, with_arrival=True, source=source)

    def score(batch: DataFrame, batch_id: int) -> None:
        orders = cleaned_first_rows(batch).persist()  # each lookup is narrowed by it
        signals = ws.signals_of(ws.enrich(orders, few_orders=True))
        scored = band_by_quantile(signals.withColumn("risk_score", MODEL_V2.score()), "risk_score", "risk_band",
                                  cutoffs=cutoffs)
        out = scored.select("order_id", "order_ts", MODEL_V1.score().alias("risk_score_v1"), "risk_score",
                            "risk_band", MODEL_V1.reasons().alias("top_3_risk_reasons"),
                            MODEL_V2.reasons().alias("top_3_drivers"))
        changelog_writer(f"{work}/changes")(out, batch_id)
        orders.unpersist()

    run_available(first_order_rows(o), "update", f"{work}/checkpoint", score)
    return current_rows(spark, work, "changes", ["order_id"], SCORED_SCHEMA)


def stream_order_risk_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Both models' scores for every order, assigned as orders stream in."""
    return run_stream_order_risk_scoring(spark, root, work_dir_for(spark, "order_scoring", root, "shop_orders"))


# ------------------------------------------------------------------- weekly orders
def run_stream_weekly_orders(spark: SparkSession, root: str, work: str, source: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Weekly orders and net revenue: the stream keeps each order's first row, and the weeks
    are summed from the current first rows when the result is read."""
    orders = run_incremental_order_upsert(spark, root, work, source, max_files_per_trigger)
    return (orders.where(F.col("order_ts").isNotNull()).groupBy(week_start("order_ts").alias("week_start"))
            .agg(F.count("*").alias("orders"), F.sum("net_amount").cast("decimal(28,2)").alias("net_revenue")))


# ------------------------------------------------------------------ order outcomes
OUTCOME_SCHEMA = FIRST_ORDER_SCHEMA + ", refund_count bigint, refund_amount decimal(28,2), rto_flag int"


def run_stream_order_outcomes(spark: SparkSession, root: str, work: str, sources: dict[str, str] | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Outcome and loss per order, from orders, shipments and refunds that arrive at any pace.

    One state per order id takes rows of all three streams in any order: the first order row by
    its place in the files, the refunds' count and amount, and whether a shipment was returned.
    It stays open, as refunds may come months later.  Exact copies of a refund are dropped by
    a state of their own; copies of the others change nothing.  Refunds and shipments without an
    order wait in the state and give no row.
    """
    def stream(name: str, **options) -> DataFrame:
        return table_stream(spark, root, name, max_files_per_trigger, source=(sources or {}).get(name), **options)

    orders = stream("shop_orders", with_arrival=True)
    refunds = stream("refunds")
    refunds = refunds.dropDuplicates(refunds.columns)
    row, none = F.struct(*ORDER_FIELDS), F.lit(None)
    order_type, arrival_type = orders.select(row.alias("r")).schema["r"].dataType, orders.schema[ARRIVAL].dataType

    def event(rows: DataFrame, first=none, arrival=none, refunded=none, returned=none) -> DataFrame:
        return rows.select("order_id", first.cast(order_type).alias("first"), arrival.cast(arrival_type).alias(ARRIVAL),
                           refunded.cast("decimal(18,2)").alias("refunded"), returned.cast("int").alias("returned"))

    events = (event(orders, first=row, arrival=F.col(ARRIVAL)).union(event(refunds, refunded=F.col("refund_amount")))
              .union(event(stream("shipments"), returned=flag(F.lower("shipment_status") == "rto"))))
    outcomes = events.groupBy("order_id").agg(
        F.min_by("first", ARRIVAL).alias("first"), F.count("refunded").alias("refund_count"),
        F.sum("refunded").cast("decimal(28,2)").alias("refund_amount"), F.max("returned").alias("rto_flag"))
    run_available(outcomes, "update", f"{work}/checkpoint", changelog_writer(f"{work}/changes"))

    current = current_rows(spark, work, "changes", ["order_id"], OUTCOME_SCHEMA).where(F.col("first").isNotNull())
    known = cleaned_first_rows(
        current, flag(F.col("refund_count") > 0).alias("refund_flag"),
        F.coalesce("refund_amount", F.lit(0)).cast("decimal(28,2)").alias("refund_amount"),
        F.coalesce("rto_flag", F.lit(0)).alias("rto_flag"))
    lost = F.when((F.col("rto_flag") == 1) & (F.col("refund_flag") == 0), F.col("net_amount")).otherwise(0)
    return known.select("order_id", "order_ts", "net_amount", "refund_flag", "refund_amount", "rto_flag",
                        (F.col("refund_amount") + lost).cast("decimal(28,2)").alias("loss"))


def stream_order_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Outcome and loss of every order, kept current as orders, shipments and refunds stream in."""
    work = work_dir_for(spark, "order_outcomes", root, "shop_orders", "shipments", "refunds")
    return run_stream_order_outcomes(spark, root, work)
