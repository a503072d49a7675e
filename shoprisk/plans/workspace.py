"""The order-risk build as one lazily evaluated graph of DataFrames.

``RiskWorkspace`` reads the nine raw tables once and exposes every stage of the
build as a property: the cleaned tables, the rollups, the per-order signals, both
risk models and the final fact table.  Stages that feed several consumers (the
signals feed percentiles, the global rank and three outputs; the fact table feeds
every report) are persisted once, so each is computed a single time per workspace.

Join plan for the fact table.  The clean order table comes out of a ``groupBy`` on
``order_id``, so the four rollups keyed by ``order_id`` join without re-shuffling the
orders; the two ``user_id`` lookups follow, then the visits, which were cut down to those
with an order and given their device's count before; the coupon list and the per-category
statistics (few rows, of which some match a large share of all orders) are broadcast after
counting them.  The remaining lookups (devices, pincodes) are left to adaptive execution: it
broadcasts a side whose measured size is under the threshold and otherwise keeps a
sort-merge join, splitting skewed partitions (the placeholder device, forwarding pincodes).
"""

from __future__ import annotations

import threading
from functools import cached_property
from uuid import uuid4

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import (account_age_days, city_tier, decimal_text, discount_fraction, flag,
                                 high_discount, int_text_or_nan, late_night, week_start)
from ..operators import cleaning, rollups
from ..operators.scoring import (MODEL_V1, MODEL_V2, band_by_quantile, band_by_rank, quantile_cutoffs,
                                 recommended_action)
from ..operators.stats import exact_percentiles, join_small
from ..session import ensure_job_conf, session_key, shared_dir
from ..sources.readers import input_signature, read_raw_tables

# Signal thresholds (strictly greater than, except account age which is at most).
NEW_USER_MAX_AGE_DAYS = 7
MULTI_COUPON_MIN = 3
PAYMENT_FAILURES_MIN = 2
DEVICE_REUSE_MIN = 3
VALUE_ANOMALY_Z = 2
PINCODE_REUSE_MIN = 5
QTY_OUTLIER_PERCENTILE = 0.95
# Largest number of orders whose keys are broadcast to narrow the lookups.
BROADCAST_KEYS_MAX = 1_000_000


class RiskWorkspace:
    """All stages of the order-risk build over one set of raw tables."""

    def __init__(self, spark: SparkSession, raw: dict[str, DataFrame],
                 storage_level: StorageLevel = StorageLevel.MEMORY_AND_DISK):
        self.spark = spark
        self.raw = raw
        self.storage_level = storage_level
        self._persisted: list[DataFrame] = []
        ensure_job_conf(spark)

    @classmethod
    def from_path(cls, spark: SparkSession, root: str, formats: dict[str, str] | None = None) -> RiskWorkspace:
        ws = cls(spark, read_raw_tables(spark, root, formats))
        if (formats or {}).get("sessions", "parquet") != "parquet":  # the largest table: parse its text once
            ws.raw["sessions"] = ws._keep(ws.raw["sessions"])
        return ws

    def _keep(self, df: DataFrame) -> DataFrame:
        """Materialise a stage once and cut its lineage.

        The stage is written as Parquet to a folder of its own in the session's shared folder, so a
        lost executor re-reads it instead of recomputing every join, and each later plan
        starts from that leaf and reads only the columns it needs.
        """
        path = f"{shared_dir(self.spark)}/stages/{uuid4().hex}"
        df.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _reuse(self, df: DataFrame) -> DataFrame:
        """Cache a stage that several branches of the build read (computed on first use)."""
        df = df.persist(self.storage_level)
        self._persisted.append(df)
        return df

    def release(self) -> None:
        for df in self._persisted:
            df.unpersist()
        self._persisted.clear()

    # ----------------------------------------------------------------- cleaning
    @cached_property
    def users(self) -> DataFrame:
        return self._reuse(cleaning.clean_users(self.raw["users"]))

    @cached_property
    def sessions(self) -> DataFrame:
        """Clean visits, not cached: they are many, and reading only the needed columns again is cheap."""
        return cleaning.clean_sessions(self.raw["sessions"])

    @cached_property
    def orders(self) -> DataFrame:
        return self._reuse(cleaning.clean_orders(self.raw["shop_orders"]))

    @cached_property
    def order_items(self) -> DataFrame:
        return cleaning.clean_order_items(self.raw["order_items"])

    @cached_property
    def payments(self) -> DataFrame:
        return cleaning.clean_payments(self.raw["payments"])

    @cached_property
    def shipments(self) -> DataFrame:
        return cleaning.clean_shipments(self.raw["shipments"])

    @cached_property
    def refunds(self) -> DataFrame:
        return cleaning.clean_refunds(self.raw["refunds"])

    @cached_property
    def coupons(self) -> DataFrame:
        return cleaning.clean_coupons(self.raw["coupons"])

    @cached_property
    def products(self) -> DataFrame:
        return cleaning.clean_products(self.raw["products"])

    # ------------------------------------------------------------------ rollups
    @cached_property
    def item_rollup(self) -> DataFrame:
        return self._reuse(rollups.order_item_rollup(self.order_items, self.products))

    @cached_property
    def payment_rollup(self) -> DataFrame:
        return self._reuse(rollups.payment_rollup(self.payments))

    @cached_property
    def device_reuse(self) -> DataFrame:
        return self._reuse(rollups.device_reuse_counts(self.sessions))

    @cached_property
    def pincode_reuse(self) -> DataFrame:
        return self._reuse(rollups.pincode_reuse_counts(self.orders))

    @cached_property
    def coupon_variety(self) -> DataFrame:
        return self._reuse(rollups.user_coupon_variety(self.orders))

    @cached_property
    def refund_flags(self) -> DataFrame:
        return rollups.order_refund_flags(self.orders, self.refunds)

    @cached_property
    def rto_flags(self) -> DataFrame:
        return rollups.order_rto_flags(self.orders, self.shipments)

    @cached_property
    def category_zscore(self) -> DataFrame:
        base = self.orders.select("order_id", "net_amount").join(
            self.item_rollup.select("order_id", "top_category"), "order_id", "left")
        return self.with_category_zscore(base).select("order_id", "top_category", "order_value_zscore_by_category")

    # ------------------------------------------------------------------ signals
    @cached_property
    def category_stats(self) -> DataFrame:
        """Per top category: mean and sample deviation of net amount over clean orders
        (one row per category, cached: it is small and joined to every order)."""
        base = self.orders.select("order_id", "net_amount").join(
            self.item_rollup.select("order_id", "top_category"), "order_id", "inner")
        return self._reuse(base.where(F.col("top_category").isNotNull()).groupBy("top_category")
                           .agg(F.avg(F.col("net_amount").cast("double")).alias("_mean"),
                                F.stddev_samp(F.col("net_amount").cast("double")).alias("_sd")))

    def enrich(self, orders: DataFrame, few_orders: bool = False) -> DataFrame:
        """Clean orders with every looked-up attribute, before signals (one row per order).

        ``orders`` may be any subset of clean orders (for example a streamed batch);
        the lookups (reuse counts, coupon variety, category statistics) always come
        from the whole clean tables, so a subset gets the same values as the full build.
        With ``few_orders`` each lookup is first cut down to the keys of ``orders`` by a
        broadcast semi-join (one scan, no shuffle of the lookup), so enriching a small
        batch never shuffles the large lookup tables.  The orders are counted first;
        beyond ``BROADCAST_KEYS_MAX`` they are joined like the full build.
        """
        if few_orders and orders.count() > BROADCAST_KEYS_MAX:
            few_orders = False

        def lookup(table: DataFrame, key: str, keys_from: DataFrame | None = None) -> DataFrame:
            if not few_orders:
                return table
            keys = (keys_from if keys_from is not None else orders).select(key).where(F.col(key).isNotNull())
            return table.join(F.broadcast(keys.distinct()), key, "left_semi")

        by_order = (orders.join(lookup(self.item_rollup, "order_id"), "order_id", "left")
                    .join(lookup(self.payment_rollup, "order_id"), "order_id", "left")
                    .join(lookup(rollups.refund_totals(self.refunds), "order_id"), "order_id", "left")
                    .join(lookup(rollups.shipment_totals(self.shipments), "order_id"), "order_id", "left"))
        users = self.users.select("user_id", "user_created_ts", "home_pincode", "signup_channel")
        visits = lookup(self.sessions, "session_id") if few_orders else self.visits_with_orders(orders)
        sessions = visits.select("session_id", "device_id", F.col("device").alias("session_device"),
                                 F.col("channel").alias("session_channel"))
        # Joined to the visits, which are narrower than the orders by now.
        sessions = sessions.join(lookup(self.device_reuse, "device_id", sessions), "device_id", "left")
        coupons = self.coupons.select(
            "coupon_id", "coupon_type", "discount_value", "max_discount", "min_cart_value",
            "new_user_only", "allowed_category", "start_date", "end_date")
        joined = (by_order
                  .join(lookup(users, "user_id"), "user_id", "left")
                  .join(lookup(self.coupon_variety, "user_id"), "user_id", "left")
                  .join(sessions, "session_id", "left")
                  .join(lookup(self.pincode_reuse, "shipping_pincode"), "shipping_pincode", "left"))
        return self.with_category_zscore(join_small(joined, coupons, "coupon_id"))

    def visits_with_orders(self, orders: DataFrame) -> DataFrame:
        """The clean visits that ``orders`` name, with their device and channel.

        Few visits lead to an order, and a sort-merge join with the orders would sort all of them, which
        spills once a task's visits outgrow its memory.  Here the orders' visit ids are hashed and the
        visits only stream past.  What is left is stored, so that the join with the orders shuffles
        it anew and adaptive execution can still split a visit id that many orders share.
        """
        named = orders.select("session_id").where(F.col("session_id").isNotNull()).distinct()
        return self._keep(self.sessions.select("session_id", "device_id", "device", "channel")
                          .join(named.hint("shuffle_hash"), "session_id", "left_semi"))

    def with_category_zscore(self, orders: DataFrame) -> DataFrame:
        """Add ``order_value_zscore_by_category``: net amount standardised by its top
        category's statistics over all clean orders; 0 without a category, for a
        category of one order, or when the deviation is 0."""
        joined = join_small(orders, self.category_stats, "top_category", "left")
        z = F.when(F.col("_sd") > 0, (F.col("net_amount").cast("double") - F.col("_mean")) / F.col("_sd"))
        return joined.withColumn("order_value_zscore_by_category", F.coalesce(z, F.lit(0.0))).drop("_mean", "_sd")

    @cached_property
    def enriched(self) -> DataFrame:
        return self.enrich(self.orders)

    @cached_property
    def qty_p95(self):
        """Scalar subquery: 95th percentile of total quantity over orders with lines."""
        return exact_percentiles(self.item_rollup, [("qty_p95", "total_qty", QTY_OUTLIER_PERCENTILE)]) \
            .select("qty_p95").scalar()

    def signals_of(self, enriched: DataFrame) -> DataFrame:
        """The ten zero-or-one signals (and derived measures) for enriched orders."""
        e = enriched
        age = account_age_days("order_ts", "user_created_ts")
        out = e.select(
            "*",
            F.coalesce("refund_count", F.lit(0)).cast("long").alias("_refund_count"),
            F.coalesce("refund_amount", F.lit(0)).cast("decimal(28,2)").alias("_refund_amount"),
            F.coalesce("shipment_count", F.lit(0)).cast("long").alias("_shipment_count"),
            F.coalesce("rto_flag", F.lit(0)).cast("int").alias("_rto_flag"),
            city_tier("shipping_pincode").alias("shipping_city_tier"),
            discount_fraction("discount_amount", "gross_amount").alias("coupon_discount_pct"),
            age.alias("account_age_days"),
            F.hour("order_ts").alias("order_hour"),
            week_start("order_ts").alias("week_start"),
            high_discount("discount_amount", "gross_amount").alias("high_discount_flag"),
            flag(age <= NEW_USER_MAX_AGE_DAYS).alias("new_user_flag"),
            flag(F.col("payment_method") == "cod").alias("cod_flag"),
            late_night("order_ts").alias("late_night_order_flag"),
            flag(F.col("total_qty") > self.qty_p95).alias("qty_outlier_flag"),
            flag(F.col("coupon_variety") > MULTI_COUPON_MIN).alias("multi_coupon_user_flag"),
            flag(F.col("payment_fail_count_before_success") > PAYMENT_FAILURES_MIN).alias("payment_failure_flag"),
            flag(F.col("device_reuse_count") > DEVICE_REUSE_MIN).alias("device_reuse_flag"),
            flag(F.abs("order_value_zscore_by_category") > VALUE_ANOMALY_Z).alias("value_anomaly_flag"),
            flag(F.col("pincode_reuse_count") > PINCODE_REUSE_MIN).alias("pincode_reuse_flag"),
        )
        return (out.drop("refund_count", "refund_amount", "shipment_count", "rto_flag")
                .withColumnsRenamed({"_refund_count": "refund_count", "_refund_amount": "refund_amount",
                                     "_shipment_count": "shipment_count", "_rto_flag": "rto_flag"})
                .withColumn("refund_flag", flag(F.col("refund_count") > 0)))

    @cached_property
    def signals(self) -> DataFrame:
        """One row per clean order with its attributes and the ten zero-or-one signals."""
        return self._keep(self.signals_of(self.enriched))

    # ------------------------------------------------------------------- models
    @cached_property
    def score_quantiles(self) -> DataFrame:
        """One row: the percentile cut-offs used by scoring (exact, interpolated)."""
        scored = self.signals.select(MODEL_V2.score().alias("risk_score"))
        cut = quantile_cutoffs(scored, "risk_score").select(F.struct("score_p70", "score_p90")).scalar()
        p95 = exact_percentiles(self.item_rollup, [("qty_p95", "total_qty", QTY_OUTLIER_PERCENTILE)])
        return p95.select("qty_p95", cut["score_p70"].alias("score_p70"), cut["score_p90"].alias("score_p90"))

    @cached_property
    def risk_v2(self) -> DataFrame:
        scored = self.signals.withColumn("risk_score", MODEL_V2.score())
        banded = band_by_quantile(scored, "risk_score", "risk_band")
        return banded.withColumn("top_3_drivers", MODEL_V2.reasons())

    @cached_property
    def fact(self) -> DataFrame:
        """The order-level fact table: attributes, signals, both models and explanations."""
        v2 = self.risk_v2.withColumn("risk_score_v1", MODEL_V1.score())
        ranked = band_by_rank(v2, "risk_score_v1", rank_col="risk_rank", band_col="risk_band_v1")
        evidence = F.concat(
            F.lit("discount_pct="), decimal_text("coupon_discount_pct"),
            F.lit("; payment_failures="),
            F.coalesce("payment_fail_count_before_success", F.lit(0)).cast("long").cast("string"),
            F.lit("; device_reuse="), int_text_or_nan("device_reuse_count"),
            F.lit("; total_qty="), int_text_or_nan("total_qty"),
        )
        out = ranked.select(
            "*",
            MODEL_V1.reasons().alias("top_3_risk_reasons"),
            recommended_action("risk_band_v1").alias("recommended_action"),
            evidence.alias("evidence_fields"),
        )
        return self._keep(out.select(*FACT_COLUMNS))


FACT_COLUMNS = [
    # order
    "order_id", "user_id", "session_id", "order_ts", "week_start", "coupon_id", "gross_amount",
    "discount_amount", "net_amount", "shipping_pincode", "shipping_city_tier",
    # account and visit
    "user_created_ts", "home_pincode", "signup_channel", "account_age_days", "device_id",
    "session_device", "session_channel", "device_reuse_count",
    # coupon attributes
    "coupon_type", "discount_value", "max_discount", "min_cart_value", "new_user_only",
    "allowed_category", "start_date", "end_date",
    # lines, payments, outcomes
    "item_count", "total_qty", "top_category", "payment_fail_count_before_success", "payment_method",
    "refund_flag", "refund_count", "refund_amount", "shipment_count", "rto_flag",
    # derived measures
    "coupon_discount_pct", "order_hour", "pincode_reuse_count", "coupon_variety",
    "order_value_zscore_by_category",
    # signals
    "high_discount_flag", "new_user_flag", "cod_flag", "late_night_order_flag", "qty_outlier_flag",
    "multi_coupon_user_flag", "payment_failure_flag", "device_reuse_flag", "value_anomaly_flag",
    "pincode_reuse_flag",
    # model 1 and the review queue fields
    "risk_score_v1", "risk_rank", "risk_band_v1", "top_3_risk_reasons", "recommended_action",
    "evidence_fields",
    # model 2 (the final score and band)
    "risk_score", "risk_band", "top_3_drivers",
]

_LOCK = threading.Lock()
_WORKSPACES: dict[tuple[str, str], tuple[str, RiskWorkspace]] = {}


def workspace_for(spark: SparkSession, root: str, formats: dict[str, str] | None = None) -> RiskWorkspace:
    """The shared workspace for a folder of raw tables in this session.

    Reports over the same folder then reuse one persisted fact table instead of
    rebuilding it per report, until a file of the raw tables changes.
    """
    key, state = (session_key(spark), root.rstrip("/")), input_signature(spark, root, formats)
    with _LOCK:
        known, ws = _WORKSPACES.get(key, (None, None))
        if known != state or ws.spark is not spark:
            if ws is not None:
                ws.release()
            ws = RiskWorkspace.from_path(spark, root, formats)
            _WORKSPACES[key] = state, ws
        return ws


def forget_workspaces() -> None:
    """Unpersist and drop every shared workspace."""
    with _LOCK:
        for _, ws in _WORKSPACES.values():
            ws.release()
        _WORKSPACES.clear()
