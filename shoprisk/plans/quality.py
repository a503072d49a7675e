"""Data-quality checks on the raw tables: shapes, nulls, copies, dangling references
and a quarantine for orders that break basic rules.

All checks are single aggregations (or anti-joins followed by an aggregation) per
table, unioned into one small report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.stats import join_small
from ..sources.readers import read_table
from ..sources.schemas import RAW_TABLES
from ..sources.sinks import job_output_root, publish_tables, read_published


def _raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def raw_table_shapes(spark: SparkSession, root: str) -> DataFrame:
    """Rows and declared columns of each raw table, read with its declared schema
    (a missing required column fails the read)."""
    return _union([
        _raw(spark, root, name).agg(F.count("*").alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows", F.lit(len(spec.columns)).cast("int").alias("n_cols"))
        for name, spec in RAW_TABLES.items()])


def raw_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Null count of every column of every raw table (one aggregate per table)."""
    parts = []
    for name, spec in RAW_TABLES.items():
        df = _raw(spark, root, name)
        one = df.agg(F.count("*").alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in spec.columns])
        rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_null")) for c in spec.columns])
        parts.append(one.select(F.lit(name).alias("table_name"), F.col("_rows").alias("n_rows"),
                                F.inline(rows))
                     .select("table_name", "column_name", "n_null", "n_rows"))
    return _union(parts)


DUPLICATE_KEYS = {name: (spec.columns[0],) for name, spec in RAW_TABLES.items()}
DUPLICATE_KEYS["order_items"] = ("order_id", "line_no")


def duplicate_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per raw table: rows, distinct rows, exact copies, keys and keys whose rows
    disagree.  One pass per table: rows are counted per distinct row, then per key."""
    parts = []
    for name in RAW_TABLES:
        df = _raw(spark, root, name)
        keys = list(DUPLICATE_KEYS[name])
        per_row = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
        per_key = per_row.groupBy(*keys).agg(F.sum("_copies").alias("_rows"), F.count("*").alias("_versions"))
        key_present = F.lit(True)
        for k in keys:
            key_present = key_present & F.col(k).isNotNull()
        one = per_key.agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("n_rows"),
            F.coalesce(F.sum("_versions"), F.lit(0)).cast("long").alias("n_distinct_rows"),
            F.count_if(key_present).alias("n_keys"),
            F.count_if(key_present & (F.col("_versions") >= 2)).alias("n_conflicting_keys"))
        parts.append(one.select(F.lit(name).alias("table_name"), "n_rows", "n_distinct_rows",
                                (F.col("n_rows") - F.col("n_distinct_rows")).alias("n_exact_copies"),
                                "n_keys", "n_conflicting_keys"))
    return _union(parts)


# Reference checks: (name, source table, reference column, target table, target key).
REFERENCE_CHECKS = (
    ("shop_orders.user_id->users", "shop_orders", "user_id", "users", "user_id"),
    ("shop_orders.session_id->sessions", "shop_orders", "session_id", "sessions", "session_id"),
    ("sessions.user_id->users", "sessions", "user_id", "users", "user_id"),
    ("order_items.order_id->shop_orders", "order_items", "order_id", "shop_orders", "order_id"),
    ("order_items.product_id->products", "order_items", "product_id", "products", "product_id"),
    ("payments.order_id->shop_orders", "payments", "order_id", "shop_orders", "order_id"),
    ("shipments.order_id->shop_orders", "shipments", "order_id", "shop_orders", "order_id"),
    ("refunds.order_id->shop_orders", "refunds", "order_id", "shop_orders", "order_id"),
)


def dangling_reference_check(spark: SparkSession, root: str) -> DataFrame:
    """Per reference: stored rows whose non-null reference matches no target row, and
    rows with a null reference (one pass over each source table)."""
    parts = []
    for check, src, col, dst, key in REFERENCE_CHECKS:
        s = _raw(spark, root, src).select(F.col(col).alias("_ref"))
        t = (_raw(spark, root, dst).select(F.col(key).alias("_ref")).where(F.col("_ref").isNotNull()).distinct()
             .withColumn("_found", F.lit(True)))
        j = s.join(t, "_ref", "left")
        parts.append(j.agg(F.count_if(F.col("_ref").isNotNull() & F.col("_found").isNull()).alias("n_rows"),
                           F.count_if(F.col("_ref").isNull()).alias("n_null"))
                     .select(F.lit(check).alias("check_name"), "n_rows", "n_null"))
    return _union(parts)


# Order rules in the order reasons are listed.
ORDER_RULES = ("missing_order_ts", "missing_session", "net_mismatch", "discount_above_gross", "unknown_user",
               "bad_pincode", "unknown_coupon", "conflicting_versions")


def order_rule_flags(orders: DataFrame, users: DataFrame, coupons: DataFrame) -> DataFrame:
    """Raw order rows with one boolean column per rule (true = broken)."""
    known_users = users.select("user_id").where(F.col("user_id").isNotNull()).distinct() \
        .withColumn("_known_user", F.lit(True))
    known_coupons = coupons.select("coupon_id").where(F.col("coupon_id").isNotNull()).distinct() \
        .withColumn("_known_coupon", F.lit(True))
    versions = (orders.drop("_pos").distinct().groupBy("order_id").agg(F.count("*").alias("_versions")))
    j = join_small(orders.join(known_users, "user_id", "left").join(versions, "order_id", "left"), known_coupons, "coupon_id")
    discount = F.coalesce(F.col("discount_amount"), F.lit(0))
    rules: dict[str, Column] = {
        "missing_order_ts": F.col("order_ts").isNull(),
        "missing_session": F.col("session_id").isNull(),
        "net_mismatch": F.coalesce(F.col("net_amount") != F.col("gross_amount") - discount, F.lit(True)),
        "discount_above_gross": F.coalesce(F.col("discount_amount") > F.col("gross_amount"), F.lit(False)),
        "unknown_user": F.col("_known_user").isNull(),
        "bad_pincode": ~F.coalesce(F.col("shipping_pincode").rlike(r"\A[0-9]{6}\z"), F.lit(False)),
        "unknown_coupon": F.col("coupon_id").isNotNull() & F.col("_known_coupon").isNull(),
        "conflicting_versions": F.col("_versions") > 1,
    }
    return j.withColumns({f"rule_{r}": rules[r] for r in ORDER_RULES}).drop("_known_user", "_known_coupon",
                                                                             "_versions")


def orders_quarantine_of(orders: DataFrame, users: DataFrame, coupons: DataFrame) -> DataFrame:
    """One row per order id with any rule broken: the broken rules (in rule order) and
    the order's stored row count."""
    flagged = order_rule_flags(orders, users, coupons)
    per = flagged.groupBy("order_id").agg(
        F.count("*").alias("n_rows"), *[F.max(f"rule_{r}").alias(r) for r in ORDER_RULES])
    reasons = F.array_compact(F.array(*[F.when(F.col(r), F.lit(r)) for r in ORDER_RULES]))
    return per.select("order_id", reasons.alias("reasons"), "n_rows").where(F.size("reasons") > 0)


def split_orders(orders: DataFrame, users: DataFrame, coupons: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows of orders that pass every rule, unchanged; quarantine report)."""
    q = orders_quarantine_of(orders, users, coupons)
    passed = orders.join(q.select("order_id"), "order_id", "left_anti")
    return passed, q


def run_order_validation(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    """Check raw orders and publish, together, the rows that pass (unchanged) and the
    quarantine report; returns the commit records (output_table, n_rows)."""
    orders = _raw(spark, root, "shop_orders")
    passed, quarantine = split_orders(orders, _raw(spark, root, "users"), _raw(spark, root, "coupons"))
    commit = publish_tables(spark, {"orders_passed": passed, "orders_quarantine": quarantine}, out_root)
    return commit.select("output_table", "n_rows")


def validate_orders_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Orders set aside because a stored row breaks a basic rule.  They and the orders that
    pass are published as two tables; this is the first one."""
    out_root = job_output_root(spark, "order_validation", root.rstrip("/"))
    run_order_validation(spark, root, out_root)
    return read_published(spark, out_root, "orders_quarantine")
