"""Shared-device rings: accounts linked, directly or through others, by a device.

The placeholder device id sent by privacy-restricted devices would link almost every
account, so it links nobody.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import PLACEHOLDER_DEVICE, money_sum
from ..operators.graph import connected_components
from .kpis import with_outcomes
from .workspace import workspace_for

MIN_EXPOSED_RING = 4


def device_rings_of(users: DataFrame, sessions: DataFrame) -> DataFrame:
    """(user_id, ring_id, ring_size) for accounts in a ring of two or more accounts."""
    edges = (users.select("user_id", "device_id").unionByName(sessions.select("user_id", "device_id"))
             .where(F.col("user_id").isNotNull() & F.col("device_id").isNotNull()
                    & (F.col("device_id") != PLACEHOLDER_DEVICE)))
    comp = connected_components(edges, "user_id", "device_id")
    sizes = comp.groupBy("component").agg(F.count("*").alias("ring_size"))
    return (comp.join(sizes, "component").where(F.col("ring_size") >= 2)
            .select("user_id", F.col("component").alias("ring_id"), "ring_size"))


def shared_device_rings(spark: SparkSession, root: str) -> DataFrame:
    """Accounts grouped into rings through shared devices."""
    ws = workspace_for(spark, root)
    return device_rings_of(ws.users, ws.sessions)


def ring_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Per ring of four or more accounts: orders, value, bad outcomes, loss, High band."""
    ws = workspace_for(spark, root)
    rings = device_rings_of(ws.users, ws.sessions).where(F.col("ring_size") >= MIN_EXPOSED_RING)
    f = with_outcomes(ws.fact).select("user_id", "order_id", "net_amount", "is_bad", "order_loss", "risk_band")
    j = rings.join(f, "user_id", "left")
    return (j.groupBy("ring_id", "ring_size")
            .agg(F.count("order_id").alias("orders"),
                 money_sum("net_amount").alias("net_amount"),
                 F.coalesce(F.sum("is_bad"), F.lit(0)).cast("long").alias("bad_orders"),
                 money_sum("order_loss").alias("loss"),
                 F.count_if(F.col("risk_band") == "High").alias("high_band_orders"))
            .orderBy(F.desc("loss"), F.asc("ring_id")))
