"""Sketch-based versions of counts and cut-offs for very large inputs.

* distinct counts per group use HyperLogLog sketches that list their values while these are
  few: small groups (the reuse flag fires above three accounts) are counted exactly and take
  a few bytes, large ones have a relative standard deviation of 1.6%;
* distinct counts over few groups use ``approx_count_distinct`` with one of 1%;
* percentiles use the Greenwald-Khanna sketch (``percentile_approx``) with a rank
  error of at most 1/accuracy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import week_start
from ..operators.scoring import MODEL_V2
from .workspace import QTY_OUTLIER_PERCENTILE, workspace_for

HLL_RSD = 0.01
SKETCH_SIZE = 12  # log2 of the number of registers of a full sketch
PERCENTILE_ACCURACY = 10_000


def approx_distinct_per_group(df: DataFrame, group: str, value: str, out: str, size: int = SKETCH_SIZE) -> DataFrame:
    """Estimated distinct non-null ``value`` per non-null ``group``, in one aggregation."""
    sketch = F.hll_sketch_agg(value, F.lit(size))
    estimate = F.round(F.hll_sketch_estimate(sketch)).cast("long")
    return df.where(F.col(group).isNotNull()).groupBy(group).agg(F.coalesce(estimate, F.lit(0)).alias(out))


def approx_device_reuse(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct accounts per device (exact for small counts)."""
    return approx_distinct_per_group(workspace_for(spark, root).sessions, "device_id", "user_id",
                                     "approx_reuse_count")


def approx_score_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based quantity p95 and second-model score p70 / p90."""
    ws = workspace_for(spark, root)
    qty = ws.item_rollup.agg(F.percentile_approx(F.col("total_qty").cast("double"), QTY_OUTLIER_PERCENTILE,
                                                 PERCENTILE_ACCURACY).alias("qty_p95"))
    score = ws.signals.select(MODEL_V2.score().cast("double").alias("s")).agg(
        F.percentile_approx("s", [0.7, 0.9], PERCENTILE_ACCURACY).alias("q"))
    return qty.select("qty_p95", score.select(F.col("q")[0]).scalar().alias("score_p70"),
                      score.select(F.col("q")[1]).scalar().alias("score_p90"))


def approx_weekly_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Per order week: orders and the estimated number of distinct ordering accounts."""
    o = workspace_for(spark, root).orders.where(F.col("order_ts").isNotNull())
    weekly = o.groupBy(week_start("order_ts").alias("week_start")).agg(
        F.count("*").alias("orders"), F.approx_count_distinct("user_id", HLL_RSD).alias("_est"))
    return weekly.select("week_start", "orders",
                         F.least(F.col("_est"), F.col("orders")).cast("long").alias("approx_active_users"))
