"""Risk models as data: a list of (signal, weight, label) rules plus a banding method.

Both models share one code path; only their rule lists and banding differ:

* model 1 scores nine signals and bands by rank: the top 20% of orders (by score, then
  order time, then order id) are High, the next 30% Medium;
* model 2 scores ten signals and bands by score percentiles: at or above the 90th
  percentile High, at or above the 70th Medium.

Reason texts list the first three fired signals in the model's label order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .stats import global_rank

SIGNALS = (
    "high_discount_flag", "new_user_flag", "cod_flag", "late_night_order_flag", "qty_outlier_flag",
    "multi_coupon_user_flag", "payment_failure_flag", "device_reuse_flag", "value_anomaly_flag",
    "pincode_reuse_flag",
)


@dataclass(frozen=True)
class RiskModel:
    name: str
    weights: dict[str, int]
    labels: tuple[tuple[str, str], ...]  # (signal, label) in the order reasons are listed

    def score(self) -> Column:
        total = F.lit(0)
        for signal, weight in self.weights.items():
            total = total + F.col(signal) * F.lit(weight)
        return total.cast("int")

    def reasons(self, limit: int = 3) -> Column:
        fired = F.array(*[F.when(F.col(signal) == 1, F.lit(label)) for signal, label in self.labels])
        return F.array_join(F.slice(F.array_compact(fired), 1, limit), ", ")

    @property
    def max_score(self) -> int:
        return sum(self.weights.values())


# First model: signal weights, and reason labels in the order they are listed.
MODEL_V1 = RiskModel(
    name="v1",
    weights={
        "high_discount_flag": 15, "new_user_flag": 10, "cod_flag": 10, "late_night_order_flag": 5,
        "qty_outlier_flag": 10, "multi_coupon_user_flag": 10, "payment_failure_flag": 20,
        "device_reuse_flag": 15, "value_anomaly_flag": 15,
    },
    labels=(
        ("high_discount_flag", "High discount usage"),
        ("new_user_flag", "New user account"),
        ("cod_flag", "Cash on delivery order"),
        ("late_night_order_flag", "Late night order"),
        ("qty_outlier_flag", "Unusual quantity"),
        ("multi_coupon_user_flag", "Multiple coupon usage"),
        ("payment_failure_flag", "Multiple payment failures"),
        ("device_reuse_flag", "Device reused across users"),
        ("value_anomaly_flag", "Order value anomaly"),
    ),
)

# Second model: signal weights, and driver labels in the order they are listed
# (four signals carry weight but have no label).
MODEL_V2 = RiskModel(
    name="v2",
    weights={
        "high_discount_flag": 15, "new_user_flag": 10, "cod_flag": 10, "late_night_order_flag": 5,
        "qty_outlier_flag": 5, "multi_coupon_user_flag": 5, "payment_failure_flag": 20,
        "device_reuse_flag": 15, "value_anomaly_flag": 15, "pincode_reuse_flag": 5,
    },
    labels=(
        ("payment_failure_flag", "Multiple payment failures"),
        ("device_reuse_flag", "Device reuse"),
        ("high_discount_flag", "High discount"),
        ("value_anomaly_flag", "Order value anomaly"),
        ("new_user_flag", "New user"),
        ("cod_flag", "COD"),
    ),
)

# Band cut-offs: share of ranked orders for model 1, score percentiles for model 2.
RANK_HIGH, RANK_MEDIUM = (8, 10), (5, 10)
QUANTILE_HIGH, QUANTILE_MEDIUM = 0.9, 0.7

# Action per band for the review queue.
ACTIONS = {"High": "Hold for manual review", "Medium": "Call verification", "Low": "Auto process"}


def recommended_action(band: str | Column) -> Column:
    b = F.col(band) if isinstance(band, str) else band
    return (F.when(b == "High", F.lit(ACTIONS["High"]))
            .when(b == "Medium", F.lit(ACTIONS["Medium"]))
            .otherwise(F.lit(ACTIONS["Low"])))


def band_by_rank(signals: DataFrame, score: str, ts: str = "order_ts", key: str = "order_id",
                 rank_col: str = "risk_rank", band_col: str = "risk_band") -> DataFrame:
    """Rank all rows ascending by (score, time with nulls last, key) and band by the
    rank's share of the row count: exact integer comparisons, no float cut-offs.
    ``key`` must be unique; only (key, score, time) go through the global sort."""
    narrow = signals.select(key, score, ts)
    ranked = global_rank(narrow, [F.col(score).asc(), F.col(ts).asc_nulls_last(), F.col(key).asc()], rank_col,
                         total_col="_n")
    r, n = F.col(rank_col), F.col("_n")
    band = (F.when(r * RANK_HIGH[1] >= n * RANK_HIGH[0], F.lit("High"))
            .when(r * RANK_MEDIUM[1] >= n * RANK_MEDIUM[0], F.lit("Medium"))
            .otherwise(F.lit("Low")))
    return signals.join(ranked.select(key, rank_col, band.alias(band_col)), key, "left")


def quantile_cutoffs(scored: DataFrame, score: str) -> DataFrame:
    """One row (score_p70, score_p90): both percentiles from a single aggregate pass."""
    q = scored.agg(F.percentile(F.col(score).cast("double"), [QUANTILE_MEDIUM, QUANTILE_HIGH]).alias("q"))
    return q.select(F.col("q")[0].alias("score_p70"), F.col("q")[1].alias("score_p90"))


def band_by_quantile(scored: DataFrame, score: str, band_col: str = "risk_band",
                     cutoffs: DataFrame | None = None) -> DataFrame:
    """Band by the score's own 90th/70th percentiles over all rows (equal scores share a
    band; if every score is equal all rows are High)."""
    q = cutoffs if cutoffs is not None else quantile_cutoffs(scored, score)
    cut = q.select(F.struct("score_p70", "score_p90")).scalar()
    s = F.col(score)
    band = (F.when(s >= cut["score_p90"], F.lit("High"))
            .when(s >= cut["score_p70"], F.lit("Medium")).otherwise(F.lit("Low")))
    return scored.withColumn(band_col, band)
