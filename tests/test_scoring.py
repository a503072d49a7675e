"""Both risk models on rows built here: weights, reasons, rank and quantile bands."""

import datetime as dt

from pyspark.sql import functions as F

from shoprisk.operators.scoring import (MODEL_V1, MODEL_V2, SIGNALS, band_by_quantile, band_by_rank,
                                        recommended_action)
from shoprisk.operators.stats import exact_percentiles


def _signals(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{s} int" for s in SIGNALS))


def test_all_signals_fire(spark):
    df = _signals(spark, [tuple([1] * len(SIGNALS))])
    r = df.select(MODEL_V1.score().alias("v1"), MODEL_V2.score().alias("v2"),
                  MODEL_V1.reasons().alias("r1"), MODEL_V2.reasons().alias("r2")).first()
    assert (r.v1, r.v2) == (110, 105)
    assert r.r1 == "High discount usage, New user account, Cash on delivery order"
    assert r.r2 == "Multiple payment failures, Device reuse, High discount"
    assert MODEL_V1.max_score == 110 and MODEL_V2.max_score == 105


def test_only_late_night_has_no_driver_label(spark):
    row = [0] * len(SIGNALS)
    row[SIGNALS.index("late_night_order_flag")] = 1
    r = _signals(spark, [tuple(row)]).select(MODEL_V2.reasons().alias("r"), MODEL_V2.score().alias("s")).first()
    assert r.r == "" and r.s == 5


def test_rank_bands_ten_orders(spark):
    base = dt.datetime(2025, 8, 4)
    rows = [(i, 0, base + dt.timedelta(hours=i)) for i in range(10)]
    df = spark.createDataFrame(rows, "order_id bigint, s int, order_ts timestamp_ntz")
    out = band_by_rank(df, "s").orderBy("risk_rank").collect()
    assert [r.risk_rank for r in out] == list(range(1, 11))
    assert [r.risk_band for r in out] == ["Low"] * 4 + ["Medium"] * 3 + ["High"] * 3


def test_rank_ties_broken_by_time_nulls_last_then_id(spark):
    base = dt.datetime(2025, 8, 4)
    rows = [(3, 5, None), (1, 5, base), (2, 5, base), (4, 0, base + dt.timedelta(days=1))]
    df = spark.createDataFrame(rows, "order_id bigint, s int, order_ts timestamp_ntz")
    out = {r.order_id: r.risk_rank for r in band_by_rank(df, "s").collect()}
    assert out == {4: 1, 1: 2, 2: 3, 3: 4}


def test_quantile_bands(spark):
    scores = [0, 0, 0, 0, 0, 5, 10, 15, 20, 40]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(scores)], "order_id bigint, risk_score int")
    q = exact_percentiles(df, [("p70", "risk_score", 0.7), ("p90", "risk_score", 0.9)]).first()
    assert abs(q.p70 - 11.5) < 1e-9 and abs(q.p90 - 22.0) < 1e-9
    bands = [r.risk_band for r in band_by_quantile(df, "risk_score").collect()]
    assert bands.count("Low") == 7 and bands.count("Medium") == 2 and bands.count("High") == 1


def test_constant_scores_are_all_high(spark):
    df = spark.createDataFrame([(i, 0) for i in range(5)], "order_id bigint, risk_score int")
    assert {r.risk_band for r in band_by_quantile(df, "risk_score").collect()} == {"High"}


def test_quantity_p95(spark):
    df = spark.createDataFrame([(q,) for q in range(1, 21)], "total_qty bigint")
    assert abs(exact_percentiles(df, [("p", "total_qty", 0.95)]).first().p - 19.05) < 1e-9


def test_actions(spark):
    df = spark.createDataFrame([("High",), ("Medium",), ("Low",)], "b string")
    assert [r[0] for r in df.select(recommended_action(F.col("b"))).collect()] == [
        "Hold for manual review", "Call verification", "Auto process"]
