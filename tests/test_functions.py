"""Boundary cases of the column expressions, on rows built here."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shoprisk.functions import columns as C


def _one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_high_discount_is_exact_on_decimals(spark):
    rows = [(Decimal("30.00"), Decimal("100.00")), (Decimal("29.99"), Decimal("100.00")),
            (Decimal("0.00"), Decimal("0.00")), (Decimal("5.00"), Decimal("0.00")),
            (Decimal("3000.03"), Decimal("10000.10"))]
    got = _one(spark, rows, "d decimal(18,2), g decimal(18,2)", C.high_discount("d", "g"))
    assert got == [1, 0, 0, 1, 1]


def test_discount_fraction_zero_gross(spark):
    got = _one(spark, [(Decimal("5.00"), Decimal("0.00")), (Decimal("1.00"), Decimal("8.00"))],
               "d decimal(18,2), g decimal(18,2)", C.discount_fraction("d", "g"))
    assert got == [0.0, 0.125]


def test_account_age_floors_and_new_user(spark):
    created = dt.datetime(2025, 8, 1, 12, 0, 0)
    orders = [created + dt.timedelta(days=7, hours=23), created + dt.timedelta(days=8),
              created - dt.timedelta(hours=1), None]
    rows = [(o, created) for o in orders]
    df = spark.createDataFrame(rows, "o timestamp_ntz, c timestamp_ntz")
    got = df.select(C.account_age_days("o", "c").alias("a")).select(
        "a", C.flag(F.col("a") <= 7).alias("f")).collect()
    assert [(r.a, r.f) for r in got] == [(7, 1), (8, 0), (-1, 1), (None, 0)]


def test_late_night_edges(spark):
    day = dt.datetime(2025, 9, 1)
    times = [day.replace(hour=22, minute=59, second=59), day.replace(hour=23), day.replace(hour=5, minute=59,
             second=59), day.replace(hour=6), None]
    got = _one(spark, [(t,) for t in times], "t timestamp_ntz", C.late_night("t"))
    assert got == [0, 1, 1, 0, 0]


def test_week_start_is_monday(spark):
    got = _one(spark, [(dt.datetime(2025, 8, 3, 10),), (dt.datetime(2025, 8, 4, 0),), (None,)],
               "t timestamp_ntz", C.week_start("t"))
    assert got == [dt.date(2025, 7, 28), dt.date(2025, 8, 4), None]


def test_city_tier(spark):
    got = _one(spark, [("400001",), ("401001",), (None,), ("110020.0",)], "p string", C.city_tier("p"))
    assert got == ["Tier 1", "Tier 2/3", "Tier 2/3", "Tier 1"]


def test_decimal_text_shortest_with_one_decimal(spark):
    vals = [0.0, 0.125, 0.1, 0.3, 1.5, 0.575, 0.12345, 2.0, None]
    got = _one(spark, [(v,) for v in vals], "x double", C.decimal_text("x"))
    assert got == ["0.0", "0.12", "0.1", "0.3", "1.5", "0.57", "0.12", "2.0", None]


def test_int_text_or_nan(spark):
    assert _one(spark, [(3,), (None,)], "x bigint", C.int_text_or_nan("x")) == ["3", "nan"]


def test_carrier_time_parsing(spark):
    texts = ["2025-08-05 08:49:11", "2025-09-24T03:48:35", "28/10/2025 06:31", "N/A", "", None,
             "2025-02-30 10:00:00", " 2025-08-05 08:49:11"]
    got = _one(spark, [(t,) for t in texts], "t string", C.parse_carrier_ts("t"))
    assert got == [dt.datetime(2025, 8, 5, 8, 49, 11), dt.datetime(2025, 9, 24, 3, 48, 35), None, None, None,
                   None, None, None]


def test_safe_ratio_null_on_zero(spark):
    got = _one(spark, [(1, 0), (1, 4), (None, 2)], "a bigint, b bigint", C.safe_ratio(F.col("a"), F.col("b")))
    assert got == [None, 0.25, None]


def test_decimal_text_agrees_with_shortest_repr(spark):
    import random

    import numpy as np
    rnd = random.Random(11)
    values = [rnd.uniform(0, 5) for _ in range(3000)] + [k / 1000 for k in range(0, 2000)] + \
        [rnd.uniform(-3, 0) for _ in range(500)]
    got = _one(spark, [(v,) for v in values], "x double", C.decimal_text("x"))
    want = [repr(float(np.rint(v * 100) / 100)) for v in values]
    want = ["0.0" if w == "-0.0" else w for w in want]
    mismatches = [(v, g, w) for v, g, w in zip(values, got, want) if g != w]
    assert not mismatches, mismatches[:5]
