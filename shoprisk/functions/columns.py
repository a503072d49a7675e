"""Column expressions used by the cleaning, signal and report steps.

Everything here is a built-in Spark expression, so it runs inside whole-stage code
generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pincode prefixes of the four metro areas that make up city tier 1.
TIER1_PINCODE_PREFIXES = ("400", "110", "560", "600")
NO_COUPON = "NO_COUPON"
PLACEHOLDER_DEVICE = "00000000-0000-0000-0000-000000000000"
MICROS_PER_DAY = 86_400_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag(predicate: Column) -> Column:
    """1 when the predicate is true, 0 when it is false or null."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0))


def week_start(ts: str | Column) -> Column:
    """Monday (as a date) of the Monday-to-Sunday week holding ``ts``; null stays null."""
    d = F.to_date(col(ts))
    # dayofweek: Sunday = 1 ... Saturday = 7, so Monday is 0 days back, Sunday 6.
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def month_start(ts: str | Column) -> Column:
    return F.trunc(F.to_date(col(ts)), "month")


def city_tier(pincode: str | Column, prefixes: tuple[str, ...] = TIER1_PINCODE_PREFIXES) -> Column:
    """'Tier 1' for metro pincode prefixes, otherwise (null included) 'Tier 2/3'."""
    p = col(pincode)
    hit = F.lit(False)
    for prefix in prefixes:
        hit = hit | F.coalesce(p.startswith(prefix), F.lit(False))
    return F.when(hit, F.lit("Tier 1")).otherwise(F.lit("Tier 2/3"))


def discount_fraction(discount: str | Column, gross: str | Column) -> Column:
    """Discount as a fraction of gross (double); 0 when gross is 0 or either is null."""
    d, g = col(discount).cast("double"), col(gross).cast("double")
    return F.coalesce(F.when(g != 0, d / g), F.lit(0.0))


def high_discount(discount: str | Column, gross: str | Column, pct: int = 30) -> Column:
    """Discount of at least ``pct`` percent of gross, compared exactly on decimals."""
    d, g = col(discount), col(gross)
    return flag((d > 0) & (d * 100 >= g * pct))


def account_age_days(order_ts: str | Column, created_ts: str | Column) -> Column:
    """Whole days from sign-up to order, floored (negative before sign-up)."""
    micros = F.timestamp_diff("MICROSECOND", col(created_ts), col(order_ts))
    return ((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("long")


def late_night(ts: str | Column) -> Column:
    """Ordered from 23:00:00 to 05:59:59."""
    h = F.hour(col(ts))
    return flag((h >= 23) | (h <= 5))


def normalised_text(c: str | Column) -> Column:
    """Lower case with surrounding white space removed."""
    return F.regexp_replace(F.lower(col(c)), r"\A\s+|\s+\z", "")


CARRIER_TS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_carrier_ts(text: str | Column) -> Column:
    """Carrier time text to timestamp: 'YYYY-MM-DD HH:MM:SS' or 'YYYY-MM-DDTHH:MM:SS'
    with a valid date and time; anything else (other layouts, 'N/A', empty) is null."""
    t = col(text)
    ok = F.coalesce(t.rlike(CARRIER_TS_PATTERN), F.lit(False))
    return F.when(ok, F.regexp_replace(t, "T", " ").try_cast("timestamp_ntz"))


def decimal_text(x: str | Column, places: int = 2) -> Column:
    """A double rounded half-to-even to ``places`` decimals (scaled, then rounded to the
    nearest integer) and written as the shortest text with at least one decimal:
    0 -> '0.0', 0.125 -> '0.12', 1.5 -> '1.5'.  Null stays null."""
    scale = 10 ** places
    k = F.rint(col(x) * scale).cast("long")
    a = F.abs(k)
    whole = (a / F.lit(scale)).cast("long").cast("string")
    frac = F.lpad((a % scale).cast("string"), places, "0")
    frac = F.regexp_replace(frac, "0+$", "")
    frac = F.when(frac == "", F.lit("0")).otherwise(frac)
    sign = F.when(k < 0, F.lit("-")).otherwise(F.lit(""))
    return F.concat(sign, whole, F.lit("."), frac)


def int_text_or_nan(x: str | Column) -> Column:
    """Integer as text, 'nan' when null."""
    return F.coalesce(col(x).cast("long").cast("string"), F.lit("nan"))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, null when the denominator is 0 or null."""
    return F.try_divide(num.cast("double"), F.when(den != 0, den.cast("double")))


def money_sum(c: str | Column) -> Column:
    """Sum of a money column that is 0.00 (not null) over no rows, as decimal(28,2)."""
    return F.coalesce(F.sum(col(c)), F.lit(0)).cast("decimal(28,2)")
