"""Column-level expressions (signals, time buckets, formatting)."""

from .columns import (NO_COUPON, PLACEHOLDER_DEVICE, TIER1_PINCODE_PREFIXES, account_age_days, city_tier,
                      decimal_text, discount_fraction, flag, high_discount, int_text_or_nan, late_night,
                      money_sum, month_start, normalised_text, parse_carrier_ts, safe_ratio, week_start)

__all__ = ["NO_COUPON", "PLACEHOLDER_DEVICE", "TIER1_PINCODE_PREFIXES", "account_age_days", "city_tier",
           "decimal_text", "discount_fraction", "flag", "high_discount", "int_text_or_nan", "late_night",
           "money_sum", "month_start", "normalised_text", "parse_carrier_ts", "safe_ratio", "week_start"]
