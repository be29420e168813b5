"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from built-in Spark
functions, so the expressions stay inside whole-stage code generation.
"""

from turnstile.functions.money import clean_money_col, money_text_rest
from turnstile.functions.text import (
    blank_to_null_col,
    canonical_state_col,
    normalize_code_col,
    trim_spaces,
    upper_trim,
    yes_no_col,
)
from turnstile.functions.clock import clock_seconds, clock_hour, minutes_between
from turnstile.functions.ratio import rounded_ratio, rounded_mean, ratio_pct
from turnstile.functions.bins import wait_bin_col, value_tier_col
from turnstile.functions.dates import date_key_col, day_name_col, season_col, weekday_order_col

__all__ = [
    "clean_money_col",
    "money_text_rest",
    "blank_to_null_col",
    "canonical_state_col",
    "normalize_code_col",
    "trim_spaces",
    "upper_trim",
    "yes_no_col",
    "clock_seconds",
    "clock_hour",
    "minutes_between",
    "rounded_ratio",
    "rounded_mean",
    "ratio_pct",
    "wait_bin_col",
    "value_tier_col",
    "date_key_col",
    "day_name_col",
    "season_col",
    "weekday_order_col",
]
