"""Glucose bands and parts of the day used by time-in-range reporting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six overlapping glucose bands, in report order, as (name, lower, upper) in mg/dL.
# A bound is inclusive when it is a number here and the other end is also set;
# ">" / "<" bands are open: above_180 is > 180, below_70 is < 70.
BANDS = (
    ("above_180", ">", 180),
    ("above_250", ">", 250),
    ("in_70_180", "between", (70, 180)),
    ("in_70_150", "between", (70, 150)),
    ("below_70", "<", 70),
    ("below_54", "<", 54),
)
BAND_NAMES = tuple(b[0] for b in BANDS)

# Parts of the day in report order; night is 00:00:00-05:59:59, day the rest, whole both.
DAY_PARTS = ("night", "day", "whole")
DAY_START_HOUR = 6

# Alarm text that marks the pump's switch from manual to automatic mode (exact match).
AUTO_MODE_MARKER = "AUTO MODE ACTIVE PLGM OFF"

# Nominal sensor readings per day (one every five minutes).
READINGS_PER_DAY = 288

# A kept day has between these many readings, both included.
MIN_DAY_ROWS = 263
MAX_DAY_ROWS = 288


def band_flag(value: Column, op: str, bound) -> Column:
    """Boolean band membership; a null value is in no band."""
    if op == ">":
        flag = value > F.lit(bound)
    elif op == "<":
        flag = value < F.lit(bound)
    else:
        lo, hi = bound
        flag = (value >= F.lit(lo)) & (value <= F.lit(hi))
    return F.coalesce(flag, F.lit(False))


def band_columns(value: Column) -> list[Column]:
    return [band_flag(value, op, bound).alias(name) for name, op, bound in BANDS]


def day_part(ts: Column, day_start_hour: int = DAY_START_HOUR) -> Column:
    return F.when(F.hour(ts) < day_start_hour, F.lit("night")).otherwise(F.lit("day"))
