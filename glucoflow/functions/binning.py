"""Fixed-width bins and dose rounding used by carbohydrate labels and dose rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Width of carbohydrate bins (grams) and glucose bins (mg/dL).
CARB_BIN_WIDTH = 20
GLUCOSE_BIN_WIDTH = 20


def fixed_width_bin(x: Column, origin: Column, width: float) -> Column:
    """Bins from 1, closed on the right: max(1, ceil((x - origin) / width)); null stays null."""
    return F.when(x.isNotNull() & origin.isNotNull(),
                  F.greatest(F.lit(1), F.ceil((x - origin) / F.lit(float(width)))).cast("long"))


def bin_count(lo: Column, hi: Column, width: float) -> Column:
    """Number of bins spanning [lo, hi]: max(1, ceil((hi - lo) / width))."""
    return F.when(lo.isNotNull(), F.greatest(F.lit(1), F.ceil((hi - lo) / F.lit(float(width)))).cast("long"))


def round_dose(bolus: Column, half: str = "up") -> Column:
    """Dose to a whole unit; ``half='up'`` sends halves away from zero, ``'even'`` to the even unit."""
    if half == "up":
        return F.round(bolus, 0).cast("long")
    if half == "even":
        return F.bround(bolus, 0).cast("long")
    raise ValueError(f"half must be 'up' or 'even', not {half!r}")
