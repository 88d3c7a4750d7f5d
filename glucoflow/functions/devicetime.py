"""Device date and time text -> TIMESTAMP_NTZ, with the reason a line is unreadable.

A date is ``M/D/YYYY`` (month and day with one or two digits) or ``YYYY-MM-DD``; a time is
``H:MM:SS`` (hour with one or two digits). Nothing else may be in the text (a leading space
makes it unreadable) and the result must be a real calendar time. One anchored regular expression
checks the shape of the whole text, and a cast reads it with the date in ISO order, so parsing never
depends on the session time zone and never raises on bad text. Every job parses each line, so the
fields are not cut and checked one by one, which took several times as long.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted spellings of the device date and time; unlike $, \z does not let a final newline through.
DATE = r"(?:[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2})"
CLOCK_TIME = r"(?:[01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def _iso_date(date_text: Column) -> Column:
    """A date text of either spelling as year, month and day."""
    month_day = F.substring_index(date_text, "/", 2)
    us = F.concat(F.substring_index(date_text, "/", -1), F.lit("-"), F.substring_index(month_day, "/", 1), F.lit("-"), F.substring_index(month_day, "/", -1))
    return F.when(date_text.contains("/"), us).otherwise(date_text)


def parse_device_date(date_text: Column) -> Column:
    """DATE of a device date text, null when unreadable or not a real date."""
    return F.when(date_text.rlike(rf"^{DATE}\z"), _iso_date(date_text).try_cast("date"))


def time_is_valid(time_text: Column) -> Column:
    return F.coalesce(time_text.rlike(rf"^{CLOCK_TIME}\z"), F.lit(False))


def parse_device_ts(date_text: Column, time_text: Column) -> Column:
    """TIMESTAMP_NTZ of a device date and time, null when either is unreadable."""
    shaped = F.concat(date_text, F.lit(" "), time_text).rlike(rf"^{DATE} {CLOCK_TIME}\z")
    return F.when(shaped, F.concat(_iso_date(date_text), F.lit(" "), time_text).try_cast("timestamp_ntz"))


def unreadable_reason(date_text: Column, time_text: Column) -> Column:
    """'date' if the date text is unreadable, else 'time' if the time is, else null."""
    return (
        F.when(parse_device_date(date_text).isNull(), F.lit("date"))
        .when(~time_is_valid(time_text), F.lit("time"))
    )


def nan_to_null(c: Column) -> Column:
    """NaN counts as missing everywhere in this library."""
    return F.when(~F.isnan(c), c)


EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 of a TIMESTAMP_NTZ (no time zone involved)."""
    return F.timestamp_diff("SECOND", F.expr(EPOCH_NTZ), ts)
