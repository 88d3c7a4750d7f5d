"""Time in range: how much of the time glucose spends in six bands, by pump mode and part of day.

The pipeline is: find each patient's switch to automatic mode, count readings per day, drop
days with too few or too many readings and the switch day, interpolate the kept readings by
position, label each with mode, part of day and bands, count per day, then per mode. Counting
is two-level (per day, then per mode), so the large step is a map-side-combined aggregation
and the per-mode step only sees one row per patient-day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glucoflow.functions.bands import (
    AUTO_MODE_MARKER, BAND_NAMES, BANDS, DAY_PARTS, MAX_DAY_ROWS, MIN_DAY_ROWS, READINGS_PER_DAY,
    band_columns, day_part,
)
from glucoflow.operators.series import chunk_spans, fill_chunks

MODES = ("manual", "auto")


def mode_switch_times(events: DataFrame, patients: DataFrame | None = None, marker: str = AUTO_MODE_MARKER) -> DataFrame:
    """Per patient, the earliest marker time (switch_ts) and the number of markers.

    With ``patients`` there is one row per listed patient (switch_ts null, n_markers 0 when none);
    otherwise one row per patient with at least one marker.
    """
    marks = (events.where(F.col("alarm") == F.lit(marker))
             .groupBy("patient_id").agg(F.min("ts").alias("switch_ts"), F.count(F.lit(1)).alias("n_markers")))
    if patients is None:
        return marks
    return (patients.select("patient_id").join(marks, "patient_id", "left")
            .select("patient_id", "switch_ts", F.coalesce("n_markers", F.lit(0)).cast("long").alias("n_markers")))


def daily_row_counts(readings: DataFrame) -> DataFrame:
    """Readings per patient and calendar day, with and without glucose."""
    day = F.col("cal_day") if "cal_day" in readings.columns else F.to_date("ts").alias("cal_day")
    return (readings.groupBy("patient_id", day)
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count("glucose").alias("n_glucose")))


def invalid_days(daily: DataFrame, switches: DataFrame, lo: int = MIN_DAY_ROWS, hi: int = MAX_DAY_ROWS,
                 drop_switch_day: bool = True) -> DataFrame:
    """Patient-days left out of time in range: 'short', 'long', or the 'switch' day."""
    sw = switches.select("patient_id", F.to_date("switch_ts").alias("_switch_day"))
    reason = (F.when(F.col("n_rows") < lo, F.lit("short"))
              .when(F.col("n_rows") > hi, F.lit("long")))
    if drop_switch_day:
        reason = reason.when(F.col("cal_day") == F.col("_switch_day"), F.lit("switch"))
    return (daily.join(sw, "patient_id", "left").withColumn("reason", reason)
            .where(F.col("reason").isNotNull()).select("patient_id", "cal_day", "n_rows", "reason"))


DAY = ("patient_id", "cal_day", "place", "glucose")  # of placed readings: key, chunk, order in the chunk, value


def interpolate_readings(placed: DataFrame) -> DataFrame:
    """Readings numbered by ``seq``, with glucose filled linearly by that position; adds ``filled``.

    ``placed`` has a ``cal_day`` and the ``place`` of each reading in it (``exports.placed_readings``).
    """
    out = fill_chunks(placed, chunk_spans(placed, *DAY), *DAY, out="_g")
    return out.select("patient_id", "cal_day", (F.col("offset") + F.col("place")).alias("seq"), "ts", F.col("_g").alias("glucose"),
                      (F.col("glucose").isNull() & F.col("_g").isNotNull()).alias("filled"))


def classify_readings(placed: DataFrame, switches: DataFrame) -> DataFrame:
    """Kept readings labelled with mode, part of day and the six bands.

    Invalid days are left out first; the rest are interpolated by their position among the kept ones,
    so a dropped day does not stretch the gap it leaves. Which days are kept, and the switch, come with
    each day, so the readings are shuffled once, by patient and day.
    """
    days = chunk_spans(placed, *DAY)
    kept = days.join(invalid_days(days, switches).select("patient_id", "cal_day"), ["patient_id", "cal_day"], "left_anti")
    filled = fill_chunks(placed, kept.join(switches.select("patient_id", "switch_ts"), "patient_id", "left"), *DAY, out="_g")
    mode = F.when(F.col("switch_ts").isNull() | (F.col("ts") <= F.col("switch_ts")), F.lit("manual")).otherwise(F.lit("auto"))
    return filled.select("patient_id", (F.col("offset") + F.col("place")).alias("seq"), "ts", F.col("_g").alias("glucose"), mode.alias("mode"),
                         day_part(F.col("ts")).alias("day_part"), *band_columns(F.col("_g")))


def daily_band_counts(classified: DataFrame, by_part: bool = False) -> DataFrame:
    """Per patient and kept day: all readings and readings in each band.

    With ``by_part`` the night and day counts are added as ``night_<band>`` / ``day_<band>``.
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.count_if(F.col(b)).alias(b) for b in BAND_NAMES]
    if by_part:
        for part in ("night", "day"):
            aggs += [F.count_if(F.col(b) & (F.col("day_part") == part)).alias(f"{part}_{b}") for b in BAND_NAMES]
    return classified.groupBy("patient_id", F.to_date("ts").alias("cal_day"), "mode").agg(*aggs)


def days_per_mode(classified: DataFrame) -> DataFrame:
    """Distinct calendar days per patient and mode.

    Two-level count: the first groupBy collapses readings to one row per patient-day
    (map-side combined), so the second only counts days.
    """
    days = classified.select("patient_id", "mode", F.to_date("ts").alias("cal_day")).distinct()
    return days.groupBy("patient_id", "mode").agg(F.count(F.lit(1)).cast("long").alias("days"))


def time_in_range(classified: DataFrame, per_day: int = READINGS_PER_DAY) -> DataFrame:
    """18 rows per patient and mode with kept days: (day_part, band, n, days, pct).

    pct = 100 * n / (per_day * days), with the mode's day count for every part of day.
    """
    daily = daily_band_counts(classified, by_part=True)
    sums = [F.sum(f"{part}_{b}").alias(f"{part}_{b}") for part in ("night", "day") for b in BAND_NAMES]
    per_mode = daily.groupBy("patient_id", "mode").agg(F.count(F.lit(1)).alias("days"), *sums)
    for b in BAND_NAMES:
        per_mode = per_mode.withColumn(f"whole_{b}", F.col(f"night_{b}") + F.col(f"day_{b}"))
    cells = [F.struct(F.lit(part).alias("day_part"), F.lit(b).alias("band"), F.col(f"{part}_{b}").cast("long").alias("n"))
             for part in DAY_PARTS for b in BAND_NAMES]
    long = per_mode.select("patient_id", "mode", "days", F.inline(F.array(*cells)))
    return long.select("patient_id", "mode", "day_part", "band", "n", F.col("days").cast("long").alias("days"),
                       (F.lit(100.0) * F.col("n") / (F.lit(per_day) * F.col("days"))).alias("pct"))


def report_columns() -> list[str]:
    return [f"{part}_{b}" for part in DAY_PARTS for b in BAND_NAMES]


def time_in_range_report(tir: DataFrame, patients: DataFrame) -> DataFrame:
    """Two rows per listed patient (manual, auto), 18 percentages in fixed order; 0 when absent."""
    wide = tir.groupBy("patient_id", "mode").agg(
        *[F.max(F.when((F.col("day_part") == part) & (F.col("band") == b), F.col("pct"))).alias(f"{part}_{b}")
          for part in DAY_PARTS for b in BAND_NAMES])
    modes = F.explode(F.array(*[F.lit(m) for m in MODES])).alias("mode")
    grid = patients.select("patient_id", modes)
    rep = grid.join(wide, ["patient_id", "mode"], "left")
    return rep.select("patient_id", "mode", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in report_columns()])


def report_lines(report: DataFrame) -> DataFrame:
    """The report as headerless comma-separated text lines; manual row before auto row."""
    line = F.concat_ws(",", *[F.col(c).cast("string") for c in report_columns()])
    return report.select("patient_id", F.when(F.col("mode") == "manual", 0).otherwise(1).alias("mode_order"),
                         line.alias("line"))


def clinic_time_in_range(tir: DataFrame, patients: DataFrame, clinics: DataFrame, per_day: int = READINGS_PER_DAY) -> DataFrame:
    """Time in range pooled over each home clinic's patients."""
    j = tir.join(patients.select("patient_id", "clinic_id"), "patient_id")
    g = j.groupBy("clinic_id", "mode", "day_part", "band").agg(
        F.count(F.lit(1)).alias("n_patients"), F.sum("n").alias("n"), F.sum("days").alias("days"))
    g = g.join(clinics.select("clinic_id", "clinic_name"), "clinic_id", "left")
    return g.select("clinic_id", "clinic_name", "mode", "day_part", "band",
                    F.col("n_patients").cast("long"), F.col("n").cast("long"), F.col("days").cast("long"),
                    (F.lit(100.0) * F.col("n") / (F.lit(per_day) * F.col("days"))).alias("pct"))


def daily_time_in_range(daily: DataFrame, per_day: int = READINGS_PER_DAY) -> DataFrame:
    """Per patient, kept day and band: n and pct = 100 * n / per_day."""
    cells = [F.struct(F.lit(b).alias("band"), F.col(b).cast("long").alias("n")) for b in BAND_NAMES]
    long = daily.select("patient_id", "cal_day", "mode", F.inline(F.array(*cells)))
    return long.select("patient_id", "cal_day", "mode", "band", "n",
                       (F.lit(100.0) * F.col("n") / F.lit(per_day)).alias("pct"))


__all__ = [
    "BANDS", "MODES", "mode_switch_times", "daily_row_counts", "invalid_days", "interpolate_readings",
    "classify_readings", "daily_band_counts", "days_per_mode", "time_in_range", "time_in_range_report",
    "report_lines", "clinic_time_in_range", "daily_time_in_range",
]


def glucose_variability(classified: DataFrame) -> DataFrame:
    """Per patient and mode: kept days, readings with a value, their mean, sample standard deviation,
    coefficient of variation and glucose management indicator (3.31 + 0.02392 x mean)."""
    stats = classified.groupBy("patient_id", "mode").agg(
        F.count_distinct(F.to_date("ts")).alias("days"), F.count("glucose").alias("n"), F.avg("glucose").alias("mean_glucose"), F.stddev_samp("glucose").alias("sd"))
    mean = F.col("mean_glucose")
    return stats.select(
        "patient_id", "mode", "days", "n", "mean_glucose", "sd",
        F.when(mean != 0, 100 * F.col("sd") / mean).alias("cv_pct"), (3.31 + 0.02392 * mean).alias("gmi_pct"))


def ambulatory_profile(classified: DataFrame, percentiles: tuple[int, ...] = (5, 25, 50, 75, 95)) -> DataFrame:
    """A patient's typical day: per mode and hour of the device clock, the number of values and their percentiles.

    Percentiles are exact, linear between neighbouring values. Tasks and groups hold counts of distinct
    values, not the values, so a long record costs no more than its variety.
    """
    ranks = F.percentile("glucose", F.array(*[F.lit(p / 100) for p in percentiles]))
    hours = classified.where(F.col("glucose").isNotNull()).groupBy("patient_id", "mode", F.hour("ts").alias("hour_of_day")).agg(F.count("*").alias("n"), ranks.alias("_p"))
    return hours.select("patient_id", "mode", "hour_of_day", "n", *[F.col("_p")[k].alias(f"p{p:02d}") for k, p in enumerate(percentiles)])


def low_glucose_episodes(readings: DataFrame, below: float = 70.0, minutes: int = 15) -> DataFrame:
    """Runs of consecutive readings under ``below``, each at most ``minutes`` after the one before,
    that last ``minutes`` or more: start, end, duration, lowest value and number of readings.

    Readings without glucose are skipped. Windows stay inside a patient's calendar day; a day's last
    reading and last run start are carried to later days through one row per day.
    """
    r = readings.where(F.col("glucose").isNotNull()).select("patient_id", "seq", "ts", "glucose", "cal_day")
    day = ["patient_id", "cal_day"]
    inside, days = Window.partitionBy(*day).orderBy("seq"), Window.partitionBy("patient_id").orderBy("cal_day")
    earlier = days.rowsBetween(Window.unboundedPreceding, -1)
    row = F.struct("seq", "ts", "glucose")
    ends = r.groupBy(*day).agg(F.max(row).alias("_last")).select(*day, F.lag("_last").over(days).alias("_before"))
    r = r.withColumn("_prev", F.lag(row).over(inside)).join(ends, day).withColumn("_prev", F.coalesce("_prev", "_before"))
    joined = (F.col("_prev.glucose") < below) & (F.timestamp_diff("SECOND", F.col("_prev.ts"), F.col("ts")) <= 60 * minutes)
    low = r.where(F.col("glucose") < below).withColumn("_start", F.when(~F.coalesce(joined, F.lit(False)), F.struct("seq", "ts")))
    low = low.withColumn("_from", F.last("_start", True).over(inside))
    carried = low.groupBy(*day).agg(F.max("_start").alias("_s")).select(*day, F.last("_s", True).over(earlier).alias("_carried"))
    runs = low.join(carried, day).groupBy("patient_id", F.coalesce("_from", "_carried").alias("_first")).agg(
        F.max("ts").alias("end_ts"), F.min("glucose").alias("nadir"), F.count(F.lit(1)).alias("n_readings"))
    duration = F.timestamp_diff("SECOND", F.col("start_ts"), F.col("end_ts")) / 60.0
    return (runs.withColumn("start_ts", F.col("_first.ts")).withColumn("duration_min", duration).where(F.col("duration_min") >= minutes)
            .select("patient_id", "start_ts", "end_ts", "duration_min", "nadir", "n_readings"))


def mode_effect(tir: DataFrame) -> DataFrame:
    """Time in range before and after the switch to automatic mode, paired by patient.

    Only patients with both modes count, each once. Per part of day and band: mean percentages, the mean
    change, its sample standard deviation and the paired t statistic (null where changes don't vary).
    """
    pct = lambda mode: F.max(F.when(F.col("mode") == mode, F.col("pct")))
    pairs = tir.groupBy("patient_id", "day_part", "band").agg(pct("manual").alias("manual"), pct("auto").alias("auto")).where("manual IS NOT NULL AND auto IS NOT NULL")
    change = F.col("auto") - F.col("manual")
    cells = pairs.groupBy("day_part", "band").agg(
        F.count("*").alias("n_patients"), F.avg("manual").alias("manual_pct"), F.avg("auto").alias("auto_pct"),
        F.avg(change).alias("mean_change"), F.stddev_samp(change).alias("sd_change"))
    t = F.col("mean_change") / (F.col("sd_change") / F.sqrt("n_patients"))
    return cells.withColumn("t_stat", F.when(F.col("sd_change") > 0, t))
