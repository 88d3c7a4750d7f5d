"""Shape and frequency features of a window of readings, as Column expressions on arrays.

Spark's higher-order array functions do the work, one row per window, but for the Fourier transform:
its L x L products took nine tenths of the time there, so NumPy transforms whole Arrow batches. Feature
extraction is a narrow projection with no shuffle. Positions are 0-based, as in the feature definitions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNING_POINT = "struct<delta:double,idx:int>"

# Number of turning points and Fourier ranks kept as features.
TOP_TURNING_POINTS = 3
SPECTRAL_RANKS = (2, 3, 4)


def slopes(values: Column) -> Column:
    """s[i] = v[i+1] - v[i]; empty for a window of one value."""
    n = F.greatest(F.size(values) - 1, F.lit(0))
    return F.zip_with(F.slice(values, 2, n), F.slice(values, 1, n), lambda a, b: a - b)


def turning_points(values: Column) -> Column:
    """Each i >= 1 where (s[i] > 0) differs from (s[i-1] > 0), as struct(delta = s[i] - s[i-1], idx = i)."""
    return turning_points_of_slopes(slopes(values))


def turning_points_of_slopes(s: Column) -> Column:
    """Turning points of a slope array: one pass over (s[i], s[i-1]) pairs, no per-element lookups."""
    n = F.greatest(F.size(s) - 1, F.lit(0))
    pairs = F.zip_with(F.slice(s, 2, n), F.slice(s, 1, n), lambda a, b: F.struct(a.alias("cur"), b.alias("prev")))
    pts = F.transform(pairs, lambda p, i: F.struct(
        (p["cur"] - p["prev"]).alias("delta"),
        (i + 1).cast("int").alias("idx"),
        ((p["cur"] > 0) != (p["prev"] > 0)).alias("turn"),
    ))
    return F.transform(F.filter(pts, lambda p: p["turn"]),
                       lambda p: F.struct(p["delta"].alias("delta"), p["idx"].alias("idx")))


def top_turning_points(points: Column, k: int = TOP_TURNING_POINTS) -> list[Column]:
    """delta_j, idx_j for the k largest points by (delta, idx) descending; missing places are (0, 0)."""
    return top_of_ranked_points(F.sort_array(points, asc=False), k)


def top_of_ranked_points(ranked: Column, k: int = TOP_TURNING_POINTS) -> list[Column]:
    """delta_j, idx_j of the first k points of an array already sorted descending, padded with (0, 0)."""
    out = []
    for j in range(1, k + 1):
        p = F.try_element_at(ranked, F.lit(j))
        out.append(F.coalesce(p["delta"], F.lit(0.0)).alias(f"delta_{j}"))
        out.append(F.coalesce(p["idx"], F.lit(0)).cast("int").alias(f"idx_{j}"))
    return out


def fourier_magnitudes(values: Column) -> Column:
    """|F_k| for k = 0..L-1 of the full, two-sided, unnormalised discrete Fourier transform.

    All are null if a value is missing; a window that is null or empty has none.
    """
    def magnitudes(windows: pa.Array) -> pa.Array:
        sizes = pc.fill_null(pc.list_value_length(windows), 0).to_numpy(zero_copy_only=False)
        ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        cells = windows.flatten()
        known, missing = cells.to_numpy(zero_copy_only=False).astype(float), cells.is_null().to_numpy(zero_copy_only=False)
        out, unknown = np.empty(len(known)), np.zeros(len(known), dtype=bool)
        for n in np.unique(sizes[sizes > 0]):  # windows of the same length together
            at = ends[:-1][sizes == n, None] + np.arange(n)
            out[at] = np.abs(np.fft.fft(known[at], axis=1))
            unknown[at] = missing[at].any(axis=1, keepdims=True)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(out, mask=unknown))

    return F.arrow_udf(magnitudes, "array<double>")(values.cast("array<double>"))


def spectral_peaks(values: Column, ranks=SPECTRAL_RANKS) -> list[Column]:
    """fft_r: the r-th largest Fourier magnitude (repeats kept), null when the window is too short."""
    return peaks_of_sorted(F.sort_array(fourier_magnitudes(values), asc=False), ranks)


def peaks_of_sorted(ordered: Column, ranks=SPECTRAL_RANKS) -> list[Column]:
    return [F.try_element_at(ordered, F.lit(r)).alias(f"fft_{r}") for r in ranks]


def value_range(values: Column) -> Column:
    return (F.array_max(values) - F.array_min(values)).alias("value_range")


def extrema_offset(values: Column) -> Column:
    """Position of the first maximum minus position of the first minimum (signed)."""
    return (F.array_position(values, F.array_max(values)) - F.array_position(values, F.array_min(values))).cast("int").alias("extrema_offset")


def last_values(values: Column, length: int | None) -> Column:
    """The last ``length`` values (all of them when ``length`` is None or the window is shorter)."""
    if length is None:
        return values
    return F.when(F.size(values) >= length, F.slice(values, -length, length)).otherwise(values)


def detection_columns(values: Column) -> list[Column]:
    """The nine meal-detection features: three turning points, then three Fourier magnitudes."""
    return [*top_turning_points(turning_points(values)), *spectral_peaks(values)]


DETECTION_FEATURES = ("delta_1", "idx_1", "delta_2", "idx_2", "delta_3", "idx_3", "fft_2", "fft_3", "fft_4")
CLUSTERING_FEATURES = ("value_range", "extrema_offset", *DETECTION_FEATURES)


def clustering_columns(values: Column) -> list[Column]:
    """The eleven meal-response features: range, extrema offset, then the nine detection features."""
    return [value_range(values), extrema_offset(values), *detection_columns(values)]


def with_window_features(df: DataFrame, values: Column, keep, names=DETECTION_FEATURES) -> DataFrame:
    """``keep`` columns plus the window features ``names`` of the array ``values``, one row per input row.

    Higher-order array functions are evaluated without code generation, and an expression that
    another expression references twice is evaluated twice. The features are therefore built in
    stages (values, slopes, then turning points and spectrum, then their sorted forms), each a
    column of its own: the optimizer does not merge a costly column into a projection that
    reads it more than once, so every intermediate array is computed once per window.
    """
    keep = list(keep)
    v, s, tp, mag = "_wf_values", "_wf_slopes", "_wf_points", "_wf_spectrum"
    d = df.select(*keep, values.alias(v))
    d = d.select(*keep, v, slopes(F.col(v)).alias(s))
    d = d.select(*keep, v, turning_points_of_slopes(F.col(s)).alias(tp), fourier_magnitudes(F.col(v)).alias(mag))
    d = d.select(*keep, v, F.sort_array(tp, asc=False).alias(tp), F.sort_array(mag, asc=False).alias(mag))
    cols = [value_range(F.col(v)), extrema_offset(F.col(v)), *top_of_ranked_points(F.col(tp)), *peaks_of_sorted(F.col(mag))]
    by_name = dict(zip(CLUSTERING_FEATURES, cols))
    return d.select(*keep, *[by_name[n] for n in names])
