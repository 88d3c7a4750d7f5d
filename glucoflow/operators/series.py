"""Ordered operations on per-patient series that stay parallel when one patient is huge.

Every operation here is keyed by the series key (e.g. ``patient_id``) and an order. A plain
``Window.partitionBy(key)`` would put a whole patient's history into one task, so instead each
series is cut into chunks (by default the calendar day of its timestamp, which is monotone in
the order). Windows run inside ``(key, chunk)`` groups, whose size is bounded by the sampling
rate, and a small per-chunk summary (one row per key and day) carries positions and last
values across chunk borders. The summary is joined back on ``(key, chunk)``, which the large
side is already partitioned by, so only the summary moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glucoflow.functions.devicetime import epoch_seconds

CHUNK = "_chunk"


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _chunked(df: DataFrame, chunk) -> tuple[DataFrame, str, bool]:
    """Use an existing chunk column by name (keeps its partitioning), or add one from an expression."""
    if isinstance(chunk, str):
        return df, chunk, False
    return df.withColumn(CHUNK, chunk), CHUNK, True


def number_rows(df: DataFrame, keys, order: Sequence[Column], chunk, out: str = "seq") -> DataFrame:
    """Add ``out``: the 0-based position of each row in its key's ``order``.

    ``chunk`` (a column name, or an expression) must be monotone in ``order`` (rows of an
    earlier chunk come first). Passing an existing column keeps the (key, chunk) partitioning
    for later chunked operations.
    """
    keys = _keys(keys)
    d, CHUNK, added = _chunked(df, chunk)
    w = Window.partitionBy(*keys, CHUNK).orderBy(*order)
    d = d.withColumn("_rn", F.row_number().over(w) - 1)
    return number_from_places(d, keys, CHUNK, "_rn", out).drop("_rn", *([CHUNK] if added else []))


def number_from_places(df: DataFrame, keys, chunk: str, place: str, out: str = "seq") -> DataFrame:
    """Add ``out``: the 0-based position of each row in its key, from its ``place`` in its chunk."""
    keys = _keys(keys)
    counts = df.groupBy(*keys, chunk).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, chunk, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return df.join(offsets, [*keys, chunk]).withColumn(out, (F.col("_off") + F.col(place)).cast("long")).drop("_off")


def fill_linear(df: DataFrame, keys, pos: str, value: str, chunk, out: str | None = None) -> DataFrame:
    """Fill missing ``value`` by linear interpolation over the position column ``pos``.

    Between present values at positions a < p < b the value is v_a + (v_b - v_a) * (p - a) / (b - a);
    before the first or after the last present value the nearest one is used; a series with no
    value stays null. Present values are unchanged and no rows are added or removed.
    """
    keys = _keys(keys)
    out = out or value
    d, CHUNK, added = _chunked(df, chunk)
    present = F.when(F.col(value).isNotNull(), F.struct(F.col(pos).alias("p"), F.col(value).alias("v")))
    up = Window.partitionBy(*keys, CHUNK).orderBy(F.col(pos)).rowsBetween(Window.unboundedPreceding, 0)
    down = Window.partitionBy(*keys, CHUNK).orderBy(F.col(pos).desc()).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_prev", F.last(present, True).over(up)).withColumn("_next", F.last(present, True).over(down))
    summary = d.groupBy(*keys, CHUNK).agg(F.max(present).alias("_last"), F.min(present).alias("_first"))
    earlier = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy(*keys).orderBy(F.col(CHUNK).desc()).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        *keys, CHUNK, F.max("_last").over(earlier).alias("_before"), F.min("_first").over(later).alias("_after")
    )
    d = d.join(summary, [*keys, CHUNK])
    p = F.coalesce(F.col("_prev"), F.col("_before"))
    q = F.coalesce(F.col("_next"), F.col("_after"))
    return d.withColumn(out, _between(F.col(value), F.col(pos), p, q)).drop("_prev", "_next", "_before", "_after", *([CHUNK] if added else []))


def chunk_spans(rows: DataFrame, keys, chunk: str, place: str, value: str) -> DataFrame:
    """One row for each chunk: ``n_rows``, ``offset`` (rows of the key's earlier chunks) and its first and last present value.

    Rows are numbered from 0 in their chunk by ``place``.
    """
    keys = _keys(keys)
    at = F.when(F.col(value).isNotNull(), F.col(place))
    spans = rows.groupBy(*keys, chunk).agg(
        F.count(F.lit(1)).alias("n_rows"), F.min(at).alias("first_place"), F.min_by(value, at).alias("first_value"),
        F.max(at).alias("last_place"), F.max_by(value, at).alias("last_value"))
    before = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    return spans.withColumn("offset", F.coalesce(F.sum("n_rows").over(before), F.lit(0)))


def fill_chunks(rows: DataFrame, spans: DataFrame, keys, chunk: str, place: str, value: str, out: str) -> DataFrame:
    """Fill missing ``value`` as ``fill_linear`` does, over the chunks in ``spans`` only, as if there were no others.

    ``spans`` are rows of ``chunk_spans``; further columns of theirs come along, as does ``offset``. The rows
    themselves are shuffled once.
    """
    keys = _keys(keys)
    upto = (Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(*upto)
    later = Window.partitionBy(*keys).orderBy(F.col(chunk).desc()).rowsBetween(*upto)
    end = lambda side: F.when(F.col(f"{side}_place").isNotNull(), F.struct((F.col("_start") + F.col(f"{side}_place")).alias("p"), F.col(f"{side}_value").alias("v")))
    spans = spans.withColumn("_start", F.coalesce(F.sum("n_rows").over(earlier), F.lit(0)))
    spans = spans.withColumns({"_before": F.last(end("last"), True).over(earlier), "_after": F.last(end("first"), True).over(later)})
    d = rows.join(spans.drop("n_rows", "first_place", "first_value", "last_place", "last_value"), [*keys, chunk])
    pos = F.col("_start") + F.col(place)
    present = F.when(F.col(value).isNotNull(), F.struct(pos.alias("p"), F.col(value).alias("v")))
    up = Window.partitionBy(*keys, chunk).orderBy(place).rowsBetween(Window.unboundedPreceding, 0)
    down = Window.partitionBy(*keys, chunk).orderBy(F.col(place).desc()).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_prev", F.coalesce(F.last(present, True).over(up), "_before")).withColumn("_next", F.coalesce(F.last(present, True).over(down), "_after"))
    return d.withColumn(out, _between(F.col(value), pos, F.col("_prev"), F.col("_next"))).drop("_start", "_before", "_after", "_prev", "_next")


def _between(value: Column, pos: Column, p: Column, q: Column) -> Column:
    """``value``, or the line from ``p`` to ``q`` (structs of position p and value v) at ``pos``, or the one of them that exists."""
    return F.coalesce(value, p["v"] + (q["v"] - p["v"]) * (pos - p["p"]) / (q["p"] - p["p"]), p["v"], q["v"])


def next_in_order(df: DataFrame, keys, order: Sequence[str], chunk, carry: Sequence[str], prefix: str = "next_") -> DataFrame:
    """Add ``prefix + c`` for each ``carry`` column: its value on the next row in ``order``.

    The last row of a key gets nulls. ``order`` columns must make the order total.
    """
    keys = _keys(keys)
    d, CHUNK, added = _chunked(df, chunk)
    fields = list(dict.fromkeys([*order, *carry]))
    row = F.struct(*[F.col(c) for c in fields])
    w = Window.partitionBy(*keys, CHUNK).orderBy(*[F.col(c) for c in order])
    d = d.withColumn("_nx", F.lead(row).over(w))
    summary = d.groupBy(*keys, CHUNK).agg(F.min(row).alias("_first"))
    nxt = Window.partitionBy(*keys).orderBy(CHUNK)
    summary = summary.select(*keys, CHUNK, F.lead("_first").over(nxt).alias("_nchunk"))
    d = d.join(summary, [*keys, CHUNK])
    nx = F.coalesce(F.col("_nx"), F.col("_nchunk"))
    for c in carry:
        d = d.withColumn(prefix + c, nx[c])
    return d.drop("_nx", "_nchunk", *([CHUNK] if added else []))


def count_before(series: DataFrame, probes: DataFrame, keys, ts: str, probe_id: Sequence[str],
                 specs: Sequence[tuple[str, str, bool]], chunk_of=F.to_date) -> DataFrame:
    """For each probe row and spec ``(probe_ts_col, out_col, inclusive)``, count the key's series
    rows with ``ts <= probe_ts`` (inclusive) or ``ts < probe_ts``.

    On a series numbered 0.. by ts this is the position of the first row at or after the probe
    time (exclusive count) or one past the last row at or before it (inclusive count): an exact
    as-of lookup without a per-key task. Returns ``probe_id`` columns plus one column per spec.
    """
    keys = _keys(keys)
    id_cols = [c for c in probe_id if c not in keys]
    s = series.select(*keys, F.col(ts).alias("_t"))
    s = s.select(*keys, "_t", F.lit(1).alias("_tie"), F.lit(1).alias("_is_row"),
                 F.lit(None).cast("string").alias("_which"),
                 *[F.lit(None).cast(probes.schema[c].dataType).alias(c) for c in id_cols])
    parts = []
    for probe_ts, name, inclusive in specs:
        parts.append(probes.select(*keys, F.col(probe_ts).alias("_t"), F.lit(2 if inclusive else 0).alias("_tie"),
                                   F.lit(0).alias("_is_row"), F.lit(name).alias("_which"), *id_cols)
                     .where(F.col("_t").isNotNull()))
    p = parts[0]
    for extra in parts[1:]:
        p = p.unionByName(extra)
    allrows = s.unionByName(p).withColumn(CHUNK, chunk_of(F.col("_t")))
    w = Window.partitionBy(*keys, CHUNK).orderBy("_t", "_tie").rowsBetween(Window.unboundedPreceding, 0)
    allrows = allrows.withColumn("_within", F.sum("_is_row").over(w))
    per_chunk = allrows.groupBy(*keys, CHUNK).agg(F.sum("_is_row").alias("_n"))
    before = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    per_chunk = per_chunk.select(*keys, CHUNK, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    hits = (allrows.where(F.col("_is_row") == 0)
            .join(per_chunk, [*keys, CHUNK])
            .withColumn("_cnt", (F.col("_off") + F.col("_within")).cast("long")))
    return hits.groupBy(*keys, *id_cols).agg(
        *[F.max(F.when(F.col("_which") == name, F.col("_cnt"))).alias(name) for _, name, _ in specs]
    )


def latest_values(series: DataFrame, probes: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    """For each distinct ``(key, ts)`` of ``probes``, the latest value of each column in ``values`` at or before it.

    ``series`` has ``key``, ts, seq (in the order of ts) and the value columns, whose nulls are passed over.
    A value may come from any earlier day: days hand on their latest ones.
    """
    held = [F.when(F.col(c).isNotNull(), F.struct("ts", "seq", c)).alias(c) for c in values]
    rows = series.select(key, "ts", F.lit(False).alias("_probe"), *held)
    rows = rows.unionByName(probes.select(key, "ts", F.lit(True).alias("_probe")).distinct(), allowMissingColumns=True).withColumn(CHUNK, F.to_date("ts"))
    upto = Window.partitionBy(key, CHUNK).orderBy("ts", "_probe").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(key).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(key, CHUNK).agg(*[F.max(c).alias(c) for c in values])
    days = days.select(key, CHUNK, *[F.max(c).over(earlier).alias(f"_{c}") for c in values])
    found = rows.select(key, CHUNK, "ts", "_probe", *[F.max(c).over(upto).alias(c) for c in values]).where("_probe").join(days, [key, CHUNK])
    return found.select(key, "ts", *[F.coalesce(c, f"_{c}")[c].alias(c) for c in values])


def followed_within(earlier: DataFrame, later: DataFrame, key: str, hours: int) -> DataFrame:
    """Pairs of rows of one ``key`` where ``later.ts`` is 0 to ``hours`` after ``earlier.ts``, as structs ``a`` and ``b``.

    The join runs on buckets of ``hours``: each earlier row goes to its own bucket and the next one.
    """
    bucket = F.floor(epoch_seconds(F.col("ts")) / (hours * 3600))
    a = earlier.select(key, F.explode(F.array(bucket, bucket + 1)).alias("_bucket"), F.struct(*earlier.columns).alias("a"))
    b = later.select(key, bucket.alias("_bucket"), F.struct(*later.columns).alias("b"))
    apart = F.col("b.ts") - F.col("a.ts")
    return a.join(b, [key, "_bucket"]).where(apart.between(F.make_dt_interval(), F.make_dt_interval(hours=F.lit(hours)))).select("a", "b")
