"""Session-level cleaning, cropping, rate gating, resampling, grid completion and windows.

All times are integer epoch nanoseconds. Per-session facts (first and last time, missing
values, first cropped samples) are computed by partial aggregation into small tables that are
joined back, so no step needs a whole session in one task. Work on the 50 Hz grid is keyed by
(session, chunk of `grid_chunk` buckets); only a table of one row per chunk is ordered per
session. A hot session with a third of all rows is therefore spread over many tasks.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from actilake.config import PrepConfig
from actilake.functions.joins import stored
from actilake.schema import CHANNELS


def any_missing(channels=CHANNELS) -> Column:
    """True when any channel of the row is null or NaN."""
    return reduce(or_, [F.col(c).isNull() | F.isnan(c) for c in channels])


def session_bounds(samples: DataFrame, key: str = "file_hash", channels=CHANNELS,
                   with_label: bool = True) -> DataFrame:
    """Per session: first and last time, whether any channel is missing, and the label."""
    aggs = [F.min("time_ns").alias("t0"), F.max("time_ns").alias("t1"),
            F.bool_or(any_missing(channels)).alias("incomplete")]
    if with_label:
        aggs.append(F.min_by("label", "time_ns").alias("label"))
    return samples.groupBy(key).agg(*aggs)


def drop_incomplete_sessions(samples: DataFrame, key: str = "file_hash", channels=CHANNELS,
                             bounds: DataFrame | None = None) -> DataFrame:
    """Distinct rows of the sessions in which no row has a null or NaN channel."""
    bounds = bounds if bounds is not None else session_bounds(samples, key, channels, False)
    complete = stored(bounds.where(~F.col("incomplete")).select(key))
    return samples.join(complete, key, "left_semi").dropDuplicates([key, "time_ns"])


def incomplete_sessions(bounds: DataFrame, key: str = "file_hash") -> DataFrame:
    """Sessions removed for a missing value, with the reason `incomplete`."""
    return bounds.where(F.col("incomplete")).select(key, F.lit("incomplete").alias("reason"))


def crop_sessions(samples: DataFrame, cfg: PrepConfig = PrepConfig(), key: str = "file_hash",
                  bounds: DataFrame | None = None) -> DataFrame:
    """Keep t0 + start <= time <= t1 - end per session; shorter sessions give no rows."""
    bounds = bounds if bounds is not None else session_bounds(samples, key, with_label=False)
    span = cfg.crop_start_ns + cfg.crop_end_ns
    keep = stored(
        bounds.where(F.col("t1") - F.col("t0") >= F.lit(span))
        .select(key, (F.col("t0") + F.lit(cfg.crop_start_ns)).alias("_lo"),
                (F.col("t1") - F.lit(cfg.crop_end_ns)).alias("_hi")))
    return (samples.join(keep, key)
            .where(F.col("time_ns").between(F.col("_lo"), F.col("_hi")))
            .drop("_lo", "_hi"))


def head_seconds(samples: DataFrame, seconds: float = 10.0, key: str = "file_hash") -> DataFrame:
    """Distinct samples within the first `seconds` of each session, both ends inclusive."""
    starts = stored(samples.groupBy(key).agg(F.min("time_ns").alias("_t0")))
    limit = round(seconds * 1_000_000_000)
    return (samples.join(starts, key)
            .where(F.col("time_ns") <= F.col("_t0") + F.lit(limit))
            .drop("_t0")
            .dropDuplicates([key, "time_ns"]))


def rate_gate(cropped: DataFrame, cfg: PrepConfig = PrepConfig(), key: str = "session_id") -> DataFrame:
    """Classify each cropped session by the period between its first two samples.

    Output per session: period_ns (null under two samples), decision ('pass' at exactly the
    target period, 'resample' when faster, 'reject' when slower or unknown), and first_ns /
    last_ns, the first and last cropped times. With the gate switched off every session with
    samples is resampled. Two partial aggregates: first/last, then the smallest later time.
    """
    times = cropped.select(key, "time_ns")
    first = stored(times.groupBy(key).agg(F.min("time_ns").alias("first_ns"), F.max("time_ns").alias("last_ns")))
    second = (times.join(first.select(key, "first_ns"), key)
              .where(F.col("time_ns") > F.col("first_ns"))
              .groupBy(key).agg(F.min("time_ns").alias("second_ns")))
    step = F.lit(cfg.step_ns)
    period = F.col("second_ns") - F.col("first_ns")
    if cfg.rate_gate:
        decision = (F.when(period.isNull() | (period > step), "reject")
                    .when(period == step, "pass").otherwise("resample"))
    else:
        decision = F.lit("resample")
    return (first.join(second, key, "left")
            .select(key, period.alias("period_ns"), decision.alias("decision"),
                    "first_ns", "last_ns"))


def _bucketed(cropped: DataFrame, gate: DataFrame, decisions: tuple[str, ...], cfg: PrepConfig, key: str) -> DataFrame:
    """Cropped rows of sessions with one of the decisions, with bucket and chunk, hash-partitioned by
    (session, chunk) so de-duplication, bucket means and grid completion share one shuffle.
    `own_rate` marks sessions that are used at their own rate."""
    chosen = gate.where(F.col("decision").isin(*decisions)).select(
        key, "first_ns", "last_ns", (F.col("decision") == "pass").alias("own_rate"))
    rows = (cropped.join(chosen, key)
            .withColumn("bucket", F.expr(f"(time_ns - first_ns) div {cfg.step_ns}"))
            .withColumn("chunk", F.expr(f"bucket div {cfg.grid_chunk}")))
    return rows.repartition(key, "chunk")


def resample_mean(cropped: DataFrame, gate: DataFrame, cfg: PrepConfig = PrepConfig(),
                  key: str = "session_id", channels=CHANNELS, keep_chunk: bool = False,
                  decisions: tuple[str, ...] = ("resample",)) -> DataFrame:
    """Mean of each channel per non-empty bucket of `step_ns`, anchored at the first cropped
    sample; left-closed, labelled by its start time. Repeated samples count once. Sessions used at
    their own rate (if `decisions` has "pass") keep each sample and its time."""
    rows = _bucketed(cropped, gate, decisions, cfg, key)
    slot = F.when(F.col("own_rate"), F.col("time_ns")).otherwise(F.col("first_ns") + F.col("bucket") * F.lit(cfg.step_ns))
    distinct = rows.dropDuplicates([key, "chunk", "bucket", "time_ns"]).withColumn("time_ns", slot)
    means = distinct.groupBy(key, "chunk", "bucket", "time_ns").agg(
        F.min("first_ns").alias("first_ns"), F.min("last_ns").alias("last_ns"), F.first("own_rate").alias("own_rate"),
        *[F.avg(c).alias(c) for c in channels])
    if keep_chunk:
        return means
    return means.select(key, "time_ns", *channels)


def backfill_gaps(means: DataFrame, cfg: PrepConfig = PrepConfig(), key: str = "session_id",
                  channels=CHANNELS) -> DataFrame:
    """Complete the grid 0..last bucket: an empty bucket takes the next present bucket's values.

    Input is `resample_mean(..., keep_chunk=True)`. Each present bucket emits itself and the
    empty buckets since the previous present one, at most `grid_chunk` of them from one array. The
    previous present bucket comes from a window over (session, chunk), or for a chunk's first row from
    a per-chunk table of last buckets ordered per session (one row per chunk). Samples of sessions used
    at their own rate pass unchanged.
    """
    if "own_rate" not in means.columns:
        means = means.withColumn("own_rate", F.lit(False)).withColumn("time_ns", F.lit(None).cast("long"))
    in_chunk = Window.partitionBy(key, "chunk").orderBy("bucket")
    chunk_last = means.groupBy(key, "chunk").agg(F.max("bucket").alias("chunk_last"))
    before = (chunk_last
              .withColumn("before_chunk", F.lag("chunk_last").over(Window.partitionBy(key).orderBy("chunk")))
              .select(key, "chunk", "before_chunk"))
    prev = F.coalesce(F.lag("bucket").over(in_chunk), F.col("before_chunk"), F.lit(-1).cast("long"))
    spans = (means.join(before, [key, "chunk"])
             .withColumn("_from", F.when(F.col("own_rate"), F.col("bucket")).otherwise(prev + F.lit(1))))
    carried = [key, "time_ns", "own_rate", "bucket", "first_ns", "last_ns", *channels]
    size = F.lit(cfg.grid_chunk).cast("long")
    parts = spans.select(*carried, F.explode(F.sequence("_from", "bucket", size)).alias("_from"))
    grid = parts.select(*carried, F.explode(F.sequence("_from", F.least("bucket", F.col("_from") + size - 1))).alias("grid_bucket"))
    return grid.select(
        key,
        F.when(F.col("own_rate"), F.col("time_ns"))
        .otherwise(F.col("first_ns") + F.col("grid_bucket") * F.lit(cfg.step_ns)).alias("time_ns"),
        (F.col("grid_bucket") != F.col("bucket")).alias("filled"),
        *channels, "first_ns", "last_ns", "own_rate")


def session_grid(cropped: DataFrame, gate: DataFrame, cfg: PrepConfig = PrepConfig(),
                 key: str = "session_id", channels=CHANNELS) -> DataFrame:
    """Each accepted session's 50 Hz grid: backfilled means, or pass-through samples.

    Carries first_ns (grid origin) and span_ns (largest offset on the grid) per row.
    """
    means = resample_mean(cropped, gate, cfg, key, channels, keep_chunk=True, decisions=("pass", "resample"))
    span = F.col("last_ns") - F.col("first_ns")
    whole_steps = F.expr(f"((last_ns - first_ns) div {cfg.step_ns}) * {cfg.step_ns}")
    return (backfill_gaps(means, cfg, key, channels)
            .withColumn("span_ns", F.when(F.col("own_rate"), span).otherwise(whole_steps)).drop("last_ns", "own_rate"))


def largest_gaps(cropped: DataFrame, gate: DataFrame, cfg: PrepConfig = PrepConfig(),
                 key: str = "session_id") -> DataFrame:
    """Per session: distinct cropped samples and the longest time between consecutive ones
    (null under two samples).

    Rows are cut into (session, chunk of `grid_chunk` buckets) groups, hash-partitioned once:
    gaps inside a chunk come from a window over the chunk, gaps across chunks from a table of
    one row per chunk ordered per session.
    """
    chunk_ns = cfg.step_ns * cfg.grid_chunk
    rows = (cropped.select(key, "time_ns").join(gate.select(key, "first_ns"), key)
            .withColumn("chunk", F.expr(f"(time_ns - first_ns) div {chunk_ns}"))
            .repartition(key, "chunk")
            .dropDuplicates([key, "chunk", "time_ns"]))
    in_chunk = Window.partitionBy(key, "chunk").orderBy("time_ns")
    per_chunk = (rows.withColumn("_gap", F.col("time_ns") - F.lag("time_ns").over(in_chunk))
                 .groupBy(key, "chunk").agg(F.count("*").alias("_n"), F.min("time_ns").alias("_lo"),
                                            F.max("time_ns").alias("_hi"), F.max("_gap").alias("_inner")))
    across = per_chunk.withColumn(
        "_cross", F.col("_lo") - F.lag("_hi").over(Window.partitionBy(key).orderBy("chunk")))
    return across.groupBy(key).agg(F.sum("_n").cast("long").alias("cropped_samples"),
                                   F.max(F.greatest("_inner", "_cross")).alias("largest_gap_ns"))


def window_count(span: Column, cfg: PrepConfig) -> Column:
    """Number of whole windows of a session whose grid spans `span` ns (0 if too short)."""
    length, stride = cfg.segment_ns, cfg.stride_ns
    return F.when(span >= F.lit(length),
                  F.floor((span - F.lit(length)) / F.lit(stride)).cast("long") + 1).otherwise(F.lit(0).cast("long"))


def sliding_segments(grid: DataFrame, cfg: PrepConfig = PrepConfig(), key: str = "session_id",
                     channels=CHANNELS, only: str | None = None) -> DataFrame:
    """One row per window and sample: windows closed at both ends, anchored at the grid start.
    `only` names an array column with the window numbers to make; by default all are made.

    With length L, stride S and offset d, a sample belongs to windows lo..hi where
    lo = 0 if d <= L else ceil((d - L) / S) and hi = min(n - 1, d div S). The partial tail
    window is dropped. Pure arithmetic: no join or ordering is needed.
    """
    cfg.validate()
    length, stride = cfg.segment_ns, cfg.stride_ns
    d = F.col("time_ns") - F.col("first_ns")
    n = F.expr(f"CASE WHEN span_ns >= {length} THEN (span_ns - {length}) div {stride} + 1 ELSE 0 END")
    lo = F.expr(f"CASE WHEN time_ns - first_ns <= {length} THEN 0 "
                f"ELSE (time_ns - first_ns - {length} + {stride - 1}) div {stride} END")
    hi = F.least(n - F.lit(1), F.expr(f"(time_ns - first_ns) div {stride}"))
    members = (grid.withColumn("_lo", lo).withColumn("_hi", hi)
               .where((d >= 0) & (F.col("_lo") <= F.col("_hi"))))
    windows = F.sequence("_lo", "_hi")
    if only:
        windows = F.filter(windows, lambda i: F.array_contains(only, i))
    out = members.select(key, F.explode(windows).alias("segment_index"), "time_ns", *channels)
    return out.select(
        key, F.col("segment_index").cast("int").alias("segment_index"),
        F.concat(F.col(key), F.lit("_"), F.col("segment_index").cast("string")).alias("segment_id"),
        "time_ns", *channels)


def assemble_segments(long_segments: DataFrame, key: str = "session_id", channels=CHANNELS) -> DataFrame:
    """Long window rows to one row per segment: time_ns and one array per channel, time ordered.

    A group holds one window (a bounded number of samples), so collecting it is safe.
    """
    packed = long_segments.groupBy(key, "segment_index", "segment_id").agg(
        F.array_sort(F.collect_list(F.struct("time_ns", *channels))).alias("_s"))
    return packed.select(
        key, "segment_index", "segment_id",
        F.col("_s.time_ns").alias("time_ns"),
        *[F.col(f"_s.{c}").alias(c) for c in channels])


def explode_segments(segments: DataFrame, channels=CHANNELS, keep=("segment_id",)) -> DataFrame:
    """One row per segment and sample (position `sample_pos`), the inverse of assembly."""
    zipped = F.arrays_zip(F.col("time_ns"), *[F.col(c) for c in channels])
    return segments.select(*keep, F.posexplode(zipped).alias("sample_pos", "_z")).select(
        *keep, "sample_pos", F.col("_z.time_ns").alias("time_ns"),
        *[F.col(f"_z.{c}").alias(c) for c in channels])
