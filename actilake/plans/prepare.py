"""Stored samples to smoothed, labelled, overlapping fixed-length segments.

Plan shape: one scan of the store range, three partial aggregates into per-session tables
(bounds and missing values; first and last cropped sample; second cropped sample), one shuffle
of the samples by (session, grid chunk) for de-duplication, bucket means and grid completion,
and one shuffle by segment to assemble windows. Smoothing runs on the assembled rows in
Arrow batches. Every session that yields no segment gets a status saying why.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actilake.config import DEFAULT_STOP, PrepConfig
from actilake.functions.joins import stored
from actilake.operators import timeseries as ts
from actilake.operators.smoothing import smooth_segments
from actilake.schema import CHANNELS
from actilake.session import small_batches
from actilake.sources.store import in_range

STATUSES = ("incomplete", "too_short_to_crop", "rate_too_low", "too_short_to_segment", "segmented")


@dataclass
class Prepared:
    """Outputs of preparation, all lazy except the small per-session tables."""

    cropped: DataFrame      # session_id, time_ns, [label], channels (repeats kept)
    bounds: DataFrame       # session_id, t0, t1, incomplete, [label]
    gate: DataFrame         # session_id, period_ns, decision, first_ns, last_ns
    grid: DataFrame         # session_id, time_ns, filled, channels, first_ns, span_ns
    windows: DataFrame      # unsmoothed segment rows
    cfg: PrepConfig
    channels: tuple

    def with_settings(self, cfg: PrepConfig) -> "Prepared":
        """The same sessions cut and smoothed by other settings, from the grid that is there. What the grid depends on must be equal."""
        if grid_settings(cfg) != grid_settings(self.cfg):
            raise ValueError("these settings need a grid of their own")
        return replace(self, cfg=cfg, windows=whole_windows(self.grid, self.bounds, cfg, self.channels))

    @property
    def segments(self) -> DataFrame:
        """Smoothed segment rows (the configured method)."""
        return smooth_segments(self.windows, self.cfg, self.channels)

    @cached_property
    def _partial(self) -> DataFrame:
        """Windows of sessions used at their own rate whose clock has a hole, from the sessions' times alone.
        The other sessions are completed on the grid, so all their windows are whole."""
        own = self.gate.where("decision = 'pass'").select("session_id", "first_ns", (F.col("last_ns") - F.col("first_ns")).alias("span_ns"))
        times = self.cropped.select("session_id", "time_ns").join(own, "session_id").dropDuplicates(["session_id", "time_ns"])
        samples = ts.sliding_segments(times, self.cfg, "session_id", ()).groupBy("session_id", "segment_index").count()
        places = own.select("session_id", ts.window_count(F.col("span_ns"), self.cfg).alias("_n")).where("_n > 0").select(
            "session_id", F.explode(F.sequence(F.lit(0), (F.col("_n") - 1).cast("int"))).alias("segment_index"))
        return stored(places.join(samples, ["session_id", "segment_index"], "left")
                      .select("session_id", "segment_index", F.coalesce("count", F.lit(0)).alias("samples"), F.lit("clock_gap").alias("reason"))
                      .where(F.col("samples") != self.cfg.window_samples))

    @cached_property
    def _sessions(self) -> DataFrame:
        holes = self._partial.groupBy("session_id").agg(F.count("*").alias("holes"))
        return stored(session_status(self.bounds, self.gate, self.cfg, holes))

    def segment_ids(self) -> DataFrame:
        """(session_id, label, segment_index, segment_id) of every whole window: the window places of each session,
        exploded, without those that a clock gap leaves incomplete."""
        places = self._sessions.where(F.col("windows") > 0)
        ids = places.select("session_id", "label",
                            F.explode(F.sequence(F.lit(0), (F.col("places") - 1).cast("int"))).alias("segment_index"))
        ids = ids.join(self._partial, ["session_id", "segment_index"], "left_anti")
        return ids.withColumn("segment_id", F.concat(F.col("session_id"), F.lit("_"),
                                                     F.col("segment_index").cast("string")))

    def partial_windows(self) -> DataFrame:
        """Windows that are no segments because the clock has a hole in them, with their number of
        samples and the reason. Windows without a single sample are listed too."""
        return self._partial

    def capped_ids(self) -> DataFrame:
        """The segment ids kept by the seeded per-session cap."""
        from actilake.operators.ranking import cap_session_segments
        return cap_session_segments(self.segment_ids(), self.cfg.segment_cap, self.cfg.seed)

    def windows_of(self, ids: DataFrame) -> DataFrame:
        """Unsmoothed segments restricted to `ids`. Samples get the window numbers that their session
        keeps, so the rows of dropped windows are never made."""
        chosen = stored(ids.groupBy("session_id").agg(F.collect_set(F.col("segment_index").cast("long")).alias("_kept")))
        kept = ts.sliding_segments(self.grid.join(chosen, "session_id"), self.cfg, "session_id", self.channels, only="_kept")
        win = whole(ts.assemble_segments(kept, "session_id", self.channels), self.cfg)
        win = win.join(self.bounds.select("session_id", *(["label"] if "label" in self.bounds.columns else [])), "session_id")
        if "label" not in win.columns:
            win = win.withColumn("label", F.lit(None).cast("string"))
        return win.select("session_id", "segment_index", "segment_id", "label", "time_ns", *self.channels)

    def capped_segments(self) -> DataFrame:
        """Smoothed segments after the per-session cap."""
        return smooth_segments(self.windows_of(self.capped_ids()), self.cfg, self.channels)

    def sessions(self) -> DataFrame:
        """Per session: label, status (first applicable reason) and number of segments (windows with every sample)."""
        return self._sessions.drop("places")


def session_samples(samples: DataFrame, key: str = "file_hash", channels=CHANNELS,
                    with_label: bool = True, start=0, stop=DEFAULT_STOP) -> DataFrame:
    """The store range renamed to the preparation schema (session_id, time_ns, label, channels)."""
    cols = [F.col(key).alias("session_id"), "time_ns"]
    if with_label:
        cols.append("label")
    return in_range(samples, start, stop).select(*cols, *channels)


def whole(windows: DataFrame, cfg: PrepConfig) -> DataFrame:
    """Windows with every sample. Smoothing and models need all segments to be equally long."""
    return windows.where(F.size("time_ns") == cfg.window_samples)


def whole_windows(grid: DataFrame, bounds: DataFrame, cfg: PrepConfig, channels) -> DataFrame:
    """Unsmoothed segments with their session's label (null if the samples have none)."""
    windows = whole(ts.assemble_segments(ts.sliding_segments(grid, cfg, "session_id", channels), "session_id", channels), cfg)
    if "label" in bounds.columns:
        windows = windows.join(bounds.select("session_id", "label"), "session_id")
    else:
        windows = windows.withColumn("label", F.lit(None).cast("string"))
    return windows.select("session_id", "segment_index", "segment_id", "label", "time_ns", *channels)


def grid_settings(cfg: PrepConfig) -> tuple:
    """The settings that decide which samples are used and what their grid is."""
    return cfg.crop_start_ns, cfg.crop_end_ns, cfg.rate_hz, cfg.rate_gate, cfg.grid_chunk


def prepare_each(samples: DataFrame, settings: dict[str, PrepConfig], **kw) -> dict[str, Prepared]:
    """Preparation under several settings. Those that agree on the grid share one, which is made and written once."""
    shared, out = {}, {}
    for name, cfg in settings.items():
        cfg.validate()
        key = grid_settings(cfg)
        if key not in shared:
            first = prepare(samples, cfg, **kw)
            shared[key] = replace(first, grid=stored(first.grid))
        out[name] = shared[key].with_settings(cfg)
    return out


def prepare(samples: DataFrame, cfg: PrepConfig = PrepConfig(), key: str = "file_hash",
            channels=CHANNELS, with_label: bool = True, start=0, stop=DEFAULT_STOP) -> Prepared:
    """Run preparation on raw store rows (repeats allowed). See the module docstring."""
    cfg.validate()
    small_batches(samples.sparkSession)
    channels = tuple(channels)
    rows = session_samples(samples, key, channels, with_label, start, stop)
    bounds = stored(ts.session_bounds(rows, "session_id", channels, with_label))
    span = cfg.crop_start_ns + cfg.crop_end_ns
    keep = (
        bounds.where(~F.col("incomplete") & (F.col("t1") - F.col("t0") >= F.lit(span)))
        .select("session_id", (F.col("t0") + F.lit(cfg.crop_start_ns)).alias("_lo"),
                (F.col("t1") - F.lit(cfg.crop_end_ns)).alias("_hi")))
    cropped = (rows.join(keep, "session_id")
               .where(F.col("time_ns").between(F.col("_lo"), F.col("_hi")))
               .drop("_lo", "_hi"))
    gate = stored(ts.rate_gate(cropped, cfg, "session_id"))
    grid = ts.session_grid(cropped, gate, cfg, "session_id", channels)
    windows = whole_windows(grid, bounds, cfg, channels)
    return Prepared(cropped, bounds, gate, grid, windows, cfg, channels)


def session_status(bounds: DataFrame, gate: DataFrame, cfg: PrepConfig, holes: DataFrame) -> DataFrame:
    """Per session its first applicable status, its window places, and how many of them are whole. `holes` has
    the number of incomplete windows of the sessions that have any."""
    span = cfg.crop_start_ns + cfg.crop_end_ns
    grid_span = F.when(F.col("decision") == "pass", F.col("last_ns") - F.col("first_ns")).otherwise(
        F.expr(f"((last_ns - first_ns) div {cfg.step_ns}) * {cfg.step_ns}"))
    places = ts.window_count(grid_span, cfg)
    windows = places - F.coalesce("holes", F.lit(0))
    status = (F.when(F.col("incomplete"), "incomplete")
              .when(F.col("t1") - F.col("t0") < F.lit(span), "too_short_to_crop")
              .when(F.col("decision").isNull() | (F.col("decision") == "reject"), "rate_too_low")
              .when(windows == 0, "too_short_to_segment")
              .otherwise("segmented"))
    label = [F.col("label")] if "label" in bounds.columns else [F.lit(None).cast("string").alias("label")]
    counted = lambda n: F.when(status == "segmented", n).otherwise(F.lit(0)).cast("long")
    return (bounds.join(gate, "session_id", "left").join(holes, "session_id", "left")
            .select("session_id", *label, status.alias("status"), counted(places).alias("places"), counted(windows).alias("windows")))


def prepare_segments(samples: DataFrame, cfg: PrepConfig = PrepConfig(), **kw) -> DataFrame:
    """Smoothed segments: session_id, segment_index, segment_id, label, time_ns, channel arrays."""
    return prepare(samples, cfg, **kw).segments


def preparation_report(prepared: Prepared) -> DataFrame:
    """Sessions and segments per status; raises when no session produced a segment. Only per-session tables are read."""
    report = stored(prepared.sessions().groupBy("status").agg(F.count("*").alias("sessions"), F.sum("windows").alias("segments")))
    if report.where("segments > 0").isEmpty():
        raise ValueError("preparation produced no segment")
    return report


def rejected_sessions(prepared: Prepared) -> DataFrame:
    """Every session dropped by preparation, with its reason."""
    return (prepared.sessions().where(F.col("status") != "segmented")
            .select("session_id", F.col("status").alias("reason")))


def dropped_data(prepared: Prepared) -> DataFrame:
    """Every dropped session (segment_index null) and every dropped window of the others, with the reason."""
    sessions = rejected_sessions(prepared).select("session_id", F.lit(None).cast("int").alias("segment_index"), "reason")
    return sessions.unionByName(prepared.partial_windows().select("session_id", "segment_index", "reason"))


def session_quality(prepared: Prepared) -> DataFrame:
    """Per cropped session: label, rate decision and period, distinct cropped samples, the
    largest clock gap, and how much of its 50 Hz grid was invented by backfilling.

    A pass-through session's grid is its own samples (nothing filled); a rejected session has
    no grid. Every input is a per-session table, so the joins are between small tables.
    """
    gate = prepared.gate.select("session_id", "decision", "period_ns")
    gaps = ts.largest_gaps(prepared.cropped, prepared.gate, prepared.cfg, "session_id")
    grid = prepared.grid.groupBy("session_id").agg(F.count("*").alias("grid_buckets"),
                                                  F.count_if(F.col("filled")).alias("filled_buckets"))
    labels = prepared.sessions().select("session_id", "label")
    out = (gate.join(gaps, "session_id").join(grid, "session_id", "left")
           .join(labels, "session_id", "left"))
    buckets = F.coalesce(F.col("grid_buckets"), F.lit(0)).cast("long")
    filled = F.coalesce(F.col("filled_buckets"), F.lit(0)).cast("long")
    return out.select("session_id", "label", "decision", "period_ns", "cropped_samples", "largest_gap_ns",
                      buckets.alias("grid_buckets"), filled.alias("filled_buckets"),
                      F.when(buckets > 0, filled / buckets).alias("filled_share"))
