"""Per-channel scaler statistics fitted on exploded segment samples, and their application.

Statistics are fitted per scope (for example one per fold's training set) in a single
aggregation over the exploded samples: explode is a generator in the same stage and the
aggregate is partial, so no sample is shuffled. Exact quartiles are the exception: the few values
near each quartile are sorted over many tasks (see `exact_quantiles`). The statistics table has one row per scope and channel, a size fixed
by the number of scopes and channels, and is broadcast to apply it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from actilake.functions.joins import stored
from actilake.operators.ordering import position_in_order
from actilake.operators.timeseries import explode_segments
from actilake.schema import CHANNELS

KINDS = ("standard", "minmax", "robust", "approx_robust")
BRACKET_ACCURACY = 10_000  # approximate quantiles are off by at most this part of the values


def _center_scale(kind: str, c: str, accuracy: int = 10_000) -> tuple[Column, Column]:
    if kind == "standard":
        return F.avg(c), F.stddev_pop(c)
    if kind == "minmax":
        return F.min(c), F.max(c) - F.min(c)
    if kind == "approx_robust":
        q = F.percentile_approx(F.col(c), [0.25, 0.5, 0.75], accuracy)
        return q[1], q[2] - q[0]
    raise ValueError(f"unknown scaler {kind!r}; use one of {KINDS}")


def exact_quantiles(samples: DataFrame, scope: list[str], channels, probabilities) -> DataFrame:
    """(scope..., channel, quantiles): per scope and channel the exact quantiles of the values,
    linearly interpolated between order statistics (NaN and null are ignored; no value gives
    nulls).

    Approximate quantiles a little below and above each wanted one enclose it. Counting the values
    up to these bounds tells how many lie before them, so only the values strictly between the
    bounds, less than a thousandth of all, are sorted. A value that repeats very often is itself a
    bound and is only counted. Where a bound turns out not to enclose the wanted ranks, as with a
    handful of values, that side is left open.
    """
    place, value = ["_scope", "channel"], F.col("value")
    # One non-null text per scope: its columns may be null (a holdout has no fold).
    key = F.to_json(F.array(*[F.col(c).cast("string") for c in scope]))
    rows = stored(samples.select(*scope, key.alias("_scope"), *[F.when(~F.isnan(c), F.col(c)).cast("double").alias(c) for c in channels]))
    near = [min(max(float(q) + d / BRACKET_ACCURACY, 0.0), 1.0) for q in probabilities for d in (-3, 3)]
    wide = rows.groupBy(*scope).agg(*[
        F.struct(F.lit(c).alias("channel"), F.percentile_approx(c, near, BRACKET_ACCURACY).alias("_near")).alias(c) for c in channels])
    groups = stored(wide.select(*scope, key.alias("_scope"), F.inline(F.array(*[F.col(c) for c in channels]))))
    values = rows.unpivot("_scope", list(channels), "channel", "value").where(value.isNotNull())

    # Values that compare alike with every bound are counted together, and one of them stands for all.
    reached = sum((value >= F.col("_near")[i]).cast("int") + (value > F.col("_near")[i]).cast("int") for i in range(len(near)))
    near_bounds = groups.select(*place, "_near")
    alike = values.join(near_bounds, place).groupBy(*place, reached.alias("_reached")).agg(F.count("*").alias("_n"), F.min(value).alias("value"))
    low, high = (lambda i: F.col("_near")[2 * i]), (lambda i: F.col("_near")[2 * i + 1])
    counted = alike.join(near_bounds, place).groupBy(*place, "_near").agg(F.sum("_n").alias("_n"), *[
        F.sum(F.when(test, F.col("_n")).otherwise(0)).alias(f"{name}{i}") for i in range(len(probabilities)) for name, test in (
            ("before_low", value < low(i)), ("to_low", value <= low(i)), ("before_high", value < high(i)), ("to_high", value <= high(i)))])
    bounds = counted.select(*place, "_n", F.posexplode(F.array(*[
        F.struct(F.lit(float(q)).alias("q"), low(i).alias("low"), high(i).alias("high"),
                 *[F.col(f"{name}{i}").alias(name) for name in ("before_low", "to_low", "before_high", "to_high")])
        for i, q in enumerate(probabilities)])).alias("_qi", "_b")).select(*place, "_qi", ((F.col("_n") - 1) * F.col("_b.q")).alias("_h"), "_b.*")
    first, last = F.floor("_h").cast("long"), F.ceil("_h").cast("long")
    bounds = stored(bounds.withColumns({"low": F.when(F.col("before_low") <= first, F.col("low")), "high": F.when(F.col("to_high") > last, F.col("high"))}))

    between = (F.col("low").isNull() | (value > F.col("low"))) & (F.col("high").isNull() | (value < F.col("high")))
    inner = stored(values.join(bounds.select(*place, "_qi", "low", "high"), place).where(between).select(*place, "_qi", "value"))
    ranked = position_in_order(inner, [*place, "_qi"], [value], "_rank")
    skipped = F.when(F.col("low").isNotNull(), F.col("to_low")).otherwise(F.lit(0))

    def at(rank: Column) -> Column:
        """The value of this rank: one of the bounds, or the inner value in its place."""
        inside = F.max(F.when(F.col("_rank") == rank - skipped, value))
        return F.coalesce(F.max(F.when(rank < F.col("to_low"), F.col("low"))), F.max(F.when(rank >= F.col("before_high"), F.col("high"))), inside)

    picked = ranked.join(bounds, [*place, "_qi"]).where(F.col("_rank").isin(first - skipped, last - skipped)).select(*place, "_qi", "_rank", "value")
    wanted = bounds.join(picked, [*place, "_qi"], "left").groupBy(*place, "_qi", "_h").agg(at(first).alias("_a"), at(last).alias("_z"))
    found = wanted.groupBy(*place).agg(F.array(*[
        F.max(F.when(F.col("_qi") == i, F.col("_a") + (F.col("_h") - F.floor("_h")) * (F.col("_z") - F.col("_a")))) for i in range(len(probabilities))]).alias("quantiles"))
    return groups.join(found, place, "left").select(*scope, "channel", "quantiles")


def fit_scaler(samples: DataFrame, kind: str = "standard", scope: list[str] | None = None,
               channels=CHANNELS) -> DataFrame:
    """Long statistics: (scope..., channel, kind, center, scale); a zero or missing scale is 1."""
    scope = scope or []
    fixed = _usable(F.col("scale"))
    if kind == "robust":
        q = exact_quantiles(samples, scope, channels, (0.25, 0.5, 0.75))
        long_df = q.select(*scope, "channel", F.col("quantiles")[1].alias("center"),
                           (F.col("quantiles")[2] - F.col("quantiles")[0]).alias("scale"))
        return long_df.select(*scope, "channel", F.lit(kind).alias("kind"), "center", fixed.alias("scale"))
    aggs = []
    for c in channels:
        center, scale = _center_scale(kind, c)
        aggs.append(F.struct(F.lit(c).alias("channel"), center.cast("double").alias("center"),
                             scale.cast("double").alias("scale")).alias(c))
    wide = samples.groupBy(*scope).agg(*aggs) if scope else samples.agg(*aggs)
    long_df = wide.select(*scope, F.inline(F.array(*[F.col(c) for c in channels])))
    return long_df.select(*scope, "channel", F.lit(kind).alias("kind"), "center", fixed.alias("scale"))


def fit_columns(rows: DataFrame, kind: str, scope: list[str], columns) -> DataFrame:
    """The statistics of `fit_scaler` for very many scalar columns, fitted as rows of one column."""
    values = F.inline(F.array(*[F.struct(F.lit(c).alias("channel"), F.col(c).cast("double").alias("value")) for c in columns]))
    center, scale = _center_scale(kind, "value")
    found = rows.select(*scope, values).groupBy(*scope, "channel").agg(center.cast("double").alias("center"), scale.cast("double").alias("scale"))
    return found.select(*scope, "channel", F.lit(kind).alias("kind"), "center", _usable(F.col("scale")).alias("scale"))


def _usable(scale: Column) -> Column:
    return F.when(scale.isNull() | (scale == 0), F.lit(1.0)).otherwise(scale)


def fit_on_segments(segments: DataFrame, kind: str = "standard", scope: list[str] | None = None,
                    channels=CHANNELS) -> DataFrame:
    """Fit on segment arrays exploded to samples (a sample in two segments counts twice)."""
    rows = explode_segments(segments, channels, keep=tuple(scope or ()))
    return fit_scaler(rows, kind, scope, channels)


def affine(center: Column, scale: Column):
    """The element function x -> (x - center) / scale for `transform`."""
    return lambda x: (x - center) / scale


def apply_scaler(segments: DataFrame, stats: DataFrame, scope: list[str] | None = None,
                 channels=CHANNELS) -> DataFrame:
    """(x - center) / scale on every channel array, statistics matched by scope and channel name.

    Without a scope the statistics are one row per channel (a fixed, small size) and are read
    into literals, keeping the transform a plain projection. With a scope they are broadcast
    (one row per scope). Channels absent from the statistics are left unscaled.
    """
    scope = scope or []
    if not scope:
        values = {r["channel"]: (r["center"], r["scale"]) for r in stats.select("channel", "center", "scale").collect()}
        return apply_constants(segments, values, channels)
    wide = stats.groupBy(*scope).agg(*[
        F.first(F.when(F.col("channel") == c, F.struct("center", "scale")), ignorenulls=True).alias(f"_s_{c}")
        for c in channels])
    joined = segments.join(F.broadcast(wide), scope, "left")
    out = joined.withColumns({
        c: F.transform(F.col(c), affine(F.coalesce(F.col(f"_s_{c}.center"), F.lit(0.0)),
                                        F.coalesce(F.col(f"_s_{c}.scale"), F.lit(1.0))))
        for c in channels})
    return out.drop(*[f"_s_{c}" for c in channels])


def apply_constants(segments: DataFrame, values: dict[str, tuple[float, float]], channels=CHANNELS) -> DataFrame:
    """Scale channel arrays by known per-channel (center, scale); a zero scale counts as 1."""
    cols = {}
    for c in channels:
        if c not in values:
            continue
        center, scale = values[c]
        center = 0.0 if center is None else float(center)
        scale = 1.0 if scale in (None, 0, 0.0) else float(scale)
        cols[c] = F.transform(F.col(c), affine(F.lit(center), F.lit(scale)))
    return segments.withColumns(cols)
