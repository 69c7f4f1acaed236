"""Whole-unit train / validate / test assignment and k-fold assignment.

Units (sessions) are ordered inside their stratum by a seeded md5 key, so membership is
reproducible and independent of partitioning. Sizes are exact: ceil(fraction * n) units
(exact rational arithmetic), shared between labels by largest remainder of size * n_label / n,
ties to the alphabetically smaller label. The label table has one row per label, so its
windows are tiny; units are ranked within their label by a distributed sort.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from actilake.config import SplitConfig
from actilake.operators.ordering import position_in_order
from actilake.operators.ranking import rank_key


def ceil_fraction(n: Column, fraction: float) -> Column:
    """ceil(fraction * n) in exact integer arithmetic (fraction taken as written in decimal)."""
    fr = Fraction(str(fraction))
    scaled = n.cast("long") * F.lit(fr.numerator) + F.lit(fr.denominator - 1)
    return F.floor(scaled / F.lit(fr.denominator)).cast("long")


def allot(counts: DataFrame, count_col: str, fraction: float, out: str) -> DataFrame:
    """Add column `out`: each stratum's share of ceil(fraction * total) by largest remainder."""
    everything = Window.partitionBy()
    total = F.sum(count_col).over(everything)
    size = ceil_fraction(total, fraction)
    df = counts.withColumn("_size", size).withColumn("_total", total)
    share = F.when(F.col("_total") > 0, F.floor(F.col("_size") * F.col(count_col) / F.col("_total"))).otherwise(0)
    df = (df.withColumn("_q", share.cast("long"))
          .withColumn("_rem", F.col("_size") * F.col(count_col) - F.col("_q") * F.col("_total")))
    df = df.withColumn("_deficit", F.col("_size") - F.sum("_q").over(everything))
    df = df.withColumn("_r", F.row_number().over(Window.orderBy(F.col("_rem").desc(), F.col("stratum"))))
    df = df.withColumn(out, F.col("_q") + F.when(F.col("_r") <= F.col("_deficit"), 1).otherwise(0))
    return df.drop("_size", "_total", "_q", "_rem", "_deficit", "_r")


def _strata(units: DataFrame, cfg: SplitConfig, stratify: bool) -> DataFrame:
    stratum = F.col("label") if stratify else F.lit("*")
    return units.select(cfg.unit, "label", F.coalesce(stratum.cast("string"), F.lit("")).alias("stratum"))


def _ranked(strata: DataFrame, cfg: SplitConfig) -> DataFrame:
    """Add `_rank`, the unit's place from 1 in its stratum's seeded order."""
    keyed = strata.withColumn("_key", rank_key(cfg.unit, cfg.seed, "split"))
    placed = position_in_order(keyed, ["stratum"], [F.col("_key"), F.col(cfg.unit)], "_rank")
    return placed.withColumn("_rank", F.col("_rank") + 1).drop("_key")


def _test_quota(strata: DataFrame, cfg: SplitConfig) -> DataFrame:
    counts = strata.groupBy("stratum").agg(F.count("*").alias("n_label"))
    counts = allot(counts, "n_label", cfg.test_size, "q_test")
    return counts.withColumn("n_rest", F.col("n_label") - F.col("q_test"))


def holdout_split(units: DataFrame, cfg: SplitConfig = SplitConfig(), stratify: bool | None = None) -> DataFrame:
    """units(<unit>, label) -> (<unit>, label, split) with exact sizes per split and label."""
    stratify = cfg.stratify if stratify is None else stratify
    strata = _strata(units, cfg, stratify)
    quotas = allot(_test_quota(strata, cfg), "n_rest", cfg.validation_size, "q_val")
    joined = _ranked(strata, cfg).join(F.broadcast(quotas.select("stratum", "q_test", "q_val")), "stratum")
    split = (F.when(F.col("_rank") <= F.col("q_test"), "test")
             .when(F.col("_rank") <= F.col("q_test") + F.col("q_val"), "validate")
             .otherwise("train"))
    return joined.select(cfg.unit, "label", split.alias("split"))


def kfold_split(units: DataFrame, k: int = 5, cfg: SplitConfig = SplitConfig(),
                stratify: bool | None = None) -> DataFrame:
    """units -> (<unit>, label, fold, test): test held out as in the holdout split, the rest
    dealt round-robin over k folds in rank order, continuing across labels so fold sizes differ
    by at most one within each label and overall."""
    stratify = cfg.stratify if stratify is None else stratify
    strata = _strata(units, cfg, stratify)
    quotas = _test_quota(strata, cfg)
    quotas = quotas.withColumn(
        "_before", F.coalesce(F.sum("n_rest").over(
            Window.orderBy("stratum").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    joined = _ranked(strata, cfg).join(F.broadcast(quotas.select("stratum", "q_test", "_before")), "stratum")
    is_test = F.col("_rank") <= F.col("q_test")
    fold = F.when(~is_test, F.pmod(F.col("_before") + F.col("_rank") - F.col("q_test") - 1, F.lit(k)))
    return joined.select(cfg.unit, "label", fold.cast("int").alias("fold"), is_test.alias("test"))
