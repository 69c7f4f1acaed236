"""Quality rules: text statistics and a learned list of threshold rules, all in Spark expressions."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
REPEAT = 5  # words of a window that counts as repeated when it occurs twice in a text
#: What the rules look at, each a share or mean that does not depend on the text's length.
FEATURES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "mean_word_length": "word_chars / greatest(n_words, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "upper_case": "n_upper / greatest(word_chars, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
    "n_words": "n_words",
}


def _with(value: Column, then) -> Column:
    """then(value), with value computed once."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def repeated_words(words: Column) -> Column:
    """Number of words inside the windows of REPEAT words that occur more than once in the array."""
    windows = F.transform(F.sequence(F.lit(0), F.size(words) - REPEAT), lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(REPEAT))))

    def count(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        again = lambda pairs: F.sort_array(F.filter(F.transform(pairs, lambda p, i: F.when(
            p["h"].eqNullSafe(F.get(pairs, i - 1)["h"]) | p["h"].eqNullSafe(F.get(pairs, i + 1)["h"]), p["at"])), lambda at: at.isNotNull()))
        total = lambda at: F.aggregate(at, F.struct(F.lit(0).alias("n"), F.lit(-REPEAT).alias("last")), lambda a, x: F.struct(
            (a["n"] + F.least(F.lit(REPEAT), x - a["last"])).alias("n"), x.alias("last")), lambda a: a["n"])
        return _with(pairs, lambda p: total(again(p)))

    some = _with(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(count(h)))
    return F.when(F.size(words) <= REPEAT, 0).otherwise(some).cast("long")


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id with counts of words, characters, symbols and repetitions of every row.

    Words are split at white space. A null text counts as empty and has only zeros.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    chars = lambda kind: (F.length("text") - F.length(F.regexp_replace("text", kind, ""))).cast("long")
    return (docs.select("doc_id", text.alias("text"))
            .withColumn("words", F.filter(F.split("text", SPACE), lambda w: w != ""))
            .withColumn("lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
            .select("doc_id", F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                    chars(r"[#*$%&|<>]+").alias("n_symbols"), (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                    repeated_words(F.col("words")).alias("n_repeat_words"), F.size("lines").cast("long").alias("n_lines"),
                    chars(r"\p{Lu}+").alias("n_upper"), chars(r"[!?;:.,]+").alias("n_marks")))


@dataclass
class Rule:
    """Reject a text when all conditions hold: (feature, below the threshold?, threshold)."""

    conditions: list[tuple[str, bool, float]]

    def holds(self) -> Column:
        out = F.lit(True)
        for name, below, cut in self.conditions:
            out &= F.expr(FEATURES[name]) < cut if below else F.expr(FEATURES[name]) >= cut
        return out

    def on(self, x: np.ndarray) -> np.ndarray:
        names = list(FEATURES)
        hit = np.ones(len(x), bool)
        for name, below, cut in self.conditions:
            hit &= (x[:, names.index(name)] < cut) == below
        return hit


def _grow(x: np.ndarray, bad: np.ndarray) -> Rule:
    """Add the condition with the greatest information gain until only bad texts are covered."""
    rule, inside = Rule([]), np.ones(len(x), bool)
    while (bad & inside).any() and (~bad & inside).any() and len(rule.conditions) < 4:
        best, base = (1e-9, None), np.log2(bad[inside].mean())
        for f, name in enumerate(FEATURES):
            order = np.argsort(x[inside, f], kind="stable")
            value, hits = x[inside, f][order], bad[inside][order]
            cuts = np.flatnonzero(np.diff(value) > 0) + 1
            n, p = np.arange(len(value) + 1), np.concatenate([[0], np.cumsum(hits)])
            for below, count, right in ((True, n[cuts], p[cuts]), (False, len(value) - n[cuts], p[-1] - p[cuts])):
                gain = np.where(right > 0, right * (np.log2(np.maximum(right, 1) / count) - base), 0)
                if len(gain) and gain.max() > best[0]:
                    at = cuts[gain.argmax()]
                    best = (gain.max(), (name, below, float((value[at - 1] + value[at]) / 2)))
        if best[1] is None:
            break
        rule.conditions.append(best[1])
        inside &= Rule([best[1]]).on(x)
    return rule


def learn_rules(x: np.ndarray, bad: np.ndarray, precision: float = 0.9, most: int = 12) -> list[Rule]:
    """Sequential covering: grow a rule, prune it on held-out rows, take away what it covers, and go on.

    A pruned rule that is right for less than `precision` of the held-out rows it covers is not used.
    """
    rules, prune = [], np.random.default_rng(11).random(len(x)) < 1 / 3
    for _ in range(most):
        if not (bad & ~prune).any() or not (bad & prune).any():
            break
        rule = _grow(x[~prune], bad[~prune])
        worth = lambda r: (2 * bad[prune & r.on(x)].sum() - (prune & r.on(x)).sum()) / max((prune & r.on(x)).sum(), 1)
        shorter = [Rule(rule.conditions[:n]) for n in range(1, len(rule.conditions) + 1)]
        rule = max(shorter, key=worth, default=rule)
        hit = rule.on(x)
        if not rule.conditions or not hit.any():
            break
        if (prune & hit).any() and bad[prune & hit].mean() >= precision:
            rules.append(rule)
        x, bad, prune = x[~hit], bad[~hit], prune[~hit]
    return rules


def judge_quality(docs: DataFrame, labels: DataFrame, sample: int = 4000) -> DataFrame:
    """Statistics of every row with base_failed, rule (number of the first rule that rejects it) and kept.

    The rules are learned from at most `sample` labelled documents (quality 0 is bad), drawn by a hash of
    their id. Without labels of both kinds there are no rules, and only the base checks reject.
    """
    drawn = (labels.select("doc_id", F.col("quality").cast("int").alias("quality")).dropna().groupBy("doc_id").agg(F.min("quality").alias("quality"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    labelled = text_statistics(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id", "left_semi")).join(F.broadcast(drawn), "doc_id")
    rows = sorted(labelled.select("doc_id", "quality", *(F.expr(e).cast("double").alias(n) for n, e in FEATURES.items())).collect())
    data = np.array([r[1:] for r in rows], float).reshape(-1, 1 + len(FEATURES))
    rules = learn_rules(data[:, 1:], data[:, 0] == 0) if len(rows) else []
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    first = F.coalesce(*(F.when(rule.holds(), i) for i, rule in enumerate(rules)), F.lit(None).cast("int"))
    return text_statistics(docs).withColumn("base_failed", failed).withColumn("rule", first).withColumn("kept", ~failed & first.isNull())
