"""Cumulative-link ordinal regression on hashed text features.

One weight for each feature is shared by all grades; ordered thresholds part the grades. With s the
document's score, P(grade >= k) is the logistic function of s minus the k-th threshold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actilake.llm.words import Words, as_bytes, text_blocks

#: Turns a block of texts into (text number, feature, value), features below `DIMENSIONS`.
Features = Callable[[Words], tuple[np.ndarray, np.ndarray, np.ndarray]]
DIMENSIONS = 1 << 18
START = 1e-3  # squared slope that steps start from; features of few documents move little


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class OrdinalModel:
    grades: np.ndarray  # ascending
    weights: np.ndarray  # by feature
    thresholds: np.ndarray  # ascending, one fewer than grades
    cut: float = 0.5  # tail probability from which a document is selected

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """P(grade >= k) for every score and every grade k but the lowest."""
        return logistic(scores[:, None] - self.thresholds[None, :])


def _sums(rows: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(rows, values, n)


def fit(rows: np.ndarray, features: np.ndarray, values: np.ndarray, grades: np.ndarray, rounds: int = 100,
        rate: float = 0.3, penalty: float = 1e-3) -> OrdinalModel:
    """Maximum likelihood by adaptive gradient steps over all given documents.

    Thresholds are kept as the first one and positive gaps, so they stay in order.
    """
    levels, y = np.unique(grades, return_inverse=True)
    n, k = len(grades), len(levels)
    share = np.array([(y >= i).mean() for i in range(1, k)])
    thresholds = -np.log(share / (1 - share)) if k > 1 else np.zeros(0)
    first, gaps = thresholds[:1].copy(), np.log(np.maximum(np.diff(thresholds), 1e-3))
    weights, seen, seen_t = np.zeros(DIMENSIONS), np.full(DIMENSIONS, START), np.full(k - 1, START)
    for _ in range(rounds if k > 1 else 0):
        thresholds = np.concatenate([first, first + np.cumsum(np.exp(gaps))])
        score = _sums(rows, weights[features] * values, n)
        edges = np.column_stack([np.ones(n), logistic(score[:, None] - thresholds), np.zeros(n)])
        upper, lower = edges[np.arange(n), y], edges[np.arange(n), y + 1]
        likely = np.maximum(upper - lower, 1e-12)
        slope = (upper * (1 - upper) - lower * (1 - lower)) / likely / n  # of the log-likelihood, by score
        gradient = np.bincount(features, slope[rows] * values, DIMENSIONS) - penalty * weights
        by_threshold = np.array([(np.where(y == i, lower * (1 - lower), 0) - np.where(y == i + 1, upper * (1 - upper), 0)) @ (1 / likely)
                                 for i in range(k - 1)]) / n
        by_part = np.concatenate([[by_threshold.sum()], np.exp(gaps) * np.cumsum(by_threshold[::-1])[::-1][1:]])
        seen += gradient**2
        seen_t += by_part**2
        weights += rate * gradient / np.sqrt(seen)
        step = rate * by_part / np.sqrt(seen_t)
        first, gaps = first + step[:1], gaps + step[1:]
    return OrdinalModel(levels, weights, np.concatenate([first, first + np.cumsum(np.exp(gaps))]))


def _best_cut(tail: np.ndarray, positive: np.ndarray) -> float:
    """The tail probability that gives the best F1 for `positive`, in the middle of its gap."""
    order = np.argsort(-tail, kind="stable")
    hits = np.cumsum(positive[order])
    f1 = 2 * hits / (np.arange(1, len(tail) + 1) + max(positive.sum(), 1))
    last = np.append(np.diff(tail[order]) < 0, True)
    at = int(np.where(last, f1, -1).argmax())
    return float((tail[order[at]] + tail[order[min(at + 1, len(order) - 1)]]) / 2)


def train(docs: DataFrame, labels: DataFrame, grade: str, features: Features, sample: int = 8000) -> OrdinalModel:
    """Fit on at most `sample` rated documents, drawn by a hash of their id.

    A fifth of them is held out to choose the cut for the tail probability of the highest grade; it is at least
    half of that grade's share. Ratings of null or
    of unknown documents are passed over; without any, every document has the one grade 0.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, "text"):
            rows, index, values = features(Words(as_bytes(batch["text"])))
            edges = np.searchsorted(rows, np.arange(batch.num_rows + 1))
            parts = [(index[a:b].astype("<i4").tobytes(), values[a:b].astype("<f4").tobytes()) for a, b in zip(edges, edges[1:])]
            yield pa.RecordBatch.from_arrays([batch["grade"], *(pa.array(p, pa.binary()) for p in zip(*parts))], ["grade", "index", "value"])

    rated = (labels.select("doc_id", F.col(grade).cast("double").alias("grade")).where("doc_id is not null and grade is not null")
             .groupBy("doc_id").agg(F.max("grade").alias("grade")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    chosen = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(rated), "doc_id")  # `sample` rows of two numbers
    got = chosen.select("grade", "text").mapInArrow(count, "grade double, index binary, value binary").collect()
    got.sort(key=lambda r: (r["grade"], bytes(r["index"])))
    got = [got[i] for i in np.random.default_rng(7).permutation(len(got))]
    if not got:
        return OrdinalModel(np.zeros(1), np.zeros(DIMENSIONS), np.zeros(0))
    y = np.array([r["grade"] for r in got])
    index = [np.frombuffer(r["index"], "<i4") for r in got]
    value = [np.frombuffer(r["value"], "<f4") for r in got]

    def flat(a: int, b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sizes = [len(x) for x in index[a:b]]
        return np.repeat(np.arange(b - a), sizes), np.concatenate([*index[a:b], np.zeros(0, int)]).astype(int), np.concatenate([*value[a:b], np.zeros(0)])

    held = len(got) // 5
    model = fit(*flat(held, len(got)), y[held:])
    if held and len(model.grades) > 1:
        rows, feature, values = flat(0, held)
        tail = model.tails(_sums(rows, model.weights[feature] * values, held))[:, -1]
        if 0 < (top := y[:held] >= model.grades[-1]).sum() < held:
            model.cut = max(_best_cut(tail, top), top.mean() / 2)
    return model


def grade_documents(docs: DataFrame, model: OrdinalModel, features: Features) -> DataFrame:
    """row (all columns of docs but text, as a struct), text, expected_grade, tail_probability (of the highest grade) and selected."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # DIMENSIONS numbers, whatever the number of documents
    packed = docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("row"), F.col("text").cast("string").alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in text_blocks(batches, "text"):
            rows, feature, values = features(Words(as_bytes(batch["text"])))
            tails = model.tails(_sums(rows, model.weights[feature] * values, batch.num_rows))
            expected = model.grades[0] + tails @ np.diff(model.grades)
            tail = tails[:, -1] if tails.shape[1] else np.ones(batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch["row"], batch["text"], pa.array(expected), pa.array(tail), pa.array(tail >= model.cut)],
                                             ["row", "text", "expected_grade", "tail_probability", "selected"])

    schema = packed.select("row", "text", F.lit(0.0).alias("expected_grade"), F.lit(0.0).alias("tail_probability"), F.lit(True).alias("selected")).schema
    return packed.mapInArrow(score, schema)


def grades(docs: DataFrame, labels: DataFrame, grade: str, features: Features) -> DataFrame:
    """doc_id, expected_grade, tail_probability and selected of every row, from a model trained on the labels."""
    graded = grade_documents(docs.select("doc_id", "text"), train(docs, labels, grade, features), features)
    return graded.select("row.doc_id", "expected_grade", "tail_probability", "selected")
