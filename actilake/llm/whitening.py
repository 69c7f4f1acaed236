"""Whitening of embeddings: projections on their principal components, each with variance 1.

Covariances come from variances alone. The variance of x + y is that of x, that of y and twice their covariance, so
one pass that adds up the squares of every dimension and of the sum of every two gives the whole matrix. Entries
are integers and centred before they are squared, so all sums are exact whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actilake.llm.vectors import floors, total, usable_vectors

SCALE, SHIFT = 1024, 100_000
SCHEMA = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


def covariance(n: int, sums: list[int], middle: np.ndarray, squares: list[int]) -> np.ndarray:
    """Covariance matrix from the squares of `dimension_squares`, exact but for one rounding of each entry."""
    d = len(sums)
    off = [s - n * int(m) for s, m in zip(sums, middle)]  # what rounding the centre has left
    alone = [n * squares[i] - off[i] ** 2 for i in range(d)]
    out = np.diag([v / n**2 for v in alone])
    pairs = iter(squares[d:])
    for i in range(d):
        for j in range(i + 1, d):
            both = n * next(pairs) - (off[i] + off[j]) ** 2
            out[i, j] = out[j, i] = (both - alone[i] - alone[j]) / (2 * n**2)
    return out


def dimension_squares(centred: np.ndarray) -> np.ndarray:
    """Sums over the rows of the square of every dimension, then of the sum of every two dimensions."""
    d = centred.shape[1]
    pairs = [((centred[:, i : i + 1] + centred[:, i + 1 :]) ** 2).sum(axis=0) for i in range(d)]
    return np.concatenate([(centred**2).sum(axis=0), *pairs])


def whiten(embeddings: DataFrame, components: int = 8) -> DataFrame:
    """For every usable row and each of the first components: its value there, and how far the row is from the mean.

    deviation is the sum over dimensions of (n * x - sum of x)^2, explained the component's share of all variance, and
    identity_error the largest difference between the whitened values' own covariance and the identity. A component
    without variance has null as whitened value. Rows whose vector is null or has null or infinite entries or NaN are
    left out; repeated rows count each. An empty table gives no rows.
    """
    rows, d = usable_vectors(embeddings.select("vec_id", "embedding"))
    if not d:
        return embeddings.sparkSession.createDataFrame([], SCHEMA)

    def entries(batch: pa.RecordBatch) -> np.ndarray:
        return floors(batch["embedding"], SCALE) + SHIFT

    n, *sums = total(rows, lambda batch: np.append(len(batch), entries(batch).sum(axis=0)), d + 1)
    middle = np.array([s // n for s in sums])
    squares = total(rows, lambda batch: dimension_squares(entries(batch) - middle), d * (d + 1) // 2)
    matrix = covariance(n, sums, middle, squares)
    value, vector = np.linalg.eigh(matrix)
    value, vector = value[::-1][:components], vector[:, ::-1][:, :components]
    flat = value <= np.trace(matrix) * 1e-12
    project = vector / np.sqrt(np.where(flat, 1, value))
    rest = np.array([s - n * int(m) for s, m in zip(sums, middle)])

    def whitened(batch: pa.RecordBatch) -> np.ndarray:
        return (entries(batch) - middle - rest / n) @ project

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.zeros((len(value) + 1, len(value)))
        for batch in batches:
            w = whitened(batch)
            own += np.vstack([w.T @ w, w.sum(axis=0)])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(own.size, dtype=np.int32)), pa.array(own.ravel())], ["k", "value"])

    added = dict(rows.mapInArrow(moments, "k int, value double").groupBy("k").agg(F.sum("value")).collect())
    own = np.array([added[k] for k in range(len(added))]).reshape(-1, len(value)) / n
    error = np.abs(own[:-1] - np.outer(own[-1], own[-1]) - np.eye(len(value)))[~flat][:, ~flat].max(initial=0.0)

    def project_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centred, w = entries(batch) - middle, whitened(batch)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(w.ravel(), mask=np.tile(flat, len(w))), w.shape[1]).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array((centred**2).sum(axis=1)), pa.array(centred @ rest), lists],
                                             ["vec_id", "squares", "cross", "whitened"])

    def exact(number: int) -> F.Column:
        return F.lit(Decimal(number)).cast("decimal(38,0)")

    # (n * x - sum)^2 = n^2 * c^2 - 2n * c * rest + rest^2, with c the entry less the rounded mean
    deviation = exact(n**2) * F.col("squares") - exact(2 * n) * F.col("cross") + exact(sum(int(r) ** 2 for r in rest))
    shares = F.array(*[F.lit(float(v)) for v in value / np.trace(matrix)]) if np.trace(matrix) else F.array_repeat(F.lit(None).cast("double"), len(value))
    return (rows.select(F.col("vec_id").cast("long"), "embedding")
            .mapInArrow(project_rows, "vec_id long, squares long, cross long, whitened array<double>")
            .select("vec_id", deviation.cast("decimal(38,0)").alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(shares, F.col("at")).alias("explained"), F.lit(float(error)).alias("identity_error")))
