"""Embedding tables as integer matrices, and sums over all their rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(embeddings: DataFrame) -> tuple[DataFrame, int]:
    """The rows whose vector has only finite entries, and the vectors' length.

    A table may hold vectors of another length by mistake: those that differ from the most common one (the longer
    of two equally common ones) are dropped too. An empty table has length 0.
    """
    finite = embeddings.where(F.forall("embedding", lambda x: F.abs(x) < float("inf")))  # false or null for the others
    size = F.size("embedding")
    most = finite.groupBy(size.alias("size")).count().where("size > 0").orderBy(F.desc("count"), F.desc("size")).first()
    return (finite.where(size == most["size"]), most["size"]) if most else (finite.limit(0), 0)


def floors(vectors: pa.Array, scale: int) -> np.ndarray:
    """floor(scale * entry) of every vector, one row each."""
    entries = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(scale * entries).astype(np.int64).reshape(len(vectors), -1)


def total(rows: DataFrame, summed, width: int) -> list[int]:
    """The exact sum over all rows of `summed(batch)`, an int64 array of this width for each record batch."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.zeros(width, np.int64)
        for batch in batches:
            own += summed(batch)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width, dtype=np.int32)), pa.array(own)], ["k", "value"])

    sums = rows.mapInArrow(partial, "k int, value long").groupBy("k").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value"))
    out = [0] * width
    for r in sums.collect():  # as many rows as the array is wide
        out[r["k"]] = int(r["value"])
    return out
