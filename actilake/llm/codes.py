"""Short codes for embeddings: each part of a vector is replaced by the number of its nearest codebook entry.

The codebooks are fitted by Lloyd's rounds with two trees. Vectors are grouped in blocks, each with a tree over every
part, whose leaves keep their bounding boxes and sums. Another tree holds the codebook's entries. Both are walked down
together: an entry node that is farther from a point node than some other entry can be is dropped. A leaf with one
entry left is assigned whole, by its cached sums; the points of the others are compared with the entries. All numbers
are integers, so ties and sums are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actilake.functions.joins import stored
from actilake.llm.vectors import floors, total, usable_vectors

SCALE = 4096
LEAF = 16  # points in a leaf, about


def edges(n: int, depth: int) -> np.ndarray:
    """Bounds of the nodes of n points at this depth; those of every depth are among those of the next."""
    return np.arange(2**depth + 1) * n >> depth


def tree_order(points: np.ndarray, depth: int) -> np.ndarray:
    """An order of the points in which every node of the tree is a range, split at the middle of its widest side."""
    order = np.arange(len(points))
    for level in range(depth):
        at, now = edges(len(points), level), points[order]
        widest = np.argmax(np.maximum.reduceat(now, at[:-1]) - np.minimum.reduceat(now, at[:-1]), axis=1)
        node = np.repeat(np.arange(len(at) - 1), np.diff(at))
        order = order[np.lexsort((now[np.arange(len(now)), widest[node]], node))]
    return order


def _boxes(low: np.ndarray, high: np.ndarray, depth: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Bounding boxes of all nodes, from the root to the leaves; arrays are (parts, nodes, width)."""
    levels = [(low, high)]
    for _ in range(depth):
        low, high = np.minimum(low[:, ::2], low[:, 1::2]), np.maximum(high[:, ::2], high[:, 1::2])
        levels.append((low, high))
    return levels[::-1]


def possible_entries(low: np.ndarray, high: np.ndarray, book: np.ndarray) -> np.ndarray:
    """For every leaf of each part, which entries can be the nearest to one of its points: (parts, leaves, entries)."""
    parts, k, _ = book.shape
    depth, entry_depth = low.shape[1].bit_length() - 1, (k - 1).bit_length()
    padded = np.concatenate([book, np.repeat(book[:, -1:], 2**entry_depth - k, axis=1)], axis=1)
    order = np.stack([tree_order(p, entry_depth) for p in padded])
    sorted_book = np.take_along_axis(padded, order[:, :, None], axis=1)
    points, entries = _boxes(low, high, depth), _boxes(sorted_book, sorted_book, entry_depth)
    alive = np.ones((parts, 1, 1), bool)
    for level in range(max(depth, entry_depth) + 1):
        p_low, p_high = (side[:, :, None] for side in points[min(level, depth)])
        e_low, e_high = (side[:, None] for side in entries[min(level, entry_depth)])
        alive = alive.repeat(p_low.shape[1] // alive.shape[1], axis=1).repeat(e_low.shape[2] // alive.shape[2], axis=2)
        nearest = (np.maximum(np.maximum(e_low - p_high, p_low - e_high), 0) ** 2).sum(axis=3)
        farthest = (np.maximum(e_high - p_low, p_high - e_low) ** 2).sum(axis=3)
        alive &= nearest <= np.where(alive, farthest, np.iinfo(np.int64).max).min(axis=2, keepdims=True)
    out = np.zeros((parts, alive.shape[1], padded.shape[1]), bool)
    np.put_along_axis(out, np.broadcast_to(order[:, None], alive.shape), alive, axis=2)
    return out[:, :, :k]


def blocks(rows: DataFrame, parts: int) -> DataFrame:
    """Vectors in blocks with their trees, written once and read in every round."""
    label = rows.schema["label"].dataType.simpleString()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            n = len(batch)
            depth = max((n // LEAF).bit_length() - 1, 0)
            points = floors(batch["embedding"], SCALE).reshape(n, parts, -1).transpose(1, 0, 2)
            order = np.stack([tree_order(p, depth) for p in points])
            points, at = np.take_along_axis(points, order[:, :, None], axis=1), edges(n, depth)[:-1]
            kept = [points, order, *(f.reduceat(points, at, axis=1) for f in (np.minimum, np.maximum, np.add))]
            whole = [pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), batch[c]) for c in ("vec_id", "label")]
            yield pa.RecordBatch.from_arrays([*whole, *(pa.array([a.astype("<i8" if k == 4 else "<i4").tobytes()]) for k, a in enumerate(kept))], names)

    names = ["vec_ids", "labels", "points", "place", "low", "high", "sums"]
    return stored(rows.mapInArrow(build, f"vec_ids array<long>, labels array<{label}>, " + ", ".join(f"{c} binary" for c in names[2:])))


class Block:
    """One row of `blocks`, with its points assigned to the entries of the codebooks (parts, entries, width)."""

    def __init__(self, batch: pa.RecordBatch, row: int, book: np.ndarray):
        parts, _, width = book.shape
        self.points, self.place, low, high, self.sums = (
            np.frombuffer(batch[c][row].as_buffer(), "<i8" if c == "sums" else "<i4").astype(np.int64).reshape(parts, -1, *([] if c == "place" else [width]))
            for c in ("points", "place", "low", "high", "sums"))
        self.sizes = np.diff(edges(self.points.shape[1], low.shape[1].bit_length() - 1))
        possible = possible_entries(low, high, book)
        self.sure = possible.sum(axis=2) == 1
        self.leaf_entry = possible.argmax(axis=2)
        self.entry = np.repeat(self.leaf_entry, self.sizes, axis=1)
        self.open = np.repeat(~self.sure, self.sizes, axis=1)
        part, at = np.nonzero(self.open)
        apart = ((self.points[part, at][:, None] - book[part]) ** 2).sum(axis=2)
        self.entry[part, at] = apart.argmin(axis=1)  # the first of equally near ones

    def add_to(self, sums: np.ndarray) -> None:
        """Add the number of points and their sum to the (parts, entries, 1 + width) sums of their entries."""
        part, leaf = np.nonzero(self.sure)
        whole = np.column_stack([self.sizes[leaf], self.sums[part, leaf]])
        np.add.at(sums, (part, self.leaf_entry[part, leaf]), whole)
        part, at = np.nonzero(self.open)
        np.add.at(sums, (part, self.entry[part, at]), np.column_stack([np.ones(len(at), np.int64), self.points[part, at]]))


def fit_codebooks(table: DataFrame, book: np.ndarray, rounds: int) -> np.ndarray:
    """Entries after these rounds: each the mean of its points, rounded down. One without points stays as it is."""
    parts, k, width = book.shape
    for _ in range(rounds):
        def summed(batch: pa.RecordBatch, book: np.ndarray = book) -> np.ndarray:
            sums = np.zeros((parts, k, 1 + width), np.int64)
            for row in range(len(batch)):
                Block(batch, row, book).add_to(sums)
            return sums.ravel()

        sums = np.array(total(table, summed, parts * k * (1 + width)), dtype=np.int64).reshape(parts, k, 1 + width)
        count = sums[:, :, :1]
        book = np.where(count > 0, sums[:, :, 1:] // np.maximum(count, 1), book)
    return book


def compress(embeddings: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """vec_id, label, code and error of every usable row, and the codebooks (parts, entries, width).

    The codebooks start from the vectors with the smallest ids. code has two hexadecimal digits for each part, and error
    is the squared distance between the vector and what its code stands for. Rows whose vector is null or has null or
    infinite entries or NaN are left out; repeated rows count each. An empty table gives no rows.
    """
    rows, d = usable_vectors(embeddings.select(F.col("vec_id").cast("long"), "label", "embedding"))
    if d % parts:
        raise ValueError(f"vectors of {d} entries cannot be cut into {parts} equal parts")
    first = [r["embedding"] for r in rows.orderBy("vec_id", "embedding").limit(entries).collect()]
    book = np.floor(SCALE * np.array(first, np.float64)).astype(np.int64).reshape(len(first), parts, d // parts).transpose(1, 0, 2)
    table = blocks(rows, parts)
    if first:
        book = fit_codebooks(table, book, rounds)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                block = Block(batch, row, book)
                apart = ((block.points - np.take_along_axis(book, block.entry[:, :, None], axis=1)) ** 2).sum(axis=2)
                code, error = np.empty_like(block.entry), np.empty_like(apart)
                np.put_along_axis(code, block.place, block.entry, axis=1)
                np.put_along_axis(error, block.place, apart, axis=1)
                texts = [c.tobytes().hex() for c in code.T.astype(np.uint8)]
                yield pa.RecordBatch.from_arrays([batch["vec_ids"][row].values, batch["labels"][row].values, pa.array(texts), pa.array(error.sum(axis=0))],
                                                 ["vec_id", "label", "code", "error"])

    label = rows.schema["label"].dataType.simpleString()
    return table.mapInArrow(encode, f"vec_id long, label {label}, code string, error long"), book


def codebook_digest(book: np.ndarray) -> str:
    """SHA-256 of all entries' numbers in order, joined by commas."""
    return hashlib.sha256(",".join(map(str, book.ravel().tolist())).encode()).hexdigest()


def add_label_errors(codes: DataFrame) -> DataFrame:
    """The codes with label_error, the error of all rows with the same label; rows without a label count together."""
    codes = stored(codes)
    errors = stored(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")))
    return codes.join(errors, F.col("label").eqNullSafe(F.col("of"))).drop("of")
