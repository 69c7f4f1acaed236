"""Passages that documents repeat from earlier ones, found level by level.

A run of words can occur twice only if its parts do. So short windows are compared first, and only around those
that occur in two documents are windows of up to twice the length built and compared, until the full length
is reached. At the shorter lengths the part with the smallest hash stands for a window: equal windows have equal
parts, and neighbouring windows mostly share theirs.

Documents are handled in blocks of some megabytes. A block sends each of its distinct hashes on once, however many of its
documents hold it, so a passage that a third of all documents share costs one entry a block. Hashes are dealt to buckets whose
number grows with the text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actilake.llm.words import Words, as_bytes, gram_hashes, mix
from actilake.session import work_dir

WINDOW = 13
SHORTEST = 7  # words that the first level compares, at most
BLOCK_BYTES = 4 << 20
BUCKET_BYTES = 16 << 20  # of text whose hashes are compared in one group
BLOCK = "block long, n_bytes long, ids binary, known binary, ends binary, packed binary"
#: What the last level compares beside the 64-bit hash: 32 bits of another hash, and the smallest document of the block.
DETAIL = np.dtype([("check", "<u4"), ("doc", "<i8")])


def lengths(window: int) -> list[int]:
    """Words compared at each level; each length is at most twice the one before."""
    out = [window]
    while out[0] > SHORTEST:
        out.insert(0, (out[0] + 1) // 2)
    return out


def _smallest(values: np.ndarray, n: int) -> np.ndarray:
    """Smallest of the n values from each position on."""
    width = 1
    while width < n:
        step = min(width, n - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values


def _binaries(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The items of data up to each end, as one binary value each."""
    offsets = np.concatenate([[0], ends]).astype(np.int64) * data.itemsize
    return pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))]).cast(pa.binary())


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of documents: their ids, where each text ends, and the compressed texts."""
    block, compress = TaskContext.get().partitionId() << 33, zstandard.ZstdCompressor(level=1).compress
    ids, texts, size = [], [], 0

    def row() -> pa.RecordBatch:
        known = np.array([i is not None for i in ids])
        values = [block, size, np.array([i or 0 for i in ids], np.int64).tobytes(), known.tobytes(), np.cumsum([len(t) for t in texts]).astype(np.int64).tobytes(),
                  compress(b"".join(texts))]
        types = [pa.int64()] * 2 + [pa.binary()] * 4
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], ["block", "n_bytes", "ids", "known", "ends", "packed"])

    for batch in batches:
        for doc, text in zip(batch["doc_id"].to_pylist(), as_bytes(batch["text"])):
            if texts and size + len(text or b"") > BLOCK_BYTES:
                yield row()
                block, ids, texts, size = block + 1, [], [], 0
            ids.append(doc)
            texts.append(text or b"")
            size += len(texts[-1])
    if texts:
        yield row()


@dataclass
class _Level:
    """The distinct hashes of a block's candidate windows, in order, and what is known of each."""

    hashes: np.ndarray
    of_window: np.ndarray  # which hash stands for each window
    an_example: np.ndarray  # a window of each hash
    least: np.ndarray  # smallest and largest document that holds it
    most: np.ndarray


class _Block:
    """A block's texts, with the windows that are still candidates."""

    def __init__(self, row: dict, window: int):
        expanded, ends = zstandard.ZstdDecompressor().decompress(row["packed"]), np.frombuffer(row["ends"], np.int64)
        self.ids, self.known = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["known"], bool)
        self.texts = [expanded[a:b] for a, b in zip([0, *ends[:-1]], ends)]
        self.words, self.window = Words(self.texts), window
        self.of_word = self.words.hashes()
        text = self.words.text_of_word()
        last = max(len(text) - window + 1, 0)
        self.at = np.flatnonzero((text[:last] == text[window - 1 :]) & self.known[text[:last]])
        self.doc = self.ids[text]
        self.found = {}
        for part in row["found"] or []:
            self.found.setdefault(part["level"], []).append(np.frombuffer(part["held"], np.int32))

    def level(self, length: int) -> _Level:
        if not len(self.at):
            none = np.zeros(0, np.int64)
            return _Level(none.astype(np.uint64), none, none, none, none)
        own = _smallest(mix(gram_hashes(self.of_word, length)), self.window - length + 1)[self.at]
        order = np.argsort(own)
        new = np.append(True, np.diff(own[order]) > 0)
        start = np.flatnonzero(new)
        of_window = np.empty(len(own), np.int64)
        of_window[order] = np.cumsum(new) - 1
        doc = self.doc[self.at][order]
        return _Level(own[order][start], of_window, order[start], np.minimum.reduceat(doc, start), np.maximum.reduceat(doc, start))

    def held_elsewhere(self, level: int, n: int) -> np.ndarray:
        held = np.zeros(n, bool)
        for part in self.found.get(level, []):
            held[part] = True
        return held

    def narrow(self, levels: list[int]) -> None:
        """Keep the windows whose part occurred in two documents at each of the levels."""
        for k, length in enumerate(levels):
            now = self.level(length)
            self.at = self.at[(self.held_elsewhere(k, len(now.hashes)) | (now.least < now.most))[now.of_window]]

    def checks(self, at: np.ndarray) -> np.ndarray:
        """Another hash of the windows at these words."""
        return (mix(gram_hashes(mix(~self.of_word), self.window))[at] >> np.uint64(32)).astype(np.uint32)

    def repeated_words(self, levels: list[int]) -> np.ndarray:
        """Whether each word is in a window that a smaller document holds too."""
        self.narrow(levels[:-1])
        now = self.level(levels[-1])
        first = self.at[self.held_elsewhere(len(levels) - 1, len(now.hashes))[now.of_window] | (self.doc[self.at] > now.least[now.of_window])]
        n = len(self.words) + 1
        return np.cumsum(np.bincount(first, minlength=n) - np.bincount(first + self.window, minlength=n))[:-1] > 0


def _send(levels: list[int], level: int, buckets: int):
    """The distinct hashes of each block at a level, by bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for one in range(batch.num_rows) for r in batch.slice(one, 1).to_pylist()):
            block = _Block(row, levels[-1])
            block.narrow(levels[:level])
            now = block.level(levels[level])
            if not len(now.hashes):
                continue
            bucket = ((now.hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
            first = np.flatnonzero(np.append(True, np.diff(bucket) > 0))
            ends = np.append(first[1:], len(bucket))
            details = pa.nulls(len(first), pa.binary())
            if level == len(levels) - 1:
                more = np.empty(len(bucket), DETAIL)
                more["check"], more["doc"] = block.checks(block.at[now.an_example]), now.least
                details = _binaries(more, ends)
            yield pa.RecordBatch.from_arrays([pa.array(bucket[first]), pa.array(np.full(len(first), row["block"])), pa.array(first.astype(np.int32)), _binaries(now.hashes, ends), details],
                                             ["bucket", "block", "first", "hashes", "details"])

    return run


def _compare(level: int, last: bool):
    """For each block, which of its hashes another block holds too; at the last level, in a smaller document."""
    def run(bucket: pa.Table) -> pa.Table:
        hashes = np.frombuffer(b"".join(bucket["hashes"].to_pylist()), np.uint64)
        n = np.array([len(h) // 8 for h in bucket["hashes"].to_pylist()])
        ends = np.cumsum(n)
        place = np.arange(len(hashes)) - np.repeat(ends - n - bucket["first"].to_numpy(), n)
        held = np.zeros(len(hashes), bool)
        if last:
            more = np.frombuffer(b"".join(bucket["details"].to_pylist()), DETAIL)
            order = np.lexsort((more["doc"], more["check"], hashes))
            new = np.append(True, (np.diff(hashes[order]) > 0) | (more["check"][order][1:] != more["check"][order][:-1]))
            doc = more["doc"][order]
            held[order] = doc > doc[np.flatnonzero(new)][np.cumsum(new) - 1]
        else:
            order = np.argsort(hashes)
            same = np.diff(hashes[order]) == 0
            held[order] = np.append(same, False) | np.append(False, same)
        marked = _binaries(place[held].astype(np.int32), np.cumsum(held)[ends - 1])
        out = pa.Table.from_arrays([bucket["block"].combine_chunks(), pa.array(np.full(len(n), level, np.int32)), marked], ["block", "level", "held"])
        return out.filter(pa.array(np.add.reduceat(held, ends - n, dtype=np.int64) > 0))

    return run


def remove_repeats(docs: DataFrame, window: int = WINDOW, keep_text: bool = True) -> DataFrame:
    """doc_id, n_words, n_removed, kept_sha256 and, if asked for, the kept text of every row.

    Removed are the words of every window that a document with a smaller doc_id holds too. Kept words are
    joined by single spaces. A null or empty text has no words. Rows that share a doc_id do not count as
    repeats of each other; rows without one are kept whole, and others are not compared with them.
    """
    spark, levels = docs.sparkSession, lengths(window)
    path = work_dir(spark, "text-blocks")
    (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_pack, BLOCK)
     .write.mode("overwrite").option("compression", "none").parquet(path))
    blocks = spark.read.schema(BLOCK).parquet(path)
    buckets = 1 + (blocks.agg(F.sum("n_bytes")).first()[0] or 0) // BUCKET_BYTES
    found = spark.createDataFrame([], "block long, level int, held binary")

    def with_found() -> DataFrame:
        return blocks.join(found.groupBy("block").agg(F.collect_list(F.struct("level", "held")).alias("found")), "block", "left")

    for k in range(len(levels)):
        state = with_found() if k else blocks.withColumn("found", F.lit(None).cast("array<struct<level:int,held:binary>>"))
        sent = state.mapInArrow(_send(levels, k, buckets), "bucket long, block long, first int, hashes binary, details binary")
        last = k == len(levels) - 1
        held = sent.groupBy("bucket").applyInArrow(_compare(k, last), found.schema)
        # The last level runs in one job with the removal, so both use the same shuffled blocks.
        found = found.union(held if last else held.checkpoint())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for one in range(batch.num_rows) for r in batch.slice(one, 1).to_pylist()):
            block = _Block(row, window)
            repeated, first, out = block.repeated_words(levels), block.words.first, []
            for k, text in enumerate(block.texts):
                words = text.split()
                gone = repeated[first[k] : first[k + 1]]
                kept = b" ".join(words if not gone.any() else [words[i] for i in np.flatnonzero(~gone)])
                out.append((int(block.ids[k]) if block.known[k] else None, len(words), int(gone.sum()), hashlib.sha256(kept).hexdigest(), *([kept.decode()] if keep_text else [])))
            columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept_sha256", "text"][: 4 + keep_text])

    return with_found().mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept_sha256 string" + ", text string" * keep_text)
