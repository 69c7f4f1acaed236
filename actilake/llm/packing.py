"""Pack tokenised documents into training sequences of a fixed length, in as few as possible.

Only the number of pieces of each length matters for the plan, and there are at most as many lengths as
a sequence has tokens. So the plan is made from one small histogram, whatever the number of documents,
and every piece then finds its place by its rank among those of its length.

The plan is a linear grouping scheme: the large lengths are split into groups of equal size and rounded
up to the longest of their group; the best mix of sequence layouts for these few lengths comes from a
linear programme; real lengths then take all places but each layout's last, and what is left is placed
by best fit.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from actilake.llm.words import text_blocks

VOCABULARY = "byte_bpe_50k.json"
#: Split pattern of byte-level BPE vocabularies of this family, as published with them.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_WORDS = 300_000
BROADCAST_ROWS = 4_000_000  # of three numbers each
GROUPS, SMALL = 60, 0.4  # of the grouping scheme; lengths up to SMALL of a sequence only fill gaps

# A single space or line break between two other characters never shares a token with what is before it.
_BREAK = re.compile(r"\n(?<=\S\n)(?=\S)")
_SPACE = re.compile(r" (?<=\S )(?=\S)")


class Encoder(dict):
    """Token ids, as little-endian 32-bit numbers, of a word with the space before it; filled as needed."""

    def __init__(self, vocabulary: str):
        super().__init__()
        with open(vocabulary, encoding="utf-8") as f:
            model = json.load(f)
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*printable}))}
        special = {t["content"]: t["id"] for t in model["added_tokens"]}
        ranks = {bytes(byte[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.special = special

    def __missing__(self, word: str) -> bytes:
        if len(self) > CACHED_WORDS:
            self.clear()
        marked = any(token in word for token in self.special)
        ids = self.encoding.encode(word, allowed_special="all") if marked else self.encoding.encode_ordinary(word)
        ids = array("I", ids).tobytes()
        if len(word) < 64:
            self[word] = ids
        return ids

    def ids(self, text: str) -> bytes:
        single = len(" ".join(text.split())) == len(text)  # white space only one at a time, between words
        out = []
        for n, line in enumerate(text.split("\n") if single else _BREAK.split(text)):
            if n:
                out.append(self["\n"])
            first, *rest = line.split(" ") if single else _SPACE.split(line)
            out.append(self[first])
            out += [self[" " + word] for word in rest]
        return b"".join(out)


@lru_cache(maxsize=1)
def encoder(vocabulary: str) -> Encoder:
    return Encoder(vocabulary)


def pieces(docs: DataFrame, vocabulary: str, length: int = 1024, end_id: int = 2, keep_ids: bool = False) -> DataFrame:
    """Token pieces of every row: doc_id, piece, start, length, ids_crc32, earlier (how many pieces of this length the
    same task has given before) and, if asked for, ids.

    A document is its token ids and then end_id. One of more than `length` tokens is cut so that all pieces but the first
    are full. A null or empty text is end_id alone; repeated rows are packed each on their own.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(vocabulary).ids, np.array([end_id], "<u4").tobytes()
        given = [0] * (length + 1)
        for batch in text_blocks(batches, "text"):
            rows = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = encode(text or "") + end
                first = (len(ids) // 4 - 1) % length + 1
                edges = [0, *range(first, len(ids) // 4 + 1, length)]
                for k, (a, b) in enumerate(zip(edges, edges[1:])):
                    part = ids[4 * a : 4 * b]
                    rows.append((doc, k, a, b - a, zlib.crc32(part), given[b - a], *([part] if keep_ids else [])))
                    given[b - a] += 1
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "earlier", "ids"][: 6 + keep_ids]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, earlier long" + ", ids binary" * keep_ids
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, schema)


def layouts(sizes: list[int], counts: list[float], capacity: int) -> list[tuple[np.ndarray, float]]:
    """Fractional optimum: how many sequences of which layout (pieces of each size) hold these pieces.

    Layouts enter one at a time: the knapsack with the greatest value under the present prices.
    """
    n, size = len(sizes), np.array(sizes)
    basis = np.diag(capacity // size).astype(float)  # a column for each layout
    amount = np.array(counts, float) / np.diag(basis)
    for _ in range(50 * n):
        price = np.linalg.solve(basis.T, np.ones(n))
        best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
        for c in range(int(size.min()), capacity + 1):
            fits = size <= c
            value = np.where(fits, best[c - np.where(fits, size, 0)] + price, -1)
            k = int(value.argmax())
            best[c], last[c] = (value[k], k) if value[k] > best[c - 1] else (best[c - 1], -1)
        if best[capacity] <= 1 + 1e-7:
            break
        column, c = np.zeros(n), capacity
        while c > 0:
            if last[c] < 0:
                c -= 1
            else:
                column[last[c]] += 1
                c -= sizes[last[c]]
        step = np.linalg.solve(basis, column)
        ratio = np.where(step > 1e-9, amount / np.where(step > 1e-9, step, 1), np.inf)
        out = int(ratio.argmin())
        amount = np.maximum(amount - ratio[out] * step, 0)
        basis[:, out], amount[out] = column, ratio[out]
    return [(basis[:, i].astype(int), amount[i]) for i in range(n)]


def plan(histogram: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Contents (piece lengths) and number of equal sequences that hold all pieces of the histogram."""
    small = capacity * SMALL
    left = {n: c for n, c in histogram.items() if c and n < capacity}
    done = [([capacity], histogram[capacity])] if histogram.get(capacity) else []
    large = sorted((n for n in left if n > small), reverse=True)
    groups: list[list[list[int]]] = []  # of [length, count], the longest first
    share, filled = -(-sum(left[n] for n in large) // GROUPS), 0
    for n in large:
        rest = left.pop(n)
        while rest:
            if filled % share == 0:
                groups.append([])
            take = min(rest, share - filled % share)
            groups[-1].append([n, take])
            filled, rest = filled + take, rest - take
    merged: dict[int, list[list[int]]] = defaultdict(list)
    for group in groups:
        merged[group[0][0]] += group
    sizes = list(merged)
    open_bins: list[tuple[int, int, tuple[int, ...]]] = []  # space, how many, contents; sorted
    for layout, amount in layouts(sizes, [sum(c for _, c in merged[s]) for s in sizes], capacity) if sizes else []:
        todo = int(amount + 1e-6)
        slots = [s for s, k in zip(sizes, layout) for _ in range(k)][:-1]
        while todo:
            # the next real lengths of each group take the places, as many sequences at once as they allow
            taken: dict[int, list[int]] = {s: [] for s in slots}
            for s in slots:
                at = taken[s][-1] if taken[s] else 0
                while at < len(merged[s]) and merged[s][at][1] <= taken[s].count(at):
                    at += 1
                taken[s].append(at)
            many = min([todo, *(merged[s][at][1] // taken[s].count(at) for s in taken for at in taken[s] if at < len(merged[s]))])
            content = tuple(merged[s][at][0] for s in taken for at in taken[s] if at < len(merged[s]))
            if not content:
                break
            for s in taken:
                for at in taken[s]:
                    if at < len(merged[s]):
                        merged[s][at][1] -= many
                merged[s] = [x for x in merged[s] if x[1]]
            insort(open_bins, (capacity - sum(content), many, content))
            todo -= many
    for group in merged.values():
        for n, c in group:
            left[n] = left.get(n, 0) + c
    for n in sorted(left, reverse=True):
        rest = left[n]
        while rest:
            at = bisect_left(open_bins, (n,))
            space, many, content = open_bins.pop(at) if at < len(open_bins) else (capacity, rest, ())
            each = min(space // n, rest)
            used = min(many, rest // each)
            if many > used and content:
                insort(open_bins, (space, many - used, content))
            insort(open_bins, (space - each * n, used, content + (n,) * each))
            rest -= used * each
    return done + [(list(content), many) for _, many, content in open_bins]


def places(spark: SparkSession, contents: list[tuple[list[int], int]]) -> DataFrame:
    """Where pieces go: those of `length` ranked from `first_rank` on take one sequence each from `first_sequence` on."""
    rows, ranks, sequence = [], defaultdict(int), 0
    for content, many in contents:
        offset = 0
        for n in content:
            rows.append((n, ranks[n], ranks[n] + many, sequence, offset))
            ranks[n] += many
            offset += n
        sequence += many
    return spark.createDataFrame(rows, "length long, first_rank long, end_rank long, first_sequence long, offset long")


def pack(docs: DataFrame, vocabulary: str, length: int = 1024, end_id: int = 2, keep_ids: bool = False) -> DataFrame:
    """Every piece of `pieces` with the sequence that holds it and its offset there.

    Sequences are filled from offset 0 without gaps. An empty table gives no pieces.
    """
    cut = pieces(docs, vocabulary, length, end_id, keep_ids).withColumn("part", F.spark_partition_id()).checkpoint()
    counts = cut.groupBy("part", "length").count().checkpoint()
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("part", "length", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    # Pieces with their ids then stay where they are: a row for each length in each partition is small for very many texts.
    first = F.broadcast(first) if counts.count() <= BROADCAST_ROWS else first
    ranked = cut.join(first, ["part", "length"]).withColumn("rank", F.col("first") + F.col("earlier"))
    # at most one row for each place in each layout, and layouts follow from the histogram
    where = F.broadcast(places(docs.sparkSession, plan(histogram, length)).withColumnRenamed("length", "n"))
    return (ranked.join(where, (F.col("length") == F.col("n")) & (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank")))
            .select(*cut.drop("part", "earlier").columns, (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"), "offset"))


def vocabulary_path() -> str:
    """The vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
