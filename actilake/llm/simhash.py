"""SimHash near-duplicates: one fingerprint per document, linked when few bits differ.

Candidate pairs come from the pigeonring principle. Four 16-bit segments lie on a ring; if two
fingerprints differ in at most three bits, there is a segment from which every chain of consecutive
segments stays within its proportional share of the three bits: none in the first, one in two, two in
three. So the pair agrees on one segment and on three of the four parts of the next. These 28 bits are
the key under which fingerprints meet; longer chains and the full distance are tested only there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from actilake.llm.components import components
from actilake.llm.words import as_bytes, text_blocks

SEGMENTS, SEGMENT_BITS = 4, 16
#: Most fingerprints that one task compares under one key; more are dealt to pairs of blocks.
BLOCK = 16_384


def fingerprint(text: bytes | None, shingle: int = 3, seed: int = 42) -> int:
    """Majority of each bit over the XXH64 hashes of all shingles; zero for a text without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(g, seed) for g in grams), np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].astype(">u8").view(np.uint8)
        counts += np.unpackbits(part).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and 64-bit fingerprint (as a signed long) of every row."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, "text"):
            prints = np.array([fingerprint(t, shingle) for t in as_bytes(batch["text"])], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(of, "doc_id long, fingerprint long")


def _keys(fingerprint: Column) -> Column:
    """The sixteen keys of a fingerprint: segment, left-out quarter of the next one, 28 bits."""
    segment = [F.shiftrightunsigned(fingerprint, SEGMENT_BITS * (SEGMENTS - 1 - i)).bitwiseAND(0xFFFF) for i in range(SEGMENTS)]
    return F.array(*(F.lit((i * 4 + part) << 32).bitwiseOR(F.shiftleft(segment[i], 16))
                     .bitwiseOR(segment[(i + 1) % SEGMENTS].bitwiseAND(0xFFFF ^ (0xF << (4 * part))))
                     for i in range(SEGMENTS) for part in range(4)))


def link_bucket(prints: np.ndarray, start: int, max_bits: int = 3) -> np.ndarray:
    """Index of the first member of each fingerprint's group under one key.

    Groups grow from a member to everything near it, so members that were reached are not compared
    again and a dense group costs little more than its size.
    """
    turn = np.uint64(SEGMENT_BITS * start)
    turned = prints << turn | prints >> (np.uint64(64) - turn) if start else prints  # the chain's start comes first
    chains = [(np.uint64(64 - SEGMENT_BITS * n), n * max_bits // SEGMENTS) for n in (2, 3, 4)]
    group, left = np.full(len(prints), -1), np.arange(len(prints))
    while len(left):
        root, left = left[0], left[1:]
        group[root], frontier = root, [root]
        while frontier and len(left):
            apart = turned[left] ^ turned[frontier.pop()]
            near = np.ones(len(left), bool)
            for shift, budget in chains:
                near &= np.bitwise_count(apart >> shift) <= budget
            group[left[near]] = root
            frontier += left[near].tolist()
            left = left[~near]
    return group


def links(points: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (a, b) between nodes whose fingerprints differ in at most `max_bits` (3 or fewer) bits.

    points: node, fingerprint, one row for each distinct fingerprint. Every two near fingerprints are
    joined by a path of links; pairs within a group are not all listed.
    """
    if not 0 <= max_bits < SEGMENTS:
        raise ValueError("the segments find at most 3 differing bits")
    keyed = points.select("node", "fingerprint", F.explode(_keys(F.col("fingerprint"))).alias("key"))
    large = keyed.groupBy("key").count().where(F.col("count") > BLOCK).select("key", F.ceil(F.col("count") / BLOCK).alias("blocks"))
    mine = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    tiles = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
                        lambda other: F.least(mine, other) * F.col("blocks") + F.greatest(mine, other))
    dealt = (keyed.join(large, "key", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("long")))
             .select("key", F.explode(tiles).alias("tile"), "node", "fingerprint"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros((0, 4), np.int64)
        for batch in _and_last(batches):
            rows = rest if batch is None else np.vstack([rest, np.column_stack([np.asarray(c) for c in batch.columns])])
            cuts = np.flatnonzero(np.any(np.diff(rows[:, :2], axis=0), axis=1)) + 1
            cuts = np.concatenate([[0], cuts, [len(rows)] if batch is None else []]).astype(int)
            out = []
            for i in np.flatnonzero(np.diff(cuts) > 1):
                bucket = rows[cuts[i] : cuts[i + 1]]
                group = link_bucket(bucket[:, 3].copy().view(np.uint64), int(bucket[0, 0] >> 34), max_bits)
                linked = group != np.arange(len(group))
                out.append(np.column_stack([bucket[linked, 2], bucket[group[linked], 2]]))
            rest = rows[cuts[-1] :]
            if out:
                out = np.unique(np.vstack(out), axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(out[:, 0]), pa.array(out[:, 1])], ["a", "b"])

    return (dealt.repartition("key", "tile").sortWithinPartitions("key", "tile")
            .mapInArrow(compare, "a long, b long"))


def _and_last(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every row.

    component_id is the smallest doc_id that can be reached over links of at most `max_bits` bits. Rows
    with one doc_id count as one document. A null or empty text has fingerprint zero and is linked like
    any other; a row without doc_id gets the component of its text, or null if no row there has one.
    """
    prints = fingerprints(docs, shingle).checkpoint()
    points = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    groups = components(links(points.where("node is not null"), max_bits))
    grouped = points.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return (prints.join(grouped, "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def keep_one(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """docs with one document of each group of near-duplicates: the one with the smallest doc_id.

    Repeated rows are kept once. Rows without doc_id are kept, once for each text.
    """
    others = near_duplicates(docs, shingle, max_bits).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)
