"""Masked pseudo-likelihood: how well each word of a document is predicted from the words on both sides.

Words are hashed to a fixed number of tokens, and their neighbours to a larger one. The network adds up what it knows of the neighbours at each
distance, and predicts the token in two steps: one of 32 classes, then one of the 32 members of the class.
A vocabulary of all words, which grows with the documents and stays a distributed table, gives each word's share
of its token. The log-probabilities of all words add up to the document's score.

Training runs where the documents are. Every task starts from the same network, goes once over its own
documents and returns what it has learned; the mean of these, weighted by their words, is the new network.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actilake.llm.words import Words, as_bytes, text_blocks
from actilake.session import work_dir

SIDE = 32  # classes, and members of each
TOKENS, WIDTH, REACH = SIDE * SIDE, 8, 2
DETAIL = 16  # neighbours are told apart more finely than the predicted tokens
EDGE = TOKENS * DETAIL  # stands for what is before and after a text
OFFSETS = [d for d in range(-REACH, REACH + 1) if d]
SHAPES = {"near": (EDGE + 1, WIDTH), "place": (len(OFFSETS), WIDTH), "class": (SIDE, WIDTH), "class bias": (SIDE,),
          "inner": (SIDE, WIDTH), "member": (SIDE, WIDTH), "member bias": (SIDE, SIDE)}
SIZE = sum(math.prod(s) for s in SHAPES.values())
BATCH, RATE = 8192, 0.05
BLOCK_WORDS = 1 << 21  # that are looked up in the vocabulary together
NO_ID = -(1 << 63)  # stands for a null doc_id
PARTS = "block long, word long, texts binary, documents binary"


@dataclass
class LanguageModel:
    """The network, and the vocabulary: a table of word (its 64-bit hash) and log_share (of its token).

    All words that are not in the vocabulary count as one that was seen once; unseen has its log_share by token.
    """

    network: np.ndarray
    vocabulary: DataFrame
    unseen: np.ndarray


def split(vector: np.ndarray) -> dict[str, np.ndarray]:
    """The network's parts, as views of one vector."""
    out, at = {}, 0
    for name, shape in SHAPES.items():
        out[name] = vector[at : at + math.prod(shape)].reshape(shape)
        at += math.prod(shape)
    return out


def start() -> np.ndarray:
    vector = np.random.default_rng(1).normal(0, 0.1, SIZE).astype(np.float32)
    net = split(vector)
    net["place"][:] = 1
    net["class bias"][:] = net["member bias"][:] = 0
    return vector


def tokens(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of all texts with REACH edges around each, the positions of the words, and their hashes."""
    words = Words(texts, lower=True)
    text = words.text_of_word()
    at = np.arange(len(words)) + REACH * (text + 1)
    out = np.full(len(words) + REACH * (len(texts) + 1), EDGE, np.int32)
    hashes = words.hashes()
    out[at] = (hashes >> np.uint64(65 - EDGE.bit_length())).astype(np.int32)
    return out, at, hashes.view(np.int64)


def token_of(words: np.ndarray) -> np.ndarray:
    """The predicted token of each word hash."""
    return (words.view(np.uint64) >> np.uint64(65 - TOKENS.bit_length())).astype(np.int64)


def _softmax(x: np.ndarray) -> np.ndarray:
    x -= x.max(axis=1, keepdims=True)
    np.exp(x, out=x)
    x /= x.sum(axis=1, keepdims=True)
    return x


def predict(net: dict[str, np.ndarray], sequence: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hidden values and probabilities of all classes, and of all members of the true class, at each position."""
    hidden = np.zeros((len(at), WIDTH), np.float32)
    for place, d in zip(net["place"], OFFSETS):
        hidden += net["near"][sequence[at + d]] * place
    np.tanh(hidden, out=hidden)
    group = sequence[at] // DETAIL // SIDE
    classes = _softmax(hidden @ net["class"].T + net["class bias"])
    members = _softmax((hidden + net["inner"][group]) @ net["member"].T + net["member bias"][group])
    return hidden, classes, members


def log_probabilities(net: dict[str, np.ndarray], sequence: np.ndarray, at: np.ndarray) -> np.ndarray:
    out = [np.zeros(0)]
    for a in range(0, len(at), BATCH):
        here = at[a : a + BATCH]
        _, classes, members = predict(net, sequence, here)
        n, token = np.arange(len(here)), sequence[here] // DETAIL
        out.append(np.log(np.maximum(classes[n, token // SIDE].astype(float) * members[n, token % SIDE], 1e-30)))
    return np.concatenate(out)


def learn(vector: np.ndarray, seen: np.ndarray, sequence: np.ndarray, at: np.ndarray) -> None:
    """One pass of adaptive gradient steps over the positions, in place."""
    net, past = split(vector), split(seen)

    def step(name: str, slope: np.ndarray, rows: np.ndarray | slice = slice(None)) -> None:
        total = past[name][rows] + slope * slope
        past[name][rows] = total
        net[name][rows] += RATE * slope / np.sqrt(total)

    def step_rows(name: str, index: np.ndarray, slopes: np.ndarray) -> None:
        order = np.argsort(index, kind="stable")
        first = np.flatnonzero(np.append(True, np.diff(index[order]) > 0))
        step(name, np.add.reduceat(slopes[order], first), index[order][first])

    for a in range(0, len(at), BATCH):
        here = at[a : a + BATCH]
        token, n = sequence[here] // DETAIL, np.arange(len(here))
        group, member = token // SIDE, token % SIDE
        hidden, classes, members = predict(net, sequence, here)
        classes *= -1
        members *= -1
        classes[n, group] += 1
        members[n, member] += 1
        classes /= len(here)
        members /= len(here)
        inner = members @ net["member"]
        slope = (classes @ net["class"] + inner) * (1 - hidden**2)
        near = [(i, sequence[here + d]) for i, d in enumerate(OFFSETS)]
        around = np.concatenate([t for *_, t in near]), np.concatenate([slope * net["place"][i] for i, _ in near])
        place = np.stack([(slope * net["near"][t]).sum(axis=0) for *_, t in near])
        step("member", members.T @ (hidden + net["inner"][group]))
        step_rows("member bias", group, members)
        step_rows("inner", group, inner)
        step("class", classes.T @ hidden)
        step("class bias", classes.sum(axis=0))
        step("place", place)
        step_rows("near", *around)


def _learned(docs: DataFrame, vector: np.ndarray) -> DataFrame:
    """For each task, the sum over its words of the network it ends with, and their number."""
    shared = docs.sparkSession.sparkContext.broadcast(vector)  # SIZE numbers

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, seen, n = shared.value.copy(), np.full(SIZE, 1e-6, np.float32), 0
        for batch in text_blocks(batches, "text", 1 << 20):
            sequence, at, _ = tokens(as_bytes(batch["text"]))
            learn(own, seen, sequence, at)
            n += len(at)
        yield pa.RecordBatch.from_arrays([pa.array([(own * np.float64(n)).tobytes()]), pa.array([float(n)])], ["total", "n"])

    return docs.select(F.col("text").cast("string")).mapInArrow(run, "total binary, n double")


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, n = np.zeros(SIZE), 0.0
    for batch in batches:
        for vector, count in zip(batch["total"], batch["n"].to_pylist()):
            total += np.frombuffer(vector.as_buffer(), np.float64)
            n += count
    yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()]), pa.array([n])], ["total", "n"])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_blocks(batches, "text"):
        words, n = np.unique(Words(as_bytes(batch["text"]), lower=True).hashes().view(np.int64), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(n)], ["word", "n"])


def count_words(docs: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """The vocabulary of all documents, and the log_share of an unseen word in each token."""
    spark = docs.sparkSession
    path = work_dir(spark, "word-counts")
    counted = docs.select(F.col("text").cast("string")).mapInArrow(_count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    token = F.shiftrightunsigned("word", 65 - TOKENS.bit_length())
    counted.withColumn("token", token.cast("int")).write.mode("overwrite").parquet(path)
    words = spark.read.parquet(path)
    total = np.ones(TOKENS)
    for row in words.groupBy("token").agg(F.sum("n").alias("n")).collect():  # TOKENS rows at most
        total[row.token] += row.n
    share = F.log(F.col("n") / F.get(F.lit(total.tolist()), F.col("token")))
    return words.select("word", share.alias("log_share")), -np.log(total)


def train(docs: DataFrame, first: int = 500) -> LanguageModel:
    """Model trained on all documents; the network starts on about `first` of them in one task.

    Results of the tasks are added up in two steps, so that no task gets more than the square root of them.
    """
    vector = start()
    for part in (docs.limit(first).coalesce(1), docs):
        learned = _learned(part, vector)
        groups = max(1, math.isqrt(learned.rdd.getNumPartitions()))
        added = learned.repartition(groups).mapInArrow(_add, learned.schema).repartition(1).mapInArrow(_add, learned.schema).first()
        if added.n:
            vector = (np.frombuffer(added.total) / added.n).astype(np.float32)
    return LanguageModel(vector, *count_words(docs))


def score_documents(docs: DataFrame, model: LanguageModel | None = None) -> DataFrame:
    """doc_id, n_words, log_probability (the sum over all words) and mean_log_probability of every row.

    Without a given model, one is trained on the same documents. A null text, or one without words, has
    sum 0 and no mean.

    Documents are scored by the network in blocks. Each block sends every distinct word once, with the texts it
    stands in, to the vocabulary, so a frequent word makes one row per block.
    """
    model = model or train(docs)
    shared = docs.sparkSession.sparkContext.broadcast((model.network, model.unseen))

    def rows(block: int, ids: list[np.ndarray], scores: list[np.ndarray], hashes: list[np.ndarray], texts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        words, text = np.concatenate(hashes), np.concatenate(texts)
        order = np.argsort(words, kind="stable")
        words, text = words[order], text[order]
        first = np.flatnonzero(np.diff(words, prepend=~words[:1]))
        ends = np.append(first, len(words))
        for a in range(0, len(first), 1 << 15):
            end = ends[a : a + (1 << 15) + 1]
            n, offsets = len(end) - 1, ((end - end[0]) * 4).astype(np.int32)
            held = pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(offsets), pa.py_buffer(text[end[0] : end[-1]])])
            yield pa.RecordBatch.from_arrays([pa.array(np.full(n, block)), pa.array(words[end[:-1]]), held, pa.nulls(n, pa.binary())], ["block", "word", "texts", "documents"])
        # The block's documents go with it. Their word only spreads such rows over the tasks.
        documents = np.concatenate(ids).tobytes() + np.concatenate(scores).tobytes()
        yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([block]), pa.array([b""]), pa.array([documents])], ["block", "word", "texts", "documents"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net, block = split(shared.value[0]), TaskContext.get().partitionId() << 33
        held, n_texts, n_words = ([], [], [], []), 0, 0
        for batch in text_blocks(batches, "text"):
            sequence, at, hashes = tokens(as_bytes(batch["text"]))
            text = np.cumsum(sequence == EDGE)[at] // REACH - 1
            total = np.bincount(text, log_probabilities(net, sequence, at), batch.num_rows)
            for part, new in zip(held, (pc.fill_null(batch["doc_id"], NO_ID).to_numpy(), total, hashes, (text + n_texts).astype(np.int32))):
                part.append(new)
            n_texts, n_words = n_texts + batch.num_rows, n_words + len(at)
            if n_words >= BLOCK_WORDS:
                yield from rows(block, *held)
                held, n_texts, n_words, block = ([], [], [], []), 0, 0, block + 1
        if n_texts:
            yield from rows(block, *held)

    def add_up(block: pa.Table) -> pa.Table:
        documents = block["documents"].drop_null()[0].as_py()
        ids, scores = np.frombuffer(documents[: len(documents) // 2], np.int64), np.frombuffer(documents[len(documents) // 2 :])
        words, share = block["word"].to_numpy(), block["log_share"].to_numpy()
        share = np.where(np.isnan(share), shared.value[1][token_of(words)], share)
        text = np.frombuffer(b"".join(block["texts"].to_pylist()), np.int32)
        n = np.bincount(text, minlength=len(ids))
        total = scores + np.bincount(text, np.repeat(share, pc.binary_length(block["texts"]).to_numpy() // 4), len(ids))
        mean = pa.array(total / np.maximum(n, 1), mask=n == 0)
        return pa.Table.from_arrays([pa.array(ids, mask=ids == NO_ID), pa.array(n), pa.array(total), mean], ["doc_id", "n_words", "log_probability", "mean_log_probability"])

    parts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, PARTS)
    return (parts.join(model.vocabulary, "word", "left").groupBy("block")
            .applyInArrow(add_up, "doc_id long, n_words long, log_probability double, mean_log_probability double"))
