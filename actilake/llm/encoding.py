"""Token ids of whole texts under a byte-level BPE vocabulary, and texts from token ids.

A text of ordinary length is encoded where it is. A longer one is cut into leaves that many tasks encode at
once. Most cuts fall between words, where no token can cross. Text that the vocabulary's pattern does not
split, such as a long run of letters without spaces, is cut anywhere. Its leaves are then joined in a tree:
the tokens around each join are encoded anew in a growing window, until the window's outermost tokens are
those that the two sides had already. Every pair of neighbours is then one that the encoding itself makes, and
an encoding is right exactly when all its pairs of neighbours are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from actilake.llm.packing import encoder
from actilake.llm.words import text_blocks

LEAF = 1 << 16  # characters of a text that are encoded at a time
IDS = pa.list_(pa.int32())

# No token holds white space after anything else, so both sides of this place are encoded as if they stood alone.
_AFTER_WORD = re.compile(r"(?<=\S)(?=[^\S\x1c-\x1f])")


@lru_cache(maxsize=1)
def tokenizer(vocabulary: str) -> Tokenizer:
    return Tokenizer.from_file(vocabulary)


def cut_leaves(text: str, vocabulary: str, leaf: int = LEAF) -> Iterator[tuple[int | None, str]]:
    """Parts of a text as (run, part): plain text (run null), or a piece of the run-th unsplit stretch.

    The pieces of unsplit text are written in the vocabulary's own alphabet, which has a character for each byte.
    """
    at, run = 0, 0
    while len(text) - at > leaf:
        ends = [m.start() for m in _AFTER_WORD.finditer(text, at + 1, at + leaf + 1)]
        if ends:
            yield None, text[at : ends[-1]]
            at = ends[-1]
            continue
        after = _AFTER_WORD.search(text, at + 1)
        stretch = text[at : after.start() if after else len(text)]
        at += len(stretch)
        special = "|".join(map(re.escape, encoder(vocabulary).special))
        for part in re.split(f"({special})", stretch) if special else [stretch]:
            if part in encoder(vocabulary).special:
                yield None, part
                continue
            start = 0  # of split text that is not given out yet
            for piece, (begin, end) in tokenizer(vocabulary).pre_tokenizer.pre_tokenize_str(part):
                alone = len(piece) > leaf or part[end - 1].isspace()  # white space would merge with its neighbour's
                if start < begin and (alone or end - start > leaf):
                    yield None, part[start:begin]
                    start = begin
                if alone:
                    run, start = run + 1, end
                    yield from ((run, piece[i : i + leaf]) for i in range(0, len(piece), leaf))
            if start < len(part):
                yield None, part[start:]
    if at < len(text) or not text:
        yield None, text[at:]


def encode_unsplit(piece: str, vocabulary: str) -> np.ndarray:
    """Token ids of a piece of unsplit text, written in the vocabulary's alphabet."""
    return np.array([t.id for t in tokenizer(vocabulary).model.tokenize(piece)], np.int32)


def join(left: np.ndarray, right: np.ndarray, vocabulary: str) -> np.ndarray:
    """Token ids of unsplit text from those of its two parts."""
    token, span = tokenizer(vocabulary).id_to_token, 2
    while True:
        window = encode_unsplit("".join(token(int(i)) for i in (*left[-span:], *right[:span])), vocabulary)
        left_agrees = span >= len(left) or window[0] == left[-span]
        right_agrees = span >= len(right) or window[-1] == right[span - 1]
        if left_agrees and right_agrees:
            return np.concatenate([left[:-span], window, right[span:]])
        span *= 2


def join_all(parts: list[np.ndarray], vocabulary: str) -> np.ndarray:
    """Token ids of unsplit text from those of all its pieces, in a tree of joins."""
    while len(parts) > 1:
        pairs = [join(a, b, vocabulary) for a, b in zip(parts[::2], parts[1::2])]
        parts = pairs + parts[len(pairs) * 2 :]
    return parts[0]


def _encode_plain(text: str, vocabulary: str) -> np.ndarray:
    return np.frombuffer(encoder(vocabulary).ids(text), "<i4")


def _lists(ids: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(i) for i in ids])])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))


def encode(docs: DataFrame, vocabulary: str, leaf: int = LEAF) -> DataFrame:
    """doc_id and ids, an array of token ids, for every row.

    A null or empty text has no ids. Repeated rows are encoded each on their own; other columns are ignored. An empty
    table gives no rows. Only texts longer than `leaf` characters are shuffled, each leaf on its own; the ids of one text
    then meet in one task, as its row holds them all.
    """
    def short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, "text"):
            ids = [_encode_plain(text, vocabulary) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], _lists(ids)], ["doc_id", "ids"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, "text"):
            rows = [(doc, digest, n, run, part) for doc, text, digest in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "digest")))
                    for n, (run, part) in enumerate(cut_leaves(text, vocabulary, leaf))]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    def encode_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, "part"):
            ids = [_encode_plain(part, vocabulary) if run is None else encode_unsplit(part, vocabulary)
                   for run, part in zip(batch["run"].to_pylist(), batch["part"].to_pylist())]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in names[:4]), _lists(ids)], [*names[:4], "ids"])

    def whole(key: tuple, leaves: pa.Table) -> pa.Table:
        leaves = leaves.sort_by("n")
        numbers = leaves["n"].to_pylist()
        copies = numbers.count(0)  # equal rows of the table have equal leaves
        values, ends = leaves["ids"].combine_chunks(), np.cumsum([0, *leaves["ids"].combine_chunks().value_lengths().to_pylist()])
        flat = values.flatten().to_numpy()
        parts = [(run, flat[a:b]) for run, a, b in zip(leaves["run"].to_pylist(), ends, ends[1:])][::copies]
        done = []
        for run, group in groupby(parts, key=lambda p: p[0]):
            ids = [i for _, i in group]
            done.append(np.concatenate(ids) if run is None else join_all(ids, vocabulary))
        return pa.table([pa.array([key[0].as_py()] * copies, pa.int64()), _lists([np.concatenate(done)] * copies)], ["doc_id", "ids"])

    names, types = ["doc_id", "digest", "n", "run", "part"], [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.string()]
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    is_long = F.length("text") > leaf
    leaves = (texts.where(is_long).withColumn("digest", F.xxhash64("text"))
              .mapInArrow(cut, "doc_id long, digest long, n int, run int, part string").repartition("doc_id", "digest", "n")
              .mapInArrow(encode_leaves, "doc_id long, digest long, n int, run int, ids array<int>"))
    schema = "doc_id long, ids array<int>"
    return texts.where(~is_long).mapInArrow(short, schema).union(leaves.groupBy("doc_id", "digest").applyInArrow(whole, schema))


def decode(tokens: DataFrame, vocabulary: str) -> DataFrame:
    """The rows of `encode` with their text, decoded from the ids; special tokens stay in it."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [encoder(vocabulary).encoding.decode(ids) for ids in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return tokens.mapInArrow(read, "doc_id long, ids array<int>, text string")
