"""Benchmark decontamination: find the test items' wording in documents and cut it out.

The words of all items form one generalised suffix automaton. Documents stream through it word by word;
it always holds the longest run of words, ending at the present one, that occurs in some item.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actilake.llm.words import ALPHANUMERIC, Words, as_bytes, gram_hashes, text_blocks

#: Most characters of item text in one automaton (about 100 MB of memory); more items take more passes.
ITEM_BLOCK_CHARS = 500_000


class SuffixAutomaton:
    """All substrings of several word sequences, with the items that hold each window.

    A window is `window` consecutive words of an item, or the whole of a shorter item.
    """

    def __init__(self, items: Iterable[tuple[str, list[int]]], window: int):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        items = [(name, words) for name, words in items if words]
        for _, words in items:
            at = 0
            for word in words:
                at = self._extend(at, word)
        found: list[dict[int, set[str]]] = [{} for _ in self.next]  # by state: window length -> items
        for name, words in items:
            n, at = min(window, len(words)), 0
            for i, word in enumerate(words):
                at = self.next[at][word]
                if i + 1 >= n:
                    state = at
                    while self.length[self.link[state]] >= n:
                        state = self.link[state]
                    found[state].setdefault(n, set()).add(name)
        self.found: list[tuple] = [()] * len(found)  # with those of the shorter suffixes
        for state in sorted(range(1, len(found)), key=self.length.__getitem__):
            own = tuple((n, frozenset(names)) for n, names in found[state].items())
            self.found[state] = own + self.found[self.link[state]]
        self.shortest = min((min(window, len(w)) for _, w in items), default=0)
        self.grams = np.unique(np.concatenate(
            [np.zeros(0, np.uint64), *(gram_hashes(np.array(w, np.uint64), self.shortest) for _, w in items)]))
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self.grams >> np.uint64(42)] = True

    def _extend(self, last: int, word: int) -> int:
        def clone(at: int, to: int) -> int:
            """Split off the part of state `to` that ends with the longest string of `at` and the word."""
            self.next.append(dict(self.next[to]))
            self.link.append(self.link[to])
            self.length.append(self.length[at] + 1)
            new = self.link[to] = len(self.next) - 1
            while at >= 0 and self.next[at].get(word) == to:
                self.next[at][word] = new
                at = self.link[at]
            return new

        if (known := self.next[last].get(word)) is not None:
            return known if self.length[known] == self.length[last] + 1 else clone(last, known)
        self.next.append({})
        self.length.append(self.length[last] + 1)
        self.link.append(0)
        new, at = len(self.next) - 1, last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at >= 0:
            to = self.next[at][word]
            self.link[new] = to if self.length[to] == self.length[at] + 1 else clone(at, to)
        return new

    def scan(self, words: list[int]) -> Iterator[tuple[int, int, tuple]]:
        """Length of the longest match that ends at each word, with the windows that may end there."""
        state = length = 0
        for i, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            state = self.next[state].get(word, 0)
            length = length + 1 if state else 0
            if length >= self.shortest:
                yield i, length, self.found[state]


@lru_cache(maxsize=1)
def _automaton(items: tuple[tuple[str, bytes], ...], window: int) -> SuffixAutomaton:
    words = Words([text for _, text in items], ALPHANUMERIC, lower=True)
    hashes = words.hashes()
    return SuffixAutomaton([(name, hashes[words.first[i] : words.first[i + 1]].tolist()) for i, (name, _) in enumerate(items)], window)


def _without(text: bytes, start: np.ndarray, end: np.ndarray, spans: np.ndarray) -> bytes:
    """The text without the words of the spans. start, end: byte offsets of its words."""
    edges = [0, *(x for a, b in zip(spans[0::2], spans[1::2]) for x in (start[a], end[b - 1])), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[0::2], edges[1::2]))


def _find(items: tuple[tuple[str, bytes], ...], window: int, cut: bool = False):
    """Add this block's items and hit words (as [first, end) pairs of word numbers) to each row; with `cut`, take all hit
    words out of its text."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(items, window)
        n = automaton.shortest
        for batch in text_blocks(batches, "text"):
            texts = as_bytes(batch["text"])
            words = Words(texts, ALPHANUMERIC, lower=True)
            hashes, hit = words.hashes(), np.zeros(len(words) + 1, np.int64)
            longest, names = np.zeros(batch.num_rows, np.int64), [set(x) for x in batch["item_ids"].to_pylist()]
            if n and len(words) >= n:
                grams = gram_hashes(hashes, n)
                known = np.flatnonzero(automaton.maybe[grams >> np.uint64(42)])
                known = known[np.isin(grams[known], automaton.grams)]
                text = np.searchsorted(words.first, known, "right") - 1
                known, text = known[keep := known + n <= words.first[text + 1]], text[keep]
                # stretches of words in which every n words in a row occur in some item
                ends = np.flatnonzero((np.diff(known) > 1) | (np.diff(text) > 0)) + 1
                for a, b in zip([0, *ends], [*ends, len(known)]) if len(known) else ():
                    first, row = known[a], text[a]
                    for i, length, found in automaton.scan(hashes[first : known[b - 1] + n].tolist()):
                        longest[row] = max(longest[row], length)
                        for size, having in found:
                            if length >= size:
                                names[row] |= having
                                hit[first + i - size + 1] += 1
                                hit[first + i + 1] -= 1
            covered = np.cumsum(hit[:-1]) > 0
            spans = []
            for i, before in enumerate(batch["spans"].to_pylist()):
                mine = np.zeros(words.first[i + 1] - words.first[i] + 2, bool)
                mine[1:-1] = covered[words.first[i] : words.first[i + 1]]
                for a, b in zip(before[0::2], before[1::2]):
                    mine[a + 1 : b + 1] = True
                spans.append(np.flatnonzero(np.diff(mine)))
            longest = np.maximum(longest, np.asarray(batch["longest"]))
            new = {"item_ids": pa.array([sorted(x) for x in names], pa.list_(pa.string())), "longest": pa.array(longest),
                   "spans": pa.array(spans, pa.list_(pa.int64())), "n_words": pa.array(np.diff(words.first))}
            if cut:
                for i, hits in enumerate(spans):
                    if len(hits):
                        mine = slice(words.first[i], words.first[i + 1])
                        texts[i] = _without(texts[i], words.start[mine] - words.text_start[i], words.end[mine] - words.text_start[i], hits)
                new["text"] = pa.array(texts, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([new.get(c, batch[c]) for c in batch.schema.names], batch.schema.names)

    return find


def find_items(docs: DataFrame, items: DataFrame, window: int = 10, cut: bool = False) -> DataFrame:
    """docs' doc_id and text with n_words, longest, item_ids and spans of each row.

    longest: words of the longest run shared with an item. item_ids: items of which a window occurs here.
    spans: hit words, as first and end numbers in turn. A null text, or one without words, has none; items
    without words match nothing; repeated items count once by their item_id. Columns other than doc_id
    and text are left out. Item text goes to the tasks in blocks of a fixed size, one pass for each. With `cut`, the
    last pass takes the hit words out of the text, so no second Python process per task has to hold it.
    """
    known = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), F.col("text").cast("string")).where("text is not null").distinct()
    chars = known.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-chars // ITEM_BLOCK_CHARS) or 1
    out = docs.select("doc_id", F.col("text").cast("string"), F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("longest"),
                      F.array().cast("array<string>").alias("item_ids"), F.array().cast("array<long>").alias("spans"))
    for k in range(blocks):
        block = known.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        out = out.mapInArrow(_find(tuple(sorted((r.item_id, r.text.encode()) for r in block)), window, cut and k + 1 == blocks), out.schema)
        out = out.checkpoint() if k + 1 < blocks else out
    return out


def hit_words(spans: str = "spans") -> F.Column:
    """Number of words in the spans of `find_items`."""
    return F.aggregate(F.transform(spans, lambda x, i: F.when(i % 2 == 1, x).otherwise(-x)), F.lit(0).cast("long"), lambda a, x: a + x)


def remove_items(docs: DataFrame, items: DataFrame, window: int = 10, max_share: float = 0.5) -> DataFrame:
    """Documents without the items' wording.

    Hit words are cut out of the text; a document is dropped when they are more than `max_share` of its
    words. Other documents, and all other columns, stay as they are (n_chars, if there is one, follows).
    """
    rest = [c for c in docs.columns if c not in ("doc_id", "text")]
    packed = docs.select(F.struct("doc_id", *rest).alias("doc_id"), "text")
    clean = find_items(packed, items, window, cut=True).where(hit_words() <= F.col("n_words") * max_share).select("doc_id.*", "text")
    if "n_chars" in rest:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(docs.columns)
