"""Words of many texts at once, as NumPy arrays over one UTF-8 buffer.

Texts are joined into one buffer with a line break between them, so a whole block of documents is
split and hashed with a handful of vectorised operations. Word hashes are 64-bit polynomial hashes;
n-word hashes are built from them the same way, so the hash of 2n words follows from two of n words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_RANDOM = np.random.default_rng(20240229)
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE, _GRAM = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}

#: Bytes that belong to words: everything but ASCII white space.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[32, *range(9, 14)]] = False
#: Bytes that belong to words: ASCII letters and digits, and every byte of a non-ASCII character.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread each hash over all 64 bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _power(kind: str, base: np.uint64, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        steps = np.full(max(n, BLOCK_BYTES + 4096), base, np.uint64)
        steps[0] = 1
        _powers[kind] = np.multiply.accumulate(steps)
    return _powers[kind]


class Words:
    """Start and end (byte offsets in `data`) of every word; text k has words first[k] to first[k + 1]."""

    def __init__(self, texts: list[bytes | None], is_word: np.ndarray = NOT_SPACE, lower: bool = False):
        texts = [t or b"" for t in texts]
        joined = b"\n" + b"\n".join(texts) + b"\n"
        self.data = np.frombuffer(joined.lower() if lower else joined, np.uint8)
        edges = np.flatnonzero(np.diff(is_word[self.data]))
        self.start, self.end = edges[0::2] + 1, edges[1::2] + 1
        self.text_start = np.cumsum([1, *(len(t) + 1 for t in texts)])
        self.first = np.searchsorted(self.start, self.text_start)

    def __len__(self) -> int:
        return len(self.start)

    def hashes(self, start: np.ndarray | None = None, end: np.ndarray | None = None) -> np.ndarray:
        """Hash of each word, or of any byte ranges of the buffer."""
        start, end = self.start if start is None else start, self.end if end is None else end
        if not hasattr(self, "_total"):
            n = len(self.data)
            self._total = np.zeros(n + 1, np.uint64)
            np.cumsum(_BYTE[self.data] * _power("up", _BASE, n)[:n], out=self._total[1:])
        return mix((self._total[end] - self._total[start]) * _power("down", _INVERSE, len(self.data))[start])

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n words from each position on (positions without n words are left out)."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    out = words[: len(words) - n + 1].copy()
    for i in range(1, n):
        out *= _GRAM
        out += words[i : len(words) - n + 1 + i]
    return out


def text_blocks(batches: Iterator[pa.RecordBatch], column: str, size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about `size` bytes of text, or one longer text."""
    for batch in batches:
        ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0), np.int64))
        at = 0
        while at < batch.num_rows:
            done = ends[at - 1] if at else 0
            n = max(1, int(np.searchsorted(ends, done + size, "right")) - at)
            yield batch.slice(at, n)
            at += n


def as_bytes(column: pa.Array) -> list[bytes | None]:
    return column.cast(pa.binary() if pa.types.is_string(column.type) else pa.large_binary()).to_pylist()
