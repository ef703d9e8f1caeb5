"""Words and shingles of whole Arrow batches, found with numpy.

A word is a run of bytes other than the ASCII white space 0x20 and
0x09-0x0D.  All texts of a batch lie in one buffer, so one pass of array
operations finds every word of every text; nothing loops over words in
Python.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at a time; the arrays below need some fifty times as much.
CHUNK_BYTES = 1 << 19

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def unused_name(columns: Sequence[str], name: str) -> str:
    """``name``, lengthened until no column has it."""
    taken = {c.lower() for c in columns}
    while name in taken:
        name = "_" + name
    return name


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash base's powers 0..size-1 and their inverses modulo 2^64."""
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    out = []
    for base in (_BASE, inverse):
        x = np.full(size, base, np.uint64)
        x[0] = 1
        out.append(np.cumprod(x, dtype=np.uint64))
    return out[0], out[1]


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(1 << max(size, CHUNK_BYTES).bit_length())


def byte_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` bytes from each position on."""
    power, inverse = powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODE[data] * power[:len(data)], out=total[1:])
    return mix((total[size:] - total[:-size]) * inverse[:max(0, len(data) - size + 1)])


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text",
           size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``size`` bytes of text, or one longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(sizes.astype(np.int64))
        at = 0
        while at < batch.num_rows:
            limit = (total[at - 1] if at else 0) + size
            to = max(at + 1, int(np.searchsorted(total, limit, side="right")))
            yield batch.slice(at, to - at)
            at = to


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One array with the UTF-8 bytes of all texts, and where each begins (with the end); null is empty."""
    texts = pa.concat_arrays([pc.fill_null(texts.cast(pa.large_binary()), b"")])
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[at[0]:at[-1]], at - at[0]


@dataclass
class Words:
    """The words of a batch of texts, in order."""

    data: np.ndarray    # all texts' bytes
    texts: np.ndarray   # where each text begins in data, with the end
    start: np.ndarray   # where each word begins in data
    end: np.ndarray     # where it ends, exclusive
    text: np.ndarray    # the text it is in
    first: np.ndarray   # each text's first word, with the number of all words

    def inside(self) -> np.ndarray:
        """Which bytes belong to a word."""
        return ~_SPACE[self.data]

    def count(self, mask: np.ndarray) -> np.ndarray:
        """How many bytes of each text the mask marks."""
        total = np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])
        return np.diff(total[self.texts])

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        power, inverse = powers(len(self.data) + 1)
        total = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_CODE[self.data] * power[:len(self.data)], out=total[1:])
        return mix((total[self.end] - total[self.start]) * inverse[self.start])

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """(text, hash) of every run of ``size`` words; a text with fewer words has its whole sequence as one."""
        h = self.hashes()
        count = np.diff(self.first)
        n = len(h)
        out = np.zeros(n, np.uint64)
        for i in range(size):
            part = np.zeros(n, np.uint64)
            part[:max(0, n - i)] = h[i:]
            # Beyond the end of a text there are no words.
            part[np.arange(n) + i >= self.first[self.text + 1]] = 0
            out = mix(out + part) + np.uint64(i + 1)
        left = self.first[self.text + 1] - np.arange(n)
        keep = (left >= size) | ((left == count[self.text]) & (count[self.text] < size))
        return self.text[keep], out[keep]


def words(texts: pa.Array, lower: bool = False) -> Words:
    """Find the words of all texts; ``lower`` turns A-Z into a-z first."""
    data, at = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    start = inside.copy()
    start[1:] &= ~inside[:-1] | edge[1:-1]
    end = inside.copy()
    end[:-1] &= ~inside[1:] | edge[1:-1]
    start, end = np.flatnonzero(start), np.flatnonzero(end) + 1
    first = np.searchsorted(start, at)
    return Words(data, at, start, end, np.repeat(np.arange(len(at) - 1), np.diff(first)), first)


def per_text(found: np.ndarray, n: int) -> np.ndarray:
    """How often each of n texts occurs in ``found``."""
    return np.bincount(found, minlength=n).astype(np.int64)
