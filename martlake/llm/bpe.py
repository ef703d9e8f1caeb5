"""Byte-pair encoding and decoding with the vocabulary and merges of a tokenizer file.

A text is cut into pieces: words with the space before them, runs of digits
and of marks, white space.  A piece starts as a doubly linked list of bytes, each
a symbol.  A priority queue holds every neighbouring pair that the merge table
lists, the earliest merge first and, of equal ones, the leftmost.  The pair
taken from the queue becomes one symbol, and its two new neighbourhoods enter the
queue; entries whose symbols have changed meanwhile are skipped.  A piece of
n bytes therefore costs n log n, however long it is.

Ids turn back into text by joining the bytes that the vocabulary states for them.
"""

from __future__ import annotations

import gc
import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm.words import chunks

#: Words and pieces that a worker remembers before it starts afresh, about 100 MB.
MAX_KNOWN = 500_000
#: Longer words are encoded each time.
MAX_REMEMBERED = 64
#: Ids decoded at a time, and one text more.
DECODED_IDS = 1 << 19

# White space as Unicode defines it; Python's own \s also takes the separators 0x1C to 0x1F.
_WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A word up to the next white space, with one space before it, or white space that precedes more of it.
_WORDS = re.compile(f" ?[^{_WHITE}]+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+")
#: The pieces of a word that byte-level vocabularies never merge across.
_PIECES = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_WHITE}\p{{L}}\p{{N}}]+|[{_WHITE}]+")


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as they are and the others as characters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _lengths(ids: pa.ListArray) -> np.ndarray:
    return pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)


class _Known(dict):
    """Remembers the ids of what it was asked for; long strings are worked out each time."""

    def __init__(self, find: Callable[[str], bytes]):
        super().__init__()
        self._find = find

    def __missing__(self, text: str) -> bytes:
        ids = self._find(text)
        if len(text) <= MAX_REMEMBERED:
            self[text] = ids
        return ids


class BytePairCodec:
    """Encodes texts to ids and ids to texts; ids travel as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stated = json.load(file)
        vocabulary, byte = stated["model"]["vocab"], _byte_of_character()
        self._first = [0] * 256
        for character, b in byte.items():
            self._first[b] = vocabulary[character]
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in stated["model"]["merges"]]
        self._merges = [(vocabulary[left], vocabulary[right], vocabulary[left + right]) for left, right in pairs]
        ranks: list[dict[int, int]] = [{} for _ in range(max(vocabulary.values()) + 1)]
        for rank, (left, right, _) in enumerate(self._merges):
            ranks[left][right] = rank
        self._rank_after = [following.get for following in ranks]
        special = {t["content"]: t["id"] for t in stated["added_tokens"]}
        self._special = {text: np.array([i], "<u4").tobytes() for text, i in special.items()}
        self._split = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        size = max([*vocabulary.values(), *special.values()]) + 1
        strings: list[bytes] = [b""] * size
        for token, i in vocabulary.items():
            strings[i] = bytes(byte[c] for c in token)
        for token, i in special.items():
            strings[i] = token.encode()
        self._strings = pa.array(strings, pa.binary())
        self._pieces = _Known(self._merged)
        self._words = _Known(self._word)

    def merge(self, piece: bytes) -> list[int]:
        """The ids of one piece."""
        first, merges, rank_after = self._first, self._merges, self._rank_after
        symbol = [first[b] for b in piece]
        n = len(symbol)
        # An entry is one number: the rank of the merge, then the place of its left symbol.
        shift = 14 if n < 1 << 14 else 40
        queue = [rank << shift | i for i, (left, right) in enumerate(zip(symbol, symbol[1:]))
                 if (rank := rank_after[left](right)) is not None]
        heapify(queue)
        after, before, places = list(range(1, n + 1)), list(range(-1, n - 1)), (1 << shift) - 1
        symbol.append(-1)  # the end of the piece, and what is left of merged symbols
        while queue:
            entry = heappop(queue)
            i = entry & places
            left, right, new = merges[entry >> shift]
            j = after[i]
            if symbol[i] != left or symbol[j] != right:
                continue  # one of the two has become part of another symbol
            symbol[i], symbol[j] = new, -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (rank := rank_after[new](symbol[k])) is not None:
                    heappush(queue, rank << shift | i)
            if i:
                h = before[i]
                if (rank := rank_after[symbol[h]](new)) is not None:
                    heappush(queue, rank << shift | h)
        return [s for s in symbol if s >= 0]

    def _merged(self, piece: str) -> bytes:
        return array("I", self.merge(piece.encode())).tobytes()

    def _word(self, word: str) -> bytes:
        pieces = _PIECES.findall(word)
        return self._merged(word) if len(pieces) == 1 else b"".join([self._pieces[p] for p in pieces])

    def _plain(self, text: str) -> bytes:
        return b"".join(map(self._words.__getitem__, _WORDS.findall(text)))

    def encode(self, text: str | None) -> bytes:
        """The ids of a text; none for a null one.  A control string of the vocabulary gets its own id."""
        if not text:
            return b""
        if len(self._words) + len(self._pieces) > MAX_KNOWN:
            self._words.clear()
            self._pieces.clear()
        if self._split is None or not any(s in text for s in self._special):
            return self._plain(text)
        return b"".join([self._special[part] if part in self._special else self._plain(part)
                         for part in self._split.split(text)])

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids; bytes that are not UTF-8 become replacement characters."""
        strings = self._strings.take(ids.flatten())
        at = np.concatenate([[0], np.cumsum(_lengths(ids))])
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(at, pa.int32()), strings), b"")
        return pa.array([b.decode("utf-8", "replace") for b in joined.to_pylist()], pa.string())


@lru_cache(maxsize=2)
def codec(path: str) -> BytePairCodec:
    """The process-wide codec of a tokenizer file."""
    made = BytePairCodec(path)
    gc.freeze()  # its many small tables stay, so the garbage collector need not visit them again
    return made


def encode_texts(docs: DataFrame, tokenizer: str, column: str = "text", out: str = "ids") -> DataFrame:
    """Add ``out``, the ids of ``column``, to every row.

    Null and empty texts have an empty list.  Repeated rows, null keys and all
    other columns pass unchanged; a column already named ``out`` is replaced.
    """
    kept = [c for c in docs.columns if c != out]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = codec(tokenizer).encode
        for b in chunks(batches, column):
            found = [encode(text) for text in b.column(column).to_pylist()]
            at = np.concatenate([[0], np.cumsum([len(f) // 4 for f in found])]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(at), pa.array(np.frombuffer(b"".join(found), "<i4")))
            yield pa.RecordBatch.from_arrays([*[b.column(c) for c in kept], ids], [*kept, out])

    rows = docs.select([F.col(f"`{c}`") for c in kept])
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    return rows.mapInArrow(run, f"{fields}, `{out}` array<int>")


def decode_ids(rows: DataFrame, tokenizer: str, column: str = "ids", out: str = "decoded") -> DataFrame:
    """Replace ``column``, lists of ids, by the text they stand for, named ``out``; a null list gives an empty text."""
    kept = [c for c in rows.columns if c not in (column, out)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = codec(tokenizer).decode
        for batch in batches:
            group = np.cumsum(_lengths(batch.column(column)), dtype=np.int64) // DECODED_IDS
            cuts = [*np.flatnonzero(np.diff(group, prepend=-1)), batch.num_rows]
            for at, to in zip(cuts[:-1], cuts[1:]):
                b = batch.slice(at, to - at)
                yield pa.RecordBatch.from_arrays([*[b.column(c) for c in kept], decode(b.column(column))], [*kept, out])

    rows = rows.select([F.col(f"`{c}`") for c in [*kept, column]])
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInArrow(run, f"{fields}, `{out}` string" if kept else f"`{out}` string")


def document_byte_pairs(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode all documents and decode them again, with digests of ids and texts."""
    tokenizer = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(F.col("doc_id").cast("bigint"), "text")
    encoded = encode_texts(docs, tokenizer).select(
        "doc_id", "ids", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"))
    return decode_ids(encoded, tokenizer).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))
