"""Token ids of texts with a public tokenizer file, fast enough for whole corpora.

The supported tokenizers are byte-level: they first cut a text into pieces
that never cross a single space or line break, so the ids of a text are those of
its pieces between them, one after the other.  Prose repeats its words, and a
worker therefore encodes each distinct piece once and keeps the result.
Pieces that are plain words, perhaps with marks after them, go straight to the
tokenizer's merge model.  Rare pieces are forgotten in time, frequent ones stay.
In a text with longer runs of white space the pieces depend on their
neighbours, and it is encoded as a whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import lru_cache
from string import punctuation

import numpy as np
from tokenizers import Tokenizer

#: Pieces that a worker meets before it forgets those not used since the last time, about 40 MB.
MAX_PIECES = 200_000

_UNSAFE = re.compile(r"\s[ \n]|\n\s")


def _has_space_runs(text: str) -> bool:
    """Whether ``_UNSAFE`` is found; most texts have no white space but single spaces and line breaks, which is quickly seen."""
    if "  " in text or "\n\n" in text or " \n" in text or "\n " in text:
        return True
    return not text.replace("\n", "").isprintable() and _UNSAFE.search(text) is not None


def _byte_characters() -> dict[int, int]:
    """How byte-level vocabularies write each byte: printable ones as they are, others from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: 256 + i for i, b in enumerate(others)}


class _Written(dict):
    """Characters as byte-level vocabularies write them, each worked out on its first use."""

    _bytes = _byte_characters()

    def __missing__(self, character: str) -> str:
        written = self[character] = "".join([chr(self._bytes.get(b, b)) for b in character.encode()])
        return written


_WRITTEN = _Written()


class _Pieces(dict):
    """Ids of pieces that follow ``before``; a piece not met so far is encoded on its first use."""

    def __init__(self, before: str, learn: Callable[[_Pieces, str], bytes]):
        super().__init__()
        self.before, self._learn = before, learn
        self._older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        ids = self._older.get(piece)
        if ids is None:
            ids = self._learn(self, piece)
        self[piece] = ids
        return ids

    def forget(self) -> None:
        """Drop the pieces that were not used since the last call."""
        self._older = dict(self)
        self.clear()


class PieceEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    Control strings of the vocabulary get their own id, as the tokenizer does by
    default; ``control_as_text`` reads them as the characters they are written in.
    """

    def __init__(self, path: str, control_as_text: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already keeps every core busy
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = control_as_text
        self._controls = [] if control_as_text else [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._merge = self._tokenizer.model.tokenize
        self._id_bytes = [i.to_bytes(4, "little") for i in range(max(self._tokenizer.get_vocab().values()) + 1)]
        self._lowers = self._ids("A") == self._ids("a")
        self._drops_spaces = self._ids(" a") == self._ids("a")
        self._newline = self._ids("\n")
        self._first, self._later = _Pieces("", self._learn), _Pieces(" ", self._learn)
        self._marks = _Pieces("", lambda _, marks: self._merged(marks))

    def _ids(self, text: str) -> bytes:
        encoded = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoded[0].ids, "<u4").tobytes()

    def _merged(self, piece: str) -> bytes:
        """Ids of a word or a run of ASCII marks, without the tokenizer's general splitting."""
        if self._lowers:
            piece = piece.lower()
        if self._drops_spaces:
            piece = piece.lstrip(" ")
        if piece.isascii():
            written = piece.replace(" ", _WRITTEN[" "])
        else:
            written = "".join(map(_WRITTEN.__getitem__, piece))
        id_bytes = self._id_bytes
        return b"".join([id_bytes[t.id] for t in self._merge(written)])

    def _learn(self, known: _Pieces, piece: str) -> bytes:
        word = piece.rstrip(punctuation)
        # Beyond the Latin blocks, lower case and composed forms follow rules of their own.
        if not word.isalpha() or not (word.isascii() or max(word) < "İ"):
            return self._ids(known.before + piece)
        if len(word) < len(piece):
            return known[word] + self._marks[piece[len(word):]]
        return self._merged(known.before + word)

    def _encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if _has_space_runs(text) or any(c in text for c in self._controls):
            return self._ids(text)
        out: list[bytes] = []
        for line in text.split("\n"):
            first, *later = line.split(" ")
            if first:
                out.append(self._first[first])
            out += map(self._later.__getitem__, later)
            out.append(self._newline)
        return b"".join(out[:-1])

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as bytes; a null text has none."""
        if len(self._first) + len(self._later) + len(self._marks) > MAX_PIECES:
            for known in (self._first, self._later, self._marks):
                known.forget()
        return [self._encode(text) for text in texts]


@lru_cache(maxsize=2)
def encoder(path: str, control_as_text: bool = False) -> PieceEncoder:
    """The process-wide encoder of a tokenizer file."""
    return PieceEncoder(path, control_as_text)
