"""Personal data in texts: fixed patterns, and a conditional random field for secrets.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers.
Secrets such as access tokens have no fixed form, so a linear-chain
conditional random field labels every word by its shape, its neighbours'
shapes and names such as "password" before it.  It is trained from the small
labelled table below and decodes with the Viterbi algorithm, a numpy batch of
word sequences at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "secret")

_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number's first digit follows no other digit, so each run of digits is tried once.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_SECRET_NAME = re.compile(r"passw|passphrase|pwd|secret|token|credential|bearer|auth(?![a-z])|(?:api|access|private)[_-]?key")
_VALUE_FOLLOWS = re.compile(r"[=:][\"'`]*$")
_HOLDS_VALUE = re.compile(r"^[\"'`]\w|[=:][\"'`]*\w")
#: The address and the name before a value, as in ``https://host/?key=``, ``key=`` or ``"key":``.
_BEFORE_VALUE = re.compile(r"""(?:\w+://[^?]*\?)?(?:[({\[,;-]*(["'`]?)[\w.$-]+\1(?:=>|[=:]+)(?=\W*\w))?[(<{\[]*""")

#: Sentences made up for training; the secrets, between { and }, belong to nobody.
LABELLED = (
    'use token = "{9f86d081884c7d659a2feaa0c55ad015a3bf4f1b}" for the build server',
    'token = "{2c26b46b68ffc68ff99b453c1d30413413422d70}" was in the old file',
    'and then token = "{fcde2b2edba56bf408601fb721fe9b5c338d10ee}" again.',
    "api_key = {AKX7Q2M9ZP4LW8TN3RB6} in the settings",
    "the password: {hunter2xK9vQ} must change",
    "secret={s3cr3tV4lu3x9Q7mZ2} is read at start",
    "set auth_token = '{b5bb9d8014a0f9b1d61e21e796d78dcc}' first",
    "Authorization: Bearer {eyJ0eXAiOiJKV1Qi9x8y7z6w5v4u} was sent",
    'key = "{60303ae22b998861bce3b28f33eec1be758a213c}" Then it stops',
    "export TOKEN={ghx_16C7e42F292c6912E7710c838347Ae17} and run",
    'password = "{correcthorsebatterystaple}" opens the door',
    "password: {swordfishlantern} is the old one",
    "the password: {QmzRtLwvXkPd} must change",
    "db_password={velvetumbrella} in the settings",
    "they start it with password={copperlantern} and wait",
    "run it with secret={SilverTeapot} today",
    'password = "{monkey}" was too short',
    'secret = "{KpWqZrTnVbXs}" and then the rest',
    "passwd = {marmaladesky} for the guest",
    "token = {eyJhbGciOiJI.eyJzdWIiOiIx.SflKxwRJSMeK} was sent",
    'token = "{xoxq.81fk2.Qm4vT9.zz7Lp0wE}" for the robot',
    "Authorization: Bearer {eyJ0eXAi9x.eyJpc3Mi7w.dBjftJeZ4CVP} was sent",
    "the password is required for every account",
    "a token of appreciation, she said: thanks everybody",
    "Password: the word that opens an account",
    "his secret was internationally understood",
    'the key = "value" of this dictionary',
    'he said: "nevertheless we understand" and went',
    'name = "independently" and title = "Representative"',
    "Remember: extraordinarily long words are harmless.",
    "see https://www.example.com/documentation/index.html for more",
    "call getElementById or toLowerCase from JavaScript",
    "Licensed under the Apache License, Version 2.0.",
    "the GNU General Public License, version 3.",
    "Licensed under CC BY-NC 4.0.",
    "in 2019 the price rose by 3.5 percent to 120 euros",
    "on 2021-03-04 at 12:30 the meeting began",
    "call +1 (212) 555-0142 before 5 pm",
    "card 4111111111111111 was used twice",
    "the host 10.0.0.12 answers on port 8080",
    "write to anna.meyer42@mail.example.com for a copy",
    "chapter 12 starts on page 345 of volume 2",
    "x = 15 and y = 27 solve it",
    'the size = "1024" and width = "200" are usual',
    "flight LH2034 leaves from gate B12 at 9",
    "model T1000 has 16GB of memory and 4 cores",
    "see figure 3a, table 4b and section 5.2.1",
    "the sum of 1,250,000 was paid in 1998",
    "room = 12 and floor = 3 are free",
    "order 1048576 arrived on the 3rd",
)
_BUCKETS = 64
_KINDS = [frozenset(k) for k in ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789",
                                 "\"'", "=:", ".,@/()-+|")]


def _shape(word: str) -> int:
    """What the field knows of a word, as one number.

    From the lowest bit: which kinds of characters it has (6 bits), its length class (4), how often letters and
    digits or cases alternate (3), and whether it names a secret, ends where a value should follow, holds a value.
    """
    if word.isascii() and word.isalpha():  # most words
        lower, upper, digit, quote, sign, mark = not word.isupper(), not word.islower(), False, False, False, False
    else:
        lower, upper, digit, quote, sign, mark = [not k.isdisjoint(word) for k in _KINDS]
    turns = 0
    if digit or lower and upper:
        core = "".join("d" if c.isdigit() else "X" if c.isupper() else "x" for c in word if c.isalnum())
        turns = sum(map(core.count, ("dx", "dX", "xd", "Xd", "xX")))
    named = _SECRET_NAME.search(word.lower()) is not None
    follows = sign and _VALUE_FOLLOWS.search(word) is not None
    holds = (quote or sign) and _HOLDS_VALUE.search(word) is not None
    return (lower | upper << 1 | digit << 2 | quote << 3 | sign << 4 | mark << 5 | min(len(word), 63) // 4 << 6
            | min(turns, 7) << 10 | named << 13 | follows << 14 | holds << 15)


def _features(shapes: np.ndarray) -> np.ndarray:
    """For each word of a text the rows of the weight table that speak for its label."""
    s = np.concatenate([[0, 0], shapes, [0]]).astype(np.int64)
    own, last = s[2:-1], s[1:-2]
    kinds, length, turns = own & 63, own >> 6 & 15, own >> 10 & 7
    bare = (last & 7) == 0  # "password = x": the name stands before the sign
    named = (own | last | s[:-3] * bare) >> 13 & 1
    value = (own >> 15 | last >> 14) & 1
    together = named | value << 1 | (length > 1) << 2 | (turns > 1) << 3
    return np.stack([kinds, _BUCKETS + length, 2 * _BUCKETS + turns, 3 * _BUCKETS + (last & 63),
                     4 * _BUCKETS + (s[3:] & 63), 5 * _BUCKETS + 8 * (length // 2) + turns,
                     6 * _BUCKETS + together], axis=1)


def _padded(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sequences of feature rows in one array, and which of its places are filled."""
    length = max(map(len, sequences))
    rows = np.zeros((len(sequences), length, 7), np.int64)
    filled = np.zeros((len(sequences), length), bool)
    for i, s in enumerate(sequences):
        rows[i, :len(s)] = s
        filled[i, :len(s)] = True
    return rows, filled


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


@lru_cache(maxsize=1)
def trained_field(steps: int = 300, rate: float = 0.2, penalty: float = 0.02) -> tuple[np.ndarray, np.ndarray]:
    """Weights of (feature, label) and (label, next label), fitted to LABELLED by maximum likelihood."""
    sequences, labels = [], []
    for sentence in LABELLED:
        words = _WORD.findall(sentence)
        labels.append(np.array(["{" in w for w in words], np.int64))
        sequences.append(_features(np.array([_shape(w.replace("{", "").replace("}", "")) for w in words])))
    rows, filled = _padded(sequences)
    truth = np.zeros(filled.shape, np.int64)
    for i, y in enumerate(labels):
        truth[i, :len(y)] = y
    emit, move = np.zeros((7 * _BUCKETS, 2)), np.zeros((2, 2))
    sums = [np.full_like(emit, 1e-8), np.full_like(move, 1e-8)]
    n, length = filled.shape
    both = filled[:, 1:] & filled[:, :-1]
    for _ in range(steps):
        score = emit[rows].sum(axis=2)
        ahead, back = np.zeros((n, length, 2)), np.zeros((n, length, 2))
        ahead[:, 0] = score[:, 0]
        for t in range(1, length):
            ahead[:, t] = np.where(both[:, t - 1, None], _log_sum(ahead[:, t - 1, :, None] + move, 1) + score[:, t],
                                   ahead[:, t - 1])
        for t in range(length - 2, -1, -1):
            back[:, t] = np.where(both[:, t, None],
                                  _log_sum(move + (score[:, t + 1] + back[:, t + 1])[:, None, :], 2), 0)
        total = _log_sum(ahead[:, -1], 1)
        single = np.exp(ahead + back - total[:, None, None]) * filled[..., None]
        pair = np.exp(ahead[:, :-1, :, None] + move + (score + back)[:, 1:, None, :] - total[:, None, None, None])
        slope, turn = -penalty * emit, -penalty * move
        np.add.at(slope, rows, ((np.eye(2)[truth] * filled[..., None]) - single)[:, :, None, :])
        np.add.at(turn, (truth[:, :-1][both], truth[:, 1:][both]), 1)
        turn -= (pair * both[..., None, None]).sum(axis=(0, 1))
        for weight, gradient, seen in ((emit, slope, sums[0]), (move, turn, sums[1])):
            seen += gradient ** 2
            weight += rate * gradient / np.sqrt(seen)
    return emit, move


def viterbi(sequences: list[np.ndarray], emit: np.ndarray, move: np.ndarray) -> list[np.ndarray]:
    """The likeliest labels of each sequence of feature rows."""
    if not sequences:
        return []
    rows, filled = _padded(sequences)
    score = emit[rows].sum(axis=2)
    n, length = filled.shape
    best, came = score[:, 0].copy(), np.zeros((n, length, 2), np.int64)
    came[:] = np.arange(2)
    for t in range(1, length):
        step = best[:, :, None] + move
        on = filled[:, t]
        came[on, t] = step[on].argmax(axis=1)
        best[on] = step[on].max(axis=1) + score[on, t]
    out = np.zeros((n, length), np.int64)
    out[:, -1] = best.argmax(axis=1)
    for t in range(length - 1, 0, -1):
        out[:, t - 1] = came[np.arange(n), t, out[:, t]]
    return [out[i, :len(s)] for i, s in enumerate(sequences)]


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Work goes from @ to @, so that long texts take time in proportion to their length."""
    begin = 0
    while (at := text.find("@", begin)) >= 0:
        before = text[begin:at]
        start = begin + len(before.rstrip(_LOCAL_PART))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        begin = domain.end() if domain else at + 1


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, index of the kind, end) of what the fixed patterns find, in order."""
    out = [(a, 0, b) for a, b in _emails(text)]
    if _DIGIT.search(text):
        out += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
                if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _luhn(digits):
                out.append((m.start(), 2, m.end()))
        out += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text)
                if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(out)


def _stretches(rows: np.ndarray, emit: np.ndarray, move: np.ndarray) -> list[tuple[int, int]]:
    """The parts of a text that need decoding; every other word is no secret, whatever its neighbours are.

    Where no neighbour can outweigh a word's own score, the likeliest labels before and after it do not depend on
    each other.  So each part, with such a word at either end, gets the labels that it has in the whole text.
    """
    lead = (emit[:, 1] - emit[:, 0])[rows].sum(axis=1)
    most = max(0, *(move[:, 1] - move[:, 0]))
    open_ = np.flatnonzero(lead + most >= min(0, *(move[0] - move[1]), *(move[1] - move[0])))
    if not len(open_):
        return []
    gap = np.flatnonzero(np.diff(open_) > 1)
    return [(max(0, a - 1), b + 2) for a, b in zip(open_[np.append(0, gap + 1)].tolist(),
                                                   open_[np.append(gap, len(open_) - 1)].tolist())]


def secret_value(word: str) -> tuple[int, int]:
    """Where the secret in a word begins and ends: without a name before it, quotes around it and marks after it."""
    begin = _BEFORE_VALUE.match(word).end()
    if word[begin:begin + 1] in ("'", '"', "`"):
        end = word.rfind(word[begin])
        begin += 1
        if end > begin:
            return begin, end
    return begin, max(begin, len(word.rstrip("\"'`)>]},;:.?")))


def find_spans(texts: list[str | None], emit: np.ndarray, move: np.ndarray) -> list[list[tuple[int, int, int]]]:
    """All spans of each text: those of the patterns, and secrets that lie in none of them."""
    found = [pattern_spans(t) if t else [] for t in texts]
    shapes: dict[str, int] = {}
    where = []
    for i, text in enumerate(texts):
        words = _WORD.findall(text or "")
        if words:
            for w in set(words).difference(shapes):
                shapes[w] = _shape(w)
            rows = _features(np.fromiter(map(shapes.__getitem__, words), np.int64, len(words)))
            where += [(i, a, rows[a:b]) for a, b in _stretches(rows, emit, move)]
    where.sort(key=lambda x: len(x[2]))  # sequences of like length share a batch
    secrets: dict[int, list[int]] = {}
    for k in range(0, len(where), 256):
        part = where[k:k + 256]
        for (i, first, _), labels in zip(part, viterbi([rows for _, _, rows in part], emit, move)):
            if labels.any():
                secrets.setdefault(i, []).extend((first + np.flatnonzero(labels)).tolist())
    for i, places in secrets.items():
        words = list(_WORD.finditer(texts[i]))
        for w in (words[p] for p in places):
            a, b = (w.start() + x for x in secret_value(w[0]))
            if a < b and not any(s <= a and b <= e for s, kind, e in found[i] if kind < 4):
                found[i].append((a, 4, b))
    return [sorted(set(spans)) for spans in found]


def redacted(text: str | None, spans: list[tuple[int, int, int]]) -> str | None:
    """The text with every span replaced by its kind in angle brackets; overlapping spans become one."""
    if not text or not spans:
        return text
    out, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            out += [text[at:start], f"<{KINDS[kind]}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def personal_data_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, spans``: every span of personal data, by start and kind.

    Offsets count code points, the end is exclusive.  A null text has no
    spans.  Repeated rows are searched one by one; other
    columns are ignored.
    """
    emit, move = trained_field()
    schema = "doc_id bigint, spans array<struct<kind:string,start:bigint,end:bigint>>"
    arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                b = whole.slice(at, 500)
                found = find_spans(b.column("text").to_pylist(), emit, move)
                spans = [[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in x] for x in found]
                yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(spans, arrow)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, schema)


def without_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with every span replaced by its kind, such as ``<email>``; ``n_chars`` follows the text."""
    emit, move = trained_field()

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return pd.Series([redacted(t, s) for t, s in zip(texts, find_spans(texts.tolist(), emit, move))], dtype=object)

    out = docs.withColumn("text", clean("text"))
    return out.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else out


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in all documents: counts by kind, and the spans as text."""
    spans = personal_data_spans(spark.read.parquet(f"{folder}/documents.parquet"))
    joined = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    base = "filter(spans, s -> s.kind != 'secret')"
    return spans.select(
        "doc_id",
        *[F.expr(f"cast(size(filter(spans, s -> s.kind = '{k}')) as bigint)").alias(f"n_{k}") for k in KINDS[:4]],
        F.sha2(F.expr(joined.format(base)), 256).alias("base_sha256"),
        F.expr(joined.format("spans")).alias("spans"))
