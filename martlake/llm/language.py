"""Language identification for texts that may mix languages.

Every word gets a score for each language from the letter triples in it.  The
word's script rules out languages that are not written in it.  The Viterbi
algorithm then finds the likeliest language of every word, where each change
of language costs a penalty, so a foreign name does not start a new span but
a foreign sentence does.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm.rule_ensemble import held_out
from martlake.llm.words import Words, chunks, words

#: Documents of each language that the scores are learnt from, about.
MAX_TRAINING_DOCS = 1500
SWITCH_PENALTY = 12.0
OTHER_SCRIPT = -50.0
_CELLS = 1 << 15
_BYTES = 4 << 20

#: First code points of script ranges, in order; 0 is what any language may use.
SCRIPTS = (
    (0x0000, 0), (0x0041, 1), (0x005B, 0), (0x0061, 1), (0x007B, 0), (0x00C0, 1), (0x0250, 0),
    (0x0370, 2), (0x0400, 3), (0x0530, 4), (0x0590, 5), (0x0600, 6), (0x0780, 0), (0x0900, 7), (0x0980, 8),
    (0x0A00, 9), (0x0B80, 10), (0x0C00, 11), (0x0E00, 12), (0x0E80, 0), (0x10A0, 13), (0x1100, 14), (0x1200, 0),
    (0x1E00, 1), (0x1F00, 2), (0x2000, 0), (0x3040, 15), (0x3100, 0), (0x3400, 16), (0xA000, 0), (0xAC00, 14),
    (0xD800, 0), (0xF900, 16), (0xFB00, 0),
)
_MAYBE_LETTER = re.compile(r"[^\W\d_]")


def _script_table() -> np.ndarray:
    """The script of a character by its first two UTF-8 bytes; one-byte characters have 0 as the second."""
    table = np.zeros((256, 256), np.int64)
    starts, kinds = np.array([s[0] for s in SCRIPTS]), np.array([s[1] for s in SCRIPTS])
    script = lambda points: kinds[np.searchsorted(starts, points, side="right") - 1]
    table[:128] = script(np.arange(128))[:, None]
    low = np.arange(64)
    for lead in range(0xC2, 0xE0):
        table[lead, 0x80:0xC0] = script((lead & 31) << 6 | low)
    for lead in range(0xE0, 0xF0):
        table[lead, 0x80:0xC0] = script((lead & 15) << 12 | low << 6 | 32)
    return table.ravel()


_SCRIPT = _script_table()


def _triples(w: Words) -> np.ndarray:
    """A cell for the letter triple around each byte; white space and text ends count as a space."""
    letter = np.where(w.inside(), w.data, 32).astype(np.uint32)
    before, after = np.roll(letter, 1), np.roll(letter, -1)
    filled = w.texts[:-1][np.diff(w.texts) > 0]
    before[filled] = 32
    after[np.append(filled[1:], len(letter))[:len(filled)] - 1] = 32
    return ((before * 65599 + letter) * 65599 + after) * np.uint32(2654435761) >> np.uint32(17)


def _word_scripts(w: Words) -> np.ndarray:
    """The script of each word: the highest numbered one among its characters."""
    if not len(w.start):
        return np.zeros(0, np.int64)
    second = np.append(w.data[1:], 0).astype(np.int64)
    return np.maximum.reduceat(_SCRIPT[w.data.astype(np.int64) * 256 + second] * w.inside(), w.start)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    triples: np.ndarray   # log probability by language and cell
    scripts: np.ndarray   # which scripts a language is written in

    def word_scores(self, w: Words) -> np.ndarray:
        cells, inside, script = _triples(w), w.inside(), _word_scripts(w)
        out = np.zeros((len(w.start), len(self.languages)))
        total = np.zeros(len(w.data) + 1)
        for i in range(len(self.languages)):
            np.cumsum(np.where(inside, self.triples[i][cells], 0), out=total[1:])
            out[:, i] = total[w.end] - total[w.start]
        allowed = self.scripts[:, script].T
        return np.where(allowed | ~allowed.any(axis=1, keepdims=True), out, OTHER_SCRIPT + out)


def train(labelled: DataFrame, max_docs: int = MAX_TRAINING_DOCS) -> LanguageModel:
    """Learn from rows of ``doc_id, text, lang``; null languages and texts teach nothing.

    About ``max_docs`` documents of each language are used, picked by the hash
    of their id, or all if there are fewer.
    """
    known = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r.lang: r.n for r in known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = tuple(sorted(sizes))
    if not languages:
        return LanguageModel((), np.zeros((0, _CELLS)), np.zeros((0, 17), bool))
    step = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, max(1, n // max_docs))])
    sample = known.where(F.pmod(F.xxhash64("doc_id", "text"), step[F.col("lang")]) == 0).select("text", "lang")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros((len(languages), _CELLS + 17), np.int64)
        for b in chunks(batches, size=_BYTES):
            w = words(b.column("text"))
            lang = np.array([languages.index(x) for x in b.column("lang").to_pylist()])
            of_byte = np.repeat(lang, np.diff(w.texts))
            np.add.at(count, (of_byte[w.inside()], _triples(w)[w.inside()]), 1)
            np.add.at(count, (lang[w.text], _CELLS + _word_scripts(w)), 1)
        at, cell = np.nonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(cell), pa.array(count[at, cell])], ["at", "cell", "n"])

    # As many rows as there are languages times cells, however large the corpus is.
    counts = np.zeros((len(languages), _CELLS + 17))
    found = sample.mapInArrow(run, "at bigint, cell bigint, n bigint").groupBy("at", "cell").agg(F.sum("n").alias("n"))
    for r in found.toLocalIterator():
        counts[r["at"], r["cell"]] = r["n"]
    triples, scripts = counts[:, :_CELLS] + 0.1, counts[:, _CELLS:]
    allowed = scripts >= 0.01 * scripts.sum(axis=1, keepdims=True)
    allowed[:, 0] = True
    return LanguageModel(languages, np.log(triples / triples.sum(axis=1, keepdims=True)), allowed)


def label_words(scores: np.ndarray, first: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The likeliest language of every word; all texts of a batch advance together, a word at a time."""
    size = np.diff(first)
    order = np.argsort(-size, kind="stable")
    start, size = first[:-1][order], size[order]
    came = np.zeros(scores.shape, np.int16)
    label = np.zeros(len(scores), np.int64)
    steps = int(size[0]) if len(size) else 0
    if not steps or not scores.shape[1]:
        return label
    active = np.searchsorted(-size, -np.arange(steps), side="left")  # texts with more than t words
    best = scores[start[:active[0]]]
    final = np.zeros((len(size), scores.shape[1]))
    stay = np.arange(scores.shape[1])
    for t in range(1, steps):
        n = active[t]
        final[n:len(best)] = best[n:]
        best = best[:n]
        top = best.argmax(axis=1)
        switched = best[np.arange(n), top][:, None] - penalty
        at = start[:n] + t
        came[at] = np.where(switched > best, top[:, None], stay)
        best = np.maximum(best, switched) + scores[at]
    final[:len(best)] = best
    now = final.argmax(axis=1)
    for t in range(steps - 1, -1, -1):
        n = active[t]
        at = start[:n] + t
        label[at] = now[:n]
        now[:n] = came[at, now[:n]] if t else now[:n]
    return label


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, spans`` of every document.

    ``spans`` lists runs of words in one language: ``lang, first_word,
    n_words``.  ``lang_pred`` has the largest share of the text's word bytes,
    ``score`` is that share.  A null text and one without a letter are ``und``
    with score 0 and no spans.
    """
    span = pa.struct([("lang", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64())])
    names = ["doc_id", "lang_pred", "score", "spans"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in chunks(batches, size=_BYTES):
            texts = b.column("text")
            has_letter = np.array([any(m[0].isalpha() for m in _MAYBE_LETTER.finditer(t or ""))
                                   for t in texts.to_pylist()], bool) & bool(model.languages)
            w = words(texts)
            label = label_words(model.word_scores(w), w.first)
            share = np.zeros((b.num_rows, max(1, len(model.languages))))
            np.add.at(share, (w.text, label), w.end - w.start)
            share /= np.maximum(share.sum(axis=1, keepdims=True), 1)
            begins = np.flatnonzero(np.diff(label, prepend=-1) | np.diff(w.text, prepend=-1)) if len(label) else []
            lengths = np.diff(begins, append=len(label))
            spans: list[list[dict]] = [[] for _ in range(b.num_rows)]
            for at, n in zip(begins, lengths):
                text = w.text[at]
                if has_letter[text]:
                    spans[text].append({"lang": model.languages[label[at]], "first_word": at - w.first[text],
                                        "n_words": n})
            best = share.argmax(axis=1)
            yield pa.RecordBatch.from_arrays([
                b.column("doc_id"),
                pa.array([model.languages[i] if ok else "und" for i, ok in zip(best, has_letter)], pa.string()),
                pa.array(np.where(has_letter, share.max(axis=1), 0.0)), pa.array(spans, pa.list_(span))], names)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, lang_pred string, score double, spans array<struct<lang:string,first_word:bigint,n_words:bigint>>")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of all documents; a quarter of the labels is held out for measuring them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = train(docs.where(~held_out(4, 2)))
    return identify(docs, model).select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score")
