"""Host-level quality rules.

Rules judge each document by its own text.  Their failures are then added up
by host (the ``source`` column), every host's failure rate is shrunk towards
the corpus rate by a beta prior fitted to all hosts, and a host whose shrunk
rate is too high fails as a whole: its documents are dropped even where they
pass the rules themselves.  A small host needs more evidence than a large
one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm.words import Words, chunks, per_text, words
from martlake.operators.joins import broadcast_if_small
from martlake.session import ensure_checkpoint_dir

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: A host fails if the shrunk share of its documents that fail a rule is above this.
MAX_HOST_RATE = 0.5

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_BLANK = " \t\n\x0b\x0c\r"


def _repeated_words(w: Words, n: int) -> np.ndarray:
    """Words of each text that lie in a three-word window found twice or more in it."""
    long_enough = w.first[w.text + 1] - np.arange(len(w.text)) >= 3
    at = np.flatnonzero(long_enough)
    text, window = w.shingles(3)
    window = window[np.diff(w.first)[text] >= 3]  # without the single shingles of shorter texts
    order = np.lexsort((window, w.text[at]))
    same = (window[order][1:] == window[order][:-1]) & (w.text[at][order][1:] == w.text[at][order][:-1])
    twice = np.zeros(len(at), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    covered = np.zeros(len(w.text) + 2, bool)
    for i in range(3):
        covered[at[twice] + i] = True
    return per_text(w.text[covered[:len(w.text)]], n)


def _repeated_lines(text: str | None) -> int:
    if not text or "\n" not in text:
        return 0
    lines = [line for line in text.split("\n") if line.strip(_BLANK)]
    return len(lines) - len(set(lines))


def text_statistics(texts: pa.Array, w: Words) -> dict[str, np.ndarray]:
    """The rules' statistics of every text, given its words."""
    return {
        "n_words": np.diff(w.first).astype(np.int64),
        "word_chars": w.count(w.inside() & ((w.data & 0xC0) != 0x80)),
        "n_symbols": w.count(_SYMBOL[w.data]),
        "n_dup_lines": np.array([_repeated_lines(t) for t in texts.to_pylist()], np.int64),
        "n_repeat_words": _repeated_words(w, len(texts)),
    }


def rule_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id, host`` and the rules' statistics of every document's whole text."""
    schema = "doc_id bigint, host string, " + ", ".join(f"{c} bigint" for c in STATISTICS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in chunks(batches):
            found = text_statistics(b.column("text"), words(b.column("text")))
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), b.column("host"), *[pa.array(found[c]) for c in STATISTICS]],
                ["doc_id", "host", *STATISTICS])

    picked = docs.select(F.col("doc_id").cast("bigint"), F.col("source").cast("string").alias("host"), "text")
    return picked.mapInArrow(run, schema)


def host_verdicts(judged: DataFrame, max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """``host, n_docs, n_failed, failure_rate, host_kept`` from rows of ``host, base_failed``.

    The prior is fitted by moments: its mean is the corpus failure rate, its
    weight follows from how far the hosts' rates differ beyond chance.  Where
    they do not differ, or there is one host, the prior weighs as much as the
    whole corpus.  The null host counts as a host of its own.
    """
    hosts = judged.groupBy("host").agg(F.count(F.lit(1)).alias("n_docs"),
                                       F.sum(F.col("base_failed").cast("bigint")).alias("n_failed"))
    n, failed, squares, n_hosts = F.sum("n_docs"), F.sum("n_failed"), F.sum(F.col("n_docs") * F.col("n_docs")), \
        F.count(F.lit(1))
    totals = hosts.agg(n.alias("n"), (failed / n).alias("mean"), (n - squares / n).alias("spread_docs"),
                       n_hosts.alias("hosts"),
                       F.sum(F.col("n_failed") * F.col("n_failed") / F.col("n_docs")).alias("between"))
    # Variance between hosts, without the part that chance explains.
    chance = F.col("mean") * (1 - F.col("mean"))
    between = F.col("between") - F.col("n") * F.col("mean") * F.col("mean") - (F.col("hosts") - 1) * chance
    variance = between / F.when(F.col("spread_docs") > 0, F.col("spread_docs"))
    weight = F.when(variance > 0, F.greatest(F.lit(1.0), chance / variance - 1)).otherwise(F.col("n"))
    prior = totals.select("mean", weight.cast("double").alias("weight")).first()
    mean, weight = (prior.mean or 0.0), (prior.weight or 1.0)
    rate = (F.col("n_failed") + mean * weight) / (F.col("n_docs") + weight)
    return hosts.select("host", "n_docs", "n_failed", rate.alias("failure_rate"),
                        (rate <= max_rate).alias("host_kept"))


def host_quality_rules(docs: DataFrame) -> DataFrame:
    """Statistics, own verdict and host verdict of every document.

    Returns ``doc_id``, the statistics, ``base_failed`` (under 50 words, or
    over half of the words in repeated three-word windows), the host's shrunk
    ``failure_rate`` and ``kept``.  A null or empty text has no words and
    fails.  Repeated rows are judged one by one; other columns are ignored.
    """
    base_failed = (F.col("n_words") < MIN_WORDS) | \
        (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    judged = rule_statistics(docs).withColumn("base_failed", base_failed)
    # The statistics are a few numbers a document: kept once, for the hosts' rates and for the documents.
    ensure_checkpoint_dir(docs.sparkSession)
    judged = judged.checkpoint()
    hosts = broadcast_if_small(host_verdicts(judged).select(F.col("host").alias("h"), "failure_rate", "host_kept"))
    return judged.join(hosts, F.col("host").eqNullSafe(F.col("h"))).select(
        "doc_id", *STATISTICS, "base_failed", "failure_rate",
        (~F.col("base_failed") & F.col("host_kept")).alias("kept"))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Judge all documents by their own text and by their host."""
    return host_quality_rules(spark.read.parquet(f"{folder}/documents.parquet"))
