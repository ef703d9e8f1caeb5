"""A text-quality classifier made of readable rules.

Shallow trees are grown over statistics of labelled texts.  Every path from a
root becomes a rule, a conjunction of comparisons; a logistic regression with
a lasso penalty weighs the rules and drops most of them.  What is left is
compiled into one Spark column expression, so scoring needs no model object.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm.host_rules import text_statistics
from martlake.llm.words import chunks, unused_name, words
from martlake.operators.joins import broadcast_if_small
from martlake.session import ensure_checkpoint_dir

#: Labelled rows that the trees and weights are fitted to, at most.
MAX_TRAINING_ROWS = 20_000

FEATURES = ("words", "word_length", "symbols_per_word", "repeated_line_share", "repeated_word_share",
            "upper_share", "digit_share", "mark_share", "pipe_share", "exclamation_share", "line_words")

_CLASSES = {
    "upper": range(65, 91), "digit": range(48, 58), "letter": [*range(65, 91), *range(97, 123), *range(128, 256)],
    "mark": b".,;:'\"()-?", "pipe": b"|", "exclamation": b"!", "newline": b"\n",
}


def _mask(chars) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(chars)] = True
    return out


_MASKS = {k: _mask(v) for k, v in _CLASSES.items()}


def text_features(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key`` and the features of each whole text; those of null and empty texts are 0."""
    schema = "doc_id bigint, text_key bigint, " + ", ".join(f"{c} double" for c in FEATURES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in chunks(batches):
            texts = b.column("text")
            w = words(texts)
            s = text_statistics(texts, w)
            n = {k: w.count(m[w.data]) for k, m in _MASKS.items()}
            n_words, lines = np.maximum(s["n_words"], 1), n["newline"] + 1
            letters = np.maximum(n["letter"], 1)
            columns = (s["n_words"], s["word_chars"] / n_words, s["n_symbols"] / n_words, s["n_dup_lines"] / lines,
                       s["n_repeat_words"] / n_words, n["upper"] / letters, n["digit"] / letters,
                       n["mark"] / n_words, n["pipe"] / n_words, n["exclamation"] / n_words, s["n_words"] / lines)
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), b.column("text_key"), *[pa.array(c.astype(np.float64)) for c in columns]],
                ["doc_id", "text_key", *FEATURES])

    return docs.select(F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_key"), "text").mapInArrow(run, schema)


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules over the features; a rule is a SQL condition."""

    intercept: float
    rules: tuple[tuple[str, float], ...]

    def score(self) -> F.Column:
        """The probability of label 1 as a column over the features."""
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total = total + F.when(F.expr(rule), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def tree_rules(description: str) -> list[str]:
    """The condition of every node below a root, from Spark's description of a tree ensemble."""
    rules, path = [], []
    for line in description.splitlines():
        m = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if m:
            depth = len(m[1])
            path = [p for p in path if p[0] < depth] + [(depth, f"{FEATURES[int(m[2])]} {m[3]} {float(m[4])!r}D")]
            rules.append(" AND ".join(sorted(p[1] for p in path)))
        elif "Tree" in line:
            path = []
    return list(dict.fromkeys(rules))


def fit(labelled: DataFrame, trees: int = 20, depth: int = 3, penalty: float = 0.001,
        max_rows: int = MAX_TRAINING_ROWS) -> RuleEnsemble:
    """Fit the ensemble to rows of ``doc_id``, the features and ``label`` (0 or 1).

    At most ``max_rows`` rows are used, those whose ids hash lowest.  Without
    rows every text scores 0.5; where all labels agree, it scores their share,
    kept off 0 and 1.
    """
    rows = labelled.where("label IN (0, 1)").orderBy(F.xxhash64("doc_id"), "doc_id", *FEATURES).limit(max_rows) \
        .select(F.col("label").cast("double"), *FEATURES).checkpoint()
    n, ones = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if ones in (0, n):
        return RuleEnsemble(float(np.log((ones + 1) / (n - ones + 1))), ())
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, featureSubsetStrategy="sqrt")
    rules = tree_rules(forest.fit(vectors.transform(rows)).toDebugString)
    if not rules:
        return RuleEnsemble(float(np.log((ones + 1) / (n - ones + 1))), ())
    marked = rows.select("label", F.array(*[F.expr(r).cast("double") for r in rules]).alias("on"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60, standardization=False)
    model = lasso.fit(marked.select("label", array_to_vector("on").alias("features")))
    weights = zip(rules, map(float, model.coefficients))
    return RuleEnsemble(float(model.intercept), tuple((r, w) for r, w in weights if w))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, text_key, score, predicted`` of every document, learnt from rows of ``doc_id, quality``.

    Repeated rows are scored one by one.  Rows of ``labels`` with another
    value than 0 or 1, or without a document, teach nothing.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    features = text_features(docs).checkpoint()  # a few numbers a document, read to fit and to score
    known = labels.select(F.col("doc_id").cast("bigint"), F.col("quality").cast("int").alias("label")).distinct()
    model = fit(features.join(known, "doc_id"))
    return features.select("doc_id", "text_key", model.score().alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def without_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score 0.5 or more, with all their columns; null texts and repeated rows are judged like others."""
    key = unused_name(docs.columns, "_low")
    rejected = quality_scores(docs, labels).where("predicted = 0").select(F.col("text_key").alias(key)).distinct()
    return docs.join(broadcast_if_small(rejected), F.xxhash64(docs["text"]) == F.col(key), "left_anti")


def held_out(parts: int, part: int) -> F.Column:
    """Whether a document is kept from training, by the checksum of its id; a null id is not."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents; a third of the labels is held out for measuring them."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out(3, 1))
    scored = quality_scores(spark.read.parquet(f"{folder}/documents.parquet"), labels)
    return scored.select("doc_id", held_out(3, 1).alias("held_out"), "score", "predicted")
