"""Byte-pair codec, dataset manifest and clustering against plain versions, odd rows included.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martlake.llm import bpe, clustering, manifest

TOKENIZER = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def test_ids_equal_the_library(tokenizer_file):
    codec, library = bpe.BytePairCodec(tokenizer_file), Tokenizer.from_file(tokenizer_file)
    parts = ["a", "the", " ", "  ", "\n", "\t", "'s", "'LL", "é", "漢字", "12", "½", "!", "...", "\x1c", "\x85", "\xa0",
             "　", "​", "é", "<|endoftext|>", "<|end", "😀", "_", "\r\n", "\x00", "straße", "ab" * 40]
    rng = random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(12)))
        ids = np.frombuffer(codec.encode(text), "<u4").tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_texts_come_back_from_their_ids(spark, tokenizer_file):
    library = Tokenizer.from_file(tokenizer_file)
    texts = ["So it goes.", None, "", "x" * 50_000, "So it goes.", " \n ", "naïve 漢字 <|endoftext|>"]
    docs = spark.createDataFrame([(t, 1, "i", "p") for t in texts], "text string, n int, ids string, piece string")
    encoded = bpe.encode_texts(docs, tokenizer_file)
    assert encoded.columns == ["text", "n", "piece", "ids"]
    rows = bpe.decode_ids(encoded, tokenizer_file).collect()
    assert len(rows) == len(texts) and all(r.decoded == (r.text or "") for r in rows)
    broken = spark.createDataFrame([([50256, 447],), (None,), ([],)], "ids array<int>")  # half a character
    found = [r.decoded for r in bpe.decode_ids(broken, tokenizer_file).collect()]
    assert found == [library.decode([50256, 447], skip_special_tokens=False), "", ""]
    assert bpe.decode_ids(bpe.encode_texts(docs.limit(0), tokenizer_file), tokenizer_file).count() == 0


def _tree(leaves: list[str], fanout: int) -> tuple[str, list[list[list[str]]]]:
    """The root of some hashes and, for each, the runs on its way up as (before, after) it."""
    h = lambda parts: hashlib.sha256("".join(parts).encode()).hexdigest()
    paths, at, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        runs = [level[i:i + fanout] for i in range(0, len(level), fanout)]
        for k, i in enumerate(at):
            run, own = runs[i // fanout], i % fanout
            paths[k].append([run[:own], run[own + 1:]])
            at[k] = i // fanout
        level = [h(run) for run in runs]
    return level[0], paths


@pytest.mark.parametrize("sizes,fanout,levels", [
    ([1], 2, 1), ([2], 2, 1), ([1, 5, 33], 2, 1), ([40, 1, 3, 17, 9, 64, 65], 2, 2), ([100, 27, 28], 3, 1), ([300, 3], 16, 1)])
def test_manifest_equals_plain_trees(spark, sizes, fanout, levels):
    h = lambda parts: hashlib.sha256("".join(parts).encode()).hexdigest()
    names = [None, "", "é", "z", *"abcdefgh"][:len(sizes)]
    rows = [(name, i, h([str(name), str(i)]), h(["other"]) if i % 7 == 3 else h([str(name), str(i)]))
            for name, n in zip(names, sizes) for i in range(n)]
    subroots, want = {}, {}
    order = sorted(names, key=lambda n: (n is not None, (n or "").encode()))
    trees = {name: _tree([r[2] for r in rows if r[0] == name], fanout) for name in names}
    root, tops = _tree([trees[name][0] for name in order], fanout)
    for name, top in zip(order, tops):
        for (_, i, leaf, found), path in zip([r for r in rows if r[0] == name], trees[name][1]):
            node = found
            for before, after in path + top:
                node = h([*before, node, *after])
            proof = h([s for before, after in path + top for s in before + after])
            want[leaf] = (i, trees[name][0], root, proof, node, node == root)
    random.Random(2).shuffle(rows)
    leaves = spark.createDataFrame(rows, "source string, doc_id bigint, leaf string, found string").repartition(5)
    found = manifest.verified_manifest(leaves, fanout, levels).collect()
    assert len(found) == len(rows)
    assert {r.leaf: (r.doc_id, *r[2:]) for r in found} == want


def test_manifest_of_odd_documents(spark):
    docs = spark.createDataFrame([(1, "A", None, "en", 1), (1, "A", None, "en", 1), (None, None, "s", None, None)],
                                 "doc_id bigint, text string, source string, lang string, n_chars bigint")
    leaves = docs.withColumn("leaf", manifest.document_leaf()).select("source", "doc_id", "leaf", F.col("leaf").alias("found"))
    found = manifest.verified_manifest(leaves).collect()
    assert len(found) == 3 and all(r.verified for r in found)
    assert found[0].leaf in {hashlib.sha256(b"1:1-2:en1:11:A").hexdigest(), hashlib.sha256(b"-1:s---").hexdigest()}
    assert manifest.verified_manifest(leaves.limit(0)).count() == 0


def _plain_clusters(vectors: dict[int, list[int]], k: int, rounds: int) -> dict[int, tuple[int, int]]:
    order = sorted(vectors, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    centroids = [vectors[i] for i in order[:k]]
    for last in [False] * rounds + [True]:
        found = {i: min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids))
                 for i, v in vectors.items()}
        for j in range(len(centroids)):
            own = [vectors[i] for i, (_, c) in found.items() if c == j]
            if own and not last:
                centroids[j] = [sum(x) // len(own) for x in zip(*own)]
    return {i: (c, d) for i, (d, c) in found.items()}


@pytest.mark.parametrize("bits", [2, 6])
def test_clusters_equal_a_full_comparison(spark, bits):
    rng = random.Random(4)
    vectors = {i: [rng.gauss(i % 5, 1) for _ in range(6)] for i in range(400)} | {i: [0.5] * 6 for i in range(400, 450)}
    odd = [(900, None), (901, []), (902, [1.0] * 5), (903, [1.0] * 5 + [None]), (904, [1.0] * 5 + [math.nan]),
           (905, [1.0] * 5 + [math.inf])]
    rows = spark.createDataFrame([(i, v, "c") for i, v in [*vectors.items(), *odd]],
                                 "vec_id bigint, embedding array<float>, cluster string").repartition(3)
    found = clustering.cluster_vectors(rows, k=7, rounds=3, size=6, bits=bits).collect()
    whole = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v in vectors.items()}
    want = _plain_clusters(whole, 7, 3)
    assert {r.vec_id: (r.cluster, r.distance) for r in found} == want
    assert {r.inertia for r in found} == {sum(d for _, d in want.values())}
    assert clustering.cluster_vectors(rows.limit(0), k=7, rounds=3, size=6).count() == 0
    few = rows.where("vec_id < 3 OR vec_id = 900")
    assert {r.distance for r in clustering.cluster_vectors(few, k=7, rounds=3, size=6).collect()} == {0}


def test_cells_hold_their_vectors_and_leave_few_comparisons():
    rng = np.random.default_rng(6)
    vectors = (rng.normal(0, 40, (500, 16)) + 400 * rng.integers(0, 4, (500, 1))).astype(np.int64)
    low, high = vectors.min(0), vectors.max(0)
    grid = clustering.Grid(low, -(-(high - low + 1) // 64))
    cells = grid.unpack(grid.pack(vectors))
    first = low + cells * grid.width
    assert ((first <= vectors) & (vectors < first + grid.width)).all()
    centroids = np.array([vectors[i] for i in range(10)])
    _, _, compared = clustering.nearest(grid.pack(vectors), vectors, (vectors ** 2).sum(1), centroids, grid, grid.tables(centroids))
    assert compared < 500 * 10 / 2
