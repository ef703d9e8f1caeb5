"""Corpus operators compared with short plain versions of what they return.

All texts, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martlake.llm import decontamination, host_rules, packing, personal_data

TREES = ["oak", "elm", "birch", "fir", "yew", "ash", "lime", "pine", "larch", "Äsche", "漢字"]


def _table(spark, texts):
    rows = [(i, t, f"host{i % 3}") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string").repartition(3)


def _shingles(words: list[str]) -> Counter:
    return Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))


def _best_window(text: list[str], item: list[str]) -> float:
    want, best = _shingles(item), 0.0
    if not want & _shingles(text):
        return best
    for i in range(len(text)):
        have = _shingles(text[i:i + len(item)])
        best = max(best, (have & want).total() / (have | want).total())
    return best


def test_benchmark_passages_equal_brute_force(spark):
    rng = np.random.default_rng(11)
    words = [f"w{i}" for i in range(3000)]
    items = [rng.choice(words, int(n)).tolist() for n in rng.integers(3, 90, 25)]
    texts = []
    for i in range(120):  # passages with up to two words changed, some cut short, within other text
        passage = list(items[i % len(items)])
        for at in rng.integers(0, len(passage), i % 3):
            passage[at] = "changed"
        passage = passage[:len(passage) - i % 2]
        texts.append([*rng.choice(words, int(rng.integers(0, 60))), *passage, *rng.choice(words, int(rng.integers(0, 60)))])
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id bigint, text string")
    found = decontamination.contaminated_documents(_table(spark, [" ".join(t) for t in texts]), table).collect()
    want = {(i, j): s for i, t in enumerate(texts) for j, item in enumerate(items) if (s := _best_window(t, item)) >= 0.8}
    assert len(want) > 50 and {(r.doc_id, r.item_id): round(r.similarity, 9) for r in found} == \
        {pair: round(s, 9) for pair, s in want.items()}


def test_fingerprints_within_the_radius_always_meet(spark):
    rng = np.random.default_rng(2)
    rows = []
    for i in range(300):
        one = int(rng.integers(-(1 << 63), 1 << 63))
        flips = sum(1 << int(b) for b in rng.choice(64, decontamination.RADIUS, replace=False))
        two = (one ^ flips) & ((1 << 64) - 1)
        rows.append((i, 20, one, two - (1 << 64) if two >> 63 else two))
    pairs = spark.createDataFrame(rows, "i int, n_words int, a bigint, b bigint")
    left = decontamination._blocks(pairs.withColumn("fingerprint", F.col("a")))
    right = decontamination._blocks_within(pairs.withColumn("fingerprint", F.col("b")), decontamination.RADIUS // 4)
    assert left.join(right, ["i", "block"]).select("i").distinct().count() == len(rows)


def test_fingerprints_of_long_texts(spark):
    few = spark.createDataFrame([(1, ["oak", "elm", "fir"])], "k int, words array<string>")
    many = few.withColumn("words", F.flatten(F.array_repeat("words", 30_000)))
    assert decontamination.simhash(few, "k").first() == decontamination.simhash(many, "k").first()


def _statistics(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))


def test_rule_statistics_equal_a_plain_count(spark):
    rng = np.random.default_rng(4)
    parts = [*TREES, "#", "<b>", "$5", "\n", "\n", "\t", "\x0b", " ", " ", "oak elm fir\n"]
    texts = [None, "", " ", "\n\n", "oak"] + [
        "".join(p + rng.choice(["", " ", "  "]) for p in rng.choice(parts, int(rng.integers(1, 200)))) for _ in range(300)]
    found = {r.doc_id: tuple(r)[2:] for r in host_rules.rule_statistics(_table(spark, texts)).collect()}
    assert found == {i: _statistics(t) for i, t in enumerate(texts)}


def _luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _pattern_spans(text: str) -> list[tuple]:
    """Spans of each kind by its plain pattern; a match that fails its test is dropped."""
    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and _luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)]
    return sorted(((m.start(), k, m.end()) for k, (_, pattern, valid) in enumerate(kinds)
                   for m in re.finditer(pattern, text) if valid(m[0])))


def test_patterns_of_personal_data_equal_plain_search():
    rng = np.random.default_rng(6)
    parts = ["1", "25", "192.168.", "0.1", ".", "-", " ", "+", "+49 ", "(0)", "4111 1111 1111 1111", "5500-0000-0000-0004",
             "@", "ann", "mail.example.com", "ann@mail", "%", "_", "é", "漢", "\n", "12345678", "256.", "00"]
    texts = ["".join(rng.choice(parts, int(rng.integers(1, 14)))) for _ in range(20_000)]
    found = [[tuple(s) for s in personal_data.pattern_spans(t)] for t in texts]
    want = [_pattern_spans(t) for t in texts]
    assert sum(map(len, want)) > 5000 and [sorted(f) for f in found] == want


def test_packed_ids_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = np.random.default_rng(9)
    texts = [None, "", "Ends <|endoftext|> here", " ".join(rng.choice(TREES, 3000))] + [
        " ".join(rng.choice(TREES, int(rng.integers(1, 80)))) for _ in range(40)]
    library, pieces = Tokenizer.from_file(path), {}
    rows = packing.pack(_table(spark, texts), path).collect()
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        have = pieces.setdefault(r.doc_id, [])
        assert r.start == len(have) and r.length <= packing.MAX_LENGTH
        have += np.frombuffer(r.ids, "<u4").tolist()
    assert pieces == {i: [*library.encode(t or "", add_special_tokens=False).ids, packing.END_ID] for i, t in enumerate(texts)}
