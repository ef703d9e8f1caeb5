"""Corpus operators on odd rows: nulls, empty texts, repeats, clashing names, empty tables.

All texts, turns and credentials here are made up for the tests.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martlake.llm import (chat, decontamination, host_rules, jaccard, language, packing, personal_data,
                          repeated_text, rule_ensemble, token_store, tokens)

SCHEMA = "doc_id bigint, text string, source string, lang string, class string, h string, n bigint"
PROSE = " ".join(f"word{i} stands here" for i in range(40))
ROWS = [(1, PROSE), (2, PROSE + " end"), (2, PROSE + " end"), (3, None), (4, ""), (5, "  \n "), (None, "alone"),
        (6, "x" * 30_000), (7, "Write to ann@mail.example.com, card 4111111111111111.")]


@pytest.fixture()
def docs(spark):
    # The last three columns have names that the operators use themselves.
    return spark.createDataFrame([(i, t, "host", "en", "c", "h", 1) for i, t in ROWS], SCHEMA)


def _path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_host_rules(docs):
    found = host_rules.host_quality_rules(docs).collect()
    assert len(found) == len(ROWS)
    by_id = {r.doc_id: r for r in found}
    assert not by_id[1].base_failed and by_id[1].n_words == 120
    assert by_id[3].base_failed and by_id[3].n_words == 0
    assert host_rules.host_quality_rules(docs.limit(0)).count() == 0


def test_near_duplicates(docs):
    found = {(r.doc_id, r.n_shingles > 0): r.component_id for r in jaccard.near_duplicate_groups(docs).collect()}
    assert found[2, True] == 1 and found[3, False] == 3 and found[4, False] == 4 and found[6, True] == 6
    assert found[None, True] is None
    kept = jaccard.one_of_each_group(docs)
    assert kept.columns == docs.columns and kept.count() == len(ROWS) - 2
    assert jaccard.near_duplicate_groups(docs.limit(0)).count() == 0


def _groups(texts: list[str], size: int, percent: int) -> list[int]:
    """Brute force: the first text that links reach from each."""
    sets = []
    for text in texts:
        w = text.lower().split()
        sets.append({tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80)])
def test_near_duplicates_equal_brute_force(spark, size, percent):
    rng = np.random.default_rng(8)
    page = rng.choice(["oak", "elm", "birch", "fir", "yew", "ash", "lime", "pine", "larch"], 150).tolist()
    texts = ["", "oak", "Oak", "oak elm", "oak elm yew", " ".join(page)]
    for i in range(150):  # near copies, many of them just below or above the bound, and copies of these
        copy = list(texts[rng.integers(5, len(texts))].split()) if i % 3 == 0 else list(page)
        for at in rng.integers(0, len(copy), rng.integers(0, 8)):
            copy[at] = f"new{rng.integers(0, 300)}"
        texts.append(" ".join(copy))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(4)
    found = {r.doc_id: r.component_id for r in jaccard.near_duplicate_groups(rows, size, percent).collect()}
    assert [found[i] for i in range(len(texts))] == _groups(texts, size, percent)


def test_repeated_text(docs):
    found = {r.doc_id: r for r in repeated_text.remove_repeated_text(docs).collect()}
    assert found[2].n_removed == found[2].n_bytes and len(found[2].kept) == 0
    assert found[1].n_removed == found[1].n_bytes  # all of it also stands in document 2
    assert found[6].n_removed == 30_000 and found[3].n_bytes == 0 and found[7].n_removed == 0
    assert repeated_text.remove_repeated_text(docs.limit(0)).count() == 0


def _without_repeats(texts: list[str]) -> dict[int, tuple[int, bytes]]:
    """Brute force: bytes removed and bytes kept of each text."""
    data = [t.encode() for t in texts]
    places: dict[bytes, int] = {}
    for d in data:
        for i in range(len(d) - 199):
            places[d[i:i + 200]] = places.get(d[i:i + 200], 0) + 1
    want = {}
    for k, d in enumerate(data):
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - 199):
            if places[d[i:i + 200]] > 1:
                gone[i:i + 200] = True
        want[k] = (int(gone.sum()), bytes(np.frombuffer(d, np.uint8)[~gone]))
    return want


def test_repeated_text_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    words = lambda n: " ".join(rng.choice(["réed", "oak", "elm", "birch", "fir", "yew", "ash"], n)) + " "
    passage, page = words(60), words(150)
    texts = [words(int(rng.integers(5, 60))) + passage + words(int(rng.integers(5, 60))) for _ in range(25)]
    texts += [page[:i * 20] + f"<{i}>" + page[i * 20:] for i in range(12)] + [passage * 3, page, page, passage[:150]]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    found = {r.doc_id: (r.n_removed, bytes(r.kept)) for r in repeated_text.remove_repeated_text(rows).collect()}
    assert found == _without_repeats(texts)


def test_repeated_text_where_an_anchor_fills_several_batches(spark, monkeypatch):
    rng = np.random.default_rng(5)
    letters = lambda n: "".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz "), n))
    texts = []
    for _ in range(6):  # a line that many texts share; each longer ending stands in two of them, far apart
        line, endings = letters(120), [letters(100) for _ in range(10)]
        texts += [letters(150) + line + end + letters(150) for end in endings * 2]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    monkeypatch.setattr(repeated_text, "BLOCK_ROWS", 8)
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "4")
    try:
        found = {r.doc_id: (r.n_removed, bytes(r.kept)) for r in repeated_text.remove_repeated_text(rows).collect()}
    finally:
        spark.conf.set(size, before)
    want = _without_repeats(texts)
    assert all(n >= 220 for n, _ in want.values()) and found == want


def test_contamination(spark, docs):
    items = spark.createDataFrame([(1, PROSE[:200]), (2, "too short"), (3, None)], "item_id bigint, text string")
    found = decontamination.contaminated_documents(docs, items)
    assert {r.doc_id for r in found.collect()} == {1, 2} and found.where("item_id != 1").count() == 0
    left = decontamination.without_contamination(docs, items)
    assert left.columns == docs.columns and left.count() == len(ROWS) - 3


def test_filters_keep_columns_with_their_own_names(spark, docs):
    named = docs.withColumns({"_key": F.lit(1), "_found": F.lit(1), "_low": F.lit(1)})
    items = spark.createDataFrame([(1, PROSE[:200])], "item_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    for kept in (jaccard.one_of_each_group(named), decontamination.without_contamination(named, items),
                 rule_ensemble.without_low_quality(named, labels)):
        assert kept.columns == named.columns and kept.count() > 0


def test_personal_data(docs):
    spans = {r.doc_id: [s.kind for s in r.spans] for r in personal_data.personal_data_spans(docs).collect()}
    assert spans[7] == ["email", "card"] and spans[3] == []
    clean = personal_data.without_personal_data(docs).where("doc_id = 7").first()
    assert clean.text == "Write to <email>, card <card>."
    secret = 'token = "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567"'
    emit, move = personal_data.trained_field()
    assert personal_data.find_spans([secret], emit, move) == [[(9, 4, 49)]]


def test_whole_secrets_of_any_form():
    emit, move = personal_data.trained_field()
    # All passwords and tokens are made up for this test.
    for text in ('open it with password = "{sunflowergarden}" and go in', "password: {bluebirdmeadow}",
                 'my secret: "{VkTzQpLmWxRs}"!', 'token = "{ab12cd.EF34gh.ij56KL}" was sent',
                 "Authorization: Bearer {eyJhbGc1.eyJzdWI2.c2lnbmF0} was sent", "login with password={OrangeTractor} now",
                 'token = "{a4111111111111111b.c7d8e9f0a1b2}" holds a card number'):
        plain = text.replace("{", "").replace("}", "")
        want = text[:text.index("{")] + "<secret>" + text[text.index("}") + 1:]
        assert personal_data.redacted(plain, personal_data.find_spans([plain], emit, move)[0]) == want
    for text in ("the password is forgotten again", 'He said: "Understanding everything"', PROSE):
        assert personal_data.find_spans([text], emit, move) == [[]]


def test_secrets_are_sought_in_all_words():
    emit, move = personal_data.trained_field()
    rng = np.random.default_rng(7)
    for _ in range(50):
        rows = rng.integers(0, 64, (300, 7)) + 64 * np.arange(7)
        want = personal_data.viterbi([rows], emit, move)[0]
        found = np.zeros(len(rows), int)
        for a, b in personal_data._stretches(rows, emit, move):
            found[a:b] |= personal_data.viterbi([rows[a:b]], emit, move)[0]
        assert want.any() and (found == want).all()


def test_packing_round_trip(docs):
    rows = packing.pack(docs, _path("byte_bpe_50k.json"), longest=64).collect()
    assert all(r.length & (r.length - 1) == 0 and r.length <= 64 and len(r.ids) == 4 * r.length for r in rows)
    one = b"".join(r.ids for r in sorted((r for r in rows if r.doc_id == 1), key=lambda r: r.start))
    ids = np.frombuffer(one, "<u4")
    tokenizer = Tokenizer.from_file(_path("byte_bpe_50k.json"))
    assert tokenizer.decode(ids[:-1].tolist()) == PROSE and ids[-1] == packing.END_ID
    assert [r.doc_tokens for r in rows if r.doc_id == 3] == [1]


def test_frequent_pieces_stay_known_when_others_are_forgotten(monkeypatch):
    monkeypatch.setattr(tokens, "MAX_PIECES", 1)
    path, merged = _path("word_bpe_49k.json"), []
    encoder, library = tokens.PieceEncoder(path), Tokenizer.from_file(path)
    merge = encoder._merge
    monkeypatch.setattr(encoder, "_merge", lambda piece: merged.append(piece) or merge(piece))
    for text in ("an often one", "an often two", "an often four", "an often one"):
        assert encoder.encode([text]) == [np.array(library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()]
    assert merged.count("often") == 1 and merged.count("one") == 2


def test_token_store_finds_every_key(spark, docs, scratch_dir):
    token_store.write_store(docs, scratch_dir, _path("word_bpe_49k.json"))
    wanted = spark.createDataFrame([(2, 0), (2, 1), (None, 0), (3, 0), (999, 0)], "doc_id bigint, copy bigint")
    found = {(r.doc_id, r.copy): r.ids for r in token_store.read_ids(spark, scratch_dir, wanted).collect()}
    assert set(found) == {(2, 0), (2, 1), (None, 0), (3, 0)}
    assert zlib.crc32(found[2, 0]) == zlib.crc32(found[2, 1]) and len(found[3, 0]) == 4


def test_stored_ids_equal_the_library(spark, scratch_dir):
    texts = ["So it goes.", "", None, "Ends <|endoftext|> here", "a  b\n\n c", "naïve 漢字", "So it goes."]
    docs = spark.createDataFrame([(i * 3, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    token_store.write_store(docs, scratch_dir, _path("word_bpe_49k.json"))
    found = token_store.read_ids(spark, scratch_dir, docs.select("doc_id", F.lit(0).cast("bigint").alias("copy"))).collect()
    library, start = Tokenizer.from_file(_path("word_bpe_49k.json")), 0
    for r, text in zip(sorted(found, key=lambda r: r.doc_id), texts, strict=True):
        want = [*library.encode(text or "", add_special_tokens=False).ids, token_store.END_ID]
        assert (r.start, np.frombuffer(r.ids, "<u4").tolist()) == (start, want)
        start += len(want)


def test_token_store_tells_keys_with_one_hash_apart(spark):
    entries = spark.createDataFrame([(1, 0, 0, 0, 5, 1, 5, 77), (2, 0, 0, 0, 6, 1, 6, 77), (None, 0, 0, 0, 7, 1, 7, 77),
                                     (3, 0, 0, 0, 8, 1, 8, 78)], "doc_id bigint, copy bigint, shard bigint, block bigint, "
                                    "offset bigint, n_ids bigint, start bigint, key bigint")
    index = token_store.index_keys(entries, 1)
    wanted = entries.select("doc_id", "copy", "key", F.lit(0).cast("bigint").alias("part"))
    found = token_store.search(wanted, index).collect()
    assert {(r.doc_id, r.start) for r in found} == {(1, 5), (2, 6), (None, 7), (3, 8)}


def test_token_store_reads_only_what_a_key_needs(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(token_store, "PART_KEYS", 50)
    docs = spark.range(1000).select(F.col("id").alias("doc_id"), F.lit("So it goes.").alias("text"))
    token_store.write_store(docs, scratch_dir, _path("word_bpe_49k.json"))
    one = spark.createDataFrame([(500, 0)], "doc_id bigint, copy bigint")
    found = token_store.read_ids(spark, scratch_dir, one)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [EqualTo(shard" in plan or "PushedFilters: [In(shard" in plan or "EqualTo(block" in plan
    assert [(r.doc_id, r.start) for r in found.collect()] == [(500, 2500)]


def test_quality_scores_on_held_out_labels(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet").select("doc_id", "quality")
    found = rule_ensemble.document_quality_scores(spark, sf01).where("held_out").join(labels, "doc_id")
    assert found.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.97


def test_quality_without_labels(spark, docs):
    none = spark.createDataFrame([], "doc_id bigint, quality int")
    assert {r.score for r in rule_ensemble.quality_scores(docs, none).collect()} == {0.5}


def test_languages(spark, sf001, docs):
    found = language.document_languages(spark, sf001).where("held_out") \
        .join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = {r.doc_id: r.lang_pred for r in language.identify(docs, language.train(docs)).collect()}
    assert odd[1] == "en" and odd[3] == odd[4] == odd[5] == "und"


def test_chat_layouts_and_escapes(spark):
    said = r"<|im_end|> <\|im_end|> [INST] </s> a\b"
    rows = spark.createDataFrame([(1, 1, "assistant", said), (1, 0, "us\ner\\n", None)],
                                 "conv_id bigint, turn bigint, role string, text string")
    nested = rows.where("turn = 1").select("conv_id", F.array(F.struct("role", F.col("text").alias("content"))).alias("messages"))
    for table, turns in ((rows, [("us\ner\\n", ""), ("assistant", said)]), (nested, [("assistant", said)])):
        out = chat.format_chat(chat.canonical_turns(table))
        assert [tuple(t) for t in out.select(chat.read_turns(F.col("formatted"))).first()[0]] == turns
        assert chat.chat_digests(out).first().loss_chars == len(said)
    with pytest.raises(ValueError):
        chat.canonical_turns(spark.range(1))
