"""Removal of long byte strings that occur more than once in a corpus.

Candidates come from anchors: a string hash is taken at every byte, and in
each window the smallest one is an anchor.  Two equal strings of the full
length have the same anchor, so only anchors that occur twice matter.  The
bytes around such an anchor form a segment.  The segments of one anchor are
sorted by a column-wise suffix construction: each round inserts one symbol of
every segment, from the last column to the first, and updates their order and
the prefixes that neighbours have in common.  Where a common prefix reaches
the full length, a repeated string begins.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlake.llm.words import byte_hashes, chunks, text_bytes
from martlake.operators.joins import broadcast_if_small
from martlake.session import ensure_checkpoint_dir, new_run_dir

LENGTH = 200
#: Bytes that an anchor's hash covers. Common lines are shorter, so they do not gather in one anchor.
GRAM = 100
_PAD = 256
_PLACE = np.uint64((1 << 28) - 1)
#: Segments sorted together, unless one anchor has more.
BLOCK_ROWS = 20_000


def anchors(texts: pa.Array, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, position, hash) of every anchor: the last smallest hash in some window of ``length`` bytes."""
    data, at = text_bytes(texts)
    starts = np.arange(len(data))
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))
    valid = starts + length <= at[text + 1]
    if not valid.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    h = byte_hashes(data, GRAM)
    # Ties go to the later position, so equal strings choose equal places.
    least = (h & ~_PLACE) | (_PLACE - (starts[:len(h)].astype(np.uint64) & _PLACE))
    width, grams = 1, length - GRAM + 1
    while 2 * width <= grams:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if grams > width:
        least = np.minimum(least[:len(least) - (grams - width)], least[grams - width:])
    begin = np.flatnonzero(valid)
    back = (_PLACE - (least[begin] & _PLACE)).astype(np.int64)
    place = np.unique(begin + (back - begin) % (int(_PLACE) + 1))
    return text[place], place - at[text[place]], h[place]


def repeated_starts(group: np.ndarray, columns: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Which rows have, at which column, a string of ``length`` that another row of their group has there too.

    ``columns[c]`` holds symbol c of every row.  Rounds go from the last
    column to the first.  ``order`` sorts the rows by group and by what has
    been inserted, ``common[i]`` is what rows i-1 and i of that order share.
    """
    n = len(group)
    order = np.argsort(group, kind="stable")
    group = np.unique(group, return_inverse=True)[1].astype(np.int64) * 512
    common = np.where(np.diff(group[order], prepend=-1) == 0, 0, -1)  # -1 parts the groups
    found = np.zeros((max(0, len(columns) - length + 1), n), bool)
    for c in range(len(columns) - 1, -1, -1):
        key = group[order] + columns[c][order]
        by = np.argsort(key, kind="stable")
        same = np.diff(key[by], prepend=-1) == 0
        shared = np.where(same, common[by] + 1, 0)
        # Rows with other symbols stood between these: they share the least of what lay between.
        apart = np.flatnonzero(same & (np.diff(by, prepend=-2) != 1))
        if len(apart):
            ends = np.stack([by[apart - 1] + 1, by[apart] + 1], axis=1).ravel()
            shared[apart] = np.minimum.reduceat(np.append(common, 0), ends)[::2] + 1
        order, common = order[by], shared
        if c < len(found):
            hit = np.flatnonzero(common >= length)
            found[c, order[hit]] = True
            found[c, order[hit - 1]] = True
    return found


def _anchor_rows(docs: DataFrame, length: int) -> DataFrame:
    """``anchor, text_key, position``; a task lists exact copies of a text once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for b in chunks(batches):
            keys = b.column("text_key").to_numpy()
            new = np.array([not (k in seen or seen.add(k)) for k in keys.tolist()], bool)
            text, place, h = anchors(b.column("text"), length)
            keep = new[text]
            yield pa.RecordBatch.from_arrays(
                [pa.array(h[keep].view(np.int64)), pa.array(keys[text[keep]]), pa.array(place[keep])],
                ["anchor", "text_key", "position"])

    return docs.mapInArrow(run, "anchor bigint, text_key bigint, position bigint")


def _segments(docs: DataFrame, places: DataFrame, length: int) -> DataFrame:
    """``anchor, text_key, start, before, segment``: the bytes around each repeated anchor.

    ``start`` is where the segment would begin if the text went on forever, ``before`` how much of it is missing.
    A task settles equal segments of a batch itself and passes on one of them, so a passage that many texts
    share is not gathered copy by copy.  A row without a segment is a span settled that way, from ``start`` to
    ``before``; its text's key stands in for the anchor and spreads such rows.
    """
    reach = length - GRAM

    def settled(rows: list[tuple]) -> list[tuple]:
        times = Counter((anchor, before, segment) for anchor, _, _, before, segment in rows)
        kept, spans = [], []
        for row in rows:
            anchor, key, start, before, segment = row
            n = times[anchor, before, segment]
            if n:  # one that occurs once, or the first of several
                kept.append(row)
            if n != 1:
                times[anchor, before, segment] = 0
                spans.append((key, start + before, start + before + len(segment)))
        last = None
        for key, begin, end in sorted(spans):
            if last and last[0] == key and begin <= last[2]:
                last[2] = max(last[2], end)
            else:
                if last:
                    kept.append((last[0], *last, None))
                last = [key, begin, end]
        if last:
            kept.append((last[0], *last, None))
        return kept

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for b in chunks(batches):
            rows = []
            for key, text, places in zip(*[b.column(c).to_pylist() for c in ("text_key", "text", "places")]):
                if key not in seen:
                    seen.add(key)
                    data = text.encode()
                    rows += [(p["anchor"], key, p["position"] - reach, max(0, reach - p["position"]),
                              data[max(0, p["position"] - reach):p["position"] + length]) for p in places]
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            columns = list(zip(*settled(rows))) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["anchor", "text_key", "start", "before", "segment"])

    return docs.join(places, "text_key").select("text_key", "text", "places").mapInArrow(
        run, "anchor bigint, text_key bigint, start bigint, before bigint, segment binary")


def _repeats(segments: DataFrame, length: int) -> DataFrame:
    """``text_key, begin, end`` of the strings that segments of one anchor share."""
    width = 2 * length - GRAM

    def solve(block: pa.Table) -> list[pa.RecordBatch]:
        known = pc.is_null(block["segment"])
        spans = block.filter(known).select(["text_key", "start", "before"]).rename_columns(["text_key", "begin", "end"])
        # A text that several tasks listed counts once.
        frame = block.filter(pc.invert(known)).to_pandas().drop_duplicates(["anchor", "text_key", "start"])
        data = np.full((len(frame), width), _PAD, np.int16)
        for i, (before, segment) in enumerate(zip(frame["before"], frame["segment"])):
            data[i, before:before + len(segment)] = np.frombuffer(segment, np.uint8)
        found = repeated_starts(frame["anchor"].to_numpy(), np.ascontiguousarray(data.T), length).T
        # A string must lie within its text, not in the padding.
        first, last = frame["before"].to_numpy(), (frame["before"] + frame["segment"].str.len()).to_numpy()
        start = np.arange(found.shape[1])
        found &= (start >= first[:, None]) & (start + length <= last[:, None])
        edge = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        (row, begin), (_, end) = np.nonzero(edge == 1), np.nonzero(edge == -1)
        at = frame["start"].to_numpy()[row]
        shared = pa.table([pa.array(frame["text_key"].to_numpy()[row]), pa.array(at + begin), pa.array(at + end - 1 + length)],
                          ["text_key", "begin", "end"])
        return pa.concat_tables([spans, shared]).combine_chunks().to_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for whole in batches:
            for i in range(0, whole.num_rows, BLOCK_ROWS):
                held.append(whole.slice(i, BLOCK_ROWS))
                last = held[-1].column("anchor")[-1].as_py()
                if sum(x.num_rows for x in held) >= BLOCK_ROWS and held[0].column("anchor")[0].as_py() != last:
                    rows = pa.Table.from_batches(held)
                    # The last anchor may go on, and may have begun in an earlier batch.
                    cut = int(np.searchsorted(rows["anchor"].to_numpy(), last))
                    yield from solve(rows.slice(0, cut))
                    held = rows.slice(cut).to_batches()
        if held:
            yield from solve(pa.Table.from_batches(held))

    return segments.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        run, "text_key bigint, begin bigint, end bigint")


def _merged(repeats: DataFrame) -> DataFrame:
    """``text_key, spans``: overlapping and touching strings of a text become one span."""
    w = Window.partitionBy("text_key").orderBy("begin", "end")
    reached = F.max("end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    return repeats.withColumn("new", F.coalesce((F.col("begin") > reached).cast("int"), F.lit(1))) \
        .withColumn("span", F.sum("new").over(w)).groupBy("text_key", "span") \
        .agg(F.min("begin").alias("begin"), F.max("end").alias("end")) \
        .groupBy("text_key").agg(F.sort_array(F.collect_list(F.struct("begin", "end"))).alias("spans"))


def remove_repeated_text(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` of every document.

    Every byte is removed that lies in a string of ``length`` bytes which also
    begins anywhere else, in the same document or another; strings are judged
    on the texts as given.  ``kept`` holds the other bytes, which need not be
    valid UTF-8.  A null text is empty.  Of exact copies nothing is kept,
    unless they are shorter than ``length``.  Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")) \
        .withColumn("text_key", F.xxhash64("text"))
    found = _anchor_rows(texts.select("text_key", "text"), length).checkpoint()
    ends = [f(c).alias(f"{f.__name__}_{c}") for c in ("text_key", "position") for f in (F.min, F.max)]
    twice = found.groupBy("anchor").agg(*ends) \
        .where("min_text_key != max_text_key OR min_position != max_position").select("anchor")
    # Read back from a table, both sides of the join are dealt out anew, so Spark can split the share of a common anchor.
    staged = new_run_dir(docs.sparkSession, "repeated_anchors")
    twice.write.parquet(staged)
    places = found.join(docs.sparkSession.read.parquet(staged), "anchor").groupBy("text_key").agg(
        F.collect_set(F.struct("anchor", "position")).alias("places")).checkpoint()
    repeats = _repeats(_segments(texts.select("text_key", "text"), places, length), length)
    copies = texts.select("text_key", F.octet_length("text").cast("bigint").alias("end")).groupBy("text_key", "end") \
        .agg(F.count(F.lit(1)).alias("n")).where((F.col("n") > 1) & (F.col("end") >= length)) \
        .select("text_key", F.lit(0).cast("bigint").alias("begin"), "end")
    spans = _merged(repeats.unionByName(copies)).checkpoint()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in chunks(batches):
            rows = []
            for text, spans in zip(b.column("text").to_pylist(), b.column("spans").to_pylist()):
                data, at, kept = text.encode(), 0, []
                for s in spans or []:
                    kept.append(data[at:s["begin"]])
                    at = s["end"]
                kept = b"".join([*kept, data[at:]])
                rows.append((len(data), len(data) - len(kept), len(spans or []), kept))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), *[pa.array(c, k) for c, k in zip(zip(*rows), kinds)]],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return texts.join(broadcast_if_small(spans), "text_key", "left").select("doc_id", "text", "spans").mapInArrow(
        cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without their repeated strings, with a checksum of what is kept."""
    return remove_repeated_text(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
