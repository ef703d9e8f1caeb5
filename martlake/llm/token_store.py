"""A keyed store of token ids: raw id payloads and a minimal perfect hash index.

The store is two Parquet tables in one folder.

``payload`` holds blocks of ids: ``shard, block, n_ids, ids`` (little-endian
unsigned 32-bit) and ``documents``, the block's keys with their offsets.
Documents lie in ascending order of their id, first by shard, then by block.

``index`` spreads the keys over parts by hash.  Each part has a minimal
perfect hash function: layers of bits in which a key alone in its place sets
the bit, while colliding keys go on to the next layer.  The number of set
bits before a key's own is its slot, where a fingerprint and the place of its
ids are stored.  Keys with the same hash, which no such function can tell apart,
are listed in full beside it.  Both tables are sorted and cut into small row
groups, so a lookup of a few keys reads their index parts and their blocks only,
however many documents there are.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlake.llm.tokens import encoder
from martlake.llm.words import chunks, mix
from martlake.operators.joins import broadcast_if_small
from martlake.session import ensure_checkpoint_dir, new_run_dir, staged

END_ID = 2
BLOCK_IDS = 1 << 16     # ids in a block, unless one document has more; a read copies the block for each document
PART_KEYS = 20_000      # keys in an index part, about
GROUP_BYTES = 4 << 20   # row groups of both tables: what a lookup reads at least
FEW = 1_000             # parts or blocks that a lookup names in its filter; beyond that it reads all of them
_PLACE = ["shard", "block", "offset", "n_ids", "start"]
_DOCUMENT = pa.struct([("doc_id", pa.int64()), ("copy", pa.int64()), ("offset", pa.int64()), ("n_ids", pa.int64())])


def _place(keys: np.ndarray, layer: int, size: int) -> np.ndarray:
    salt = np.uint64((layer + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    return (mix(keys + salt) % np.uint64(size)).astype(np.int64)


def build_hash(keys: np.ndarray) -> list[np.ndarray]:
    """The layers of a minimal perfect hash function over 64-bit keys, which must be distinct."""
    layers = []
    while len(keys):
        size = 2 * len(keys) + 1
        place = _place(keys, len(layers), size)
        alone = np.bincount(place, minlength=size) == 1
        layers.append(alone)
        keys = keys[~alone[place]]
    return layers


def slots(keys: np.ndarray, layers: list[np.ndarray]) -> np.ndarray:
    """Each key's slot; -1 for keys that surely were not in the set."""
    out = np.full(len(keys), -1, np.int64)
    before = 0
    for i, bits in enumerate(layers):
        rank = before + np.cumsum(bits) - 1
        open_ = np.flatnonzero(out < 0)
        place = _place(keys[open_], i, len(bits))
        hit = bits[place]
        out[open_[hit]] = rank[place[hit]]
        before += int(bits.sum())
    return out


def _key(doc_id: F.Column, copy: F.Column) -> F.Column:
    return F.xxhash64(F.coalesce(doc_id, F.lit(-1).cast("bigint")), doc_id.isNull(), copy)


def _payload(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Blocks of ids in ascending order of doc_id, null first."""
    end = np.array([end_id], "<u4").tobytes()
    schema = "shard int, block int, n_ids bigint, ids binary, " \
        "documents array<struct<doc_id:bigint,copy:bigint,offset:bigint,n_ids:bigint>>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard = encoder(tokenizer).encode, TaskContext.get().partitionId()
        payload, documents, size, block, last, copy = [], [], 0, 0, object(), 0

        def flush() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([shard], pa.int32()), pa.array([block], pa.int32()), pa.array([size], pa.int64()),
                 pa.array([b"".join(payload)], pa.binary()), pa.array([documents], pa.list_(_DOCUMENT))],
                ["shard", "block", "n_ids", "ids", "documents"])

        for b in chunks(batches):
            for doc_id, ids in zip(b.column("doc_id").to_pylist(), encode(b.column("text").to_pylist())):
                copy = copy + 1 if doc_id == last else 0
                last, n = doc_id, len(ids) // 4 + 1
                if size and size + n > BLOCK_IDS:
                    yield flush()
                    payload, documents, size, block = [], [], 0, block + 1
                payload += [ids, end]
                documents.append({"doc_id": doc_id, "copy": copy, "offset": size, "n_ids": n})
                size += n
        if size:
            yield flush()

    return docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id") \
        .sortWithinPartitions("doc_id", "text").mapInArrow(run, schema)


def write_store(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode all documents, each followed by ``end_id``, and write payload and index below ``path``.

    A null or empty text has its end id alone.  Documents that share an id
    are told apart by a copy number, in order of their text.
    """
    _payload(docs, tokenizer, end_id).write.options(**{"compression": "zstd", "parquet.block.size": GROUP_BYTES}) \
        .parquet(f"{path}/payload")
    blocks = docs.sparkSession.read.parquet(f"{path}/payload")
    entries = blocks.select("shard", "block", F.explode("documents").alias("d")) \
        .join(broadcast_if_small(_block_starts(blocks)), ["shard", "block"]) \
        .select("d.doc_id", "d.copy", "shard", "block", "d.offset", "d.n_ids",
                (F.col("block_start") + F.col("d.offset")).alias("start"), _key(F.col("d.doc_id"), F.col("d.copy")).alias("key"))
    parts = max(1, blocks.agg(F.coalesce(F.sum(F.size("documents")), F.lit(0))).first()[0] // PART_KEYS)
    index_keys(entries, parts).repartitionByRange("part").sortWithinPartitions("part") \
        .write.option("parquet.block.size", GROUP_BYTES).parquet(f"{path}/index")


def _block_starts(blocks: DataFrame) -> DataFrame:
    """``shard, block, block_start``: the number of ids before each block."""
    # Two steps: shards are as many as the writing tasks, blocks grow with the corpus.
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    inside = F.sum("n_ids").over(Window.partitionBy("shard").orderBy("block")
                                 .rowsBetween(Window.unboundedPreceding, -1))
    return blocks.select("shard", "block", F.coalesce(inside, F.lit(0)).alias("inside")) \
        .join(shards.select("shard", before.alias("before")), "shard") \
        .select("shard", "block", (F.col("before") + F.col("inside")).alias("block_start"))


def index_keys(entries: DataFrame, parts: int) -> DataFrame:
    """One row for each of ``parts`` parts: the hash function and the places of ``doc_id, copy, .., key``."""
    def index(part: pd.DataFrame) -> pd.DataFrame:
        twin = part["key"].duplicated(keep=False)
        alone = part[~twin]
        keys = alone["key"].to_numpy().astype(np.int64).view(np.uint64)
        layers = build_hash(keys)
        order = np.argsort(slots(keys, layers))
        return pd.DataFrame({
            "part": [part["part"].iloc[0]], "parts": [parts], "sizes": [[len(b) for b in layers]],
            "bits": [b"".join(np.packbits(b).tobytes() for b in layers)],
            "fingerprints": [_fingerprints(keys)[order].tobytes()],
            "places": [alone[_PLACE].to_numpy(np.int64)[order].tobytes()],
            "twins": [part.loc[twin, ["doc_id", "copy", *_PLACE]].astype("Int64").astype(object)
                      .where(lambda x: x.notna(), None).to_dict("records")]})

    fields = ", ".join(f"{c}:bigint" for c in ("doc_id", "copy", *_PLACE))
    return entries.withColumn("part", F.pmod("key", F.lit(parts))).groupBy("part").applyInPandas(
        index, "part bigint, parts bigint, sizes array<bigint>, bits binary, fingerprints binary, places binary, "
               f"twins array<struct<{fields}>>")


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys ^ np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(32)).astype("<u4")


def _only(table: DataFrame, wanted: DataFrame, columns: list[str]) -> DataFrame:
    """Leave out row groups of a table that hold none of the wanted values, if these are few."""
    few = wanted.select(*columns).distinct().limit(FEW + 1).collect()
    if len(few) > FEW:
        return table
    for c in columns:
        table = table.where(F.col(c).isin(sorted({r[c] for r in few})))
    return table


def lookup(spark: SparkSession, path: str, wanted: DataFrame) -> DataFrame:
    """Find rows of ``doc_id, copy`` in a store: ``doc_id, copy, shard, block, offset, n_ids, start``.

    ``start`` counts the ids of all documents before it in the store.  Unknown
    keys give no row, save for one in four billion whose fingerprint agrees by
    chance.
    """
    index = spark.read.parquet(f"{path}/index")
    one = index.select("parts").first()
    keys = wanted.select("doc_id", "copy", _key(F.col("doc_id"), F.col("copy")).alias("key"))
    keys = keys.withColumn("part", F.pmod("key", F.lit(one.parts if one else 1)))
    return search(keys, _only(index, keys, ["part"]))


def search(keys: DataFrame, index: DataFrame) -> DataFrame:
    """The places of ``doc_id, copy, key, part`` by the index rows of their parts."""
    names = ["doc_id", "copy", *_PLACE]

    def find(wanted: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
        if not len(index) or not len(wanted):
            return pd.DataFrame({n: pd.Series(dtype="Int64") for n in names})
        row, layers, at = index.iloc[0], [], 0
        for size in row["sizes"]:
            packed = np.frombuffer(row["bits"], np.uint8, (size + 7) // 8, at)
            layers.append(np.unpackbits(packed, count=size).astype(bool))
            at += len(packed)
        keys = wanted["key"].to_numpy().astype(np.int64).view(np.uint64)
        slot, prints = slots(keys, layers), np.frombuffer(row["fingerprints"], "<u4")
        known = slot >= 0
        known[known] = prints[slot[known]] == _fingerprints(keys[known])
        place = np.frombuffer(row["places"], np.int64).reshape(-1, len(_PLACE))[slot[known]]
        out = wanted.loc[known, ["doc_id", "copy"]].astype("Int64").reset_index(drop=True)
        out = out.assign(**{n: place[:, i] for i, n in enumerate(_PLACE)})
        if len(row["twins"]):
            twins = pd.DataFrame(list(row["twins"])).astype("Int64")
            out = pd.concat([out, wanted[["doc_id", "copy"]].astype("Int64").merge(twins, on=["doc_id", "copy"])])
        return out

    return keys.groupBy("part").cogroup(index.groupBy("part")).applyInPandas(
        find, "doc_id bigint, copy bigint, shard int, block int, offset bigint, n_ids bigint, start bigint")


def read_ids(spark: SparkSession, path: str, wanted: DataFrame) -> DataFrame:
    """The stored ids of rows of ``doc_id, copy``: ``doc_id, copy, start, n_ids, ids``."""
    found = lookup(spark, path, wanted)
    # The few numbers of each lookup travel to the payload, gathered by block, not the other way round.
    places = staged(found.groupBy("shard", "block").agg(
        F.collect_list(F.struct("doc_id", "copy", "offset", "n_ids", "start")).alias("places")), "lookup")
    cut = F.transform("places", lambda p: F.struct(
        p["doc_id"].alias("doc_id"), p["copy"].alias("copy"), p["start"].alias("start"), p["n_ids"].alias("n_ids"),
        F.substring("payload", 4 * p["offset"].cast("int") + 1, 4 * p["n_ids"].cast("int")).alias("ids")))
    blocks = _only(spark.read.parquet(f"{path}/payload"), places, ["shard", "block"])
    return blocks.select("shard", "block", F.col("ids").alias("payload")) \
        .join(broadcast_if_small(places), ["shard", "block"]).select(F.inline(cut))


def stored_document_ids(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents to a store, then read every one back through its index."""
    ensure_checkpoint_dir(spark)
    path = new_run_dir(spark, "token_store")
    tokenizer = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_store(spark.read.parquet(f"{folder}/documents.parquet"), path, tokenizer)
    documents = spark.read.parquet(f"{path}/payload").select(F.explode("documents").alias("d")).select("d.doc_id", "d.copy")
    return read_ids(spark, path, documents).select(
        "doc_id", "start", F.col("n_ids").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
