"""Training sequences by power-of-two decomposition.

A document's ids are cut into full sequences and then into pieces whose
lengths are the powers of two that add up to the rest.  Pieces of one length
form a bucket from which batches are drawn, so no sequence crosses documents
and none needs padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm.tokens import encoder
from martlake.llm.words import chunks

MAX_LENGTH = 2048
END_ID = 1


def piece_lengths(n: int, longest: int = MAX_LENGTH) -> list[int]:
    """Powers of two up to ``longest`` that add up to n, longest first."""
    return [longest] * (n // longest) + [1 << k for k in range(longest.bit_length() - 2, -1, -1)
                                         if n % longest >> k & 1]


def pack(docs: DataFrame, tokenizer: str, longest: int = MAX_LENGTH, end_id: int = END_ID) -> DataFrame:
    """One row per sequence: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``.

    ``ids`` holds unsigned little-endian 32-bit token ids.  ``length`` is a
    power of two and names the bucket; ``offset`` is 0, since a sequence holds
    one piece.  A null or empty text has its end id alone.  ``longest`` must be
    a power of two.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")
    names = ["doc_id", "start", "length", "ids", "doc_tokens"]
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for b in chunks(batches):
            rows = []
            for doc_id, ids in zip(b.column("doc_id").to_pylist(), encode(b.column("text").to_pylist())):
                ids += end
                at, n = 0, len(ids) // 4
                for length in piece_lengths(n, longest):
                    rows.append((doc_id, at, length, ids[4 * at:4 * (at + length)], n))
                    at += length
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    picked = docs.select(F.col("doc_id").cast("bigint"), "text")
    pieces = picked.mapInArrow(run, "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint")
    return pieces.withColumn("sequence_id", F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("bigint"))


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write sequences as one Parquet folder per length, from which batches of one shape are read."""
    sequences.hint("rebalance", "length").write.partitionBy("length").parquet(path)


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents as sequences, with a checksum of each one's ids."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(spark.read.parquet(f"{folder}/documents.parquet"), path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
