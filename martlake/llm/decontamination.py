"""Benchmark passages in documents, found by SimHash and verified exactly.

For every benchmark item, windows of the item's size are compared with it.
Windows begin where the document has a shingle of some item; a window that is
similar to an item has one, and moving its start there loses nothing.  Each
window and each item gets a 64-bit SimHash of its words.  Fingerprints are cut
into four blocks of 16 bits.  Of two within the radius, some block differs by at
most a quarter of it, so an item is listed under every such value of each block,
and an equality join finds all pairs while few others meet.  The candidates'
weighted shingle similarity then decides.  Everything is built from Spark's own
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm.words import unused_name
from martlake.operators.joins import broadcast_if_small
from martlake.session import ensure_checkpoint_dir

SHINGLE = 5
SIMILARITY = 0.8
#: Differing bits that a match may have. A similarity of 0.8 gives 9 on average and rarely over 15.
RADIUS = 15


def normal_words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _shingled(rows: DataFrame, size: int, *keys: str) -> DataFrame:
    """``keys, at, shingle`` for every run of ``size`` words in the column ``words``; places start from 1."""
    shifted = [F.slice("words", i + 1, F.size("words")).alias(f"w{i}") for i in range(size)]
    runs = rows.where(F.size("words") >= size).select(*keys, F.posexplode(F.arrays_zip(*shifted)).alias("at", "run"))
    return runs.where(F.col(f"run.w{size - 1}").isNotNull()).select(
        *keys, (F.col("at") + 1).alias("at"), F.xxhash64(*[f"run.w{i}" for i in range(size)]).alias("shingle"))


def simhash(rows: DataFrame, *keys: str) -> DataFrame:
    """``keys, fingerprint`` from rows with an array of ``words``.

    A bit is set if most of the words' hashes have it.  A sum counts three bits
    that lie 21 apart, so counts up to 2,097,151 do not meet; the last bit has
    its own sum.
    """
    lanes = 1 | 1 << 21 | 1 << 42
    word = rows.select(*keys, F.explode("words").alias("word")).select(*keys, F.xxhash64("word").alias("h"))
    sums = word.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.sum(F.shiftrightunsigned("h", 63)).alias("s63"), *[
        F.sum(F.shiftrightunsigned("h", i).bitwiseAND(F.lit(lanes))).alias(f"s{i}") for i in range(21)])
    counts = {21 * lane + i: F.shiftrightunsigned(f"s{i}", 21 * lane).bitwiseAND(F.lit(0x1FFFFF))
              for i in range(21) for lane in range(3)} | {63: F.col("s63")}
    bits = [F.when(2 * count > F.col("n"), F.shiftleft(F.lit(1).cast("bigint"), bit)).otherwise(F.lit(0).cast("bigint"))
            for bit, count in counts.items()]
    while len(bits) > 1:
        bits = [a.bitwiseOR(b) for a, b in zip(bits[::2], bits[1::2])]
    return sums.select(*keys, bits[0].alias("fingerprint"))


def _blocks(rows: DataFrame) -> DataFrame:
    """One row for each 16 bits of the fingerprint; ``block`` holds them below their place and ``n_words``."""
    size = F.shiftleft(F.col("n_words").cast("bigint"), 18)
    return rows.select("*", F.explode(F.array(*[
        size.bitwiseOR(F.lit(i << 16)).bitwiseOR(F.shiftrightunsigned("fingerprint", 16 * i).bitwiseAND(F.lit(0xFFFF)))
        for i in range(4)])).alias("block"))


def _blocks_within(rows: DataFrame, distance: int) -> DataFrame:
    """As ``_blocks``, with a row for every value that differs by at most ``distance`` bits."""
    flips = [flip for flip in range(1 << 16) if flip.bit_count() <= distance]
    return _blocks(rows).select("*", F.explode(F.lit(flips)).alias("flip")) \
        .withColumn("block", F.col("block").bitwiseXOR(F.col("flip"))).drop("flip")


def contaminated_texts(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY,
                       radius: int = RADIUS) -> DataFrame:
    """``text_key, item_id, similarity, first_word, n_words``: each text's best window for each item in it."""
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    items = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("bigint"), normal_words(F.col("text")).alias("words")) \
        .distinct().withColumn("item", F.xxhash64("item_id", "words")).withColumn("n_words", F.size("words")).checkpoint()
    parts = _shingled(items, SHINGLE, "item", "n_words").groupBy("item", "n_words", "shingle") \
        .agg(F.count(F.lit(1)).alias("times")).checkpoint()
    texts = docs.where("text IS NOT NULL").select(F.xxhash64("text").alias("text_key"), "text")
    starts = _shingled(texts.select("text_key", normal_words(F.col("text")).alias("words")), SHINGLE, "text_key") \
        .join(broadcast_if_small(parts.select("shingle", "n_words").distinct()), "shingle") \
        .groupBy("text_key").agg(F.collect_set(F.struct(F.col("at").alias("place"), "n_words")).alias("starts")).checkpoint()
    windows = texts.join(broadcast_if_small(starts), "text_key").groupBy("text_key") \
        .agg(F.min("text").alias("text"), F.first("starts").alias("starts")) \
        .select("text_key", normal_words(F.col("text")).alias("all"), F.explode("starts").alias("s")) \
        .select("text_key", "s.place", "s.n_words", F.slice("all", F.col("s.place"), F.col("s.n_words")).alias("words")) \
        .checkpoint()
    window = ("text_key", "place", "n_words")
    prints = _blocks_within(simhash(items, "item", "n_words"), radius // 4) \
        .select("block", "item", F.col("fingerprint").alias("f"))
    near = _blocks(simhash(windows, *window)).join(broadcast_if_small(prints), "block") \
        .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("f"))) <= radius).select(*window, "item").distinct()
    counts = _shingled(windows, SHINGLE, *window).groupBy(*window, "shingle").agg(F.count(F.lit(1)).alias("n"))
    sizes = F.greatest(F.size("words") - SHINGLE + 1, F.lit(0))
    common = counts.join(near, list(window)).join(broadcast_if_small(parts.drop("n_words")), ["item", "shingle"]) \
        .groupBy(*window, "item").agg(F.sum(F.least("n", "times")).alias("common"))
    both = F.col("common") / (F.col("window_size") + F.col("item_size") - F.col("common"))
    return common.join(windows.select(*window, sizes.alias("window_size")), list(window)) \
        .join(broadcast_if_small(items.select("item", "item_id", sizes.alias("item_size"))), "item") \
        .withColumn("similarity", both).where(F.col("similarity") >= similarity) \
        .groupBy("text_key", "item_id").agg(F.max(F.struct("similarity", -F.col("place"), "n_words")).alias("best")) \
        .select("text_key", "item_id", "best.similarity", (-F.col("best.col2") - 1).alias("first_word"), "best.n_words")


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, similarity, first_word, n_words`` for every benchmark item in a document.

    ``similarity`` is the sum of the smaller shingle counts over that of the
    larger ones.  Clean documents give no row.  Items of under five words have
    no shingle and match nothing; null texts are skipped.  Repeated documents
    are all reported.
    """
    found = contaminated_texts(docs, benchmark).checkpoint()
    return docs.select(F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_key")) \
        .join(broadcast_if_small(found), "text_key").drop("text_key")


def without_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark item was found, with all their columns; null texts and repeated rows stay."""
    key = unused_name(docs.columns, "_found")
    found = contaminated_texts(docs, benchmark).select(F.col("text_key").alias(key)).distinct().checkpoint()
    return docs.join(broadcast_if_small(found), F.xxhash64(docs["text"]) == F.col(key), "left_anti")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of the benchmark table."""
    return contaminated_documents(spark.read.parquet(f"{folder}/documents.parquet"),
                                  spark.read.parquet(f"{folder}/benchmark.parquet"))
