"""Groups of near-duplicate texts: an exact Jaccard join over word shingles.

Texts with equal shingle sets form a class, and classes are joined by size.

* Light sets, with few shingles, list every subset that a similar set must
  share with them.  Two similar light sets have a listed subset in common.
* Heavy sets are found through inverted lists.  Shingles are ordered from rare
  to frequent over the whole corpus, and a set enters the lists of its rarest
  ones only, as many as it takes to share one with every similar set.  Passages
  that many texts quote are frequent, so their lists stay out of use.

The size at which sets turn heavy is where the lists become cheaper.  Every
candidate is verified on the full sets.  Members of a list are first compared
with its most central set; only members that this leaves in different groups
are compared with each other.  Before their sets are, a signature of SIGNED bits
rules out those that surely differ in too many shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm.words import chunks, mix, unused_name, words
from martlake.operators.graph import connected_components
from martlake.operators.joins import broadcast_if_small
from martlake.session import ensure_checkpoint_dir

#: Shingles with a rank of their own in the order from rare to frequent, at most; 13 bytes each.
MAX_RANKED = 1 << 20
#: A shingle is frequent from 2^3 occurrences.
LEAST_LEVEL = 3
#: Bits that tell shingles seen twice from those seen once; two shingles may share one. 16 MB.
SEEN_BITS = 27
#: Bits of a set's signature: one is set for each shingle, by its hash.
SIGNED = 1024
_SUBSET, _LIST = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)


def allowed_missing(n: np.ndarray | int, percent: int):
    """How many of n shingles a set with at least this similarity can lack."""
    return n * (100 - percent) // 100


def _subsets(n: int, percent: int) -> int:
    return sum(comb(n, k) for k in range(allowed_missing(n, percent) + 1))


def heavy_from(percent: int, list_length: float) -> int:
    """The set size from which inverted lists cost less than subsets.

    A subset costs one posting.  A list costs a posting too, and for each
    other set in it a look at all n shingles.
    """
    n = 1
    while _subsets(n, percent) <= (allowed_missing(n, percent) + 1) * (1 + (list_length - 1) * n):
        n += 1
        if n > 60:
            break
    return n


@dataclass(frozen=True)
class ShingleOrder:
    """Levels of shingles from rare to frequent. The size is fixed, whatever the corpus."""

    bits: int             # parts that the hashes are dealt out to, as a power of two
    codes: np.ndarray     # frequent shingles' hashes without their low bits, ascending
    levels: np.ndarray    # log2 of their counts
    seen: np.ndarray      # packed bits of shingles that occur twice or more
    list_length: float    # mean length of the lists of shingles that are not frequent

    def level(self, h: np.ndarray) -> np.ndarray:
        code = h >> np.uint64(32 - self.bits)
        bit = code >> np.uint64(32 + self.bits - SEEN_BITS)
        out = self.seen[(bit >> np.uint64(3)).astype(np.int64)] >> (~bit & np.uint64(7)).astype(np.uint8) & 1
        if len(self.codes):
            at = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
            out = np.where(self.codes[at] == code, self.levels[at], out)
        return out.astype(np.uint8)


def shingle_order(docs: DataFrame, size: int) -> ShingleOrder:
    """Count the shingles of all texts.

    Shingles travel as packed arrays, dealt out by their hash; only the
    frequent ones, at most MAX_RANKED, and one bit for others come back.
    """
    spark = docs.sparkSession
    bits = max(6, int(spark.conf.get("spark.sql.shuffle.partitions")).bit_length())

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in chunks(batches):
            _, h = words(b.column("text"), lower=True).shingles(size)
            h = np.sort(h >> np.uint64(32 - bits))
            part = (h >> np.uint64(32)).astype(np.int64)
            at = np.searchsorted(part, np.arange((1 << bits) + 1))
            codes = h.astype("<u4")
            yield pa.RecordBatch.from_arrays([
                pa.array(np.arange(1 << bits), pa.int32()),
                pa.array([codes[i:j].tobytes() for i, j in zip(at[:-1], at[1:])], pa.binary())], ["part", "codes"])

    def count(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = np.concatenate([np.frombuffer(x, "<u4") for b in batches for x in b.column("codes").to_pylist()])
        code, n = np.unique(codes, return_counts=True)
        level = np.log2(n).astype(np.int64)
        full = np.unique(level)
        seen = np.zeros(1 << (SEEN_BITS - bits), bool)
        seen[code[n > 1] >> np.uint32(32 + bits - SEEN_BITS)] = True
        yield pa.RecordBatch.from_arrays([
            pa.array(np.full(len(full), key[0].as_py()), pa.int32()), pa.array(full),
            pa.array([int((level == k).sum()) for k in full], pa.int64()),
            pa.array([int(n[level == k].sum()) for k in full], pa.int64()),
            pa.array([int((n[level == k] ** 2).sum()) for k in full], pa.int64()),
            pa.array([code[level == k].tobytes() if k >= LEAST_LEVEL else b"" for k in full], pa.binary()),
            pa.array([np.packbits(seen).tobytes() if k == full[0] else None for k in full], pa.binary())],
            ["part", "level", "n", "total", "squares", "codes", "seen"])

    found = docs.select("text").mapInArrow(deal, "part int, codes binary").groupBy("part").applyInArrow(
        count, "part int, level bigint, n bigint, total bigint, squares bigint, codes binary, seen binary").checkpoint()
    levels = found.groupBy("level").agg(F.sum("n").alias("n"), F.sum("total").alias("total"),
                                        F.sum("squares").alias("squares")).orderBy(F.desc("level")).collect()
    least, ranked = LEAST_LEVEL, 0
    for r in levels:
        ranked += r.n
        if ranked > MAX_RANKED:
            least = max(least, r.level + 1)
            break
    rare = [r for r in levels if r.level < least]
    length = sum(r.squares for r in rare) / max(1, sum(r.total for r in rare))
    rows = found.where(F.col("level") >= least).select("part", "level", "codes").collect()
    codes = [np.frombuffer(r.codes, "<u4").astype(np.uint64) | np.uint64(r.part << 32) for r in rows]
    code = np.concatenate([np.zeros(0, np.uint64), *codes])
    level = np.concatenate([np.zeros(0, np.uint8), *[np.full(len(c), r.level, np.uint8) for c, r in zip(codes, rows)]])
    order = np.argsort(code)
    seen = np.zeros((1 << bits, 1 << (SEEN_BITS - bits - 3)), np.uint8)
    for r in found.where("seen IS NOT NULL").select("part", "seen").collect():
        seen[r.part] = np.frombuffer(r.seen, np.uint8)
    return ShingleOrder(bits, code[order], level[order], seen.ravel(), max(1.0, length))


def _sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of the distinct shingles of each text, by text and hash."""
    text, h = words(texts, lower=True).shingles(size)
    order = np.lexsort((h, text))
    text, h = text[order], h[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (text[1:] != text[:-1])
    return text[new], h[new]


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    at = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(at), pa.array(values.view(np.int64)))


def _subset_keys(members: np.ndarray, missing: int) -> np.ndarray:
    """Sums over all subsets that lack at most ``missing`` members."""
    sums = last = [(int(members.sum(dtype=np.uint64)), 0)]
    for _ in range(missing):
        last = [((total - int(m)) % (1 << 64), i + 1)
                for total, begin in last for i, m in enumerate(members[begin:], begin)]
        sums = sums + last
    return np.array([s for s, _ in sums], np.uint64)


def set_keys(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``doc_id, text_key, n_shingles, n_rare, class, keys, bits``: every document's set, where it is listed, its signature."""
    order = shingle_order(docs, size)
    heavy = heavy_from(percent, order.list_length)
    shared = docs.sparkSession.sparkContext.broadcast(order)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank = shared.value.level
        for b in chunks(batches):
            text, h = _sets(b.column("text"), size)
            n = np.bincount(text, minlength=b.num_rows)
            first = np.concatenate([[0], np.cumsum(n)])
            level = rank(h)
            spread = mix(h)
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(spread, dtype=np.uint64)])
            fingerprint = mix(total[first[1:]] - total[first[:-1]] + n.astype(np.uint64))
            order = np.lexsort((h, level, text))
            place = np.arange(len(h)) - first[text]
            # A set just below the size that is heavy can be similar to one above it, so it has both kinds of keys.
            listed = (n * 100 >= heavy * percent)[text] & (place <= allowed_missing(n, percent)[text])
            # No other set can hold a shingle that occurs once.
            listed &= level[order] > 0
            owner, key = text[order][listed], mix(h[order][listed] ^ _LIST)
            for i in np.flatnonzero((n > 0) & (n < heavy)):
                keys = mix(_subset_keys(spread[first[i]:first[i + 1]], int(allowed_missing(int(n[i]), percent))) ^ _SUBSET)
                owner, key = np.append(owner, np.full(len(keys), i)), np.append(key, keys)
            by_owner = np.argsort(owner, kind="stable")
            signed = np.zeros((b.num_rows, SIGNED), bool)
            signed[text, (spread & np.uint64(SIGNED - 1)).astype(np.int64)] = True
            yield pa.RecordBatch.from_arrays([
                b.column("doc_id"), b.column("text_key"), pa.array(n.astype(np.int64)),
                pa.array(np.bincount(text[level == 0], minlength=b.num_rows).astype(np.int64)),
                pa.array(fingerprint.view(np.int64)),
                _lists(key[by_owner], np.bincount(owner, minlength=b.num_rows)),
                _lists(np.packbits(signed, axis=1).view(np.int64).ravel(), np.full(b.num_rows, SIGNED // 64))],
                ["doc_id", "text_key", "n_shingles", "n_rare", "class", "keys", "bits"])

    return docs.select(F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        run, "doc_id bigint, text_key bigint, n_shingles bigint, n_rare bigint, class bigint, keys array<bigint>, bits array<bigint>")


def _full_sets(docs: DataFrame, size: int, text_keys: DataFrame) -> DataFrame:
    """``class, members`` for the classes of some texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in chunks(batches):
            text, h = _sets(b.column("text"), size)
            yield pa.RecordBatch.from_arrays(
                [b.column("class"), _lists(h, np.bincount(text, minlength=b.num_rows))], ["class", "members"])

    texts = docs.select("text", F.xxhash64("text").alias("text_key")).join(broadcast_if_small(text_keys), "text_key")
    # One text of each class is enough; copies are dropped before their sets are built.
    return texts.groupBy("class").agg(F.min("text").alias("text")).select("class", "text") \
        .mapInArrow(run, "class bigint, members array<bigint>")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` of classes whose full sets are similar enough."""
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("class").alias(side), F.col("members").alias("m" + side)), side)
    both, na, nb = F.size(F.array_intersect("ma", "mb")), F.size("ma"), F.size("mb")
    return pairs.where((100 * F.least(na, nb) >= percent * F.greatest(na, nb))) \
        .where(100 * both >= percent * (na + nb - both)).select("a", "b")


def _possible(a: str, b: str, percent: int) -> F.Column:
    """Whether two sets can be similar, given that no other set has their ``alone`` shingles."""
    both = F.least(F.col(f"{a}.n") - F.col(f"{a}.alone"), F.col(f"{b}.n") - F.col(f"{b}.alone"))
    return 100 * both >= percent * (F.col(f"{a}.n") + F.col(f"{b}.n") - both)


def _alike(a: F.Column, n_a: F.Column, b: F.Column, n_b: F.Column, percent: int) -> F.Column:
    """Whether two sets can be similar by their signatures: each bit that only one has stands for a shingle that only it has."""
    def only(x: F.Column, y: F.Column) -> F.Column:
        return sum((F.bit_count(x[i].bitwiseAND(F.bitwise_not(y[i]))) for i in range(SIGNED // 64)), F.lit(0))

    both = F.least(n_a - only(a, b), n_b - only(b, a))
    return 100 * both >= percent * (n_a + n_b - both)


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document.

    Words are lower-cased (A-Z); a set holds the distinct runs of ``size``
    words, or a shorter text's whole sequence.  Documents link when their sets'
    intersection has ``percent`` of their union or more; ``component_id`` is
    the smallest id that links reach.  Texts without words link with nothing.
    Repeated rows count as documents of their own and link; null ids never
    name a component unless all its ids are null.  Other columns are ignored.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    keyed = set_keys(docs, size, percent).checkpoint()
    classes = keyed.where("n_shingles > 0").groupBy("class").agg(
        F.min_by(F.struct("keys", "n_shingles", "n_rare", "text_key"), "text_key").alias("r"),
        F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    one = F.struct(F.col("r.n_rare").alias("alone"), F.col("r.n_shingles").alias("n"), "class")
    postings = classes.select(one.alias("set"), "r.text_key", F.explode("r.keys").alias("key"))
    # The set with the fewest shingles of its own is the most central one of a list.
    centre = postings.groupBy("key").agg(F.min("set").alias("centre"), F.count(F.lit(1)).alias("n")).where("n > 1")
    listed = postings.join(centre.drop("n"), "key").checkpoint()
    sets = _full_sets(docs, size, listed.select("text_key", "set.class").distinct()).checkpoint()
    pairs = listed.where("set.class != centre.class").where(_possible("set", "centre", percent)) \
        .select(F.col("centre.class").alias("a"), F.col("set.class").alias("b")).distinct()
    links = _linked(pairs, sets, percent).checkpoint()
    group = connected_components(links, "a", "b").checkpoint()
    # What is left: members of one list that are in different groups so far.
    members = listed.select("key", "set", F.col("set.class").alias("class")) \
        .join(group.withColumnRenamed("node", "class"), "class", "left") \
        .select("key", "set", F.coalesce("component", "class").alias("group"))
    open_lists = members.groupBy("key").agg(F.min("group").alias("x"), F.max("group").alias("y")).where("x != y")
    members = members.join(open_lists.select("key"), "key").checkpoint()
    # With all open lists of a set at hand, a pair is compared in the first list that holds both.
    lists = members.groupBy("set").agg(F.collect_list("key").alias("keys")).withColumn("class", F.col("set.class"))
    signed = keyed.select("class", "bits").join(broadcast_if_small(lists.select("class")), "class", "left_semi") \
        .groupBy("class").agg(F.first("bits").alias("bits"))
    members = members.join(lists.join(signed, "class").drop("class"), "set").checkpoint()
    rest = members.join(members.select("key", F.col("set").alias("other"), F.col("group").alias("g"),
                                       F.col("keys").alias("others"), F.col("bits").alias("other_bits")), "key") \
        .where((F.col("set.class") < F.col("other.class")) & (F.col("group") != F.col("g"))
               & _possible("set", "other", percent)
               & _alike(F.col("bits"), F.col("set.n"), F.col("other_bits"), F.col("other.n"), percent)
               & (F.col("key") == F.array_min(F.array_intersect("keys", "others")))) \
        .select(F.col("set.class").alias("a"), F.col("other.class").alias("b"))
    links = links.unionByName(_linked(rest, sets, percent)).checkpoint()
    group = connected_components(links, "a", "b")
    known = classes.select("class", "first", "copies").join(group.withColumnRenamed("node", "class"), "class", "left") \
        .where("copies > 1 OR component IS NOT NULL").withColumn("component", F.coalesce("component", "class")).checkpoint()
    names = known.groupBy("component").agg(F.min("first").alias("component_id"))
    named = known.join(names, "component").select("class", "component_id").checkpoint()
    return keyed.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("class")).alias("class")) \
        .join(broadcast_if_small(named), "class", "left") \
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each_group(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The documents with one of each near-duplicate group, with all their columns; texts without words all stay.

    Of repeated rows one stays, that with the smallest id.
    """
    key = unused_name(docs.columns, "_key")
    texts = near_duplicate_groups(docs.select(F.xxhash64("text").alias("doc_id"), "text"), size, percent) \
        .where("n_shingles > 0").groupBy(F.col("doc_id").alias(key)) \
        .agg(F.min("component_id").alias("group"), F.count(F.lit(1)).alias("copies")).checkpoint()
    others = broadcast_if_small(texts.where(F.col("group") != F.col(key)).select(key))
    copied = broadcast_if_small(texts.where((F.col("group") == F.col(key)) & (F.col("copies") > 1)).select(key))
    keyed = docs.withColumn(key, F.xxhash64("text"))
    # Of exact copies, tasks keep one each before any are shuffled.
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    single = keyed.join(copied, key, "left_semi").groupBy(key).agg(F.min_by(row, "doc_id").alias("a"), F.first(row).alias("b")) \
        .select(F.coalesce("a", "b").alias("r")).select("r.*")
    return keyed.join(others, key, "left_anti").join(copied, key, "left_anti").drop(key).unionByName(single)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"), size=3, percent=90)
