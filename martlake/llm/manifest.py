"""A Merkle manifest of a dataset: one root for all rows, and a proof for each.

Rows are leaves.  Those of one source, in order of their id, form a tree in
which every ``FANOUT`` neighbours have the hash of their joined hashes as parent;
the roots of all sources form one more tree, whose root stands for the dataset.

The leaves lie in blocks of ``FANOUT ** BLOCK_LEVELS`` neighbours.  Each block
builds its own subtree, and the blocks then find everything above it by a
butterfly exchange.  In a round, the blocks whose places differ in one digit only,
counted to the base ``FANOUT``, swap the roots they have reached so far, and each
of them works out their common parent.  So ancestors are hashed many times over,
but after the last round every block holds the way up to the root, and nothing
has to travel down again.  The last group of blocks may be incomplete; its members
then also answer for those that are missing.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlake.operators.joins import broadcast_if_small
from martlake.operators.keys import dense_keys
from martlake.session import staged

FANOUT = 16
BLOCK_LEVELS = 2
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def joined_hash(parts: Sequence[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def row_hash(values: Sequence[F.Column]) -> F.Column:
    """The hash of some values, each written with its length in bytes; ``-`` stands for null."""
    text = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t))
                             for t in text]), 256)


def subtree(leaves: list[str], fanout: int, levels: int | None) -> list[list[str]]:
    """The leaves and the levels above them: as many as stated, else up to a single node."""
    out = [leaves]
    while len(out) <= levels if levels is not None else len(out[-1]) > 1:
        below = out[-1]
        out.append([joined_hash(below[i:i + fanout]) for i in range(0, len(below), fanout)])
    return out


def exchange(nodes: DataFrame, fanout: int) -> DataFrame:
    """``tree, place, root, path`` for nodes ``tree, place, size, node``, with places 0 to size - 1 in each tree.

    ``path`` states the runs on the way up, from the lowest: the node's own
    place in the run, a colon, the run's hashes, a semicolon.
    """
    most = nodes.agg(F.max("size")).first()[0] or 0
    state, width = nodes.withColumn("path", F.lit("")), 1
    while width < most:
        group, low = F.floor(F.col("place") / width), F.col("place") % width
        last = (group + 1) * width >= F.col("size")
        # Members of an incomplete group are dealt the missing ones; a group without others in its run needs none.
        members = F.when(last & (group % fanout != 0), F.col("size") - group * width).otherwise(F.lit(width))
        sent = state.withColumns({"group": group, "own": low, "low": F.explode(F.sequence(low, F.lit(width - 1).cast("bigint"), members.cast("bigint")))})
        member = F.struct("group", (F.col("own") == F.col("low")).alias("own"), "place", "size", "node",
                          F.when(F.col("own") == F.col("low"), F.col("path")).alias("path"))
        swapped = sent.groupBy("tree", F.floor(F.col("group") / fanout).alias("run"), "low") \
            .agg(F.sort_array(F.collect_list(member)).alias("members")) \
            .withColumn("hashes", F.array_join("members.node", "")).withColumn("parent", F.sha2("hashes", 256))
        state = swapped.select("tree", "hashes", "parent", F.inline(F.filter("members", lambda m: m["own"]))).select(
            "tree", "place", "size", F.when(F.col("size") > width, F.col("parent")).otherwise(F.col("node")).alias("node"),
            F.when(F.col("size") > width, F.concat("path", (F.col("group") % fanout).cast("string"), F.lit(":"), "hashes", F.lit(";")))
            .otherwise(F.col("path")).alias("path"))
        width *= fanout
    return state.select("tree", "place", F.col("node").alias("root"), "path")


def _placed(leaves: DataFrame) -> DataFrame:
    """Add each leaf's ``place`` among those of its tree, and the tree's ``total``."""
    order = ["tree", "doc_id", "leaf", "row"]
    # Rows are numbered before they are dealt out by ranges, so even equal ones keep their places if a task runs again.
    numbered = staged(leaves.withColumn("row", F.monotonically_increasing_id()), "manifest")
    ordered = staged(numbered.repartitionByRange(*order).sortWithinPartitions(*order).drop("row")
                     .withColumn("at", F.monotonically_increasing_id()), "manifest")
    part = F.shiftright("at", 33).alias("part")
    runs = ordered.groupBy("tree", part).agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("total"))
    return ordered.withColumn("part", part).join(broadcast_if_small(runs), ["tree", "part"]) \
        .withColumn("place", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def verified_manifest(leaves: DataFrame, fanout: int = FANOUT, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Build the manifest of ``source, doc_id, leaf`` and check each row's present hash, ``found``, against it.

    Returns ``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified``:
    the root of the row's source and of the dataset, the hash of the row's proof
    (all siblings on its way up), the root that follows from ``found`` and the
    proof, and whether it is the manifest's.  Null sources are one source and
    come first, as do null ids.  Rows that share an id are ordered by their hash.
    Equal rows are leaves of their own.
    """
    block_size = fanout ** block_levels
    # A mark before the name keeps the null source apart from an empty name.
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree")
    placed = _placed(leaves.select(tree, "doc_id", "leaf", "found")) \
        .withColumn("block", F.floor(F.col("place") / block_size))

    def levels(total: int) -> int | None:
        return block_levels if total > block_size else None

    def block_root(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        total = rows["total"][0].as_py()
        top = subtree(rows["leaf"].to_pylist(), fanout, levels(total))[-1]
        return pa.table({"tree": [key[0].as_py()], "place": [key[1].as_py()],
                         "size": [-(-total // block_size)], "node": top})

    blocks = placed.select("tree", "block", "place", "total", "leaf").groupBy("tree", "block") \
        .applyInArrow(block_root, "tree string, place bigint, size bigint, node string")
    upper = staged(exchange(staged(blocks, "manifest"), fanout), "manifest")
    sources = dense_keys(upper.where("place = 0").select(F.col("tree").alias("source"), F.col("root").alias("node")),
                         ["source"], -1, "place")
    sources = staged(sources, "manifest")
    whole = exchange(sources.select(F.lit(0).alias("tree"), "place", F.lit(sources.count()).cast("bigint").alias("size"),
                                    "node"), fanout)
    tops = sources.select("source", "place", F.col("node").alias("subroot")).join(whole.drop("tree"), "place")
    tops = staged(tops.select(F.col("source").alias("tree"), "subroot", "root", F.col("path").alias("rest")), "manifest")
    above = upper.select("tree", F.col("place").alias("block"), "path").join(broadcast_if_small(tops), "tree") \
        .select("tree", "block", "subroot", "root", F.concat("path", "rest").alias("path"))

    def prove(key: tuple, rows: pa.Table, above: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        subroot, root, path = (above[c][0].as_py() for c in ("subroot", "root", "path"))
        local = subtree(rows["leaf"].to_pylist(), fanout, levels(rows["total"][0].as_py()))
        upper = [(int(own) * 64, run) for own, run in (step.split(":") for step in path.split(";")[:-1])]
        beyond = "".join(run[:own] + run[own + 64:] for own, run in upper)
        proofs, folded = [], []
        for i, node in enumerate(rows["found"].to_pylist()):
            siblings = []
            for level in local[:-1]:
                first, own = i // fanout * fanout, i % fanout
                run = level[first:first + fanout]
                siblings += run[:own] + run[own + 1:]
                run[own] = node
                node, i = joined_hash(run), i // fanout
            proofs.append(joined_hash([*siblings, beyond]))
            for own, run in upper:
                node = joined_hash([run[:own], node, run[own + 64:]])
            folded.append(node)
        n = len(rows)
        return pa.table({"doc_id": rows["doc_id"], "leaf": rows["leaf"], "subroot": [subroot] * n, "root": [root] * n,
                         "proof_sha256": proofs, "folded_root": folded, "verified": [f == root for f in folded]})

    return placed.groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInArrow(
        prove, "doc_id bigint, leaf string, subroot string, root string, proof_sha256 string, folded_root string, "
               "verified boolean")


def document_leaf(text: F.Column | None = None) -> F.Column:
    """The leaf of a row of documents; ``text`` takes the place of its text."""
    return row_hash([text if text is not None and c == "text" else F.col(c) for c in FIELDS])
