"""Walks up a parent-pointer hierarchy (an org chart) with pointer jumping.

A level-by-level walk needs one Spark job per level, and real management
chains are deep.  Pointer jumping doubles the distance each pointer covers per
round, so ``climb`` needs about log2(depth) rounds, each a join of the state
with itself that is staged to keep the plan flat.  Chains that loop are
detected because they never reach a top after log2(N) + 1 rounds; they are
then resolved exactly (tail length, loop length, last employee before the
repeat) with the same machinery.

``subtree_totals`` sums a weight over every node's descendants by the same
doubling: with ``S_k(x)`` the total over descendants closer than ``2^k``,
``S_{k+1}(x) = S_k(x) + sum of S_k(y)`` over the ``y`` whose ``2^k``-th
ancestor is ``x``.  No (node, ancestor) pair list is ever built.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.operators.graph import connected_components
from martlake.session import staged


def _with_parent_flags(edges: DataFrame) -> DataFrame:
    """node, parent (NULL when missing), status of a chain that stops at this node."""
    nodes = edges.select(F.col("node").alias("pnode"))
    return edges.join(nodes, F.col("parent") == F.col("pnode"), "left").select(
        "node",
        F.when(F.col("pnode").isNotNull(), F.col("parent")).alias("parent"),
        F.when(F.col("parent").isNull(), F.lit("ok"))
        .when(F.col("pnode").isNull(), F.lit("broken")).alias("end_status"),
    )


def _jump(state: DataFrame, rounds: int, with_path: bool) -> tuple[DataFrame, DataFrame]:
    """Run pointer-jumping rounds; return (finished, still running) states."""
    cols = ["node", "anc", "dist", "done", "status"] + (["seg"] if with_path else [])
    for _ in range(rounds):
        active = state.where(~F.col("done"))
        if active.limit(1).count() == 0:
            break
        r = state.select(*[F.col(c).alias("r_" + c) for c in cols])
        stepped = active.join(r, F.col("anc") == F.col("r_node")).select(
            "node",
            F.col("r_anc").alias("anc"),
            (F.col("dist") + F.col("r_dist")).alias("dist"),
            F.col("r_done").alias("done"),
            F.col("r_status").alias("status"),
            *([F.concat("seg", "r_seg").alias("seg")] if with_path else []),
        )
        state = staged(state.where(F.col("done")).unionByName(stepped), "hierarchy")
    return state.where(F.col("done")), state.where(~F.col("done"))


def _initial_state(flags: DataFrame, with_path: bool) -> DataFrame:
    terminal = F.col("parent").isNull()
    seg = [F.when(terminal, F.array().cast("array<bigint>")).otherwise(F.array("node")).alias("seg")] \
        if with_path else []
    return flags.select(
        "node",
        F.when(terminal, F.col("node")).otherwise(F.col("parent")).alias("anc"),
        F.when(terminal, F.lit(0)).otherwise(F.lit(1)).alias("dist"),
        terminal.alias("done"),
        F.col("end_status").alias("status"),
        *seg,
    )


def climb(edges: DataFrame, with_path: bool = False) -> DataFrame:
    """For ``edges(node, parent)`` (one row per node) return per node:

    ``top`` (last existing node on the chain), ``depth`` (existing nodes above
    before the chain stops), ``status`` ('ok' ends at a NULL parent, 'broken'
    at a missing one, 'cycle' revisits a node) and, with ``with_path``,
    ``path`` = node ids from the top down to the node (NULL for loops).
    """
    flags = staged(_with_parent_flags(edges), "hierarchy")
    n = flags.count()
    rounds = int(math.ceil(math.log2(max(n, 2)))) + 2
    done, looping = _jump(_initial_state(flags, with_path), rounds, with_path)
    ok = done.select(
        "node", F.col("anc").alias("top"), F.col("dist").cast("int").alias("depth"), "status",
        *([F.reverse(F.concat("seg", F.array("anc"))).alias("path")] if with_path else []),
    )
    if looping.limit(1).count() == 0:
        return ok
    return ok.unionByName(_resolve_loops(flags, looping, with_path))


def _resolve_loops(flags: DataFrame, looping: DataFrame, with_path: bool) -> DataFrame:
    """Exact depth and top for nodes whose chain runs into a loop.

    After the rounds, every such node points at a node on its loop, so the
    loop members are exactly those targets.  A node's chain is its tail down to
    the loop entry, then the whole loop: depth = tail + loop length - 1 and
    top = the loop member just before the entry.
    """
    on_loop = looping.select(F.col("anc").alias("node")).distinct()
    loop_edges = flags.join(on_loop, "node").select("node", "parent")
    comp = connected_components(loop_edges.select(F.col("node").alias("src"), F.col("parent").alias("dst")))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("loop_len"))
    member = comp.join(sizes, "component").select(F.col("node").alias("entry"), "loop_len")
    before_entry = loop_edges.select(F.col("parent").alias("entry"), F.col("node").alias("top"))
    affected = looping.select("node")
    tails = flags.join(affected, "node").join(on_loop.withColumn("is_loop", F.lit(True)), "node", "left") \
        .select("node", F.when(F.col("is_loop").isNull(), F.col("parent")).alias("parent"),
                F.lit("ok").alias("end_status"))
    tail_done, _ = _jump(_initial_state(tails, False), int(math.ceil(math.log2(2 + 1e9))), False)
    res = tail_done.select("node", F.col("anc").alias("entry"), F.col("dist").alias("tail")) \
        .join(member, "entry").join(before_entry, "entry") \
        .select("node", "top", (F.col("tail") + F.col("loop_len") - 1).cast("int").alias("depth"),
                F.lit("cycle").alias("status"))
    if with_path:
        res = res.withColumn("path", F.lit(None).cast("array<bigint>"))
    return res


def subtree_totals(edges: DataFrame, weight: str) -> DataFrame:
    """Per node: ``headcount`` of its subtree (itself plus all whose chain reaches it)
    and ``total`` of ``weight`` over it (NULL weights skipped, total NULL if all are).

    ``edges(node, parent, weight)``, one row per node.  Nodes on a loop share
    one subtree: the loop with everything that hangs off it.
    """
    chain = climb(edges.select("node", "parent"))
    loop_nodes = chain.where(F.col("status") == "cycle").select("node")
    flags = _with_parent_flags(edges.select("node", "parent"))
    # Cut the loops: a node on a loop becomes a root of its own tail tree.
    has_loops = loop_nodes.limit(1).count() > 0
    on_loop = None
    if has_loops:
        looping = chain.where(F.col("status") == "cycle").select("node", "top")
        # members of a loop are the nodes reachable from themselves: top of any loop node's chain
        on_loop = _loop_members(flags, looping)
        flags = flags.join(on_loop.withColumn("is_loop", F.lit(True)), "node", "left") \
            .select("node", F.when(F.col("is_loop").isNull(), F.col("parent")).alias("parent"))
    w = edges.select("node", F.col(weight).alias("w"))
    state = staged(flags.select("node", F.col("parent").alias("anc")).join(w, "node")
                   .select("node", "anc", F.lit(1).cast("bigint").alias("cnt"), F.col("w").alias("tot")), "hierarchy")
    for _ in range(64):
        if state.where(F.col("anc").isNotNull()).limit(1).count() == 0:
            break
        up = state.where(F.col("anc").isNotNull()).groupBy("anc") \
            .agg(F.sum("cnt").alias("up_cnt"), F.sum("tot").alias("up_tot"))
        anc2 = state.select(F.col("node").alias("a_node"), F.col("anc").alias("anc2"))
        state = state.join(up.withColumnRenamed("anc", "node"), "node", "left") \
            .join(anc2, F.col("anc") == F.col("a_node"), "left") \
            .select("node", F.col("anc2").alias("anc"),
                    (F.col("cnt") + F.coalesce("up_cnt", F.lit(0))).alias("cnt"),
                    F.when(F.col("tot").isNull() & F.col("up_tot").isNull(), F.lit(None))
                    .otherwise(F.coalesce("tot", F.lit(0)) + F.coalesce("up_tot", F.lit(0))).alias("tot"))
        state = staged(state, "hierarchy")
    out = state.select("node", F.col("cnt").alias("headcount"), F.col("tot").alias("total"))
    if has_loops:
        comp = connected_components(
            on_loop.join(edges.select("node", "parent"), "node")
            .select(F.col("node").alias("src"), F.col("parent").alias("dst")))
        basin = out.join(comp, "node").groupBy("component") \
            .agg(F.sum("headcount").alias("b_cnt"), F.sum("total").alias("b_tot"))
        loop_totals = comp.join(basin, "component").select("node", "b_cnt", "b_tot")
        out = out.join(loop_totals, "node", "left").select(
            "node", F.coalesce("b_cnt", "headcount").alias("headcount"),
            F.when(F.col("b_cnt").isNotNull(), F.col("b_tot")).otherwise(F.col("total")).alias("total"))
    return out


def _loop_members(flags: DataFrame, looping: DataFrame) -> DataFrame:
    """Nodes lying on a loop (not merely leading into one)."""
    n = looping.count()
    rounds = int(math.ceil(math.log2(max(n, 2)))) + 2
    state = staged(looping.select("node").join(flags, "node").select("node", F.col("parent").alias("anc")), "hierarchy")
    for _ in range(rounds):
        r = state.select(F.col("node").alias("r_node"), F.col("anc").alias("r_anc"))
        state = staged(state.join(r, F.col("anc") == F.col("r_node")).select("node", F.col("r_anc").alias("anc")), "hierarchy")
    return state.select(F.col("anc").alias("node")).distinct()
