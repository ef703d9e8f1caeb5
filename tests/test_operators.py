"""Operators checked against brute-force versions on small hand-made inputs."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from martlake.operators.graph import connected_components
from martlake.operators.hierarchy import climb, subtree_totals
from martlake.operators.scan import carry_forward


def brute_chain(parent: dict[int, int | None], node: int):
    seen, depth, cur = {node}, 0, node
    path = [node]
    while True:
        p = parent[cur]
        if p is None:
            return depth, cur, "ok", list(reversed(path))
        if p not in parent:
            return depth, cur, "broken", list(reversed(path))
        if p in seen:
            return depth, cur, "cycle", None
        seen.add(p)
        depth += 1
        cur = p
        path.append(p)


def brute_subtree(parent: dict[int, int | None], weight: dict[int, int | None]):
    out = {}
    for n in parent:
        members = {m for m in parent if n in _ancestors(parent, m)}
        ws = [weight[m] for m in members if weight[m] is not None]
        out[n] = (len(members), sum(ws) if ws else None)
    return out


def _ancestors(parent, m):
    seen, cur = {m}, m
    while parent.get(cur) is not None and parent[cur] in parent and parent[cur] not in seen:
        cur = parent[cur]
        seen.add(cur)
    return seen


def org_chart():
    # Made-up org chart: a tree, a broken link, a 3-loop with a tail and a self-loop.
    parent = {1: None, 2: 1, 3: 1, 4: 2, 5: 4, 6: 99, 7: 6, 10: 12, 11: 10, 12: 11, 13: 10, 14: 13, 20: 20, 21: 20}
    weight = {n: (n * 10 if n % 4 else None) for n in parent}
    return parent, weight


def test_climb_matches_brute_force(spark):
    parent, _ = org_chart()
    edges = spark.createDataFrame([(n, p) for n, p in parent.items()], "node bigint, parent bigint")
    got = {r.node: (r.depth, r.top, r.status, r.path) for r in climb(edges, with_path=True).collect()}
    for n in parent:
        depth, top, status, path = brute_chain(parent, n)
        assert got[n][2] == status, n
        assert got[n][0] == depth, n
        assert got[n][1] == top, n
        assert got[n][3] == path, n


def test_climb_random_forest(spark):
    rng = random.Random(5)
    parent = {1: None}
    for n in range(2, 300):
        parent[n] = rng.randrange(1, n)
    edges = spark.createDataFrame([(n, p) for n, p in parent.items()], "node bigint, parent bigint")
    got = {r.node: (r.depth, r.top) for r in climb(edges).collect()}
    for n in parent:
        depth, top, _, _ = brute_chain(parent, n)
        assert got[n] == (depth, top)


def test_subtree_totals_matches_brute_force(spark):
    parent, weight = org_chart()
    edges = spark.createDataFrame([(n, p, weight[n]) for n, p in parent.items()], "node bigint, parent bigint, w bigint")
    got = {r.node: (r.headcount, r.total) for r in subtree_totals(edges, "w").collect()}
    assert got == brute_subtree(parent, weight)


def test_a_loop_in_a_large_chart(spark):
    """A chart with one loop of two people: everyone else's chain still ends at the top or in the loop."""
    parent = {1: None, 2: 3, 3: 2} | {n: n // 2 for n in range(4, 3000)}
    edges = spark.createDataFrame(list(parent.items()), "node bigint, parent bigint")
    got = {r.node: (r.depth, r.top, r.status) for r in climb(edges).collect()}
    assert got == {n: brute_chain(parent, n)[:3] for n in parent}


def test_connected_components(spark):
    pairs = [(1, 2), (2, 3), (4, 5), (6, 6), (7, 3), (8, 9), (9, 10), (10, 8)]
    edges = spark.createDataFrame(pairs, "src bigint, dst bigint")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 7: 1, 4: 4, 5: 4, 6: 6, 8: 8, 9: 8, 10: 8}


def test_carry_forward_matches_sequential_scan(spark):
    rng = random.Random(3)
    rows = [(k, rng.choice([None, f"v{k}"]), rng.random() < 0.3) for k in range(0, 500, 1)]
    rows[0] = (0, None, False)
    df = spark.createDataFrame(rows, "k bigint, v string, known boolean")
    got = {r.k: r.carried for r in carry_forward(df, "k", "v", "known", block_size=16).collect()}
    last = None
    for k, v, known in rows:
        if known:
            last = v
        assert got[k] == last, k


def test_carry_forward_keeps_one_row_per_input(spark):
    df = spark.range(1000).select(F.col("id").alias("k"), F.col("id").cast("string").alias("v"),
                                  (F.col("id") % 7 == 0).alias("known"))
    assert carry_forward(df, "k", "v", "known", block_size=64).count() == 1000


def test_dense_keys_follow_global_order(spark):
    from martlake.operators.keys import dense_keys
    rng = random.Random(9)
    names = [f"n{rng.randrange(10_000):05d}" for _ in range(2000)]
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "id bigint, name string")
    got = dense_keys(df, ["name", "id"], 100, partitions=7).collect()
    expected = {i: 100 + k + 1 for k, (n, i) in enumerate(sorted((n, i) for i, n in enumerate(names)))}
    assert {r.id: r.key for r in got} == expected


def test_broadcast_only_within_row_and_byte_bounds(spark):
    from martlake.operators.joins import broadcast_if_small

    def hinted(df):
        return "broadcast" in df._jdf.queryExecution().analyzed().toString().lower()

    small = spark.createDataFrame([(i, "x" * 10) for i in range(100)], "k bigint, v string")
    assert hinted(broadcast_if_small(small))
    assert not hinted(broadcast_if_small(small, max_rows=99))
    # 100 rows of 8 + (10 + 8) bytes each: 2,600 bytes.
    assert hinted(broadcast_if_small(small, max_bytes=2600))
    assert not hinted(broadcast_if_small(small, max_bytes=2599))
    # An array of numbers counts by its length: 8 + (2 * 8 + 8) bytes.
    numbers = spark.createDataFrame([(1, [1, 2])], "k bigint, a array<int>")
    assert hinted(broadcast_if_small(numbers, max_bytes=32)) and not hinted(broadcast_if_small(numbers, max_bytes=31))
    strings = spark.createDataFrame([(1, ["a"])], "k bigint, a array<string>")
    assert not hinted(broadcast_if_small(strings))


def test_components_of_a_long_chain(spark):
    """A shuffled path of 1,000 nodes is one component."""
    import random

    from martlake.operators.graph import connected_components

    nodes = list(range(1000))
    random.Random(5).shuffle(nodes)
    edges = spark.createDataFrame(list(zip(nodes, nodes[1:])) + [(2000, 2000)], "src bigint, dst bigint")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**{n: 0 for n in range(1000)}, 2000: 2000}
