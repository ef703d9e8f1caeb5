"""Approximate and model queries, checked against exact counts and held-out actuals."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from martlake.functions.money import cents
from martlake.operators.versions import current_headers, current_lines, order_totals
from martlake.plans import approx
from martlake.sources.tables import Tables


def test_distinct_customers_within_bounds(spark, sf01):
    h = current_headers(Tables(spark, sf01).order_headers, ["customer_id", "order_date"])
    est = {(r.year, r.month): r.customers_est for r in approx.approx_distinct_customers_by_month(h).collect()}
    exact = h.groupBy(F.year("order_date").alias("y"), F.month("order_date").alias("m")) \
        .agg(F.countDistinct("customer_id").alias("n")).collect()
    for r in exact:
        e = est[(r.y, r.m)]
        if r.n < 100:
            assert e == r.n
        assert abs(e - r.n) <= 0.05 * r.n


def test_quantiles_have_rank_within_tolerance(spark, sf001):
    lines = current_lines(Tables(spark, sf001).order_details)
    totals = sorted(r[0] for r in order_totals(lines).select(cents("net")).collect() if r[0] is not None)
    n = len(totals)
    got = approx.approx_order_net_quantiles(lines).orderBy("p").collect()
    assert [r.p for r in got] == [0.5, 0.9, 0.99]
    for r in got:
        ranks = [i + 1 for i, v in enumerate(totals) if v == r.value]
        assert ranks and min(abs(k - r.p * n) for k in ranks) <= 0.01 * n + 1


def test_heavy_hitters_are_exactly_the_frequent_products(spark, sf001):
    lines = current_lines(Tables(spark, sf001).order_details, ["product_id"], with_values=False)
    n = lines.count()
    counts = {r.product_id: r["count"] for r in lines.groupBy("product_id").count().collect()}
    got = {r.product_id: r.lines_est for r in approx.approx_heavy_hitter_products(lines).collect()}
    assert set(got) == {p for p, c in counts.items() if c >= 0.01 * n}
    assert all(abs(got[p] - counts[p]) <= 0.001 * n for p in got)


def test_sample_is_reproducible_and_sized(spark, sf01):
    h = current_headers(Tables(spark, sf01).order_headers, ["order_date"])
    a = approx.sample_orders_by_year(h, 0.01, seed=11)
    b = approx.sample_orders_by_year(h.repartition(13), 0.01, seed=11)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    per_year = {r.year: r["count"] for r in h.groupBy(F.year("order_date").alias("year")).count().collect()}
    for r in a.groupBy("year").count().collect():
        n = per_year[r.year]
        assert abs(r["count"] - 0.01 * n) <= 4 * math.sqrt(n * 0.01) + 2
