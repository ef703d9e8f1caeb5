"""Approximate reports: distinct counts, quantiles, heavy hitters and sampling.

Each uses a mergeable summary that Spark combines map-side (HyperLogLog++
registers, quantile sketches, partial counts), so the shuffle carries one
small summary per task and group instead of the rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlake.functions.money import cents
from martlake.operators.versions import current_headers, current_lines, order_totals
from martlake.session import staged
from martlake.sources.tables import Tables

EXACT_BELOW = 200


def approx_distinct_customers_by_month(headers: DataFrame, rsd: float = 0.01,
                                       exact_below: int = EXACT_BELOW) -> DataFrame:
    """Estimated distinct customers per order month.

    Months whose estimate is under ``exact_below`` are recounted exactly; only
    their (few) rows take part in the second, exact pass.
    """
    m = headers.select(F.year("order_date").cast("int").alias("year"),
                       F.month("order_date").cast("int").alias("month"), "customer_id")
    est = m.groupBy("year", "month").agg(F.approx_count_distinct("customer_id", rsd).alias("est"))
    small = est.where(F.col("est") < exact_below).select("year", "month")
    exact = m.join(F.broadcast(small), ["year", "month"]).groupBy("year", "month") \
        .agg(F.countDistinct("customer_id").alias("exact"))
    return est.join(exact, ["year", "month"], "left").select(
        "year", "month", F.coalesce(F.col("exact"), F.col("est")).cast("double").alias("customers_est"))


def approx_order_net_quantiles(lines: DataFrame, ps: Sequence[float] = (0.5, 0.9, 0.99),
                               accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of rounded order totals (rank error about 1 / accuracy)."""
    totals = order_totals(lines).select(cents("net").alias("total")).where(F.col("total").isNotNull())
    q = totals.agg(F.percentile_approx("total", list(ps), accuracy).alias("q"))
    return q.select(F.posexplode("q").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(float(p)) for p in ps]), F.col("i") + 1).alias("p"),
        F.col("value").cast(T.DecimalType(38, 2)))


def approx_heavy_hitter_products(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of all current lines, with their line counts.

    Per-product counts are partial aggregates combined map-side; the number of
    products is bounded by the catalog, so the counts are exact.
    """
    counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    # The total is taken from the per-product counts, so the lines are aggregated once.
    total = counts.select(F.sum("n")).scalar()
    return counts.where(F.col("n") >= F.lit(share) * total) \
        .select("product_id", F.col("n").cast("double").alias("lines_est"))


def sample_key(order_id: F.Column, seed: int) -> F.Column:
    """A uniform number in [0, 1) that depends only on ``seed`` and the order id."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed).cast("bigint"), order_id), 11)
    return bits.cast("double") / F.lit(float(2 ** 53))


def sample_orders_by_year(headers: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each current order kept with probability ``fraction``, reproducibly."""
    return headers.where(sample_key(F.col("order_id"), seed) < F.lit(fraction)) \
        .select("order_id", F.year("order_date").cast("int").alias("year"))


# Jobs over the raw tables in ``root``.

def daily_customer_sketches(headers: DataFrame, lg_size: int = 13) -> DataFrame:
    """``kind, first_day, sketch``: the customers of each day with orders, and of each month, as mergeable sketches.

    A sketch of 2^13 cells estimates within 1.2%, and small numbers almost exactly.
    """
    days = headers.groupBy(F.to_date("order_date").alias("first_day")).agg(
        F.hll_sketch_agg("customer_id", F.lit(lg_size)).alias("sketch"))
    months = days.groupBy(F.trunc("first_day", "month").alias("first_day")).agg(F.hll_union_agg("sketch").alias("sketch"))
    return days.select(F.lit("day").alias("kind"), "first_day", "sketch") \
        .unionByName(months.select(F.lit("month").alias("kind"), "first_day", "sketch"))


def distinct_customers_any_period(sketches: DataFrame, periods: DataFrame) -> DataFrame:
    """Estimated different customers in each of the periods ``first_day, last_day``, from stored sketches alone.

    A period is put together from its whole months and the days left over at both ends.
    """
    month = F.explode(F.sequence(F.trunc("first_day", "month"), F.trunc("last_day", "month"), F.expr("INTERVAL 1 MONTH")))
    parts = periods.distinct().withColumn("month", month)
    whole = (F.col("month") >= F.col("first_day")) & (F.last_day("month") <= F.col("last_day"))
    days = F.sequence(F.greatest("month", "first_day"), F.least(F.last_day("month"), "last_day"))
    needed = F.when(whole, F.array(F.struct(F.lit("month").alias("kind"), F.col("month").alias("part")))) \
        .otherwise(F.transform(days, lambda d: F.struct(F.lit("day").alias("kind"), d.alias("part"))))
    return parts.select("first_day", "last_day", F.inline(needed)) \
        .join(sketches.withColumnRenamed("first_day", "part"), ["kind", "part"], "left") \
        .groupBy("first_day", "last_day").agg(F.hll_union_agg("sketch").alias("all")) \
        .select("first_day", "last_day", F.coalesce(F.hll_sketch_estimate("all"), F.lit(0)).cast("double").alias("customers_est"))


def month_periods(spark: SparkSession, first: dt.date, months: int) -> DataFrame:
    """Every span of one or more whole months within ``months`` months from ``first`` on."""
    n = spark.range(months)
    start = F.add_months(F.lit(first), F.col("a").cast("int"))
    return n.select(F.col("id").alias("a"), F.explode(F.sequence("id", F.lit(months - 1).cast("bigint"))).alias("b")) \
        .select(start.alias("first_day"), F.last_day(F.add_months(F.lit(first), F.col("b").cast("int"))).alias("last_day"))


def approx_distinct_customers_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_customers_by_month(
        current_headers(Tables(spark, root).order_headers, ["customer_id", "order_date"]))


def approx_order_net_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_order_net_quantiles(current_lines(Tables(spark, root).order_details))


def approx_heavy_hitter_products_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_heavy_hitter_products(
        current_lines(Tables(spark, root).order_details, ["product_id"], with_values=False))


def sample_orders_by_year_job(spark: SparkSession, root: str) -> DataFrame:
    return sample_orders_by_year(current_headers(Tables(spark, root).order_headers, ["order_date"]))


def distinct_customers_any_period_job(spark: SparkSession, root: str) -> DataFrame:
    """All spans of whole months from 2021 to 2024."""
    headers = current_headers(Tables(spark, root).order_headers, ["order_date", "customer_id"])
    sketches = staged(daily_customer_sketches(headers), "customer_sketches")
    return distinct_customers_any_period(sketches, month_periods(spark, dt.date(2021, 1, 1), 48))
