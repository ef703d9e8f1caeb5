"""Reports on the loyalty app's orders: who is still buying, and in which sprees.

Orders of one customer may be a large part of the table.  Both reports
therefore reduce them to a few numbers per customer, or per customer and short
period, by aggregates that Spark combines before it shuffles.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlake.functions.dates import as_utc_instant, ts_lit
from martlake.session import staged
from martlake.sources.tables import Tables

DAY = 86_400_000_000  # microseconds
#: Buying rates and drop-out rates a day that the population is made up of.
RATES = np.geomspace(1 / 3000, 1.5, 28)
DROPOUTS = np.concatenate([[1e-7], np.geomspace(1 / 6000, 1 / 5, 18)])


def _micros(column: str | Column) -> Column:
    return F.unix_micros(as_utc_instant(column))


def buying_history(loyalty_orders: DataFrame, before: dt.date) -> DataFrame:
    """``customer_id, past_orders, last, age``: days from the first order to the last one and to ``before``."""
    first, last = F.min("ordered_at"), F.max("ordered_at")
    return loyalty_orders.where(F.col("ordered_at") < ts_lit(before)).distinct() \
        .groupBy("customer_id").agg(F.count(F.lit(1)).alias("past_orders"), first.alias("a"), last.alias("b")) \
        .select("customer_id", "past_orders", ((_micros("b") - _micros("a")) / DAY).alias("last"),
                ((_micros(ts_lit(before)) - _micros("a")) / DAY).alias("age"))


def _log_likelihoods(orders: np.ndarray, last: np.ndarray, age: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """By customer and pair of rates: the log-likelihood of a history that goes on, and of one that has ended.

    A customer buys at random times at a steady rate, and stops for good at a
    random time.  Either nothing was bought since the last order though the
    customer is active, or the customer stopped somewhere in between.
    """
    rate, stop = (x.ravel()[None, :] for x in np.meshgrid(RATES, DROPOUTS, indexing="ij"))
    both = rate + stop
    repeats = (orders[:, None] - 1) * np.log(rate)
    silent = np.maximum(age - last, 0)[:, None]
    active = repeats - both * age[:, None]
    # The chance of stopping after the last order and before the end of the record.
    stopped = repeats - both * last[:, None] + np.log(stop / both) + np.log(-np.expm1(-both * np.maximum(silent, 1e-9)))
    return active, stopped


def fit_population(history: DataFrame, steps: int = 300) -> np.ndarray:
    """The share of each pair of rates among all customers, by maximum likelihood.

    Customers with alike histories are counted together first.  Such groups are
    as many as there are pairs of four-week periods and sizes of order counts, so
    they do not grow with the number of customers.
    """
    size = F.when(F.col("past_orders") <= 12, F.col("past_orders")).otherwise(F.floor(F.log("past_orders") * 6) + 100)
    alike = history.groupBy(size, F.floor(F.col("last") / 28), F.floor(F.col("age") / 28)).agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(c) for c in ("past_orders", "last", "age")]).toPandas()
    weights = np.full(len(RATES) * len(DROPOUTS), 1 / (len(RATES) * len(DROPOUTS)))
    if not len(alike):
        return weights
    total = np.logaddexp(*_log_likelihoods(*(alike[c].to_numpy(float) for c in ("past_orders", "last", "age"))))
    likelihood = np.exp(total - total.max(1, keepdims=True))
    n = alike["n"].to_numpy(float)
    for _ in range(steps):
        weights *= (n / (likelihood @ weights)) @ likelihood / n.sum()
    return weights


def active_loyalty_customers(loyalty_orders: DataFrame, day: dt.date = dt.date(2024, 7, 1), days: int = 184) -> DataFrame:
    """Per customer with orders before ``day``: the chance of still buying, and the orders expected in ``days`` from then on."""
    history = staged(buying_history(loyalty_orders, day), "loyalty")
    weights = fit_population(history)
    rate, stop = (x.ravel() for x in np.meshgrid(RATES, DROPOUTS, indexing="ij"))
    coming = rate * -np.expm1(-stop * days) / stop

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 2000):
                b = batch.iloc[at:at + 2000]
                active, stopped = _log_likelihoods(*(b[c].to_numpy(float) for c in ("past_orders", "last", "age")))
                highest = np.maximum(active, stopped).max(1, keepdims=True)
                active, stopped = np.exp(active - highest) * weights, np.exp(stopped - highest) * weights
                whole = (active + stopped).sum(1)
                yield pd.DataFrame({"customer_id": b["customer_id"], "past_orders": b["past_orders"],
                                    "chance_active": active.sum(1) / whole, "expected_orders": active @ coming / whole})

    return history.mapInPandas(score, "customer_id bigint, past_orders bigint, chance_active double, expected_orders double")


def loyalty_buying_sprees(loyalty_orders: DataFrame, gap: dt.timedelta = dt.timedelta(days=14)) -> DataFrame:
    """Each customer's orders cut where more than ``gap`` lies between one and the next.

    Orders within one stretch of the length of ``gap`` always belong together.
    They are added up first, so a customer has at most one row per stretch left
    to be looked at in order, however many orders there are.
    """
    width = gap // dt.timedelta(microseconds=1)
    stretches = loyalty_orders.distinct().withColumn("at", _micros("ordered_at")) \
        .groupBy("customer_id", F.floor(F.col("at") / F.lit(width)).alias("stretch")).agg(
            F.min("ordered_at").alias("started_at"), F.max("ordered_at").alias("ended_at"),
            F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("amount"))
    in_time = Window.partitionBy("customer_id").orderBy("stretch")
    quiet = _micros("started_at") - _micros(F.lag("ended_at").over(in_time))
    return stretches.withColumn("new", F.coalesce((quiet > F.lit(width)).cast("int"), F.lit(0))) \
        .withColumn("spree", F.sum("new").over(in_time)) \
        .groupBy("customer_id", "spree").agg(
            F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("orders").alias("orders"),
            F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,4)").alias("amount")).drop("spree")


def active_loyalty_customers_job(spark: SparkSession, root: str) -> DataFrame:
    return active_loyalty_customers(Tables(spark, root).loyalty_orders)


def loyalty_buying_sprees_job(spark: SparkSession, root: str) -> DataFrame:
    return loyalty_buying_sprees(Tables(spark, root).loyalty_orders)
