"""Streaming jobs that keep state for each key: lines without a header, and loyalty rewards.

Spark stores the state with the query's checkpoint and hands each group only its
own.  The results are appended to a folder of files that the checkpoint also keeps
account of, so a restarted query neither loses nor repeats a row.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from martlake.functions.dates import as_utc_instant
from martlake.session import new_run_dir
from martlake.sources.store import read_table
from martlake.streaming.jobs import extract_stream, run_until_caught_up

_NTZ = "timestamp_ntz"


def _appended(rows: DataFrame, out: str, schema: str) -> DataFrame:
    run_until_caught_up(rows.writeStream.format("parquet").outputMode("append").option("path", f"{out}/result"),
                        f"{out}/_checkpoint")
    return read_table(rows.sparkSession, f"{out}/result", schema)


def _from_micros(column: str) -> F.Column:
    # Read on a UTC clock, whatever the session's time zone.
    return F.timestamp_add("MICROSECOND", F.col(column), F.lit("1970-01-01").cast(_NTZ))


def stream_lines_without_header(lines: DataFrame, headers: DataFrame, out: str, hours: int = 24) -> DataFrame:
    """One alert for every line whose order header has not arrived ``hours`` after it.

    Both streams come in order of arrival.  The watermark, the earlier of the
    latest arrivals of both, tells when a deadline has passed for good (to the
    millisecond).  State is the first arrival of an order's header and the lines
    that still wait for one.
    """
    wait = hours * 3600 * 1_000_000

    def arriving(rows: DataFrame, column: str, line_no: F.Column) -> DataFrame:
        # The watermark stays just below the latest arrival, so rows of the same moment in a later file still count.
        return rows.withColumn("at", as_utc_instant(column)).withWatermark("at", "1 millisecond") \
            .select("order_id", line_no.cast("int").alias("line_no"), "at", F.unix_micros("at").alias("micros"))

    both = arriving(lines, "modified_at", F.col("line_no")).unionByName(arriving(headers, "loaded_at", F.lit(None)))

    def settle(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        first, waiting = state.get if state.exists else (None, "[]")
        waiting = {tuple(line) for line in json.loads(waiting)}
        if not state.hasTimedOut:
            for b in batches:
                header = b["line_no"].isna()
                arrivals = b.loc[header, "micros"]
                if len(arrivals):
                    first = int(arrivals.min()) if first is None else min(first, int(arrivals.min()))
                waiting |= set(zip(b.loc[~header, "line_no"].astype(int).tolist(), b.loc[~header, "micros"].tolist()))
        if first is not None:
            waiting = {(no, at) for no, at in waiting if at + wait < first}
        passed = state.getCurrentWatermarkMs() + 1
        due = sorted((no, at) for no, at in waiting if -(-(at + wait) // 1000) < passed)
        waiting -= set(due)
        if waiting or first is not None:
            state.update((first, json.dumps(sorted(waiting))))
        elif state.exists:
            state.remove()
        if waiting:
            state.setTimeoutTimestamp(-(-(min(at for _, at in waiting) + wait) // 1000) - 1)
        if due:
            yield pd.DataFrame({"order_id": key[0], "line_no": [no for no, _ in due], "micros": [at for _, at in due]})

    alerts = both.groupBy("order_id").applyInPandasWithState(
        settle, "order_id bigint, line_no int, micros bigint", "first bigint, waiting string", "append",
        GroupStateTimeout.EventTimeTimeout)
    found = _appended(alerts, out, "order_id bigint, line_no int, micros bigint")
    return found.withColumn("deadline", F.col("micros") + F.lit(wait)).select(
        "order_id", "line_no", _from_micros("micros").alias("modified_at"), _from_micros("deadline").alias("deadline"))


def stream_loyalty_rewards(orders: DataFrame, out: str, step: int = 500) -> DataFrame:
    """A reward for each further full ``step`` that a customer's purchases reach, granted once.

    Orders come by time, then id.  State is the running total in ten-thousandths,
    the rewards granted, and the last moment with the orders seen at it, by which
    a row that is repeated in a later file is known.
    """
    full = step * 10_000
    rows = orders.select("customer_id", F.col("loyalty_order_id").alias("id"), F.unix_micros(as_utc_instant("ordered_at")).alias("micros"),
                         (F.coalesce("amount", F.lit(0)) * 10_000).cast("bigint").alias("units"))

    def grant(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        total, granted, last, seen = state.get if state.exists else (0, 0, -(1 << 62), "[]")
        known = set(json.loads(seen))
        b = pd.concat(list(batches)).drop_duplicates().sort_values(["micros", "id"])
        b = b[~((b["micros"] == last) & b["id"].isin(known))]
        if not len(b):
            return
        running = total + b["units"].cumsum().to_numpy()
        reached = np.maximum.accumulate(np.maximum(running // full, granted))
        new = np.diff(reached, prepend=granted)
        at_end = b["micros"].iloc[-1]
        ids = set(b.loc[b["micros"] == at_end, "id"].tolist()) | (known if at_end == last else set())
        state.update((int(running[-1]), int(reached[-1]), int(at_end), json.dumps(sorted(ids))))
        if new.any():
            row = np.repeat(np.arange(len(b)), new)
            yield pd.DataFrame({"customer_id": key[0], "reward": np.arange(granted + 1, reached[-1] + 1),
                                "loyalty_order_id": b["id"].to_numpy()[row], "micros": b["micros"].to_numpy()[row]})

    schema = "customer_id bigint, reward bigint, loyalty_order_id bigint, micros bigint"
    rewards = rows.groupBy("customer_id").applyInPandasWithState(
        grant, schema, "total bigint, granted bigint, last bigint, seen string", "append", GroupStateTimeout.NoTimeout)
    return _appended(rewards, out, schema).select("customer_id", "reward", "loyalty_order_id",
                                                  _from_micros("micros").alias("reached_at"))


def stream_lines_without_header_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return stream_lines_without_header(extract_stream(spark, root, "order_details"), extract_stream(spark, root, "order_headers"),
                                       out or new_run_dir(spark, "stream_missing_headers"))


def stream_loyalty_rewards_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return stream_loyalty_rewards(extract_stream(spark, root, "loyalty_orders"), out or new_run_dir(spark, "stream_rewards"))
