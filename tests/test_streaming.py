"""Streaming jobs: files arriving over several runs give the batch result, and restarts resume."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from martlake.plans import loading
from martlake.sources.tables import Tables
from martlake.streaming import jobs


def split_by_arrival(df, folder: str, parts: int, arrival: str = "modified_at") -> list[str]:
    """Write ``df`` as ``parts`` files in arrival order; return their folders."""
    # A single ordered window is fine here: the test tables are small.
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(arrival)))
    dirs = []
    for i in range(1, parts + 1):
        d = f"{folder}/staged/part{i}"
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(d)
        dirs.append(d)
    return dirs


def arrive(dirs: list[str], inbox: str, upto: int) -> None:
    """Move the staged files of the first ``upto`` parts into the streamed folder."""
    os.makedirs(inbox, exist_ok=True)
    for i, d in enumerate(dirs[:upto]):
        for f in os.listdir(d):
            if f.endswith(".parquet") and not os.path.exists(f"{inbox}/p{i}-{f}"):
                os.link(f"{d}/{f}", f"{inbox}/p{i}-{f}")


def same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_ingest_resumes_and_matches_batch(spark, odd_dir, scratch_dir):
    t = Tables(spark, odd_dir)
    dirs = split_by_arrival(t.order_details, scratch_dir, 4)
    inbox, out = scratch_dir + "/inbox", scratch_dir + "/out"
    arrive(dirs, inbox, 2)
    jobs.stream_order_details_ingest(jobs.table_stream(spark, inbox, "order_details"), t.path("order_headers"),
                                     t.products, out)
    arrive(dirs, inbox, 4)
    result = jobs.stream_order_details_ingest(jobs.table_stream(spark, inbox, "order_details"),
                                              t.path("order_headers"), t.products, out)
    batch = loading.ingest_order_details(t.order_details, t.order_headers, t.products, scratch_dir + "/batch")
    assert same_rows(result, batch)


def test_stream_account_upsert_matches_batch(spark, odd_dir, scratch_dir):
    accounts = Tables(spark, odd_dir).customer_accounts
    dirs = split_by_arrival(accounts, scratch_dir, 3)
    inbox, out = scratch_dir + "/inbox", scratch_dir + "/out"
    arrive(dirs, inbox, 1)
    jobs.stream_customer_account_upsert(jobs.table_stream(spark, inbox, "customer_accounts"), out)
    arrive(dirs, inbox, 3)
    result = jobs.stream_customer_account_upsert(jobs.table_stream(spark, inbox, "customer_accounts"), out)
    batch = loading.upsert_customer_accounts(spark, [accounts], scratch_dir + "/batch")
    assert same_rows(result, batch)


def test_running_totals_follow_revisions(spark, odd_dir, scratch_dir):
    t = Tables(spark, odd_dir)
    dirs = split_by_arrival(t.order_headers, scratch_dir, 3, arrival="loaded_at")
    inbox, out = scratch_dir + "/inbox", scratch_dir + "/out"
    arrive(dirs, inbox, 2)
    jobs.stream_customer_running_totals(jobs.table_stream(spark, inbox, "order_headers"), out)
    arrive(dirs, inbox, 3)
    result = jobs.stream_customer_running_totals(jobs.table_stream(spark, inbox, "order_headers"), out)
    cur = t.order_headers.groupBy("order_id").agg(F.max_by("customer_id", "revision").alias("customer_id"),
                                                  F.max_by("order_date", "revision").alias("order_date"))
    expected = cur.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"),
                                              F.max("order_date").alias("last_order"))
    assert same_rows(result, expected)


def test_late_line_alerts_are_distinct(spark, odd_dir, scratch_dir):
    t = Tables(spark, odd_dir)
    alerts = jobs.stream_late_line_alerts(jobs.extract_stream(spark, odd_dir, "order_details"), t.order_headers,
                                          scratch_dir)
    assert alerts.count() == alerts.distinct().count()
    assert alerts.where(F.col("delay_hours") < 48).count() == 0


def test_watermark_closes_days_and_drops_late_lines(spark, scratch_dir):
    import datetime as dt
    from decimal import Decimal
    from martlake.sources.tables import SCHEMAS
    # Made-up orders and lines for the test.
    days = [dt.datetime(2023, 3, d, 23, 30) for d in (10, 11, 12, 20)]
    headers = spark.createDataFrame(
        [(i, 0, ts, ts, None, 5, True, None, 1, None, None, Decimal("1"), Decimal("0"), Decimal("0"), None, ts)
         for i, ts in enumerate(days)], SCHEMAS["order_headers"])

    def line(order_id, arrival):
        return (order_id, 1, 7, 2, Decimal("10.0000"), None, None, arrival)

    inbox = scratch_dir + "/inbox"
    # Order 0's line is delivered twice, and order 1's is corrected before its day closes.
    early = [line(0, dt.datetime(2023, 3, 11))] * 2 + [line(1, dt.datetime(2023, 3, 12))]
    corrected = (1, 1, 7, 5, Decimal("10.0000"), None, None, dt.datetime(2023, 3, 13))
    early += [corrected, line(3, dt.datetime(2023, 3, 21))]
    spark.createDataFrame(early, SCHEMAS["order_details"]).coalesce(1).write.parquet(inbox + "/a")
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")

    def run():
        stream = spark.readStream.schema(SCHEMAS["order_details"]).option("recursiveFileLookup", "true") \
            .parquet(inbox)
        return jobs.stream_windowed_sales_watermark(stream, headers, scratch_dir + "/out", lateness="2 days")

    try:
        run()
        # Order day 12 arrives after day 20 has moved the watermark past it.
        late = [line(2, dt.datetime(2023, 3, 22))]
        spark.createDataFrame(late, SCHEMAS["order_details"]).coalesce(1).write.parquet(inbox + "/b")
        got = {r.day: (r.lines, r.net) for r in run().collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == {dt.date(2023, 3, 10): (1, 20), dt.date(2023, 3, 11): (1, 50)}


def test_hourly_net_sales_follow_corrections_across_runs(spark, odd_dir, scratch_dir):
    from martlake.plans.sql import reference_sql
    from tests.compare import differences, duck
    t = Tables(spark, odd_dir)
    dirs = split_by_arrival(t.order_details, scratch_dir, 4)
    inbox, out = scratch_dir + "/inbox", scratch_dir + "/out"
    arrive(dirs, inbox, 2)
    jobs.stream_hourly_net_sales(jobs.table_stream(spark, inbox, "order_details"), t.order_headers, out)
    arrive(dirs, inbox, 4)
    result = jobs.stream_hourly_net_sales(jobs.table_stream(spark, inbox, "order_details"), t.order_headers, out)
    assert differences(spark, result, duck(odd_dir), reference_sql("stream_hourly_net_sales")) is None


def test_running_totals_follow_orders_that_move_between_customers(spark, scratch_dir):
    import datetime as dt
    from decimal import Decimal

    from martlake.sources.tables import SCHEMAS

    def header(order_id, revision, customer_id, day):
        ts = dt.datetime(2023, 1, day)
        return (order_id, revision, ts, ts, None, 5, True, None, customer_id, None, None,
                Decimal(1), Decimal(0), Decimal(0), None, ts)

    # Made-up arrivals: order 1 moves 10 -> 20 -> 10; order 2's older revision (customer 40)
    # arrives after its newer one (customer 30); order 3 is delivered twice as an exact copy.
    arrivals = [
        [header(1, 0, 10, 1), header(2, 1, 30, 2), header(3, 0, 50, 3), header(3, 0, 50, 3)],
        [header(1, 1, 20, 4), header(2, 0, 40, 5)],
        [header(1, 2, 10, 6)],
    ]
    inbox, out = scratch_dir + "/inbox", scratch_dir + "/out"
    expected = [
        {(10, 1, dt.datetime(2023, 1, 1)), (30, 1, dt.datetime(2023, 1, 2)), (50, 1, dt.datetime(2023, 1, 3))},
        {(20, 1, dt.datetime(2023, 1, 4)), (30, 1, dt.datetime(2023, 1, 2)), (50, 1, dt.datetime(2023, 1, 3))},
        {(10, 1, dt.datetime(2023, 1, 6)), (30, 1, dt.datetime(2023, 1, 2)), (50, 1, dt.datetime(2023, 1, 3))},
    ]
    for i, rows in enumerate(arrivals):
        spark.createDataFrame(rows, SCHEMAS["order_headers"]).coalesce(1).write.parquet(f"{inbox}/a{i}")
        arrive([f"{inbox}/a{i}"], f"{inbox}/all", 1)
        os.rename(f"{inbox}/all/p0-" + next(f for f in os.listdir(f"{inbox}/a{i}") if f.endswith(".parquet")),
                  f"{inbox}/all/a{i}.parquet")
        result = jobs.stream_customer_running_totals(jobs.table_stream(spark, f"{inbox}/all", "order_headers"), out)
        assert {(r.customer_id, r.orders, r.last_order) for r in result.collect()} == expected[i]
