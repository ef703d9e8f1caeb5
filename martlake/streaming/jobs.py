"""Structured Streaming jobs over arriving order lines, headers and account changes.

Two patterns are used:

* Plain streaming operators where the semantics allow: the windowed daily
  sales (event-time watermark, append mode) and the late-line alerts
  (stream-static join, deduplication bounded by a watermark).
* ``foreachBatch`` upserts where later rows must replace earlier ones
  (line corrections, header revisions, account versions).  Each micro-batch
  is merged into a keyed table, where a replay after a failure merges into
  itself, or committed under its epoch id, where a replay replaces it.  Aggregates that must
  follow corrections are recomputed only for the groups a batch touched and
  written with dynamic partition overwrite.

Every query keeps its progress in a checkpoint folder given by the caller,
so stopping and restarting it resumes where it left off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlake.functions.dates import as_utc_instant
from martlake.functions.money import line_net
from martlake.operators.versions import current_headers, latest_by
from martlake.plans.loading import (
    RAW_LINES, RAW_LINE_COLUMNS, _flag_known, _first_reason, accepted_line_values, account_table,
)
from martlake.session import ensure_checkpoint_dir, new_run_dir
from martlake.sources.store import KeyedTable, commit_batch, read_table, write_table
from martlake.sources.tables import SCHEMAS, Tables

CUSTOMER_BUCKETS = 64
ORDER_BUCKETS = 256


def table_stream(spark: SparkSession, folder: str, name: str, files_per_trigger: int = 1,
                 pattern: str | None = None) -> DataFrame:
    """Stream the Parquet files in ``folder`` with the declared schema of table ``name``.

    ``pattern`` limits the stream to matching file names (``name.parquet``
    in a folder holding one file per table).
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", files_per_trigger)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.parquet(folder)


def extract_stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Stream one table of an extract folder that holds ``<table>.parquet`` files."""
    return table_stream(spark, root, name, pattern=f"{name}.parquet")


def run_until_caught_up(writer, checkpoint: str) -> None:
    """Process everything available now, then stop (restartable from ``checkpoint``)."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


# Streaming ingest of order lines

def static_line_reason() -> F.Column:
    """Rules that do not depend on the header having arrived."""
    return _first_reason((~F.col("_product"), "unknown_product"), (F.col("quantity") <= 0, "bad_quantity"),
                         (F.col("unit_price").isNull(), "missing_price"))


def stream_order_details_ingest(lines: DataFrame, order_headers_path: str, products: DataFrame,
                                out: str) -> DataFrame:
    """Upsert arriving lines by (order_id, line_no); return the accepted current lines.

    The order check runs against the header table when the result is read,
    so a line that arrived before its header is kept pending (not lost) and
    appears once the header is there.  Lines failing the other rules go to
    the quarantine log with their reason.
    """
    spark = lines.sparkSession
    table, quarantine = _line_table(spark, out), f"{out}/order_details_quarantine"
    product_ids = products.select("product_id")

    def upsert(batch: DataFrame, epoch: int) -> None:
        cur = latest_by(batch, ["order_id", "line_no"], "modified_at", RAW_LINE_COLUMNS)
        # Both logs are written from the same checked lines: computed once per micro-batch.
        checked = _flag_known(cur, "product_id", product_ids, "_product", catalog=True) \
            .withColumn("reason", static_line_reason()).drop("_product").persist()
        table.add(checked)
        commit_batch(checked.where(F.col("reason").isNotNull())
                     .select("order_id", "line_no", "modified_at", "reason"), quarantine, epoch)
        checked.unpersist()

    run_until_caught_up(lines.writeStream.foreachBatch(upsert), f"{out}/_checkpoint")
    return current_stream_lines(spark, out, order_headers_path)


def _line_table(spark: SparkSession, out: str) -> KeyedTable:
    schema = T.StructType([*RAW_LINES.fields, T.StructField("reason", T.StringType())])
    return KeyedTable(spark, f"{out}/order_details", schema, ["order_id", "line_no"], "modified_at")


def current_stream_lines(spark: SparkSession, out: str, order_headers_path: str) -> DataFrame:
    """The accepted lines of the ingest in ``out`` whose header is in the header table by now."""
    merged = _line_table(spark, out).rows()
    headers = spark.read.schema(SCHEMAS["order_headers"]).parquet(order_headers_path).select("order_id").distinct()
    ok = merged.where(F.col("reason").isNull()).join(headers, "order_id", "left_semi")
    return accepted_line_values(ok)


def _order_dates(headers: DataFrame) -> DataFrame:
    """``order_id, order_date`` of all orders, computed once a run and not in every micro-batch."""
    ensure_checkpoint_dir(headers.sparkSession)
    return current_headers(headers, ["order_date"]).select("order_id", "order_date").checkpoint()


# Hourly net sales that follow corrections

def stream_hourly_net_sales(lines: DataFrame, headers: DataFrame, out: str) -> DataFrame:
    """Net sales per hour of order time over the current version of every line.

    An order's day is fixed by its current header, so every version of a
    line lands in the same day.  Each micro-batch appends its lines to a log
    partitioned by (order day, batch), then reads back only the day
    partitions it touched (partition pruning), takes the latest version per
    line there, and overwrites the hourly totals of those days.  The work of
    a batch grows with the days it touches, not with the whole log.  A
    replayed batch rewrites its own (day, batch) partitions.
    """
    spark = lines.sparkSession
    log, result = f"{out}/lines_log", f"{out}/hourly_net_sales"
    h = _order_dates(headers)
    values = ["unit_price", "quantity", "discount"]

    def refresh(batch: DataFrame, epoch: int) -> None:
        cur = latest_by(batch, ["order_id", "line_no"], "modified_at", values) \
            .join(h, "order_id").withColumn("day", F.to_date("order_date")) \
            .withColumn("batch_id", F.lit(epoch).cast("bigint")).persist()
        # The touched days: at most one per calendar day of the data.
        days = [r["day"] for r in cur.select("day").distinct().collect()]
        write_table(cur, log, ["day", "batch_id"])
        cur.unpersist()
        if not days:
            return
        touched = spark.read.parquet(log).where(F.col("day").isin(days))
        merged = latest_by(touched, ["order_id", "line_no"], "modified_at", values + ["order_date", "day"])
        hourly = merged.groupBy("day", F.date_trunc("hour", "order_date").cast("timestamp_ntz").alias("hour")).agg(
            F.count(F.lit(1)).alias("lines"), F.sum(line_net()).cast(T.DecimalType(38, 8)).alias("net"))
        write_table(hourly, result, ["day"])

    run_until_caught_up(lines.writeStream.foreachBatch(refresh), f"{out}/_checkpoint")
    return read_table(spark, result, "hour timestamp_ntz, lines bigint, net decimal(38,8), day date") \
        .select("hour", "lines", "net")


# Per-customer running totals

def stream_customer_running_totals(headers: DataFrame, out: str) -> DataFrame:
    """Orders and latest order date per customer over the current revision of every order.

    A micro-batch touches only the orders it carries and the customers they
    belong to, never the whole history:

    * an order index (latest revision, customer and date per order) is kept
      as a log partitioned by order bucket; the batch reads only the buckets
      of its own orders, from earlier epochs, to find each order's previous
      current customer;
    * a membership log partitioned by customer bucket gets, per touched
      order, a row for its current customer and, when the order moved, a
      tombstone at the new revision for its previous customer;
    * totals are recomputed for the touched customer buckets only, from the
      latest membership row per (customer, order), and those buckets are
      overwritten.

    Logs are written under the epoch id, and the index is read only from
    earlier epochs, so a replayed epoch rewrites the same rows.
    """
    spark = headers.sparkSession
    index_log, members_log = f"{out}/order_index", f"{out}/customer_members"
    result = f"{out}/customer_totals"
    order_bucket = F.pmod(F.xxhash64("order_id"), F.lit(ORDER_BUCKETS)).cast("int")
    customer_bucket = F.pmod(F.xxhash64("customer_id"), F.lit(CUSTOMER_BUCKETS)).cast("int")
    fields = ["customer_id", "order_date"]

    def refresh(batch: DataFrame, epoch: int) -> None:
        cur = latest_by(batch, ["order_id"], "revision", fields).withColumn("ob", order_bucket).persist()
        obs = [r["ob"] for r in cur.select("ob").distinct().collect()]
        known = read_table(spark, index_log)
        if known is None:
            before = cur.limit(0).select("order_id", "revision", *fields)
        else:
            before = latest_by(known.where(F.col("ob").isin(obs) & (F.col("batch_id") < epoch))
                               .join(cur.select("order_id"), "order_id", "left_semi"),
                               ["order_id"], "revision", fields)
        now = latest_by(before.unionByName(cur.drop("ob")), ["order_id"], "revision", fields)
        write_table(now.withColumn("ob", order_bucket).withColumn("batch_id", F.lit(epoch).cast("bigint")),
                    index_log, ["ob", "batch_id"])
        moved_from = before.select("order_id", F.col("customer_id").alias("previous")).join(
            now.select("order_id", "customer_id"), "order_id") \
            .where(~F.col("previous").eqNullSafe(F.col("customer_id")))
        members = now.select("order_id", "revision", "customer_id", "order_date", F.lit(True).alias("member")) \
            .unionByName(moved_from.join(now.select("order_id", "revision"), "order_id").select(
                "order_id", "revision", F.col("previous").alias("customer_id"),
                F.lit(None).cast("timestamp_ntz").alias("order_date"), F.lit(False).alias("member"))) \
            .withColumn("cb", customer_bucket).withColumn("batch_id", F.lit(epoch).cast("bigint")).persist()
        cbs = [r["cb"] for r in members.select("cb").distinct().collect()]
        write_table(members, members_log, ["cb", "batch_id"])
        members.unpersist()
        cur.unpersist()
        if not cbs:
            return
        latest = latest_by(spark.read.parquet(members_log).where(F.col("cb").isin(cbs)),
                           ["cb", "customer_id", "order_id"], "revision", ["member", "order_date"])
        totals = latest.where(F.col("member")).groupBy("cb", "customer_id").agg(
            F.count(F.lit(1)).alias("orders"), F.max("order_date").alias("last_order")) \
            .withColumn("marker", F.lit(False))
        # One marker row per touched bucket, so a bucket whose customers all lost their orders is
        # still overwritten (dynamic overwrite replaces only the partitions it writes).
        markers = spark.createDataFrame([(cb,) for cb in cbs], "cb int").select(
            "cb", F.lit(None).cast("bigint").alias("customer_id"), F.lit(0).cast("bigint").alias("orders"),
            F.lit(None).cast("timestamp_ntz").alias("last_order"), F.lit(True).alias("marker"))
        write_table(totals.unionByName(markers), result, ["cb"])

    run_until_caught_up(headers.writeStream.foreachBatch(refresh), f"{out}/_checkpoint")
    return read_table(spark, result, "customer_id bigint, orders bigint, last_order timestamp_ntz, marker boolean, cb int") \
        .where(~F.col("marker")).select("customer_id", "orders", "last_order")


# Daily sales closed by a watermark

def stream_windowed_sales_watermark(lines: DataFrame, headers: DataFrame, out: str,
                                    lateness: str = "2 days") -> DataFrame:
    """Daily net sales by order date; a day closes once the watermark passes it.

    Lines are matched to their current header (a stream-static join) to get
    the order date, which is the event time.  Lines whose order date is
    older than the watermark (latest order date seen minus ``lateness``) are
    dropped by the aggregation; each closed day is appended once.  A line counts
    once, in the latest version that arrives before its day closes.
    """
    spark = lines.sparkSession
    h = _order_dates(headers)
    values = ["unit_price", "quantity", "discount"]
    # Event time as the UTC instant of the zone-less order date, so one-day
    # windows are exactly the calendar days of order_date in any session zone.
    dated = lines.join(h, "order_id").withColumn("event_time", as_utc_instant("order_date")) \
        .withColumn("day", F.to_date("order_date")).withWatermark("event_time", lateness)
    # The state holds one row per line of the open days.
    current = latest_by(dated, [F.window("event_time", "1 day"), "day", "order_id", "line_no"], "modified_at", values)
    daily = current.groupBy(F.window(F.window_time("window"), "1 day"), "day") \
        .agg(F.count(F.lit(1)).alias("lines"), F.sum(line_net()).alias("net"))
    result = f"{out}/daily_sales"
    run_until_caught_up(daily.select("day", "lines", "net")
                        .writeStream.format("parquet").outputMode("append").option("path", result),
                        f"{out}/_checkpoint")
    return read_table(spark, result, "day date, lines bigint, net decimal(38,8)")


# Account upserts

def stream_customer_account_upsert(changes: DataFrame, out: str) -> DataFrame:
    """Merge arriving account changes by customer_id, a later modified_at winning."""
    spark = changes.sparkSession
    table = account_table(spark, out)
    run_until_caught_up(changes.writeStream.foreachBatch(lambda batch, _: table.add(batch)), f"{out}/_checkpoint")
    return table.rows()


# Late line alerts

def stream_late_line_alerts(lines: DataFrame, headers: DataFrame, out: str, hours: int = 48) -> DataFrame:
    """One alert for every distinct line arriving over ``hours`` after its order date.

    Each micro-batch commits its alerts under its own number, so a batch that
    is run again replaces them.  Files may bring lines in any order of arrival
    time; repeats of a line, in one file or several, are merged on reading.
    """
    spark = lines.sparkSession
    micros = F.unix_micros(as_utc_instant("modified_at")) - F.unix_micros(as_utc_instant("order_date"))
    log, keys = f"{out}/late_line_alerts", ["order_id", "line_no", "modified_at"]
    dates = _order_dates(headers)

    def alert(batch: DataFrame, epoch: int) -> None:
        seen = batch.select(*keys).distinct()
        late = seen.join(dates, "order_id") \
            .where(micros > F.lit(hours * 3600 * 1_000_000)) \
            .select(*keys, F.floor(micros / F.lit(3600 * 1_000_000)).cast("bigint").alias("delay_hours"))
        commit_batch(late, log, epoch)

    run_until_caught_up(lines.writeStream.foreachBatch(alert), f"{out}/_checkpoint")
    return read_table(spark, log, "order_id bigint, line_no int, modified_at timestamp_ntz, delay_hours bigint") \
        .select(*keys, "delay_hours").distinct()


# Jobs streaming the raw tables in ``root``.

def stream_order_details_ingest_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    return stream_order_details_ingest(extract_stream(spark, root, "order_details"),
                                       t.path("order_headers"), t.products, out or new_run_dir(spark, "stream_lines"))


def stream_hourly_net_sales_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    return stream_hourly_net_sales(extract_stream(spark, root, "order_details"), t.order_headers,
                                   out or new_run_dir(spark, "stream_hourly"))


def stream_customer_running_totals_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    return stream_customer_running_totals(extract_stream(spark, root, "order_headers"),
                                          out or new_run_dir(spark, "stream_customers"))


def stream_windowed_sales_watermark_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    return stream_windowed_sales_watermark(extract_stream(spark, root, "order_details"),
                                           t.order_headers, out or new_run_dir(spark, "stream_daily"))


def stream_customer_account_upsert_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    return stream_customer_account_upsert(extract_stream(spark, root, "customer_accounts"),
                                          out or new_run_dir(spark, "stream_accounts"))


def stream_late_line_alerts_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    return stream_late_line_alerts(extract_stream(spark, root, "order_details"), t.order_headers,
                                   out or new_run_dir(spark, "stream_alerts"))

