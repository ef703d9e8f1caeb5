"""Jobs that go on from stored state: any split of their input into runs gives the same result."""

from __future__ import annotations

import datetime as dt
import os
import shutil
from martlake.plans.sales import monthly_category_sales_job
from martlake.plans.sql import reference_sql
from martlake.sources.tables import Tables
from martlake.streaming import alerts
from martlake.streaming.jobs import table_stream
from tests.compare import differences, duck


def _deliver(spark, root: str, name: str, column: str, inbox: str, files: int) -> list[str]:
    """The rows of a table in order of arrival, dealt out over files that are not in the inbox yet."""
    rows = spark.read.parquet(f"{root}/{name}.parquet").toPandas().sort_values(column, kind="stable")
    os.makedirs(inbox)
    waiting, size = [], -(-len(rows) // files)
    for i in range(files):
        path = f"{inbox}-{i:03d}.parquet"
        spark.createDataFrame(rows.iloc[i * size:(i + 1) * size], Tables(spark, root).__getattr__(name).schema) \
            .coalesce(1).write.parquet(path + ".d")
        part = next(f for f in os.listdir(path + ".d") if f.startswith("part-"))
        shutil.copyfile(f"{path}.d/{part}", path)
        waiting.append(path)
    return waiting


def test_alerts_across_restarts(spark, odd_dir, scratch_dir):
    lines = _deliver(spark, odd_dir, "order_details", "modified_at", f"{scratch_dir}/lines", 4)
    headers = _deliver(spark, odd_dir, "order_headers", "loaded_at", f"{scratch_dir}/headers", 4)
    for both in zip(lines, headers):
        for path in both:
            folder = "lines" if "/lines-" in path else "headers"
            shutil.copyfile(path, f"{scratch_dir}/{folder}/{os.path.basename(path)}")
        found = alerts.stream_lines_without_header(
            table_stream(spark, f"{scratch_dir}/lines", "order_details"),
            table_stream(spark, f"{scratch_dir}/headers", "order_headers"), f"{scratch_dir}/out")
    assert differences(spark, found, duck(odd_dir), reference_sql("stream_lines_without_header")) is None


def test_rewards_across_restarts(spark, odd_dir, scratch_dir):
    for path in _deliver(spark, odd_dir, "loyalty_orders", "ordered_at", f"{scratch_dir}/orders", 3):
        shutil.copyfile(path, f"{scratch_dir}/orders/{os.path.basename(path)}")
        found = alerts.stream_loyalty_rewards(table_stream(spark, f"{scratch_dir}/orders", "loyalty_orders"), f"{scratch_dir}/out")
    assert differences(spark, found, duck(odd_dir), reference_sql("stream_loyalty_rewards")) is None
