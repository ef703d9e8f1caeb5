"""Keyed tables: merging, concurrent writers and few pieces; jobs whose result is empty."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from martlake.plans import loading
from martlake.sources.catalog import register_extract
from martlake.sources.store import KeyedTable, read_table, write_table
from martlake.sources.tables import SCHEMAS
from martlake.streaming import jobs as streaming

SCHEMA = "k bigint, v string, t int"


def _table(spark, path: str) -> KeyedTable:
    return KeyedTable(spark, path, spark.createDataFrame([], SCHEMA).schema, ["k"], "t")


def test_batches_merge_in_any_order_and_into_few_pieces(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(KeyedTable, "WIDTH", 3)
    table = _table(spark, scratch_dir)
    assert table.rows().count() == 0 and table.newest() is None
    batches = [[(k, f"{k}-{t}", t) for k in range(t % 3, 9, 2)] for t in (5, 1, 8, 3, 0, 7, 2, 6, 4, 1, 8, 5, 3)]
    for batch in batches:
        table.add(spark.createDataFrame(batch, SCHEMA))
    want = {}
    for k, v, t in (row for batch in batches for row in batch):
        want[k] = max(want.get(k, (-1, "")), (t, v))
    assert {r.k: (r.t, r.v) for r in table.rows().collect()} == want and table.newest() == 8
    assert len(table.pieces()) <= 5  # thirteen batches: one piece of nine, one of three, one alone


def test_two_writers_lose_no_batch(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(KeyedTable, "WIDTH", 2)

    def write(first: int) -> None:
        for i in range(6):
            _table(spark, scratch_dir).add(spark.createDataFrame([(first + i, "x", 0)], SCHEMA))

    with ThreadPoolExecutor(2) as pool:
        list(pool.map(write, (0, 100)))
    assert {r.k for r in _table(spark, scratch_dir).rows().collect()} == {*range(6), *range(100, 106)}


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory) -> str:
    """An extract whose tables have no rows."""
    root = str(tmp_path_factory.mktemp("empty"))
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{root}/{name}.parquet")
    return root


def test_daily_batch_on_empty_tables_counts_nothing(spark, empty_dir, scratch_dir):
    rows = loading.daily_sales_batch_job(spark, empty_dir, scratch_dir).collect()
    assert len(rows) == 7 and {r.rows for r in rows} == {0}


def test_streams_without_rows(spark, empty_dir, scratch_dir):
    headers = spark.read.schema(SCHEMAS["order_headers"]).parquet(f"{empty_dir}/order_headers.parquet")
    products = spark.read.schema(SCHEMAS["products"]).parquet(f"{empty_dir}/products.parquet")
    stream = lambda name: streaming.table_stream(spark, f"{empty_dir}/{name}.parquet", name)
    assert streaming.stream_hourly_net_sales(stream("order_details"), headers, f"{scratch_dir}/a").count() == 0
    assert streaming.stream_customer_running_totals(stream("order_headers"), f"{scratch_dir}/b").count() == 0
    assert streaming.stream_customer_account_upsert(stream("customer_accounts"), f"{scratch_dir}/c").count() == 0
    assert streaming.stream_late_line_alerts(stream("order_details"), headers, f"{scratch_dir}/d").count() == 0
    assert streaming.stream_windowed_sales_watermark(stream("order_details"), headers, f"{scratch_dir}/e").count() == 0
    assert streaming.stream_order_details_ingest(stream("order_details"), f"{empty_dir}/order_headers.parquet", products,
                                                 f"{scratch_dir}/f").count() == 0


def test_no_alert_where_no_line_is_late(spark, odd_dir, scratch_dir):
    headers = spark.read.schema(SCHEMAS["order_headers"]).parquet(f"{odd_dir}/order_headers.parquet")
    lines = streaming.extract_stream(spark, odd_dir, "order_details")
    assert streaming.stream_late_line_alerts(lines, headers, scratch_dir, hours=10**6).count() == 0


def test_a_partitioned_table_without_rows_can_be_read(spark, scratch_dir):
    write_table(spark.createDataFrame([], SCHEMA), f"{scratch_dir}/t", ["k"])
    found = read_table(spark, f"{scratch_dir}/t", SCHEMA)
    assert found.count() == 0 and set(found.columns) == {"k", "v", "t"}


def test_registering_a_missing_table_is_an_error(spark, empty_dir):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        register_extract(spark, f"{empty_dir}/nowhere", "missing_extract", ["staff"])
