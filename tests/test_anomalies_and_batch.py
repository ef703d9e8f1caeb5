"""Price anomalies against planted outliers, and the daily batch against its parts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from martlake.plans import loading
from martlake.plans.sql import reference_sql
from martlake.sources.tables import Tables
from tests.compare import differences, duck

PLANTED_HIGH = {10, 123, 257}
PLANTED_LOW = {311}


def _price_tables(spark):
    """Made-up orders for the test: four channel and customer-type groups, list price 100."""
    day = dt.datetime(2023, 1, 1)
    headers, lines = [], []
    for i in range(400):
        headers.append((i, 100 + (i // 2) % 2, day + dt.timedelta(hours=i), i % 2 == 0))
        price = Decimal(100 + (i * 7) % 5 - 2)
        if i in PLANTED_HIGH:
            price = Decimal(500)
        if i in PLANTED_LOW:
            price = Decimal(5)
        product = 1 + i % 3
        if i == 50:
            price = None  # a line without a price is not judged
        if i == 60:
            product, price = 4, Decimal(900)  # no price history for this product
        lines.append((i, 1, product, price))
    lines.append((999, 1, 1, Decimal(700)))  # a line without a header
    h = spark.createDataFrame(headers, "order_id bigint, customer_id bigint, order_date timestamp_ntz, "
                                       "online_order boolean")
    ln = spark.createDataFrame(lines, "order_id bigint, line_no int, product_id bigint, unit_price decimal(19,4)")
    accounts = spark.createDataFrame([(100, 7), (101, None)], "customer_id bigint, store_id bigint")
    ph = spark.createDataFrame([(p, dt.datetime(2022, 1, 1), None, Decimal(100), dt.datetime(2022, 1, 1))
                                for p in (1, 2, 3)],
                               "product_id bigint, start_date timestamp_ntz, end_date timestamp_ntz, "
                               "list_price decimal(19,4), modified_at timestamp_ntz")
    return ln, h, accounts, ph


def test_daily_batch_writes_the_fact_and_counts_its_tables(spark, odd_dir, scratch_dir):
    counts = {r.table_name: r.rows
              for r in loading.daily_sales_batch(spark, Tables(spark, odd_dir), scratch_dir).collect()}
    fact = spark.read.parquet(scratch_dir + "/sales_fact").select(*loading.FACT_COLUMNS)
    assert differences(spark, fact, duck(odd_dir), reference_sql("sales_fact_build")) is None
    for name, rows in counts.items():
        assert spark.read.parquet(f"{scratch_dir}/{name}").count() == rows
    assert counts["sales_fact"] == fact.count() > 0
    monthly = spark.read.parquet(scratch_dir + "/reports/monthly_category_sales")
    assert monthly.agg(F.sum("units")).first()[0] == fact.agg(F.sum("quantity")).first()[0]
