"""Load jobs: re-runs, resumed runs and all-or-nothing catalog changes."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martlake.plans import loading
from martlake.sources.store import read_table, write_table
from martlake.sources.tables import Tables


def same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ingest_rerun_is_idempotent(spark, odd_dir, scratch_dir):
    t = Tables(spark, odd_dir)
    first = loading.ingest_order_details(t.order_details, t.order_headers, t.products, scratch_dir)
    rows = first.collect()
    again = loading.ingest_order_details(t.order_details, t.order_headers, t.products, scratch_dir)
    assert again.count() == len(rows)
    assert same_rows(again, spark.createDataFrame(rows, again.schema))


def test_ingest_and_quarantine_partition_current_lines(spark, odd_dir, scratch_dir):
    t = Tables(spark, odd_dir)
    ok = loading.ingest_order_details(t.order_details, t.order_headers, t.products, scratch_dir)
    bad = loading.quarantine_order_details(t.order_details, t.order_headers, t.products, scratch_dir + "/q")
    current = t.order_details.select("order_id", "line_no").distinct().count()
    assert ok.count() + bad.count() == current
    assert ok.join(bad, ["order_id", "line_no"]).count() == 0


def test_incremental_load_resumes_after_stop(spark, odd_dir, scratch_dir):
    t = Tables(spark, odd_dir)
    partial = loading.incremental_order_details_load(t.order_details, t.order_headers, t.products, scratch_dir,
                                                     stop_after=5)
    assert partial.count() > 0
    resumed = loading.incremental_order_details_load(t.order_details, t.order_headers, t.products, scratch_dir)
    whole = loading.ingest_order_details(t.order_details, t.order_headers, t.products, scratch_dir + "/whole")
    assert same_rows(resumed, whole)


def test_upsert_order_and_repeats_do_not_matter(spark, odd_dir, scratch_dir):
    accounts = Tables(spark, odd_dir).customer_accounts
    # Three batches cut by a hash of the whole row, so each holds versions of many customers.
    h = F.pmod(F.hash(*accounts.columns), F.lit(3))
    batches = [accounts.where(h == i) for i in range(3)]
    a = loading.upsert_customer_accounts(spark, batches, scratch_dir + "/a")
    b = loading.upsert_customer_accounts(spark, list(reversed(batches)) + batches[:1], scratch_dir + "/b")
    assert a.count() == accounts.select("customer_id").distinct().count()
    assert same_rows(a, b)


def test_workforce_rejects_have_reasons(spark, odd_dir, scratch_dir):
    t = Tables(spark, odd_dir)
    accepted = loading.load_workforce_tables(t.departments, t.positions, t.staff, scratch_dir)
    rejected = spark.read.parquet(scratch_dir + "/staff_rejected")
    assert rejected.where(F.col("reason").isNull()).count() == 0
    assert accepted.count() + rejected.count() == t.staff.distinct().count()


def test_sales_fact_partitions_by_month(spark, odd_dir, scratch_dir):
    t = Tables(spark, odd_dir)
    h = loading.ingest_order_headers(t.order_headers, t.customer_accounts, t.companies, scratch_dir)
    lines = loading.ingest_order_details(t.order_details, t.order_headers, t.products, scratch_dir)
    fact = loading.write_sales_fact(loading.sales_fact(lines, h, t.customer_accounts, t.products,
                                                       t.product_subcategories), scratch_dir)
    parts = [d for d in os.listdir(scratch_dir + "/sales_fact") if d.startswith("order_year=")]
    assert parts and fact.select("order_id", "line_no").distinct().count() == fact.count()


def test_append_catalog_all_or_nothing(spark, odd_dir, scratch_dir):
    t = Tables(spark, odd_dir)
    cats, subs = t.product_categories, t.product_subcategories
    existing = cats.orderBy("category_id").first()["name"]
    now = dt.datetime(2025, 1, 1)
    with pytest.raises(ValueError):
        loading.append_catalog_entries(cats, subs, [("Brand New", "Fresh"), (existing.upper() + "  ", "X")], now,
                                       scratch_dir)
    assert loading.current_catalog(spark, scratch_dir) is None
    with pytest.raises(ValueError):
        loading.append_catalog_entries(cats, subs, [("   ", "Fresh")], now, scratch_dir)
    added = loading.append_catalog_entries(cats, subs, [("Zeta", "B"), ("Alpha", "C"), ("Alpha", "A")], now,
                                           scratch_dir).orderBy("subcategory_id").collect()
    max_cat = cats.agg(F.max("category_id")).first()[0]
    max_sub = subs.agg(F.max("subcategory_id")).first()[0]
    assert [(r.category, r.subcategory) for r in added] == [("Alpha", "A"), ("Alpha", "C"), ("Zeta", "B")]
    assert [r.subcategory_id for r in added] == [max_sub + 1, max_sub + 2, max_sub + 3]
    assert {r.category: r.category_id for r in added} == {"Alpha": max_cat + 1, "Zeta": max_cat + 2}
    new_cats, new_subs = loading.current_catalog(spark, scratch_dir)
    assert new_cats.count() == cats.count() + 2 and new_subs.count() == subs.count() + 3


def test_append_catalog_stamps_current_time_by_default(spark, odd_dir, scratch_dir):
    t = Tables(spark, odd_dir)
    before = dt.datetime.now()
    added = loading.append_catalog_entries(t.product_categories, t.product_subcategories,
                                           [("Stamped", "Now")], None, scratch_dir).collect()
    assert len(added) == 1 and before <= added[0].modified_at <= dt.datetime.now()


def test_upsert_by_arrival_year_matches_latest_versions(spark, odd_dir, scratch_dir):
    accounts = Tables(spark, odd_dir).customer_accounts
    batches = loading.account_arrival_batches(accounts)
    assert sum(b.count() for b in batches) == accounts.count()
    merged = loading.upsert_customer_accounts(spark, batches, scratch_dir)
    latest = accounts.groupBy("customer_id").agg(F.max("modified_at").alias("modified_at")) \
        .join(accounts, ["customer_id", "modified_at"]).distinct()
    assert same_rows(merged, latest.select(*merged.columns))


def _grown_input(spark):
    """Made-up orders, lines and products: (headers, later headers, lines, later lines, products)."""
    line = "order_id bigint, line_no int, product_id bigint, quantity int, unit_price decimal(19,4), " \
           "discount decimal(5,4), carrier_tracking_number string, modified_at timestamp_ntz"
    day = lambda m, d: dt.datetime(2024, m, d)
    price = Decimal("10.0000")
    first = [(1, 1, 7, 1, price, None, None, day(1, 5)), (2, 1, 7, 1, price, None, None, day(1, 10))]
    later = first + [(1, 1, 7, 5, price, None, None, day(2, 3)), (1, 2, 7, 1, price, None, None, day(1, 20))]
    ids = lambda *n: spark.createDataFrame([(i,) for i in n], "order_id bigint")
    return ids(1), ids(1, 2), spark.createDataFrame(first, line), spark.createDataFrame(later, line), \
        spark.createDataFrame([(7,)], "product_id bigint")


def test_loads_on_grown_input_leave_no_old_rows(spark, scratch_dir):
    headers, more_headers, lines, more_lines, products = _grown_input(spark)
    loading.ingest_order_details(lines, headers, products, scratch_dir)
    assert spark.read.parquet(scratch_dir + "/order_details_quarantine").count() == 1
    whole = loading.ingest_order_details(more_lines, more_headers, products, scratch_dir)
    assert sorted((r.order_id, r.line_no, r.quantity) for r in whole.collect()) == [(1, 1, 5), (1, 2, 1), (2, 1, 1)]
    assert read_table(spark, scratch_dir + "/order_details_quarantine") is None


def test_incremental_load_continues_within_a_month(spark, scratch_dir):
    headers, more_headers, lines, more_lines, products = _grown_input(spark)
    loading.incremental_order_details_load(lines, headers, products, scratch_dir)
    grown = loading.incremental_order_details_load(more_lines, more_headers, products, scratch_dir)
    assert sorted((r.order_id, r.line_no, r.quantity) for r in grown.collect()) == [(1, 1, 5), (1, 2, 1), (2, 1, 1)]


def test_upserts_of_separate_calls_add_up(spark, odd_dir, scratch_dir):
    accounts = Tables(spark, odd_dir).customer_accounts
    odd, even = accounts.where("customer_id % 2 = 1"), accounts.where("customer_id % 2 = 0")
    loading.upsert_customer_accounts(spark, [odd], scratch_dir)
    merged = loading.upsert_customer_accounts(spark, [even], scratch_dir)
    assert merged.count() == odd.unionByName(even).select("customer_id").distinct().count()


def test_catalog_appends_return_their_own_rows(spark, odd_dir, scratch_dir):
    t, now = Tables(spark, odd_dir), dt.datetime(2025, 1, 1)
    loading.append_catalog_entries(t.product_categories, t.product_subcategories, [("One", "A")], now, scratch_dir)
    second = loading.append_catalog_entries(*loading.current_catalog(spark, scratch_dir), [("Two", "B")], now, scratch_dir)
    assert [r.subcategory for r in second.collect()] == ["B"]
    assert loading.current_catalog(spark, scratch_dir)[0].where("name IN ('One', 'Two')").count() == 2


def test_stopped_job_goes_on_in_its_folder(spark, odd_dir, scratch_dir):
    t, out = Tables(spark, odd_dir), scratch_dir + "/job"
    loading.incremental_order_details_load(t.order_details, t.order_headers, t.products, out, stop_after=3)
    resumed = loading.incremental_order_details_load_job(spark, odd_dir, out)
    assert len(os.listdir(out + "/order_details_log/entries")) > 3
    assert same_rows(resumed, loading.ingest_order_details_job(spark, odd_dir))


def test_pay_that_needs_more_digits_is_rejected(spark, odd_dir, scratch_dir):
    t = Tables(spark, odd_dir)
    ids = [r[0] for r in t.staff.where("salary IS NOT NULL").groupBy("employee_id").count().where("count = 1")
           .orderBy("employee_id").limit(2).collect()]
    salary = F.when(F.col("employee_id") == ids[0], F.lit("100000.00")).when(F.col("employee_id") == ids[1], F.lit("10.001")) \
        .otherwise(F.col("salary").cast("string")).cast("decimal(12,3)")
    staff = loading.load_workforce_tables(t.departments, t.positions, t.staff.withColumn("salary", salary), scratch_dir)
    assert staff.schema["salary"].dataType.simpleString() == "decimal(7,2)"
    rejected = spark.read.parquet(scratch_dir + "/staff_rejected").where("reason = 'pay_out_of_range'")
    assert {r.employee_id for r in rejected.collect()} == set(ids)


def test_sales_fact_does_not_shuffle_lines_by_customer(spark, odd_dir):
    t = Tables(spark, odd_dir)
    lines = t.order_details.withColumn("net", F.lit(0))
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fact = loading.sales_fact(lines, t.order_headers, t.customer_accounts, t.products, t.product_subcategories)
        plan = fact._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    # Below an exchange on the customer there is no scan of lines.
    rows = plan.splitlines()
    depth = lambda row: len(row) - len(row.lstrip(" :+-"))
    for i, row in enumerate(rows):
        if "hashpartitioning(customer_id" in row:
            below = []
            for other in rows[i + 1:]:
                if depth(other) <= depth(row):
                    break
                below.append(other)
            assert not any("line_no" in r for r in below)
    assert "hashpartitioning(customer_id" in plan


def test_loads_stage_parquet_instead_of_checkpoints(spark, sf0001, scratch_dir, monkeypatch):
    def refuse(*_):
        raise AssertionError("a checkpoint holds whole rows without compression")

    t = Tables(spark, sf0001)
    monkeypatch.setattr(type(t.products), "checkpoint", refuse)
    headers = loading.ingest_order_headers(t.order_headers, t.customer_accounts, t.companies, scratch_dir)
    lines = loading.ingest_order_details(t.order_details, t.order_headers, t.products, scratch_dir)
    assert headers.count() > 0 and lines.count() > 0


def test_derived_columns_follow_the_shuffle(spark, scratch_dir):
    rows = spark.range(20).select("id", (F.col("id") % 3).alias("part"))
    write_table(rows, f"{scratch_dir}/t", ["part"], whole=True, derived={"double": F.col("id") * 2})
    found = read_table(spark, f"{scratch_dir}/t")
    assert found.count() == 20 and found.where("double = 2 * id AND part = id % 3").count() == 20
