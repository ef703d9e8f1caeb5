"""Edge cases and laws of individual reports on small rows built here."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martlake.functions.money import rounded_mean
from martlake.plans import customers, quality, sales, workforce

STAFF = ("employee_id bigint, first_name string, last_name string, gender string, birth_date date, "
         "hire_date date, department_id bigint, position_id bigint, manager_id bigint, salary decimal(7,2), "
         "allowance decimal(7,2)")


def staff_rows(spark, rows):
    return spark.createDataFrame(rows, STAFF)


def person(i, first, last, manager=None, salary="9500.00", dept=None, born=dt.date(1971, 12, 31)):
    # Made-up employees for the test.
    return (i, first, last, "F", born, dt.date(2010, 5, 1), dept, 1, manager,
            Decimal(salary) if salary is not None else None, None)


def test_payroll_example_and_rounding(spark):
    df = staff_rows(spark, [person(1, "Ann", "Lee"), person(2, "Bo", None, salary=None)])
    rows = {r.employee_id: r for r in workforce.payroll_breakdown(df).collect()}
    assert rows[1].daily == Decimal("413.04") and rows[1].weekly == Decimal("2065.22")
    assert rows[1].annual == Decimal("114000.00")
    assert rows[2].full_name is None and rows[2].daily is None


def test_repeated_staff_rows_count_once(spark):
    df = staff_rows(spark, [person(1, "Ann", "Lee")] * 3)
    assert workforce.payroll_breakdown(df).count() == 1


def test_prefix_ignores_case(spark):
    df = staff_rows(spark, [person(1, "Ann", "Moss"), person(2, "Bo", "mann"), person(3, "Cy", "Ng")])
    a = {r.employee_id for r in workforce.staff_by_last_name_prefix(df, "M").collect()}
    b = {r.employee_id for r in workforce.staff_by_last_name_prefix(df, "m").collect()}
    assert a == b == {1, 2}


def test_named_manager_normalizes_and_rejects_ambiguity(spark):
    decomposed = "René"  # NFD spelling of the accented name
    df = staff_rows(spark, [person(1, decomposed + " ", "DUPONT"), person(2, "X", "Y", manager=1),
                            person(3, "Z", "W", manager=1)])
    got = workforce.direct_reports_of_named_manager(df, "René", "Dupont")
    assert {r.employee_id for r in got.collect()} == {2, 3}
    assert workforce.direct_reports_of_named_manager(df, "Nobody", "Here").count() == 0
    twice = staff_rows(spark, [person(1, "Al", "Bo"), person(4, "al", "BO "), person(2, "X", "Y", manager=1)])
    with pytest.raises(Exception, match="SCALAR_SUBQUERY_TOO_MANY_ROWS"):
        workforce.direct_reports_of_named_manager(twice, "Al", "Bo").collect()


def test_calendar_year_age(spark):
    df = staff_rows(spark, [person(1, "A", "B", born=dt.date(1971, 12, 31)), person(2, "C", "D",
                                                                                     born=dt.date(1972, 1, 1))])
    got = {r.employee_id: r.age_years for r in workforce.staff_over_age(df).collect()}
    assert got == {1: 51}


def test_rounded_mean_half_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("0.05"), 10), (Decimal("-0.05"), 10), (Decimal("1.00"), 3)],
                               "t decimal(10,2), n bigint")
    got = [r[0] for r in df.select(rounded_mean("t", "n", 2)).collect()]
    assert got == [Decimal("0.01"), Decimal("-0.01"), Decimal("0.33")]


LINES = "order_id bigint, line_no int, product_id bigint, quantity int, unit_price decimal(19,4), discount decimal(5,4)"


def test_spread_is_null_when_a_total_is_null(spark):
    from martlake.functions.money import line_gross, line_net
    lines = spark.createDataFrame([(1, 1, 5, 2, Decimal("10"), None), (2, 1, 5, 1, None, None)], LINES) \
        .withColumn("gross", line_gross()).withColumn("net", line_net())
    assert sales.order_value_spread(lines).first()["spread"] is None
    only = lines.where("order_id = 1")
    assert sales.order_value_spread(only).first()["spread"] == Decimal("0.00")


def test_flags_vs_mean(spark):
    from martlake.functions.money import line_net
    lines = spark.createDataFrame([(1, 1, 5, 1, Decimal("10"), None), (2, 1, 5, 1, Decimal("20"), None),
                                   (3, 1, 5, 1, Decimal("30"), None)], LINES).withColumn("net", line_net()) \
        .withColumn("gross", F.col("net"))
    got = {r.order_id: r.flag for r in sales.flag_orders_vs_mean(lines).collect()}
    assert got == {1: 0, 2: 1, 3: 1}


def test_seasonal_share_truncates_and_empty_fails(spark):
    ts = [dt.datetime(2023, 12, 1), dt.datetime(2023, 12, 23), dt.datetime(2023, 12, 24), dt.datetime(2022, 6, 1),
          dt.datetime(2021, 12, 5), dt.datetime(2021, 1, 1), dt.datetime(2021, 1, 2)]
    h = spark.createDataFrame([(t,) for t in ts], "order_date timestamp_ntz")
    r = sales.seasonal_order_share(h).first()
    assert (r.all_orders, r.seasonal_orders, r.pct) == (7, 3, 42)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        sales.seasonal_order_share(h.where("false")).collect()


def far_apart(spark):
    """Accounts 1, 5 and 3,000,000, of which the first has a known person."""
    accounts = spark.createDataFrame([(1, 7), (5, None), (3_000_000, 8), (9_000_000, 7)], "customer_id bigint, person_id bigint")
    return accounts, spark.createDataFrame([(7,)], "person_id bigint")


def test_presence_of_distant_ids_shuffles_blocks_not_ids(spark):
    found = customers.key_range_presence(spark, *far_apart(spark), 1, 3_000_000)
    ranges = re.findall(r"Range \(0, (\d+)", found._jdf.queryExecution().toString())
    assert ranges and max(map(int, ranges)) <= 3000


def test_presence_covers_every_id_of_a_range(spark):
    found = customers.key_range_presence(spark, *far_apart(spark), 1, 3_000_000).cache()
    assert found.count() == found.select("customer_id").distinct().count() == 3_000_000
    assert found.agg(F.min("customer_id"), F.max("customer_id")).first() == (1, 3_000_000)
    assert {tuple(r) for r in found.where("found").collect()} == {(1, True, True), (5, True, False), (3_000_000, True, False)}
    assert found.where("has_person AND NOT found").count() == 0
    assert customers.key_range_presence(spark, *far_apart(spark), 1, 0).count() == 0


def test_missing_ids_are_listed_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(customers, "RANGE_BLOCKS_PER_TASK", 50)
    found = customers.key_range_presence(spark, *far_apart(spark), 1, 3_000_000)
    tasks = found.where("NOT found").groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 2 and max(r["count"] for r in tasks) < 2_000_000


def test_keys_are_dealt_to_tasks_by_their_number(spark):
    keys = spark.range(3 * quality.KEYS_PER_TASK - 1).select(F.col("id").alias("person_id"))
    found = quality.primary_key_violations({"persons": keys}, {"persons": ["person_id"]})
    assert re.search(r"hashpartitioning\(person_id#\d+L?, 3\)", found._jdf.queryExecution().toString())
    assert found.count() == 0


def test_repeated_and_missing_keys_are_counted_over_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(quality, "KEYS_PER_TASK", 2)
    keys = spark.createDataFrame([(1, 1), (1, 1), (1, 2), (None, 1), (None, 1), (3, None)], "order_id bigint, line_no int")
    found = quality.primary_key_violations({"order_details": keys}, {"order_details": ["order_id", "line_no"]}).collect()
    assert {tuple(r)[1:] for r in found} == {("1|1", "duplicate", 2), ("NULL|1", "null", 2), ("3|NULL", "null", 1)}
