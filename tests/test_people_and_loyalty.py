"""Survey texts, mistyped addresses and loyalty reports on made-up rows and on held-out orders."""

from __future__ import annotations

import datetime as dt
import decimal
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from martlake.plans import loyalty, people
from tests.compare import differences, duck

EMPTY = (None,) * 9


def _survey(inner: str) -> str:
    return f"<IndividualSurvey>{inner}</IndividualSurvey>"


# Survey texts made up for the test, and the answers they hold.
SURVEYS = [
    (_survey("<Notes>a &lt;b&gt; &amp; &#233;\n  </Notes><TotalPurchaseYTD>-12.5</TotalPurchaseYTD>"
             "<DateFirstPurchase>2021-02-28Z</DateFirstPurchase><YearlyIncome>25000-200000</YearlyIncome>"
             "<Occupation>Skilled Manual</Occupation><TotalChildren>3</TotalChildren><HomeOwnerFlag>1</HomeOwnerFlag>"
             "<CommuteDistance>12 Miles</CommuteDistance>"),
     (decimal.Decimal("-12.5000"), dt.date(2021, 2, 28), 25000, 200000, "Skilled Manual", 3, True, 12, "a <b> & é\n  ")),
    (_survey("<DateFirstPurchase>2021-02-30Z</DateFirstPurchase><TotalPurchaseYTD>much</TotalPurchaseYTD>"
             "<YearlyIncome>25000</YearlyIncome><TotalChildren>99999999999</TotalChildren><HomeOwnerFlag>2</HomeOwnerFlag>"
             "<CommuteDistance>5</CommuteDistance><Occupation>x</Occupation><Occupation>y</Occupation>"),
     (None, None, None, None, "x", None, None, None, None)),
    (_survey("<Occupation><![CDATA[a<b]]></Occupation><!-- said --><HomeOwnerFlag>0</HomeOwnerFlag>"),
     (None, None, None, None, "a<b", None, False, None, None)),
    ('<?xml version="1.0"?>' + _survey("<TotalChildren>0</TotalChildren>") + "\n", (None,) * 5 + (0, None, None, None)),
    (_survey(""), EMPTY), ("", EMPTY), ("hello", EMPTY), (_survey("<Occupation>x"), EMPTY),
    (_survey("<Occupation>x</Occupation>") + "more", EMPTY), (_survey("<Occupation>x</Occupation>") * 2, EMPTY),
    (_survey("<Occupation>a & b</Occupation>"), EMPTY), (_survey("<Notes>n</Notes><Occupation>x</Notes>"), EMPTY),
    ("<Other><Occupation>x</Occupation></Other>", EMPTY), (_survey("<Occupation>&unknown;</Occupation>"), EMPTY),
]


def test_survey_answers(spark):
    rows = [(i, text) for i, (text, _) in enumerate(SURVEYS)] + [(99, None)]
    found = people.person_survey_extract(spark.createDataFrame(rows, "person_id bigint, demographics string")).collect()
    assert {r.person_id: tuple(r)[1:] for r in found} == {i: want for i, (_, want) in enumerate(SURVEYS)}


def _one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_mistyped_addresses_equal_all_pairs_compared(spark):
    rng = random.Random(2)
    emails = ["".join(rng.choice("abé😀") for _ in range(rng.randrange(1, 5))) for _ in range(150)]
    emails += [" Ann@Example.com ", "an@example.com", "ann@example.com", "nan@example.com", None, "", "  "]
    rows = list(enumerate(emails))
    found = people.misspelled_person_matches(spark.createDataFrame(rows, "person_id bigint, email string")).collect()
    clean = {i: e.strip().lower() for i, e in rows if e and e.strip()}
    want = {(a, b, clean[a], clean[b]) for a in clean for b in clean if a < b and _one_edit(clean[a], clean[b])}
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_mistyped_addresses_broadcast_no_list_of_forms(spark):
    persons = spark.createDataFrame([(1, "ann@example.com"), (2, "an@example.com")], "person_id bigint, email string")
    found = people.misspelled_person_matches(persons)
    # The forms are many times larger than the planner takes them for: joins must start from measured tables.
    assert "Generate" not in found._jdf.queryExecution().toString()
    assert [tuple(r)[:2] for r in found.collect()] == [(1, 2)]


def test_sprees_end_after_exactly_the_gap(spark):
    start, gap = dt.datetime(2023, 1, 1, 5), dt.timedelta(days=14)
    tick = dt.timedelta(microseconds=1)
    times = [start, start + gap, start + 2 * gap + tick, start + 3 * gap + tick]
    rows = [(i, 7, t, None) for i, t in enumerate(times)] + [(0, 7, start, None), (9, 8, start, decimal.Decimal(3))]
    orders = spark.createDataFrame(rows, "loyalty_order_id bigint, customer_id bigint, ordered_at timestamp_ntz, amount decimal(19,4)")
    found = {(r.customer_id, r.started_at, r.ended_at, r.orders, r.amount) for r in loyalty.loyalty_buying_sprees(orders).collect()}
    assert found == {(7, times[0], times[1], 2, 0), (7, times[2], times[3], 2, 0), (8, start, start, 1, 3)}


def test_sprees_on_whole_tables(spark, sf001):
    from martlake.plans.sql import reference_sql

    assert differences(spark, loyalty.loyalty_buying_sprees_job(spark, sf001), duck(sf001),
                       reference_sql("loyalty_buying_sprees")) is None


@pytest.mark.parametrize("year,month", [(2024, 7), (2023, 7)])
def test_expected_orders_on_the_half_year_held_out(spark, sf01, year, month):
    orders = spark.read.parquet(f"{sf01}/loyalty_orders.parquet").distinct()
    day = dt.date(year, month, 1)
    end = day + dt.timedelta(days=184)
    actual = orders.where((F.col("ordered_at") >= F.lit(day)) & (F.col("ordered_at") < F.lit(end))) \
        .groupBy("customer_id").agg(F.count(F.lit(1)).alias("actual"))
    rows = loyalty.active_loyalty_customers(orders, day).join(actual, "customer_id", "left").fillna(0, ["actual"]) \
        .join(loyalty.buying_history(orders, day).select("customer_id", "age"), "customer_id").toPandas()
    plain = (rows["past_orders"] - 1) / rows["age"] * 184
    error, plain_error = (rows["expected_orders"] - rows["actual"]).abs().mean(), (plain - rows["actual"]).abs().mean()
    rank, did = rows["chance_active"].rank().to_numpy(), rows["actual"].to_numpy() > 0
    better = (rank[did].sum() - did.sum() * (did.sum() + 1) / 2) / (did.sum() * (~did).sum())
    assert len(rows) > 500 and error <= 0.85 * plain_error and better >= 0.8, (error / plain_error, better)
    assert rows["chance_active"].between(0, 1).all() and np.isfinite(rows["expected_orders"]).all()
