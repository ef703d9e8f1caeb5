"""Column profiles against plain counts, and customers of any period against exact ones."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from martlake.operators.versions import current_headers
from martlake.plans import approx
from martlake.sources.tables import Tables


def _profile(rows: list[tuple], at: int) -> tuple:
    values = [r[at] for r in rows]
    known = Counter(v for v in values if v is not None)
    blanks = sum(isinstance(v, str) and not v.strip(" ") for v in values)
    return len(rows), values.count(None), blanks, len(known), max(known.values(), default=0)


def test_customers_of_any_period(spark, sf01):
    headers = current_headers(Tables(spark, sf01).order_headers, ["order_date", "customer_id"])
    seen = headers.select(F.to_date("order_date").alias("d"), "customer_id").distinct().toPandas()
    found = approx.distinct_customers_any_period_job(spark, sf01).collect()
    assert len(found) == 1176
    first = dt.date(2021, 1, 1)
    odd = [(first, first), (dt.date(2022, 1, 15), dt.date(2022, 3, 2)), (dt.date(2021, 5, 31), dt.date(2021, 6, 1)),
           (dt.date(1999, 1, 1), dt.date(1999, 2, 1))]
    periods = spark.createDataFrame(odd, "first_day date, last_day date")
    found += approx.distinct_customers_any_period(approx.daily_customer_sketches(headers), periods).collect()
    for r in found:
        exact = seen.loc[(seen["d"] >= r.first_day) & (seen["d"] <= r.last_day), "customer_id"].nunique()
        assert abs(r.customers_est - exact) <= (0.05 * exact if exact >= 100 else 0), r
