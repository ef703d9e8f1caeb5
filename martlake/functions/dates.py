"""Date helpers written so that filters stay pushable to the Parquet scan.

A filter such as ``year(order_date) = 2023`` cannot prune row groups; the
half-open range produced by ``in_year`` can.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def year_bounds(year: int) -> tuple[dt.datetime, dt.datetime]:
    return dt.datetime(year, 1, 1), dt.datetime(year + 1, 1, 1)


def ts_lit(value: dt.datetime | dt.date) -> Column:
    """An exact ``timestamp_ntz`` literal (via text, so no time zone can shift it)."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def in_year(col: str, year: int) -> Column:
    lo, hi = year_bounds(year)
    return (F.col(col) >= ts_lit(lo)) & (F.col(col) < ts_lit(hi))


def calendar_year_diff(later: Column, earlier: Column) -> Column:
    """Year boundaries crossed: 1971-12-31 to 2022-01-01 gives 51."""
    return F.year(later) - F.year(earlier)


def as_utc_instant(col: Column | str) -> Column:
    """The instant at which UTC clocks show this zone-less timestamp.

    Streaming watermarks need a zoned ``timestamp``; a plain cast would read
    the wall time in the session time zone, shifting day windows and
    stretching or shrinking differences across daylight-saving changes.
    """
    c = F.col(col) if isinstance(col, str) else col
    secs = F.date_format(c, "ss.SSSSSS").cast("decimal(8,6)")
    return F.make_timestamp(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), secs, F.lit("UTC"))
