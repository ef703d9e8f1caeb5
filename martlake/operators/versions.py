"""Reduce versioned raw rows to their current state.

The raw extract carries exact repeats and later versions of the same key
(order revisions, line corrections, account changes).  ``latest_by`` keeps,
per key, the values of the row with the greatest version column.  It is a
grouped aggregate (``max_by`` per column), so Spark combines repeats map-side
before the shuffle: a key whose copies make up a large share of the input is
collapsed in every task before it is exchanged, instead of landing whole in
one reducer as a window would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.functions.money import line_gross, line_net

LINE_COLUMNS = ("product_id", "quantity", "unit_price", "discount")
HEADER_COLUMNS = ("order_date", "due_date", "ship_date", "status", "online_order", "customer_id",
                  "salesperson_id", "shipper_id", "subtotal", "tax_amt", "freight", "loaded_at")


def latest_by(df: DataFrame, keys: Sequence[str | Column], version: str, columns: Sequence[str],
              keep_version: bool = True) -> DataFrame:
    """One row per key holding the columns of the row with the largest ``version``.

    Rows tied on (key, version) must be copies, so every ``max_by`` picks the
    same logical row.
    """
    aggs = [F.max_by(F.col(c), F.col(version)).alias(c) for c in columns if c != version]
    if keep_version:
        aggs.append(F.max(version).alias(version))
    return df.groupBy(*keys).agg(*aggs)


def current_lines(order_details: DataFrame, columns: Sequence[str] = LINE_COLUMNS,
                  with_values: bool = True) -> DataFrame:
    """Current order lines: per (order_id, line_no) the latest ``modified_at`` version.

    With ``with_values`` the line ``gross`` (decimal(30,4)) and ``net``
    (decimal(38,8), NULL discount as 0) are added.
    """
    cur = latest_by(order_details, ["order_id", "line_no"], "modified_at", columns)
    if with_values and {"unit_price", "quantity", "discount"} <= set(columns):
        cur = cur.withColumn("gross", line_gross()).withColumn("net", line_net())
    return cur


def current_headers(order_headers: DataFrame, columns: Sequence[str] = HEADER_COLUMNS) -> DataFrame:
    """Current order headers: per order_id the row with the highest revision."""
    return latest_by(order_headers, ["order_id"], "revision", columns)


def current_accounts(customer_accounts: DataFrame,
                     columns: Sequence[str] = ("person_id", "store_id", "account_number",
                                               "territory_id")) -> DataFrame:
    """Current customer accounts: per customer_id the latest ``modified_at`` version."""
    return latest_by(customer_accounts, ["customer_id"], "modified_at", columns)


def order_totals(lines: DataFrame) -> DataFrame:
    """Per order: summed net and gross (NULLs skipped), quantity and line count."""
    return lines.groupBy("order_id").agg(
        F.sum("net").alias("net"),
        F.sum("gross").alias("gross"),
        F.sum("quantity").alias("quantity"),
        F.count(F.lit(1)).alias("lines"),
    )
