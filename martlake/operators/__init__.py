"""Reusable relational building blocks."""

from martlake.operators.versions import (
    current_accounts, current_headers, current_lines, latest_by, order_totals,
)
from martlake.operators.joins import broadcast_if_small, validity_intervals
from martlake.operators.ranking import rank_desc

__all__ = [
    "broadcast_if_small", "current_accounts", "current_headers", "current_lines",
    "latest_by", "order_totals", "rank_desc", "validity_intervals",
]
