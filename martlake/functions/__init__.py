"""Column expressions shared by the reports."""

from martlake.functions.dates import calendar_year_diff, in_year, year_bounds
from martlake.functions.money import cents, line_gross, line_net
from martlake.functions.text import fold_name, full_name, nfc, normalized_email, normalized_phone

__all__ = [
    "calendar_year_diff", "cents", "fold_name", "full_name", "in_year", "line_gross", "line_net",
    "nfc", "normalized_email", "normalized_phone", "year_bounds",
]
