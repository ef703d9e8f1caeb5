"""Name and contact normalization.

``full_name`` keeps SQL's rule that concatenating a NULL gives NULL.  Unicode
NFC has no Spark built-in, so it is a vectorized (Arrow) pandas UDF; it is the
only Python step and runs inside the tasks that already hold the rows.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def full_name(first: Column | str = "first_name", last: Column | str = "last_name",
              sep: str = " ") -> Column:
    a = F.col(first) if isinstance(first, str) else first
    b = F.col(last) if isinstance(last, str) else last
    return F.concat(a, F.lit(sep), b)


def _make_nfc():
    # Built inside a factory so the function is shipped to executors by value
    # and workers need not import this package.
    def nfc_series(values: pd.Series) -> pd.Series:
        return values.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)
    return nfc_series


nfc = F.pandas_udf(_make_nfc(), T.StringType())
nfc.__doc__ = "Unicode NFC normalization of a string column (NULL stays NULL)."


def fold_name(col: Column | str) -> Column:
    """NFC, lower-cased, trailing spaces removed: how names are matched."""
    c = F.col(col) if isinstance(col, str) else col
    return F.rtrim(F.lower(nfc(c)))


def normalized_email(col: Column | str = "email") -> Column:
    """Without white space around it, NFC and lower-cased e-mail; empty becomes NULL so it never links."""
    c = F.col(col) if isinstance(col, str) else col
    norm = F.lower(nfc(F.regexp_replace(c, r"(?U)^\s+|\s+$", "")))
    return F.when(norm == "", F.lit(None)).otherwise(norm)


def normalized_phone(col: Column | str = "phone") -> Column:
    """Digits only, a leading 1 dropped when 11 digits remain; under 7 digits gives NULL."""
    c = F.col(col) if isinstance(col, str) else col
    digits = F.regexp_replace(c, r"[^0-9]", "")
    digits = F.when((F.length(digits) == 11) & digits.startswith("1"), F.substring(digits, 2, 10)) \
        .otherwise(digits)
    return F.when(F.length(digits) >= 7, digits)
