"""Join helpers: size-checked broadcast and as-of validity intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def _fixed_width(kind: T.DataType) -> int | None:
    """Bytes of a value whose type alone decides its size, else None."""
    if isinstance(kind, T.StructType):
        parts = [_fixed_width(f.dataType) for f in kind.fields]
        return None if None in parts else sum(parts)
    if isinstance(kind, (T.StringType, T.BinaryType, T.ArrayType, T.MapType, T.VariantType)):
        return None
    return 16 if isinstance(kind, T.DecimalType) else 8


def _row_bytes(df: DataFrame) -> F.Column | None:
    """Bytes a row holds: 8 per fixed-width value, 16 per decimal, strings by their UTF-8 length.

    Arrays count by their length.  None for rows with other nested values of
    varying size, which is not bounded here.
    """
    parts = []
    for f in df.schema.fields:
        c = F.col("`" + f.name.replace("`", "``") + "`")
        if isinstance(f.dataType, (T.StringType, T.BinaryType)):
            parts.append(F.coalesce(F.octet_length(c), F.lit(0)) + F.lit(8))
        elif isinstance(f.dataType, T.ArrayType) and _fixed_width(f.dataType.elementType):
            parts.append(F.greatest(F.size(c), F.lit(0)) * _fixed_width(f.dataType.elementType) + 8)
        elif _fixed_width(f.dataType):
            parts.append(F.lit(_fixed_width(f.dataType)))
        else:
            return None
    total = F.lit(0)
    for p in parts:
        total = total + p
    return total.cast("bigint")


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                       max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only if it has at most ``max_rows`` rows and ``max_bytes`` bytes.

    One bounded job (it stops after ``max_rows + 1`` rows) counts the rows and
    sums their exact width, so the broadcast side has a measured size, not an
    estimate.  Beyond either bound the side is left to the planner, which
    picks a shuffle join (with AQE splitting skewed keys).
    """
    width = _row_bytes(df)
    if width is None:
        return df
    n, size = df.limit(max_rows + 1).agg(F.count(F.lit(1)), F.sum(width)).first()
    return F.broadcast(df) if n <= max_rows and (size or 0) <= max_bytes else df


def validity_intervals(df: DataFrame, keys: Sequence[str], start: str,
                       value_columns: Sequence[str], open_start: bool = False) -> DataFrame:
    """Turn dated versions into disjoint half-open intervals ``[valid_from, valid_to)``.

    ``df`` must have one row per (keys, start).  ``valid_to`` is the next
    start of the same key, NULL for the last.  With ``open_start`` the first
    interval of every key also covers all earlier times (``valid_from`` NULL
    stands for minus infinity).  Joining facts to these intervals on the keys
    plus ``valid_from <= t < valid_to`` finds exactly one version per fact,
    so an as-of lookup never fans out.
    """
    w = Window.partitionBy(*keys).orderBy(F.col("valid_from"))
    out = df.select(*keys, F.col(start).alias("valid_from"), *value_columns) \
        .withColumn("valid_to", F.lead("valid_from").over(w))
    if open_start:
        out = out.withColumn("valid_from", F.when(F.row_number().over(w) == 1, F.lit(None))
                             .otherwise(F.col("valid_from")))
    return out


def in_interval(t: F.Column, valid_from: F.Column, valid_to: F.Column) -> F.Column:
    return (valid_from.isNull() | (valid_from <= t)) & (valid_to.isNull() | (t < valid_to))
