"""Ranking with SQL ``RANK`` semantics: ties share a rank and gaps follow."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_desc(df: DataFrame, partition: Sequence[str], value: str, name: str = "rank") -> DataFrame:
    """Add ``name`` = 1 + number of rows in the partition with a strictly greater value."""
    w = Window.partitionBy(*partition).orderBy(F.col(value).desc())
    return df.withColumn(name, F.rank().over(w).cast("int"))
