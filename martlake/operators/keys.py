"""Dense surrogate keys in a global order, without a single-task window.

A window ordered over the whole table runs in one task.  Instead rows are
range-partitioned on the order columns (equal keys share a partition), each
partition numbers its own rows, and each partition's offset is the number of
rows in the partitions before it: a prefix sum over one small row per
partition.  The result equals ``start + row_number() over (order by ...)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlake.session import ensure_checkpoint_dir


def dense_keys(df: DataFrame, order: Sequence[str], start: int, out: str = "key",
               partitions: int | None = None) -> DataFrame:
    """Add ``out`` = ``start`` + 1, 2, ... following ``order`` (ties in any fixed order)."""
    ensure_checkpoint_dir(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id())
    local = ranged.withColumn("_rn", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    # Fixed once written, so the offsets below are taken from the same numbering.
    local = local.checkpoint()
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a small ordered scan, broadcast back.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).select("_part", "_off")
    return local.join(F.broadcast(offsets), "_part") \
        .withColumn(out, (F.lit(start) + F.col("_off") + F.col("_rn")).cast("bigint")) \
        .drop("_part", "_rn", "_off")
