"""Carry the last known value forward along an ordered key, distributed.

An unpartitioned window would sort every row in one task.  Instead keys are
cut into blocks of ``block_size`` consecutive values: each block carries
values forward on its own (a window partitioned by block), and the value
entering each block comes from a prefix scan over one summary row per block,
which is small enough for one task.  The result equals a single left-to-right
scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlake.session import ensure_checkpoint_dir

DEFAULT_BLOCK = 65536


def carry_forward(df: DataFrame, key: str, value: str, known: str, out: str = "carried",
                  block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``out`` = ``value`` of the last row (by ``key``, inclusive) where ``known`` is true.

    ``value`` may itself be NULL on known rows; that NULL is carried too.
    Rows before the first known row get NULL.
    """
    blk = F.floor(F.col(key) / F.lit(block_size))
    ensure_checkpoint_dir(df.sparkSession)
    # Read three times below (the in-block scan, the block summaries, the block list): computed
    # once and written to the shared checkpoint folder.
    tagged = df.withColumn("_blk", blk).withColumn(
        "_kv", F.when(F.col(known), F.struct(F.col(value).alias("v")))).checkpoint()
    inside = Window.partitionBy("_blk").orderBy(key).rowsBetween(Window.unboundedPreceding, 0)
    local = tagged.withColumn("_local", F.last("_kv", ignorenulls=True).over(inside))
    per_block = tagged.where(F.col(known)).groupBy("_blk").agg(F.max_by("_kv", F.col(key)).alias("_last"))
    # One row per block: few enough for a single ordered scan and a broadcast.
    before = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = tagged.select("_blk").distinct()
    entering = blocks.join(per_block, "_blk", "left") \
        .withColumn("_enter", F.last("_last", ignorenulls=True).over(before)).select("_blk", "_enter")
    res = local.join(F.broadcast(entering), "_blk", "left")
    return res.withColumn(out, F.coalesce(F.col("_local"), F.col("_enter")).getField("v")) \
        .drop("_blk", "_kv", "_local", "_enter")
