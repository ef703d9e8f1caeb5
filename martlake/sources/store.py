"""Writing and reading the library's own Parquet tables.

Tables are plain partitioned Parquet folders.  A job that rebuilds a table from
its whole input replaces all of it, so a row that has moved to another
partition, or to another table, leaves no copy behind.  A job that rebuilds
some partitions replaces exactly those.  Tables that grow by merged batches are
``KeyedTable``s: the latest row per key over everything added so far.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlake.operators.versions import latest_by


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                whole: bool = False, derived: dict[str, Column] | None = None) -> None:
    """Write ``df`` to ``path``, replacing the ``whole`` table or only the partitions it contains.

    A partitioned write is first rebalanced on its partition columns: each
    task then holds rows of few partition values, so a table gets a few
    files of about the advisory size per partition instead of one small
    file per task and partition value, and adaptive execution splits a large
    partition value across several tasks.  ``derived`` columns are worked out
    from the others after that, so they are not shuffled.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    df = df.withColumns(derived or {})
    w = df.write.mode("overwrite").option("partitionOverwriteMode", "static" if whole else "dynamic") \
        .option("compression", "zstd")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame | None:
    """Read a table written by ``write_table``.

    A table that does not exist yet, or that is partitioned and has no rows and
    so no files, is None, or with a ``schema`` an empty table.
    """
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema) if schema else None
        raise


def commit_batch(batch: DataFrame, path: str, batch_id: int) -> None:
    """Append one batch to a keyed log; re-committing the same ``batch_id`` replaces it."""
    out = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    write_table(out, path, ["batch_id"])


class KeyedTable:
    """The latest row per key over all batches added to a folder.

    Each batch becomes a piece of its own: first its rows are written, then a
    small entry that makes them count.  So several writers can add batches at the
    same time, a batch that stops halfway leaves nothing visible, and one that is
    added again merges into itself.  Whenever ``WIDTH`` pieces of one level have
    come together, they are folded into one of the next level, whose entry
    names them; readers skip what another piece holds.  A table of n batches is
    therefore read from about log n pieces, and a row is copied as often.  If two
    writers fold the same pieces, both results stay and merge like all others.
    """

    WIDTH = 8
    _ENTRY = "name string, level int, holds array<string>"

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str], version: str):
        self.spark, self.path, self.schema, self.keys, self.version = spark, path, schema, list(keys), version

    def add(self, batch: DataFrame) -> None:
        """Merge rows into the table; of one key, the row with the greatest version stays."""
        self._write(batch, 0, [])
        levels = defaultdict(list)
        for entry in self.pieces():
            levels[entry.level].append(entry.name)
        for level, names in levels.items():
            if len(names) >= self.WIDTH:
                self._write(self._read(names), level + 1, names)

    def rows(self) -> DataFrame:
        """The merged table, empty if nothing was added yet."""
        names = [entry.name for entry in self.pieces()]
        return self._latest(self._read(names)) if names else self.spark.createDataFrame([], self.schema)

    def newest(self):
        """The greatest version in the table, or None."""
        names = [entry.name for entry in self.pieces()]
        return self._read(names).agg(F.max(self.version)).first()[0] if names else None

    def pieces(self) -> list:
        """The entries of all pieces that no other piece holds."""
        try:
            entries = self.spark.read.schema(self._ENTRY).option("recursiveFileLookup", True).parquet(f"{self.path}/entries").collect()
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err):
                return []
            raise
        held = {name for entry in entries for name in entry.holds}
        return [entry for entry in entries if entry.name not in held]

    def _read(self, names: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/rows/{name}" for name in names])

    def _latest(self, rows: DataFrame) -> DataFrame:
        columns = [f.name for f in self.schema.fields]
        return latest_by(rows, self.keys, self.version, [c for c in columns if c not in self.keys]).select(*columns)

    def _write(self, rows: DataFrame, level: int, holds: Sequence[str]) -> None:
        name = uuid.uuid4().hex
        self._latest(rows).write.parquet(f"{self.path}/rows/{name}")
        self.spark.createDataFrame([(name, level, list(holds))], self._ENTRY).coalesce(1) \
            .write.parquet(f"{self.path}/entries/{name}")
