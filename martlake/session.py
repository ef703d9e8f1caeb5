"""Session helpers: a local builder for scripts and tests, and shared work folders.

Jobs that must cut lineage or stage files write under the folder the cluster
names in ``spark.checkpoint.dir``.  Only a local session may leave that unset;
jobs then fall back to a folder under the session's warehouse directory, which is
where Spark itself keeps managed tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "martlake", checkpoint_dir: str | None = None,
                  warehouse_dir: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library is tuned for.

    ``warehouse_dir`` places Spark's managed-table folder (by default
    ``spark-warehouse`` in the working directory).
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Spark removes checkpoint files it wrote once their data is no longer referenced.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    if warehouse_dir:
        builder = builder.config("spark.sql.warehouse.dir", warehouse_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for staged tables: the checkpoint dir or, in a local session, the warehouse."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/martlake_work"


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder for one run of a job."""
    return f"{work_dir(spark)}/{name}/run-{uuid.uuid4().hex}"


def staged(df: DataFrame, name: str = "staged") -> DataFrame:
    """Write ``df`` to a fresh folder as Parquet and return it read back from there.

    Like a checkpoint, this cuts the lineage.  The table read back also has a
    measured size, where a checkpoint keeps the planner's estimate, which loops
    with joins multiply until the planner fails.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable, pointing it at the shared work folder."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    target = work_dir(spark) + "/rdd-checkpoints"
    spark.sparkContext.setCheckpointDir(target)
    return target
