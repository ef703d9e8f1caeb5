"""Expose an extract folder as typed tables in a Spark catalog database.

After ``register_extract(spark, root, "extract")`` the raw tables are
``extract.order_headers`` and so on: external Parquet tables whose columns
are the declared schemas, so SQL users read them by plain, quoted or
qualified name (``spark.table("extract.staff")``, ``FROM `extract`.`staff```),
and Spark still prunes columns and pushes filters into the scan.  Nothing
is copied; dropping a table leaves the files in place.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from martlake.session import work_dir
from martlake.sources.tables import SCHEMAS, table_path


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _path_literal(path: str) -> str:
    return "'" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"


def table_ddl(database: str, name: str, path: str) -> str:
    """``CREATE TABLE`` text for one extract table at ``path`` with its declared columns."""
    cols = ", ".join(f"{_quoted(f.name)} {f.dataType.simpleString()}" for f in SCHEMAS[name].fields)
    return (f"CREATE TABLE IF NOT EXISTS {_quoted(database)}.{_quoted(name)} ({cols}) "
            f"USING parquet LOCATION {_path_literal(path)}")


def register_extract(spark: SparkSession, root: str, database: str = "extract",
                     names: list[str] | None = None) -> list[str]:
    """Create ``database`` (if missing) and one external table for each of ``names``, by default all, in ``root``.

    A table that ``root`` lacks raises an error.  Spark resolves the path, so it may lie on any file system.

    The database folder, which holds no data of its own, goes under the
    session's shared work folder.  Returns the qualified names registered.
    """
    location = f"{work_dir(spark)}/catalog/{database}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quoted(database)} LOCATION {_path_literal(location)}")
    done = []
    for name in names or list(SCHEMAS):
        path = table_path(root, name)
        spark.read.parquet(path)  # raises an error if there is no such table
        spark.sql(table_ddl(database, name, path))
        done.append(f"{database}.{name}")
    return done


class CatalogTables:
    """Lazy accessor for registered tables: ``CatalogTables(spark, "extract").staff``.

    Gives the same DataFrames as ``Tables`` over the folder, read through the
    catalog, so every report runs unchanged on catalog tables.
    """

    def __init__(self, spark: SparkSession, database: str):
        self.spark = spark
        self.database = database

    def __getattr__(self, name: str):
        if name.startswith("_"):
            raise AttributeError(name)
        return self.spark.table(f"{_quoted(self.database)}.{_quoted(name)}")
