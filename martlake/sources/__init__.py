"""Typed readers for the raw extract tables."""

from martlake.sources.tables import SCHEMAS, Tables, read_table

__all__ = ["SCHEMAS", "Tables", "read_table"]
