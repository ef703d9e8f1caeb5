"""DuckDB reference SQL, one file per query, over views named as the raw tables.

Each file states what its query returns in plain SQL, independently of the
Spark plan; the tests run both and compare the rows.  Queries whose result
equals another query's share its file.
"""

from __future__ import annotations

from importlib import resources

SAME_RESULT = {
    "incremental_order_details_load": "ingest_order_details",
    "stream_order_details_ingest": "ingest_order_details",
    "stream_customer_account_upsert": "upsert_customer_accounts",
}


def reference_sql(name: str) -> str:
    """The reference SQL text of query ``name``."""
    file = SAME_RESULT.get(name, name) + ".sql"
    return resources.files(__package__).joinpath(file).read_text()


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    names = [p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")]
    return sorted(names + list(SAME_RESULT))
