"""Data-quality checks over the raw extract: column widths, keys and references.

Every check is one declarative scan per (table, column) unioned together.
Reference checks first reduce the child column to (value, rows) with a
grouped aggregate, so the anti join against the parent keys sees each value
once however skewed the child is (one product sits on a tenth of all lines).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.sources.tables import Tables

# Declared text widths, in characters: (table, column, width).
COLUMN_WIDTHS = [
    ("departments", "name", 30), ("departments", "address", 50),
    ("positions", "title", 25),
    ("staff", "first_name", 20), ("staff", "last_name", 25),
    ("companies", "name", 50), ("companies", "phone", 25),
    ("products", "name", 50),
    ("product_categories", "name", 50), ("product_subcategories", "name", 50),
    ("persons", "first_name", 50), ("persons", "last_name", 50), ("persons", "email", 50),
    ("persons", "phone", 25),
    ("order_headers", "purchase_order_number", 25), ("order_headers", "comment", 128),
    ("order_details", "carrier_tracking_number", 25),
]

# Declared primary keys.
PRIMARY_KEYS = {
    "departments": ["department_id"], "positions": ["position_id"], "companies": ["company_id"],
    "product_categories": ["category_id"], "product_subcategories": ["subcategory_id"],
    "products": ["product_id"], "price_history": ["product_id", "start_date"], "staff": ["employee_id"],
    "persons": ["person_id"], "customer_accounts": ["customer_id", "modified_at"],
    "order_headers": ["order_id", "revision"], "order_details": ["order_id", "line_no"],
}

KEYS_PER_TASK = 500_000   # about 100 MB of memory while they are counted

# Declared references: (child table, child column, parent table, parent column, parent company kind).
FOREIGN_KEYS = [
    ("staff", "department_id", "departments", "department_id", None),
    ("staff", "position_id", "positions", "position_id", None),
    ("staff", "manager_id", "staff", "employee_id", None),
    ("customer_accounts", "person_id", "persons", "person_id", None),
    ("customer_accounts", "store_id", "companies", "company_id", "store"),
    ("products", "subcategory_id", "product_subcategories", "subcategory_id", None),
    ("product_subcategories", "category_id", "product_categories", "category_id", None),
    ("products", "supplier_id", "companies", "company_id", "supplier"),
    ("price_history", "product_id", "products", "product_id", None),
    ("order_headers", "customer_id", "customer_accounts", "customer_id", None),
    ("order_headers", "salesperson_id", "staff", "employee_id", None),
    ("order_headers", "shipper_id", "companies", "company_id", "shipper"),
    ("order_details", "order_id", "order_headers", "order_id", None),
    ("order_details", "product_id", "products", "product_id", None),
]


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def column_domain_violations(tables: dict[str, DataFrame], widths=COLUMN_WIDTHS) -> DataFrame:
    """Text values longer than their declared width, keyed by the row's first column."""
    parts = []
    for table, column, width in widths:
        df = tables[table]
        key = df.columns[0]
        n = F.char_length(F.col(column))
        parts.append(df.where(n > width).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            F.col(key).cast("bigint").alias("row_key"), n.cast("int").alias("char_length"),
            F.lit(width).alias("width")))
    return _union(parts).distinct()


def _key_text(df: DataFrame, col: str) -> F.Column:
    t = df.schema[col].dataType.typeName()
    c = F.col(col)
    if t.startswith("timestamp"):
        c = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    return F.coalesce(c.cast("string"), F.lit("NULL"))


def primary_key_violations(tables: dict[str, DataFrame], keys=PRIMARY_KEYS) -> DataFrame:
    """Key values that are NULL in some part or held by more than one raw row.

    Nearly every row has a key of its own, so combining rows before the shuffle
    would only keep all keys of a file in memory.  The bare keys are dealt to as
    many tasks as their number asks for, and counted there.
    """
    parts = []
    for table, cols in keys.items():
        df = tables[table]
        has_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
        dealt = df.select(*cols).repartition(df.count() // KEYS_PER_TASK + 1, *cols)
        per = dealt.groupBy(*cols).agg(F.count(F.lit(1)).alias("row_count"))
        reason = F.when(has_null, F.lit("null")).when(F.col("row_count") > 1, F.lit("duplicate"))
        parts.append(per.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
            F.lit(table).alias("table_name"),
            F.concat_ws("|", *[_key_text(per, c) for c in cols]).alias("key_value"),
            "reason", F.col("row_count").cast("bigint")))
    return _union(parts)


def foreign_key_orphans(tables: dict[str, DataFrame], references=FOREIGN_KEYS) -> DataFrame:
    """Child values (not NULL) with no parent row, and how many raw child rows hold each."""
    parts = []
    for child, ccol, parent, pcol, kind in references:
        values = tables[child].where(F.col(ccol).isNotNull()).groupBy(F.col(ccol).alias("value")) \
            .agg(F.count(F.lit(1)).alias("row_count"))
        p = tables[parent]
        if kind is not None:
            p = p.where(F.col("kind") == kind)
        keys = p.select(F.col(pcol).alias("value")).distinct()
        parts.append(values.join(keys, "value", "left_anti").select(
            F.lit(child).alias("child_table"), F.lit(ccol).alias("child_column"),
            F.col("value").cast("bigint"), F.col("row_count").cast("bigint")))
    return _union(parts)


def raw_tables(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    t = Tables(spark, root)
    return {n: getattr(t, n) for n in names}


# Jobs over the raw tables in ``root``.

def column_domain_violations_job(spark: SparkSession, root: str) -> DataFrame:
    return column_domain_violations(raw_tables(spark, root, {t for t, _, _ in COLUMN_WIDTHS}))


def primary_key_violations_job(spark: SparkSession, root: str) -> DataFrame:
    return primary_key_violations(raw_tables(spark, root, PRIMARY_KEYS))


def foreign_key_orphans_job(spark: SparkSession, root: str) -> DataFrame:
    names = {c for c, *_ in FOREIGN_KEYS} | {p for _, _, p, _, _ in FOREIGN_KEYS}
    return foreign_key_orphans(raw_tables(spark, root, names))

