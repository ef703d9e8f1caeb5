"""Declared schemas of the raw extract and a reader that applies them.

Reading with a declared schema (rather than inferring) keeps types stable
across files and lets Spark prune columns and push filters into the Parquet
scan.  Money is ``decimal(19,4)``, pay ``decimal(7,2)``, ids ``bigint`` and
timestamps carry no zone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_TS = T.TimestampNTZType()
_D = T.DateType()
_MONEY = T.DecimalType(19, 4)
_PAY = T.DecimalType(7, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "departments": _schema(("department_id", _L), ("name", _S), ("address", _S), ("modified_at", _TS)),
    "positions": _schema(("position_id", _L), ("title", _S), ("pay_min", _PAY), ("pay_max", _PAY)),
    "companies": _schema(("company_id", _L), ("kind", _S), ("name", _S), ("address", _S),
                         ("city", _S), ("phone", _S), ("modified_at", _TS)),
    "product_categories": _schema(("category_id", _L), ("name", _S), ("modified_at", _TS)),
    "product_subcategories": _schema(("subcategory_id", _L), ("category_id", _L), ("name", _S),
                                     ("modified_at", _TS)),
    "products": _schema(("product_id", _L), ("product_number", _S), ("name", _S), ("color", _S),
                        ("list_price", _MONEY), ("standard_cost", _MONEY), ("subcategory_id", _L),
                        ("supplier_id", _L), ("sell_start_date", _TS), ("sell_end_date", _TS),
                        ("modified_at", _TS)),
    "price_history": _schema(("product_id", _L), ("start_date", _TS), ("end_date", _TS),
                             ("list_price", _MONEY), ("modified_at", _TS)),
    "staff": _schema(("employee_id", _L), ("first_name", _S), ("last_name", _S), ("gender", _S),
                     ("birth_date", _D), ("hire_date", _D), ("department_id", _L), ("position_id", _L),
                     ("manager_id", _L), ("salary", _PAY), ("allowance", _PAY)),
    "persons": _schema(("person_id", _L), ("person_type", _S), ("title", _S), ("first_name", _S),
                       ("middle_name", _S), ("last_name", _S), ("suffix", _S), ("email", _S),
                       ("phone", _S), ("email_promotion", _I), ("demographics", _S), ("modified_at", _TS)),
    "customer_accounts": _schema(("customer_id", _L), ("person_id", _L), ("store_id", _L),
                                 ("account_number", _S), ("territory_id", _L), ("modified_at", _TS)),
    "order_headers": _schema(("order_id", _L), ("revision", _I), ("order_date", _TS), ("due_date", _TS),
                             ("ship_date", _TS), ("status", _I), ("online_order", T.BooleanType()),
                             ("purchase_order_number", _S), ("customer_id", _L), ("salesperson_id", _L),
                             ("shipper_id", _L), ("subtotal", _MONEY), ("tax_amt", _MONEY),
                             ("freight", _MONEY), ("comment", _S), ("loaded_at", _TS)),
    "order_details": _schema(("order_id", _L), ("line_no", _I), ("product_id", _L), ("quantity", _I),
                             ("unit_price", _MONEY), ("discount", T.DecimalType(5, 4)),
                             ("carrier_tracking_number", _S), ("modified_at", _TS)),
    "territories": _schema(("territory_id", _L), ("name", _S), ("country", _S), ("region", _S),
                           ("modified_at", _TS)),
    "loyalty_orders": _schema(("loyalty_order_id", _L), ("customer_id", _L), ("ordered_at", _TS), ("amount", _MONEY)),
    "staff_text": _schema(("line_id", _L), *[(c, _S) for c in (
        "employee_id", "first_name", "last_name", "department_id", "position_id", "hire_date", "salary", "allowance")]),
}


def columns_of(name: str, columns: Sequence[str]) -> T.StructType:
    """The declared schema of some columns of an extract table."""
    return T.StructType([SCHEMAS[name][c] for c in columns])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one extract table from ``root`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


class Tables:
    """Lazy accessor for the tables under one folder: ``Tables(spark, root).staff``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def path(self, name: str) -> str:
        return table_path(self.root, name)
