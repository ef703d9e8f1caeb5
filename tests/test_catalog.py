"""Extract tables registered in a catalog database read like the folder, by plain or quoted name."""

from __future__ import annotations

from martlake.operators.versions import current_headers, current_lines
from martlake.plans import products
from martlake.sources.catalog import CatalogTables, register_extract
from martlake.sources.tables import SCHEMAS, Tables


def test_registered_tables_match_the_folder(spark, odd_dir):
    names = register_extract(spark, odd_dir, "odd_extract")
    assert names == [f"odd_extract.{n}" for n in SCHEMAS]
    folder, cat = Tables(spark, odd_dir), CatalogTables(spark, "odd_extract")
    for name in ("staff", "order_headers", "price_history"):
        assert getattr(cat, name).schema == SCHEMAS[name]
        assert getattr(cat, name).exceptAll(getattr(folder, name)).count() == 0
    n = spark.sql("SELECT count(*) FROM `odd_extract`.`order_details` AS d WHERE d.quantity > 0").first()[0]
    assert n == folder.order_details.where("quantity > 0").count()
    # Registering again leaves the tables as they are.
    assert register_extract(spark, odd_dir, "odd_extract") == names


def test_reports_run_on_catalog_tables(spark, odd_dir):
    register_extract(spark, odd_dir, "odd_extract")
    cat, folder = CatalogTables(spark, "odd_extract"), Tables(spark, odd_dir)

    def rank(t):
        return products.subcategory_sales_rank(current_lines(t.order_details), t.products,
                                               t.product_subcategories, t.product_categories)

    a, b = rank(cat), rank(folder)
    assert a.count() > 0 and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    h = current_headers(cat.order_headers, ["order_date"])
    plan = h._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<order_id:bigint,revision:int,order_date:timestamp_ntz>" in plan
