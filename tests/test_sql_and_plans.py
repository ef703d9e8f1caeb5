"""SQL-callable forms agree with the DataFrame API; plans keep work in the JVM and push filters down."""

from __future__ import annotations

from martlake.operators.versions import current_headers, current_lines
from martlake.plans import customers, products, sales
from martlake.sources.tables import Tables


def same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_freight_table_function(spark, sf001):
    h = current_headers(Tables(spark, sf001).order_headers, ["order_date", "customer_id", "freight"])
    sales.register_freight_by_customer_function(spark, h)
    assert same_rows(spark.sql("SELECT * FROM freight_by_customer(2023)"), sales.freight_by_customer(h, 2023))


def test_list_price_scalar_function(spark, sf001):
    t = Tables(spark, sf001)
    products.register_list_price_function(spark, t.price_history, t.products)
    req = products.price_requests(t.price_history)
    req.createOrReplaceTempView("price_requests")
    via_sql = spark.sql("SELECT product_id, on_date, list_price_on(product_id, on_date) AS list_price "
                        "FROM price_requests")
    assert same_rows(via_sql, products.list_price_on_date(t.price_history, t.products, req))


def test_stored_top_products_query(spark, sf001):
    p = Tables(spark, sf001).products
    want = products.top_products_in_subcategory(p, 1, 10)
    assert same_rows(products.top_products_in_subcategory_sql(spark, p, 1, 10), want)
    assert same_rows(products.top_products_in_subcategory_sql(spark, p, 1, 10, positional=True), want)


def test_year_filter_reaches_the_scan_of_ingested_headers(spark, sf001, scratch_dir):
    from martlake.plans import loading
    t = Tables(spark, sf001)
    loading.ingest_order_headers(t.order_headers, t.customer_accounts, t.companies, scratch_dir)
    ingested = spark.read.parquet(scratch_dir + "/order_headers")
    plan = plan_text(sales.freight_by_customer(ingested, 2023))
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date,2023-01-01T00:00), LessThan" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    df = sales.order_value_spread(current_lines(Tables(spark, sf001).order_details))
    plan = plan_text(df)
    assert "carrier_tracking_number" not in plan


def test_reports_stay_in_the_jvm(spark, sf001):
    t = Tables(spark, sf001)
    h, lines = current_headers(t.order_headers), current_lines(t.order_details)
    for df in [sales.salesperson_yearly_ranking(h, lines), sales.top_shipper(t.companies, h, lines),
               customers.customer_order_summary(h, lines),
               products.subcategory_sales_rank(lines, t.products, t.product_subcategories, t.product_categories),
               products.frequently_bought_together(lines)]:
        plan = plan_text(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
