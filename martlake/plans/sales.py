"""Order value, period and ranking reports over current orders and lines.

Lines are reduced to per-order totals before they meet the headers: the
per-order aggregate is combined map-side, and the join then sees one row per
order on each side, both already hash-partitioned on ``order_id``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlake.functions.dates import in_year, ts_lit
from martlake.functions.money import cents, rounded_mean
from martlake.functions.text import full_name
from martlake.operators.joins import broadcast_if_small
from martlake.operators.ranking import rank_desc
from martlake.operators.versions import current_headers, current_lines, order_totals
from martlake.plans.products import product_category_map
from martlake.sources.tables import Tables


def _rounded_totals(lines: DataFrame) -> DataFrame:
    return order_totals(lines).withColumn("total", cents("net"))


def order_value_spread(lines: DataFrame) -> DataFrame:
    """Largest minus smallest order net (each rounded to cents); NULL if any total is NULL."""
    t = _rounded_totals(lines)
    return t.agg(
        F.max("total").alias("hi"), F.min("total").alias("lo"),
        F.count_if(F.col("total").isNull()).alias("nulls"),
    ).select(F.when(F.col("nulls") == 0, F.col("hi") - F.col("lo")).cast(T.DecimalType(21, 2)).alias("spread"))


def top_customers_order_count(headers: DataFrame, n: int = 2) -> DataFrame:
    """Sum of the order counts of the ``n`` busiest customers (ties do not change it)."""
    counts = headers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"))
    top = counts.orderBy(F.col("orders").desc()).limit(n)
    return top.agg(F.sum("orders").cast("bigint").alias("order_count"))


def monthly_gross_sales(headers: DataFrame, lines: DataFrame, year: int = 2023) -> DataFrame:
    """Gross sales per month of ``year``; months without lines are absent."""
    h = headers.where(in_year("order_date", year)).select("order_id", "order_date")
    t = order_totals(lines).select("order_id", "gross")
    return t.join(h, "order_id").groupBy(
        F.year("order_date").cast("int").alias("year"), F.month("order_date").cast("int").alias("month"),
    ).agg(F.sum("gross").cast(T.DecimalType(38, 4)).alias("gross")).orderBy("month")


def small_orders(headers: DataFrame, lines: DataFrame, below: float = 100) -> DataFrame:
    """Orders whose net, rounded to cents, is below ``below``; newest month first."""
    t = _rounded_totals(lines).where(F.col("total") < F.lit(below))
    h = headers.select("order_id", "order_date")
    return t.join(h, "order_id").select(
        "order_id", F.year("order_date").cast("int").alias("year"),
        F.month("order_date").cast("int").alias("month"), F.col("total").cast(T.DecimalType(20, 2)),
    ).orderBy(F.col("year").desc(), F.col("month").desc(), "order_id")


def seasonal_order_share(headers: DataFrame, month: int = 12, days: tuple[int, int] = (1, 23)) -> DataFrame:
    """Orders on the given days of ``month`` (any year) as a truncated whole percent."""
    seasonal = (F.month("order_date") == month) & F.dayofmonth("order_date").between(days[0], days[1])
    return headers.agg(
        F.count(F.lit(1)).alias("all_orders"), F.count_if(seasonal).alias("seasonal_orders"),
    ).select("all_orders", "seasonal_orders",
             F.expr("(seasonal_orders * 100) div all_orders").cast("bigint").alias("pct"))


def top_shipper(companies: DataFrame, headers: DataFrame, lines: DataFrame) -> DataFrame:
    """The shipper name (grouped by name, not id) whose orders carry the most net value."""
    shippers = broadcast_if_small(companies.where(F.col("kind") == "shipper")
                                  .select(F.col("company_id").alias("shipper_id"), F.col("name").alias("company_name")))
    t = order_totals(lines).select("order_id", "net")
    per_name = t.join(headers.select("order_id", "shipper_id"), "order_id").join(shippers, "shipper_id") \
        .groupBy("company_name").agg(cents(F.sum("net")).alias("total"))
    return per_name.where(F.col("total").isNotNull()) \
        .orderBy(F.col("total").desc(), F.col("company_name").asc()).limit(1)


def first_last_order_with_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Earliest and latest order having lines, with summed quantity and rounded net."""
    t = order_totals(lines)
    j = t.join(headers.select("order_id", "order_date"), "order_id")
    row = F.struct("order_id", "quantity", "net", "order_date")
    key = F.struct("order_date", "order_id")
    picked = j.agg(F.min_by(row, key).alias("first"), F.max_by(row, key).alias("last"))
    both = picked.select(F.explode(F.array(
        F.struct(F.lit("first").alias("label"), F.col("first").alias("o")),
        F.struct(F.lit("last").alias("label"), F.col("last").alias("o")),
    )).alias("x")).where(F.col("x.o").isNotNull())
    return both.select(
        F.col("x.label").alias("label"), F.col("x.o.order_id").alias("order_id"),
        F.col("x.o.quantity").cast("bigint").alias("quantity"),
        cents(F.col("x.o.net")).alias("total"), F.col("x.o.order_date").cast("date").alias("order_date"),
    )


def top_salesperson(lines: DataFrame, headers: DataFrame, staff: DataFrame) -> DataFrame:
    """The salesperson with the largest net total; ties go to the smallest id."""
    s = staff.distinct().select(F.col("employee_id").alias("salesperson_id"), "first_name", "last_name")
    t = order_totals(lines).select("order_id", "net")
    h = headers.where(F.col("salesperson_id").isNotNull()).select("order_id", "salesperson_id")
    per = t.join(h, "order_id").groupBy("salesperson_id").agg(cents(F.sum("net"), 20).alias("total"))
    return per.where(F.col("total").isNotNull()).join(s, "salesperson_id") \
        .orderBy(F.col("total").desc(), F.col("salesperson_id").asc()).limit(1) \
        .select(F.col("salesperson_id").alias("employee_id"), full_name().alias("full_name"), "total")


def extreme_subtotal_sum(headers: DataFrame) -> DataFrame:
    """Largest plus smallest stored subtotal; NULL if any subtotal is NULL."""
    return headers.agg(
        F.max("subtotal").alias("hi"), F.min("subtotal").alias("lo"),
        F.count_if(F.col("subtotal").isNull()).alias("nulls"),
    ).select(F.when(F.col("nulls") == 0, F.col("hi") + F.col("lo")).cast(T.DecimalType(20, 4)).alias("total"))


def avg_gross_order_value(lines: DataFrame) -> DataFrame:
    """Mean gross (pre-discount) order value, rounded to 4 places."""
    t = order_totals(lines)
    return t.agg(rounded_mean(F.sum("gross"), F.count("gross"), 4).alias("avg_value"))


def _unrounded_totals(lines: DataFrame) -> DataFrame:
    return order_totals(lines).select("order_id", F.col("net").cast(T.DecimalType(38, 8)).alias("total"))


def flag_orders_vs_mean(lines: DataFrame) -> DataFrame:
    """Flag 0 for orders whose net is below the exact mean order net, else 1.

    ``total < sum/n`` is evaluated as ``total * n < sum`` on integers scaled
    by 10^8, so the comparison is exact at any row count.
    """
    t = _unrounded_totals(lines).withColumn("units", (F.col("total") * F.lit(10 ** 8)).cast(T.DecimalType(38, 0)))
    s = t.select(F.sum("units")).scalar()
    n = t.select(F.count("units").cast(T.DecimalType(20, 0))).scalar()
    below = (F.col("units") * n) < s
    return t.select("order_id", "total", F.when(below, 0).otherwise(1).cast("int").alias("flag"))


def flag_orders_vs_threshold(lines: DataFrame, threshold: float | None = None) -> DataFrame:
    """Flag 0 for orders whose net (as double) is below ``threshold``; default the mean."""
    t = _unrounded_totals(lines)
    if threshold is None:
        thr = t.select(F.avg("total").cast("double")).scalar()
    else:
        thr = F.lit(float(threshold))
    below = F.col("total").cast("double") < thr
    return t.select("order_id", "total", F.when(below, 0).otherwise(1).cast("int").alias("flag"))


def first_last_order_headers(headers: DataFrame) -> DataFrame:
    """First and last current header by (order_date, order_id); one order appears twice."""
    row = F.struct("order_id", "order_date", "customer_id", "salesperson_id")
    key = F.struct("order_date", "order_id")
    picked = headers.agg(F.min_by(row, key).alias("first"), F.max_by(row, key).alias("last"))
    both = picked.select(F.explode(F.array(
        F.struct(F.lit("first").alias("label"), F.col("first").alias("o")),
        F.struct(F.lit("last").alias("label"), F.col("last").alias("o")),
    )).alias("x")).where(F.col("x.o").isNotNull())
    return both.select(F.col("x.label").alias("label"), "x.o.order_id", "x.o.order_date",
                       "x.o.customer_id", "x.o.salesperson_id")


def freight_by_customer(headers: DataFrame, year: int = 2023) -> DataFrame:
    """Total freight per customer for orders in ``year``."""
    return headers.where(in_year("order_date", year)).groupBy("customer_id") \
        .agg(F.sum("freight").cast(T.DecimalType(29, 4)).alias("total_freight"))


def register_freight_by_customer_function(spark: SparkSession, headers: DataFrame,
                                          name: str = "freight_by_customer") -> str:
    """Register ``name(year)`` as a SQL table function over these current headers.

    ``SELECT * FROM freight_by_customer(2023)`` returns the same rows as
    ``freight_by_customer(headers, 2023)``; the year becomes a half-open
    order_date range so the filter still reaches the scan.
    """
    view = f"{name}_headers"
    headers.select("customer_id", "order_date", "freight").createOrReplaceTempView(view)
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(year INT)
        RETURNS TABLE (customer_id BIGINT, total_freight DECIMAL(29,4))
        RETURN SELECT customer_id, CAST(sum(freight) AS DECIMAL(29,4))
               FROM {view}
               WHERE order_date >= make_timestamp_ntz(year, 1, 1, 0, 0, 0)
                 AND order_date < make_timestamp_ntz(year + 1, 1, 1, 0, 0, 0)
               GROUP BY customer_id
    """)
    return name


def monthly_category_sales(headers: DataFrame, lines: DataFrame, products: DataFrame,
                           subcategories: DataFrame) -> DataFrame:
    """Net sales and units per product category and month (NULL category for uncategorized)."""
    cat = product_category_map(products, subcategories, "left").select("product_id", "category_id")
    # Lines meet their headers directly: the join's exchange on order_id is the only line-level
    # shuffle after the current-version step, and the monthly aggregate is combined map-side.
    j = lines.select("order_id", "product_id", "net", "quantity") \
        .join(headers.select("order_id", "order_date"), "order_id").join(cat, "product_id", "left")
    return j.groupBy(F.year("order_date").cast("int").alias("year"), F.month("order_date").cast("int").alias("month"),
                     "category_id") \
        .agg(cents(F.sum("net")).alias("net"), F.sum("quantity").cast("bigint").alias("units"))


def salesperson_yearly_ranking(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Yearly net sales per salesperson and their rank within the year."""
    t = order_totals(lines).select("order_id", "net")
    h = headers.where(F.col("salesperson_id").isNotNull()).select("order_id", "salesperson_id", "order_date")
    per = t.join(h, "order_id").groupBy(F.year("order_date").cast("int").alias("year"), "salesperson_id") \
        .agg(F.count(F.lit(1)).alias("orders"), cents(F.sum("net")).alias("net"))
    return rank_desc(per, ["year"], "net").select("year", "salesperson_id", "orders", "net", "rank")


def yearly_sales_growth(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Net sales per year and growth over the previous calendar year."""
    t = order_totals(lines).select("order_id", "net")
    per = t.join(headers.select("order_id", "order_date"), "order_id") \
        .groupBy(F.year("order_date").cast("int").alias("year")) \
        .agg(F.count(F.lit(1)).alias("orders"), cents(F.sum("net")).alias("net"))
    prev = per.select((F.col("year") + 1).alias("year"), F.col("net").alias("prev"))
    growth = F.when(F.col("prev").isNull() | (F.col("prev") == 0), F.lit(None).cast("double")) \
        .otherwise(F.col("net").cast("double") / F.col("prev").cast("double") - F.lit(1.0))
    return per.join(prev, "year", "left").select("year", "orders", "net", growth.alias("growth"))


def shipper_monthly_freight(headers: DataFrame) -> DataFrame:
    """Orders and freight per shipper and month."""
    return headers.where(F.col("shipper_id").isNotNull()).groupBy(
        "shipper_id", F.year("order_date").cast("int").alias("year"), F.month("order_date").cast("int").alias("month"),
    ).agg(F.count(F.lit(1)).alias("orders"), F.sum("freight").cast(T.DecimalType(29, 4)).alias("freight"))


def discount_summary_by_product(lines: DataFrame) -> DataFrame:
    """Per product: lines, units, gross, discount given and net."""
    priced = F.col("unit_price").isNotNull()
    return lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("gross").cast(T.DecimalType(38, 4)).alias("gross"),
        F.sum(F.when(priced, F.col("gross") - F.col("net"))).cast(T.DecimalType(38, 8)).alias("discount_amount"),
        F.sum("net").cast(T.DecimalType(38, 8)).alias("net"),
    )


def product_margin_by_year(lines: DataFrame, headers: DataFrame, products: DataFrame) -> DataFrame:
    """Yearly net sales, standard cost and margin per product, exact."""
    p = broadcast_if_small(products.select("product_id", "standard_cost"))
    j = lines.join(headers.select("order_id", "order_date"), "order_id").join(p, "product_id")
    agg = j.groupBy("product_id", F.year("order_date").cast("int").alias("year")).agg(
        F.sum("net").cast(T.DecimalType(38, 8)).alias("net"),
        F.sum(F.col("standard_cost") * F.col("quantity")).cast(T.DecimalType(38, 4)).alias("cost"),
    )
    return agg.withColumn("margin", (F.col("net") - F.col("cost")).cast(T.DecimalType(38, 8)))


def late_arrival_report(order_headers: DataFrame, days: int = 7) -> DataFrame:
    """Per order month: first deliveries (revision 0) and how many arrived over ``days`` late."""
    first = order_headers.where(F.col("revision") == 0).select("order_id", "order_date", "loaded_at").distinct()
    late = F.col("loaded_at") > F.col("order_date") + F.make_dt_interval(F.lit(days))
    return first.groupBy(F.year("order_date").cast("int").alias("year"),
                         F.month("order_date").cast("int").alias("month")) \
        .agg(F.count(F.lit(1)).alias("orders"), F.count_if(late).alias("late_orders")) \
        .withColumn("late_share", F.col("late_orders").cast("double") / F.col("orders").cast("double"))


def unshipped_overdue_orders(headers: DataFrame, as_of: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Open, unshipped orders whose due date is before ``as_of``."""
    open_ = ~F.col("status").isin(5, 6) & F.col("ship_date").isNull()
    due = F.col("due_date") < ts_lit(as_of)
    return headers.where(open_ & due).select(
        "order_id", "customer_id", "status", "due_date",
        F.datediff(F.lit(as_of), F.col("due_date").cast("date")).cast("int").alias("days_overdue"))


def orders_without_lines(headers: DataFrame, order_details: DataFrame) -> DataFrame:
    """Current orders with no order_details row at all."""
    return headers.join(order_details.select("order_id"), "order_id", "left_anti") \
        .select("order_id", "order_date", "customer_id", "status")


def header_line_reconciliation(headers: DataFrame, lines: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Orders whose stored subtotal is NULL or differs from their current lines' net by more than ``tolerance``."""
    t = order_totals(lines).select("order_id", "net")
    j = headers.select("order_id", "subtotal").join(t, "order_id", "left") \
        .withColumn("line_net", F.coalesce(F.col("net"), F.lit(0)).cast(T.DecimalType(38, 8))) \
        .withColumn("diff", (F.col("subtotal") - F.col("line_net")).cast(T.DecimalType(38, 8)))
    return j.where(F.col("subtotal").isNull() | (F.abs("diff") > F.lit(tolerance))) \
        .select("order_id", "subtotal", "line_net", "diff")


def monthly_category_sales_from_fact(fact: DataFrame) -> DataFrame:
    """Net sales and units per category and month, from the sales fact table."""
    return fact.groupBy(F.year("order_date").cast("int").alias("year"),
                        F.month("order_date").cast("int").alias("month"), "category_id") \
        .agg(cents(F.sum("net")).alias("net"), F.sum("quantity").cast("bigint").alias("units"))


def yearly_sales_from_fact(fact: DataFrame) -> DataFrame:
    """Orders and net sales per year, from the sales fact table."""
    return fact.groupBy(F.year("order_date").cast("int").alias("year")) \
        .agg(F.countDistinct("order_id").alias("orders"), cents(F.sum("net")).alias("net"))


def shipping_lead_times(headers: DataFrame) -> DataFrame:
    """Per shipper and order year: shipped orders, days from order to shipment, and late shipments.

    days = whole days from the date of order_date to the date of ship_date;
    an order is late when it shipped after its due date.
    """
    shipped = headers.where(F.col("ship_date").isNotNull() & F.col("shipper_id").isNotNull())
    days = F.datediff(F.to_date("ship_date"), F.to_date("order_date"))
    return shipped.groupBy("shipper_id", F.year("order_date").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("shipped_orders"),
        F.avg(days).cast("double").alias("mean_days"),
        F.max(days).cast("int").alias("max_days"),
        F.count_if(F.col("ship_date") > F.col("due_date")).alias("late_orders"),
    ).withColumn("late_share", F.col("late_orders").cast("double") / F.col("shipped_orders").cast("double"))


def order_status_summary(headers: DataFrame) -> DataFrame:
    """Current orders and stored subtotal per order month and status."""
    return headers.groupBy(F.year("order_date").cast("int").alias("year"),
                           F.month("order_date").cast("int").alias("month"), "status") \
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("subtotal").cast(T.DecimalType(29, 4)).alias("subtotal"))


# Jobs over the raw tables in ``root``.

def _hl(spark: SparkSession, root: str):
    t = Tables(spark, root)
    return t, current_headers(t.order_headers), current_lines(t.order_details)


def order_value_spread_job(spark: SparkSession, root: str) -> DataFrame:
    return order_value_spread(current_lines(Tables(spark, root).order_details))


def top_customers_order_count_job(spark: SparkSession, root: str) -> DataFrame:
    return top_customers_order_count(current_headers(Tables(spark, root).order_headers, ["customer_id"]))


def monthly_gross_sales_job(spark: SparkSession, root: str) -> DataFrame:
    _, h, l = _hl(spark, root)
    return monthly_gross_sales(h, l)


def small_orders_job(spark: SparkSession, root: str) -> DataFrame:
    _, h, l = _hl(spark, root)
    return small_orders(h, l)


def seasonal_order_share_job(spark: SparkSession, root: str) -> DataFrame:
    return seasonal_order_share(current_headers(Tables(spark, root).order_headers, ["order_date"]))


def top_shipper_job(spark: SparkSession, root: str) -> DataFrame:
    t, h, l = _hl(spark, root)
    return top_shipper(t.companies, h, l)


def first_last_order_with_lines_job(spark: SparkSession, root: str) -> DataFrame:
    _, h, l = _hl(spark, root)
    return first_last_order_with_lines(h, l)


def top_salesperson_job(spark: SparkSession, root: str) -> DataFrame:
    t, h, l = _hl(spark, root)
    return top_salesperson(l, h, t.staff)


def extreme_subtotal_sum_job(spark: SparkSession, root: str) -> DataFrame:
    return extreme_subtotal_sum(current_headers(Tables(spark, root).order_headers, ["subtotal"]))


def avg_gross_order_value_job(spark: SparkSession, root: str) -> DataFrame:
    return avg_gross_order_value(current_lines(Tables(spark, root).order_details))


def flag_orders_vs_mean_job(spark: SparkSession, root: str) -> DataFrame:
    return flag_orders_vs_mean(current_lines(Tables(spark, root).order_details))


def flag_orders_vs_threshold_job(spark: SparkSession, root: str) -> DataFrame:
    return flag_orders_vs_threshold(current_lines(Tables(spark, root).order_details))


def first_last_order_headers_job(spark: SparkSession, root: str) -> DataFrame:
    return first_last_order_headers(current_headers(Tables(spark, root).order_headers))


def freight_by_customer_job(spark: SparkSession, root: str) -> DataFrame:
    return freight_by_customer(current_headers(Tables(spark, root).order_headers, ["order_date", "customer_id", "freight"]))


def monthly_category_sales_job(spark: SparkSession, root: str) -> DataFrame:
    t, h, l = _hl(spark, root)
    return monthly_category_sales(h, l, t.products, t.product_subcategories)


def salesperson_yearly_ranking_job(spark: SparkSession, root: str) -> DataFrame:
    _, h, l = _hl(spark, root)
    return salesperson_yearly_ranking(h, l)


def yearly_sales_growth_job(spark: SparkSession, root: str) -> DataFrame:
    _, h, l = _hl(spark, root)
    return yearly_sales_growth(h, l)


def shipper_monthly_freight_job(spark: SparkSession, root: str) -> DataFrame:
    return shipper_monthly_freight(current_headers(Tables(spark, root).order_headers,
                                                   ["order_date", "shipper_id", "freight"]))


def discount_summary_by_product_job(spark: SparkSession, root: str) -> DataFrame:
    return discount_summary_by_product(current_lines(Tables(spark, root).order_details))


def product_margin_by_year_job(spark: SparkSession, root: str) -> DataFrame:
    t, h, l = _hl(spark, root)
    return product_margin_by_year(l, h, t.products)


def late_arrival_report_job(spark: SparkSession, root: str) -> DataFrame:
    return late_arrival_report(Tables(spark, root).order_headers)


def unshipped_overdue_orders_job(spark: SparkSession, root: str) -> DataFrame:
    return unshipped_overdue_orders(current_headers(Tables(spark, root).order_headers))


def orders_without_lines_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return orders_without_lines(current_headers(t.order_headers), t.order_details)


def header_line_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    _, h, l = _hl(spark, root)
    return header_line_reconciliation(h, l)


def shipping_lead_times_job(spark: SparkSession, root: str) -> DataFrame:
    return shipping_lead_times(current_headers(Tables(spark, root).order_headers,
                                               ["order_date", "due_date", "ship_date", "shipper_id"]))


def order_status_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return order_status_summary(current_headers(Tables(spark, root).order_headers,
                                                ["order_date", "status", "subtotal"]))
