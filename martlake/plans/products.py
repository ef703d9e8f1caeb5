"""Product catalog, price history and product sales reports.

The catalog (products, subcategories, categories) and the price history are
dimension-sized; order lines are the fact.  Sales are first reduced to one
row per product with a grouped aggregate (combined map-side, so a product on
a tenth of all lines never lands whole in one task) and only then meet the
catalog.  Catalog sides are broadcast behind a row-count check.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlake.functions.money import cents
from martlake.operators.joins import broadcast_if_small, validity_intervals
from martlake.operators.ranking import rank_desc
from martlake.operators.versions import current_headers, current_lines
from martlake.session import ensure_checkpoint_dir
from martlake.sources.tables import Tables


def product_hierarchy(products: DataFrame, subcategories: DataFrame, categories: DataFrame,
                      how: str = "inner") -> DataFrame:
    """product_id with its subcategory and category ids and names.

    Subcategories and categories are small catalog tables, broadcast behind the
    size check, so building the hierarchy shuffles nothing.
    """
    s = broadcast_if_small(subcategories.select("subcategory_id", "category_id", F.col("name").alias("subcategory")))
    c = broadcast_if_small(categories.select("category_id", F.col("name").alias("category")))
    return products.select("product_id", "subcategory_id").join(s, "subcategory_id", how) \
        .join(c, "category_id", how).select("product_id", "subcategory_id", "category_id", "subcategory", "category")


def product_category_map(products: DataFrame, subcategories: DataFrame, how: str = "inner") -> DataFrame:
    """product_id, subcategory_id and category_id, broadcast behind the size check.

    Both inputs are catalog tables, so the map is built and shipped without a
    shuffle; ``how="left"`` keeps uncategorized and unplaced products with a
    NULL category.
    """
    subs = broadcast_if_small(subcategories.select("subcategory_id", "category_id"))
    return broadcast_if_small(products.select("product_id", "subcategory_id").join(subs, "subcategory_id", how)
                              .select("product_id", "subcategory_id", "category_id"))


def product_net(lines: DataFrame) -> DataFrame:
    """Per product: summed line net (NULLs skipped)."""
    return lines.groupBy("product_id").agg(F.sum("net").alias("net"))


def subcategory_sales_rank(lines: DataFrame, products: DataFrame, subcategories: DataFrame,
                           categories: DataFrame) -> DataFrame:
    """Net sales per (category, subcategory) name and its rank within the category."""
    h = broadcast_if_small(product_hierarchy(products, subcategories, categories))
    per = product_net(lines).join(h, "product_id") \
        .groupBy("category", "subcategory").agg(cents(F.sum("net"), 15).alias("sales"))
    return rank_desc(per, ["category"], "sales").select("category", "subcategory", "sales", "rank") \
        .orderBy("category", "rank", "subcategory")


def products_per_category(products: DataFrame, subcategories: DataFrame, categories: DataFrame) -> DataFrame:
    """Products per category; unplaced products form one NULL group."""
    h = product_hierarchy(products, subcategories, categories, how="left")
    known = F.col("category").isNotNull() & F.col("category_id").isNotNull()
    return h.select(F.when(known, F.col("category_id")).alias("category_id"),
                    F.when(known, F.col("category")).alias("category")) \
        .groupBy("category_id", "category").agg(F.count(F.lit(1)).alias("product_count"))


def top_products_in_subcategory(products: DataFrame, subcategory_id: int, n: int = 10) -> DataFrame:
    """The ``n`` priciest distinct (name, list_price) pairs of one subcategory."""
    pairs = products.where(F.col("subcategory_id") == F.lit(subcategory_id)).select("name", "list_price").distinct()
    return pairs.orderBy(F.col("list_price").desc(), F.col("name").asc()).limit(n)


# Stored query over a view named ``products``; call with named (:subcategory_id,
# :n) or, in the positional form, ? markers in the same order.
TOP_PRODUCTS_IN_SUBCATEGORY_SQL = """
SELECT name, list_price
FROM (SELECT DISTINCT name, list_price FROM products WHERE subcategory_id = :subcategory_id)
ORDER BY list_price DESC, name ASC
LIMIT :n
"""


def top_products_in_subcategory_sql(spark: SparkSession, products: DataFrame, subcategory_id: int, n: int = 10,
                                    positional: bool = False) -> DataFrame:
    """Run the stored query from SQL, with named or positional parameters."""
    products.createOrReplaceTempView("products")
    if positional:
        text = TOP_PRODUCTS_IN_SUBCATEGORY_SQL.replace(":subcategory_id", "?").replace(":n", "?")
        return spark.sql(text, args=[subcategory_id, n])
    return spark.sql(TOP_PRODUCTS_IN_SUBCATEGORY_SQL, args={"subcategory_id": subcategory_id, "n": n})


def exact_start_prices(price_history: DataFrame, products: DataFrame) -> DataFrame:
    """Largest list price per (product, start_date) for products that exist."""
    known = products.select("product_id").distinct()
    return price_history.join(known, "product_id", "left_semi").groupBy("product_id", "start_date") \
        .agg(F.max("list_price").alias("list_price"))


def list_price_on_date(price_history: DataFrame, products: DataFrame, requests: DataFrame) -> DataFrame:
    """For each distinct (product_id, on_date) request, the price of a period starting exactly then."""
    prices = exact_start_prices(price_history, products)
    r = requests.select("product_id", "on_date").distinct() \
        .withColumn("start_date", F.col("on_date").cast("timestamp_ntz"))
    return r.join(prices, ["product_id", "start_date"], "left").select("product_id", "on_date", "list_price")


def price_requests(price_history: DataFrame) -> DataFrame:
    """Every price-period start date, and the day after it, as (product_id, on_date)."""
    d = price_history.select("product_id", F.col("start_date").cast("date").alias("on_date")).distinct()
    return d.unionByName(d.select("product_id", F.date_add("on_date", 1).alias("on_date"))).distinct()


def register_list_price_function(spark: SparkSession, price_history: DataFrame, products: DataFrame,
                                 name: str = "list_price_on") -> str:
    """Register ``name(product_id, on_date)`` as a SQL scalar function over these tables."""
    view = f"{name}_prices"
    exact_start_prices(price_history, products).createOrReplaceTempView(view)
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(pid BIGINT, on_date DATE)
        RETURNS DECIMAL(19,4)
        RETURN (SELECT max(p.list_price) FROM {view} p
                WHERE p.product_id = pid AND p.start_date = CAST(on_date AS TIMESTAMP_NTZ))
    """)
    return name


def product_supplier_contacts(products: DataFrame, companies: DataFrame, name: str) -> DataFrame:
    """Supplier contacts of every product whose trimmed, lower-cased name matches."""
    p = products.where(F.lower(F.trim(F.col("name"))) == F.lower(F.trim(F.lit(name)))) \
        .select("product_id", "supplier_id")
    s = broadcast_if_small(companies.where(F.col("kind") == "supplier").select(
        F.col("company_id").alias("supplier_id"), F.col("name").alias("company_name"),
        F.concat(F.col("address"), F.lit(" / "), F.col("city")).alias("address_city"), "phone"))
    return p.join(s, "supplier_id").select("product_id", "supplier_id", "company_name", "address_city", "phone")


def top_products_per_category(lines: DataFrame, products: DataFrame, subcategories: DataFrame,
                              k: int = 5) -> DataFrame:
    """The ``k`` best-selling products of each category, ties at the cut kept."""
    cat = product_category_map(products, subcategories).select("product_id", "category_id")
    per = product_net(lines).join(cat, "product_id").select("category_id", "product_id",
                                                            cents("net").alias("net"))
    return rank_desc(per, ["category_id"], "net").where(F.col("rank") <= k)


def frequently_bought_together(lines: DataFrame, min_orders: int = 20) -> DataFrame:
    """Product pairs bought together in at least ``min_orders`` distinct orders.

    The basket (distinct order and product) is written once to the shared
    checkpoint folder, since both the product counts and the pairs read it.
    A pair can reach the bar only if each product does on its own, so
    products in fewer orders are removed before pairs are formed (the a-priori
    rule).  The surviving product set is small and is broadcast
    behind a row-count check, so the filter never shuffles the basket by a
    skewed product id.  Pairs are formed within one order only: after the
    distinct step an order holds each product once, so an order yields at
    most P(P-1)/2 pairs for P frequent products, however many lines it has.
    Pair counts use a map-side combined aggregate.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    basket = lines.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull()) \
        .select("order_id", "product_id").distinct().checkpoint()
    frequent = basket.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")) \
        .where(F.col("n") >= min_orders).select("product_id").checkpoint()
    kept = basket.join(broadcast_if_small(frequent), "product_id", "left_semi")
    # One exchange on order_id gathers each order's frequent products (each once, so at most P);
    # the pairs a < b are then expanded by array functions inside the same task.
    per_order = kept.groupBy("order_id").agg(F.array_sort(F.collect_list("product_id")).alias("p"))
    pairs = per_order.select(F.explode(F.flatten(F.transform(
        "p", lambda x, i: F.transform(F.slice("p", i + 2, F.size("p") - i - 1),
                                      lambda y: F.struct(x.alias("product_a"), y.alias("product_b")))))).alias("pair")) \
        .select("pair.product_a", "pair.product_b")
    return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")) \
        .where(F.col("orders_together") >= min_orders)


def product_price_change_log(price_history: DataFrame) -> DataFrame:
    """Every price row with its predecessor's price and the relative change."""
    ph = price_history.select("product_id", "start_date", "list_price").distinct()
    w = Window.partitionBy("product_id").orderBy("start_date", "list_price")
    prev = ph.withColumn("previous_price", F.lag("list_price").over(w)).where(F.col("previous_price").isNotNull())
    ratio = F.when(F.col("previous_price") == 0, F.lit(None).cast("double")) \
        .otherwise(F.col("list_price").cast("double") / F.col("previous_price").cast("double") - F.lit(1.0))
    return prev.select("product_id", "start_date", "list_price", "previous_price", ratio.alias("change_ratio"))


def price_intervals(price_history: DataFrame) -> DataFrame:
    """Disjoint ``[valid_from, valid_to)`` list-price periods per product.

    A period runs from one start_date to the product's next start_date; on a
    shared start the largest price wins; end dates are not used.
    """
    starts = price_history.groupBy("product_id", "start_date").agg(F.max("list_price").alias("list_price"))
    return validity_intervals(starts, ["product_id"], "start_date", ["list_price"])


def line_price_vs_list_price(lines: DataFrame, headers: DataFrame, price_history: DataFrame,
                             header_columns: Sequence[str] = ()) -> DataFrame:
    """Each line's unit price against the list price in effect on its order date (as-of join).

    The price periods are a catalog-sized table, broadcast behind a row-count
    check, so the lines meet them where they are.  ``header_columns`` carries
    further header columns through the one join with the headers.
    """
    iv = broadcast_if_small(price_intervals(price_history))
    j = lines.select("order_id", "line_no", "product_id", "unit_price") \
        .join(headers.select("order_id", "order_date", *header_columns), "order_id")
    cond = (j.product_id == iv.product_id) & (iv.valid_from <= j.order_date) \
        & (iv.valid_to.isNull() | (j.order_date < iv.valid_to))
    m = j.join(iv, cond, "left").select(j.order_id, j.line_no, j.product_id, j.order_date, j.unit_price,
                                        iv.list_price.alias("list_price_asof"), *[j[c] for c in header_columns])
    ratio = F.when(F.col("list_price_asof") == 0, F.lit(None).cast("double")) \
        .otherwise(F.col("unit_price").cast("double") / F.col("list_price_asof").cast("double"))
    return m.withColumn("ratio", ratio)


def carry_forward_list_price(price_history: DataFrame, last_day: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Daily list price per product from its first start through ``last_day``.

    Each price period generates its own days (from its start up to the day
    before the next start, capped at ``last_day``), so no day grid is joined
    and every day belongs to exactly one period.
    """
    days = price_history.select("product_id", F.col("start_date").cast("date").alias("d"), "start_date",
                                "list_price")
    per_day = days.groupBy("product_id", "d").agg(
        F.max_by(F.struct("start_date", "list_price"), F.struct("start_date", "list_price")).alias("x")) \
        .select("product_id", "d", F.col("x.list_price").alias("list_price"))
    w = Window.partitionBy("product_id").orderBy("d")
    last = F.lit(last_day)
    periods = per_day.withColumn("next_d", F.lead("d").over(w)) \
        .withColumn("to_d", F.least(F.coalesce(F.date_sub("next_d", 1), last), last)) \
        .where(F.col("d") <= F.col("to_d"))
    return periods.select("product_id", F.explode(F.sequence("d", "to_d")).alias("day"), "list_price")


def price_period_overlaps(price_history: DataFrame) -> DataFrame:
    """Price periods whose end_date reaches the next period's start."""
    ph = price_history.select("product_id", "start_date", "end_date").distinct()
    w = Window.partitionBy("product_id").orderBy("start_date")
    return ph.withColumn("next_start_date", F.lead("start_date").over(w)).where(
        F.col("end_date").isNotNull() & F.col("next_start_date").isNotNull()
        & (F.col("end_date") >= F.col("next_start_date"))) \
        .select("product_id", "start_date", "end_date", "next_start_date")


def list_price_consistency(products: DataFrame, price_history: DataFrame) -> DataFrame:
    """Products whose catalog list price differs from the price of their latest price period.

    The latest period is the one with the greatest start_date (the largest
    price on a shared start); products without price history are not listed.
    """
    latest = price_history.groupBy("product_id").agg(
        F.max_by(F.struct("start_date", "list_price"), F.struct("start_date", "list_price")).alias("x")) \
        .select("product_id", F.col("x.start_date").alias("period_start"),
                F.col("x.list_price").alias("history_price"))
    return products.select("product_id", F.col("list_price").alias("catalog_price")).join(latest, "product_id") \
        .where(F.col("catalog_price") != F.col("history_price")) \
        .select("product_id", "catalog_price", "history_price", "period_start",
                (F.col("catalog_price") - F.col("history_price")).cast(T.DecimalType(20, 4)).alias("difference"))


# Jobs over the raw tables in ``root``.

def subcategory_sales_rank_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return subcategory_sales_rank(current_lines(t.order_details), t.products, t.product_subcategories,
                                  t.product_categories)


def products_per_category_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return products_per_category(t.products, t.product_subcategories, t.product_categories)


def _busiest_subcategory(products: DataFrame) -> int:
    """The subcategory holding the most products (smallest id on ties)."""
    row = products.where(F.col("subcategory_id").isNotNull()).groupBy("subcategory_id") \
        .agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("n").desc(), "subcategory_id").first()
    return int(row["subcategory_id"]) if row else 0


def top_products_in_subcategory_job(spark: SparkSession, root: str) -> DataFrame:
    products = Tables(spark, root).products
    return top_products_in_subcategory(products, _busiest_subcategory(products))


def list_price_on_date_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return list_price_on_date(t.price_history, t.products, price_requests(t.price_history))


def _first_product_name(products: DataFrame) -> str:
    row = products.orderBy("product_id").select("name").first()
    return row["name"] if row else ""


def product_supplier_contacts_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return product_supplier_contacts(t.products, t.companies, _first_product_name(t.products))


def top_products_per_category_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return top_products_per_category(current_lines(t.order_details), t.products, t.product_subcategories)


def frequently_bought_together_job(spark: SparkSession, root: str) -> DataFrame:
    return frequently_bought_together(current_lines(Tables(spark, root).order_details, with_values=False))


def product_price_change_log_job(spark: SparkSession, root: str) -> DataFrame:
    return product_price_change_log(Tables(spark, root).price_history)


def line_price_vs_list_price_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return line_price_vs_list_price(current_lines(t.order_details, with_values=False),
                                    current_headers(t.order_headers, ["order_date"]), t.price_history)


def carry_forward_list_price_job(spark: SparkSession, root: str) -> DataFrame:
    return carry_forward_list_price(Tables(spark, root).price_history)


def price_period_overlaps_job(spark: SparkSession, root: str) -> DataFrame:
    return price_period_overlaps(Tables(spark, root).price_history)


def list_price_consistency_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return list_price_consistency(t.products, t.price_history)
