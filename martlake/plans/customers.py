"""Customer activity, retention, territory and identity reports.

Per-customer work is aggregated before any join on ``customer_id``: a single
store account can place a large share of all orders, and a grouped aggregate
combines its rows map-side, while a join on the raw rows would ship them all
to one task (AQE skew handling covers the joins that remain).
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlake.functions.dates import ts_lit
from martlake.functions.money import cents
from martlake.functions.text import full_name, normalized_email, normalized_phone
from martlake.operators.graph import connected_components
from martlake.operators.joins import broadcast_if_small, in_interval, validity_intervals
from martlake.operators.scan import carry_forward
from martlake.operators.versions import current_accounts, current_headers, current_lines, order_totals
from martlake.session import ensure_checkpoint_dir, new_run_dir
from martlake.sources.store import write_table
from martlake.sources.tables import Tables

RANGE_BLOCK = 1 << 14   # consecutive ids that one row stands for
RANGE_BLOCKS_PER_TASK = 1 << 9   # about 8 million ids


def _store_companies(companies: DataFrame) -> DataFrame:
    return broadcast_if_small(companies.where(F.col("kind") == "store")
                              .select(F.col("company_id").alias("store_id"), F.col("name").alias("store_name"),
                                      "city"))


def customer_activity_split(accounts: DataFrame, headers: DataFrame,
                            date_from: dt.datetime | None = None, date_to: dt.datetime | None = None) -> DataFrame:
    """Customers with at least one current order in [date_from, date_to], and without."""
    h = headers
    if date_from is not None:
        h = h.where(F.col("order_date") >= ts_lit(date_from))
    if date_to is not None:
        h = h.where(F.col("order_date") <= ts_lit(date_to))
    active = h.select("customer_id").distinct().withColumn("active", F.lit(True))
    customers = accounts.select("customer_id").distinct()
    return customers.join(active, "customer_id", "left").agg(
        F.count_if(F.col("active").isNotNull()).alias("with_orders"),
        F.count_if(F.col("active").isNull()).alias("without_orders"),
    )


def top_store_customers(headers: DataFrame, accounts: DataFrame, companies: DataFrame) -> DataFrame:
    """All store-linked customers tied for the most current orders, by customer_id."""
    linked = accounts.select("customer_id", "store_id").join(_store_companies(companies), "store_id")
    counts = headers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("order_count"))
    per = counts.join(linked, "customer_id")
    top = per.select(F.max("order_count")).scalar()
    return per.where(F.col("order_count") == top) \
        .select("customer_id", "store_name", "order_count").orderBy("customer_id")


def _named_accounts(accounts: DataFrame, persons: DataFrame) -> DataFrame:
    """Current accounts whose person exists, with that person's full name."""
    p = persons.select("person_id", full_name().alias("full_name"))
    return accounts.where(F.col("person_id").isNotNull()).join(p, "person_id").select("customer_id", "full_name")


def customer_name_walk(spark: SparkSession, accounts: DataFrame, persons: DataFrame, n: int = 10) -> DataFrame:
    """Names for ``n`` consecutive ids from the first customer with a person.

    An id without an account, person id or known person repeats the previous
    step's name (a distributed carry-forward over the id range).
    """
    start = accounts.where(F.col("person_id").isNotNull()).select(F.min("customer_id")).first()[0]
    if start is None or n <= 0:
        return spark.createDataFrame([], "step int, customer_id bigint, full_name string")
    ids = spark.range(start, start + n).select(F.col("id").alias("customer_id"))
    named = _named_accounts(accounts.where(F.col("customer_id").between(start, start + n - 1)), persons) \
        .withColumn("known", F.lit(True))
    walk = ids.join(named, "customer_id", "left").withColumn("known", F.coalesce("known", F.lit(False)))
    carried = carry_forward(walk, "customer_id", "full_name", "known", out="walk_name")
    return carried.select((F.col("customer_id") - F.lit(start) + 1).cast("int").alias("step"), "customer_id",
                          F.col("walk_name").alias("full_name")).orderBy("step")


def customer_names_in_range(accounts: DataFrame, persons: DataFrame, start: int, n: int = 20) -> DataFrame:
    """'id first last' labels for ids in [start, start + n) that have a known person."""
    a = accounts.where(F.col("customer_id").between(start, start + n - 1))
    p = persons.select("person_id", "first_name", "last_name")
    j = a.where(F.col("person_id").isNotNull()).join(p, "person_id")
    label = F.concat(F.col("customer_id").cast("string"), F.lit(" "), F.col("first_name"), F.lit(" "),
                     F.col("last_name"))
    return j.select("customer_id", label.alias("label")).orderBy("customer_id")


def key_range_presence(spark: SparkSession, accounts: DataFrame, persons: DataFrame, start: int,
                       n: int) -> DataFrame:
    """For every id in [start, start + n): does a current account exist, and a known person?

    Ids may be few and far apart, so the range itself is never shuffled: blocks
    of consecutive ids meet the accounts they hold, and each task then lists the
    ids that its blocks lack.  Blocks are small rows that stand for many ids, so
    they are dealt to tasks by their number, not by their size.
    """
    a = accounts.where(F.col("customer_id").between(start, start + n - 1)).select("customer_id", "person_id")
    known = persons.select("person_id", F.lit(True).alias("has_person"))
    found = a.join(known, "person_id", "left").select("customer_id", F.lit(True).alias("found"),
                                                      F.coalesce("has_person", F.lit(False)).alias("has_person"))
    held = a.groupBy(F.expr(f"(customer_id - {start}L) div {RANGE_BLOCK}").alias("id")).agg(F.collect_set("customer_id").alias("held"))
    first = F.col("id") * RANGE_BLOCK + start
    ids = F.sequence(first, F.least(first + RANGE_BLOCK, F.lit(start + n)) - 1)
    lacking = F.when(F.col("held").isNull(), ids).otherwise(F.array_except(ids, "held"))
    count = -(-n // RANGE_BLOCK)
    blocks = spark.range(count).repartition(count // RANGE_BLOCKS_PER_TASK + 1, "id")
    missing = blocks.join(held, "id", "left").select(F.explode(lacking).alias("customer_id"))
    return found.unionByName(missing.select("customer_id", F.lit(False).alias("found"), F.lit(False).alias("has_person")))


def customer_order_summary(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Per customer: current orders, first and last order date and total net value."""
    t = order_totals(lines).select("order_id", "net")
    j = headers.select("order_id", "customer_id", "order_date").join(t, "order_id", "left")
    return j.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"), F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
        F.coalesce(F.sum("net"), F.lit(0)).cast(T.DecimalType(38, 8)).alias("net_total"),
    )


def customer_cohort_retention(headers: DataFrame) -> DataFrame:
    """Active customers of each first-order-month cohort in each later month.

    Each customer's active months are gathered in one exchange on customer_id
    as a set, deduplicated map-side and bounded by the calendar span however
    many orders the customer places.  The cohort is the set's minimum, and
    the cohort size is the number of customers active in month 0.
    """
    month = F.trunc(F.col("order_date").cast("date"), "month")
    per = headers.groupBy("customer_id").agg(F.collect_set(month).alias("ms"))
    rows = per.select(F.array_min("ms").alias("cohort_month"), F.explode("ms").alias("m"))
    since = (F.year("m") - F.year("cohort_month")) * 12 + F.month("m") - F.month("cohort_month")
    active = rows.groupBy("cohort_month", since.cast("int").alias("months_since")) \
        .agg(F.count(F.lit(1)).alias("active_customers"))
    # One row per cohort and month offset: a table bounded by the calendar span squared.
    w = Window.partitionBy("cohort_month")
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(w)
    return active.select("cohort_month", "months_since", "active_customers", size.alias("cohort_size"))


def repeat_customer_rate(headers: DataFrame) -> DataFrame:
    """Per year: ordering customers, those with two or more orders, and their share."""
    per = headers.groupBy(F.year("order_date").cast("int").alias("year"), "customer_id") \
        .agg(F.count(F.lit(1)).alias("n"))
    return per.groupBy("year").agg(F.count(F.lit(1)).alias("customers"),
                                   F.count_if(F.col("n") >= 2).alias("repeat_customers")) \
        .withColumn("repeat_share", F.col("repeat_customers").cast("double") / F.col("customers").cast("double"))


def customer_order_gaps(headers: DataFrame) -> DataFrame:
    """Mean and longest gap in days between consecutive orders, for customers with two or more.

    The mean telescopes to (last - first) / (orders - 1).  The longest gap is
    found over distinct order dates, so a customer's window holds at most one
    row per calendar day however many orders it places.
    """
    d = headers.select("customer_id", F.col("order_date").cast("date").alias("d"))
    stats = d.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"), F.min("d").alias("lo"),
                                         F.max("d").alias("hi")).where(F.col("orders") >= 2)
    days = d.distinct()
    w = Window.partitionBy("customer_id").orderBy("d")
    gaps = days.withColumn("gap", F.datediff("d", F.lag("d").over(w))).groupBy("customer_id") \
        .agg(F.max("gap").alias("max_gap"))
    return stats.join(gaps, "customer_id", "left").select(
        "customer_id", "orders",
        (F.datediff("hi", "lo").cast("double") / (F.col("orders") - 1).cast("double")).alias("mean_gap_days"),
        F.coalesce("max_gap", F.lit(0)).cast("int").alias("max_gap_days"))


def store_sales_by_city(headers: DataFrame, lines: DataFrame, accounts: DataFrame,
                        companies: DataFrame) -> DataFrame:
    """Yearly net sales to store-linked customers per store city."""
    linked = accounts.select("customer_id", "store_id").join(_store_companies(companies), "store_id") \
        .select("customer_id", "store_id", "city")
    t = order_totals(lines).select("order_id", "net")
    # An order without lines still counts its store.
    per_order = headers.select("order_id", "customer_id", "order_date").join(t, "order_id", "left")
    per_cust = per_order.groupBy("customer_id", F.year("order_date").cast("int").alias("year")) \
        .agg(F.sum("net").alias("net"))
    return per_cust.join(linked, "customer_id").groupBy("city", "year") \
        .agg(F.countDistinct("store_id").alias("stores"), cents(F.sum("net")).alias("net"))


def sales_by_territory_as_of_order(headers: DataFrame, lines: DataFrame, customer_accounts: DataFrame) -> DataFrame:
    """Yearly orders and net per territory, using the account version in effect at order time."""
    versions = customer_accounts.select("customer_id", "modified_at", "territory_id").distinct()
    # The account log grows with the data: joined by customer_id plus a time
    # range (a shuffle join that adaptive execution may broadcast at run time).
    iv = validity_intervals(versions, ["customer_id"], "modified_at", ["territory_id"], open_start=True)
    h = headers.select("order_id", "customer_id", "order_date")
    j = h.join(iv, (h.customer_id == iv.customer_id)
               & in_interval(h.order_date, iv.valid_from, iv.valid_to)).select("order_id", "order_date", "territory_id")
    t = order_totals(lines).select("order_id", "net")
    per = j.join(t, "order_id", "left")
    return per.groupBy("territory_id", F.year("order_date").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("orders"), cents(F.coalesce(F.sum("net"), F.lit(0))).alias("net"))


def territory_sales_rollup(headers: DataFrame, lines: DataFrame, customer_accounts: DataFrame,
                           territories: DataFrame) -> DataFrame:
    """Yearly orders, customers and net per territory, country and region, and in total.

    An order belongs to the territory its customer's account had when it was
    placed, or to none.  NULL names are a group of their own; columns below a
    row's level are NULL.
    """
    versions = customer_accounts.select("customer_id", "modified_at", "territory_id").distinct()
    iv = validity_intervals(versions, ["customer_id"], "modified_at", ["territory_id"], open_start=True)
    h = headers.select("order_id", "customer_id", "order_date")
    placed = h.join(iv, (h.customer_id == iv.customer_id) & in_interval(h.order_date, iv.valid_from, iv.valid_to),
                    "left").select(h.order_id, h.customer_id, F.year("order_date").alias("year"), "territory_id")
    # One row per customer, territory and year, so the four levels repeat few rows.
    sums = placed.join(order_totals(lines).select("order_id", "net"), "order_id", "left") \
        .groupBy("year", "territory_id", "customer_id").agg(F.count(F.lit(1)).alias("orders"), F.sum("net").alias("net"))
    names = broadcast_if_small(territories.select("territory_id", "region", "country", F.col("name").alias("territory")))
    groups = ["year", "region", "country", "territory_id", "territory"]
    levels = {"total": 1, "region": 2, "country": 3, "territory": 5}
    level = F.lit(None)
    for name, n in levels.items():
        level = F.when(F.grouping_id() == 2 ** (len(groups) - n) - 1, name).otherwise(level)
    return sums.join(names, "territory_id", "left") \
        .groupingSets([[F.col(c) for c in groups[:n]] for n in levels.values()], *groups) \
        .agg(level.alias("level"), F.sum("orders").alias("orders"), F.countDistinct("customer_id").alias("customers"),
             F.coalesce(F.sum("net"), F.lit(0)).cast(T.DecimalType(38, 8)).alias("net")) \
        .select("year", "level", "region", "country", "territory_id", "territory", "orders", "customers", "net")


def customer_value_classes(headers: DataFrame, lines: DataFrame, a_percent: int = 80, b_percent: int = 95) -> DataFrame:
    """Customers ranked by net and classed by the share that customers with more net hold.

    Class A holds under ``a_percent`` of all net before it, B under
    ``b_percent``; no net gives C.  Customers with equal net share everything.
    The running total is taken over the distinct values of net, range by range
    of a sorted shuffle; one row per range carries the totals before it.
    """
    ensure_checkpoint_dir(headers.sparkSession)
    exact = T.DecimalType(30, 8)  # leaves room to multiply by a percentage without rounding
    # Orders are summed before the join, so a customer with many orders is one row.
    nets = headers.select("order_id", "customer_id").join(order_totals(lines).select("order_id", "net"), "order_id", "left") \
        .groupBy("customer_id").agg(F.coalesce(F.sum("net"), F.lit(0)).cast(exact).alias("net")).checkpoint()
    values = nets.groupBy("net").agg(F.count(F.lit(1)).alias("n"), F.sum("net").cast(exact).alias("amount")) \
        .repartitionByRange(F.desc("net")).withColumn("part", F.spark_partition_id()).checkpoint()
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = values.groupBy("part").agg(F.sum("n").alias("n"), F.sum("amount").alias("amount")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"),
        F.coalesce(F.sum("amount").over(earlier), F.lit(0)).cast(exact).alias("before"),
        F.sum("amount").over(Window.partitionBy()).cast(exact).alias("all"))
    upto = Window.partitionBy("part").orderBy(F.desc("net")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = values.join(F.broadcast(parts), "part").select(  # one row per partition
        "net", "all", (F.col("n_before") + F.sum("n").over(upto) - F.col("n") + 1).alias("rank"),
        (F.col("before") + F.sum("amount").over(upto)).cast(exact).alias("cumulative_net"), "amount")
    above = (F.col("cumulative_net") - F.col("amount")).cast(exact) * F.lit(Decimal(100))
    kind = F.when(F.col("net") <= 0, "C").when(above < F.col("all") * F.lit(Decimal(a_percent)), "A") \
        .when(above < F.col("all") * F.lit(Decimal(b_percent)), "B").otherwise("C")
    wide = T.DecimalType(38, 8)
    return nets.join(running.withColumn("class", kind), "net").select(
        "customer_id", F.col("net").cast(wide), "rank", F.col("cumulative_net").cast(wide), "class")


def person_master_build(persons: DataFrame, customer_accounts: DataFrame, out: str) -> DataFrame:
    """Write one master record per human and a map from every person to it; return the masters.

    Persons with the same normalized e-mail are one human.  Names and phone
    are each the latest that is known, so they may come from different records.
    """
    spark = persons.sparkSession
    keyed = persons.withColumn("email", normalized_email("email")) \
        .withColumn("alone", F.when(F.col("email").isNull(), F.col("person_id")))
    newest = F.struct("modified_at", -F.col("person_id"))
    # Keys without an e-mail are a person's own, so no group gathers them.
    humans = keyed.groupBy("email", "alone").agg(
        F.min("person_id").alias("master_id"), F.count(F.lit(1)).alias("records"),
        *[F.max_by(c, F.when(F.col(c).isNotNull(), newest)).alias(c) for c in ("first_name", "last_name", "phone")])
    shared = keyed.where("email IS NOT NULL").select("email", "person_id") \
        .join(humans.where("email IS NOT NULL").select("email", "master_id"), "email").select("person_id", "master_id")
    single = keyed.where("email IS NULL").select("person_id", F.col("person_id").alias("master_id"))
    write_table(shared.unionByName(single), f"{out}/person_map")
    accounts = current_accounts(customer_accounts, ["person_id"]).join(spark.read.parquet(f"{out}/person_map"), "person_id") \
        .groupBy("master_id").agg(F.count(F.lit(1)).alias("customers"))
    write_table(humans.join(accounts, "master_id", "left").select(
        "master_id", "records", "first_name", "last_name", "email", "phone",
        F.coalesce("customers", F.lit(0)).alias("customers")), f"{out}/person_master")
    return spark.read.parquet(f"{out}/person_master")


def duplicate_person_candidates(persons: DataFrame) -> DataFrame:
    """Persons sharing a normalized e-mail with another person."""
    p = persons.select("person_id", normalized_email("email").alias("e")).where(F.col("e").isNotNull())
    groups = p.groupBy("e").agg(F.min("person_id").alias("group_id"), F.count(F.lit(1)).alias("group_size")) \
        .where(F.col("group_size") >= 2)
    return p.join(groups, "e").select("person_id", "group_id", "group_size")


def person_identity_clusters(persons: DataFrame) -> DataFrame:
    """Clusters of persons linked, transitively, by a shared normalized e-mail or phone.

    Each shared key links its persons to the smallest of them (a star, not
    all pairs); connected components then merge stars that share persons.
    """
    keys = persons.select("person_id", F.concat(F.lit("e:"), normalized_email("email")).alias("k")) \
        .unionByName(persons.select("person_id", F.concat(F.lit("p:"), normalized_phone("phone")).alias("k"))) \
        .where(F.col("k").isNotNull()).distinct()
    hubs = keys.groupBy("k").agg(F.min("person_id").alias("hub"), F.count(F.lit(1)).alias("n")) \
        .where(F.col("n") >= 2)
    edges = keys.join(hubs, "k").select(F.col("person_id").alias("src"), F.col("hub").alias("dst"))
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").where(F.col("cluster_size") >= 2).select(
        F.col("node").alias("person_id"), F.col("component").alias("cluster_id"), "cluster_size")


def customer_account_history(customer_accounts: DataFrame) -> DataFrame:
    """Validity interval of every account version; only the latest is open and current."""
    v = customer_accounts.distinct()
    w = Window.partitionBy("customer_id").orderBy("modified_at")
    return v.withColumn("valid_to", F.lead("modified_at").over(w)).select(
        "customer_id", "person_id", "store_id", "territory_id", F.col("modified_at").alias("valid_from"),
        "valid_to", F.col("valid_to").isNull().alias("is_current"))


# Jobs over the raw tables in ``root``.

def customer_activity_split_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return customer_activity_split(t.customer_accounts, current_headers(t.order_headers, ["customer_id", "order_date"]))


def top_store_customers_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return top_store_customers(current_headers(t.order_headers, ["customer_id"]),
                               current_accounts(t.customer_accounts), t.companies)


def customer_name_walk_job(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The walk over ``n`` ids from the first customer with a person."""
    t = Tables(spark, root)
    return customer_name_walk(spark, current_accounts(t.customer_accounts), t.persons, n)


def customer_names_in_range_job(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """Labels for ``n`` ids from the smallest customer id."""
    t = Tables(spark, root)
    acc = current_accounts(t.customer_accounts)
    lo = acc.select(F.min("customer_id")).first()[0]
    return customer_names_in_range(acc, t.persons, lo or 0, n)


def key_range_presence_job(spark: SparkSession, root: str) -> DataFrame:
    """Presence of every id from the smallest to the largest customer id."""
    t = Tables(spark, root)
    acc = current_accounts(t.customer_accounts)
    lo, hi = acc.select(F.min("customer_id"), F.max("customer_id")).first()
    if lo is None:
        return key_range_presence(spark, acc, t.persons, 0, 0)
    return key_range_presence(spark, acc, t.persons, int(lo), int(hi) - int(lo) + 1)


def customer_order_summary_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return customer_order_summary(current_headers(t.order_headers, ["customer_id", "order_date"]),
                                  current_lines(t.order_details))


def customer_cohort_retention_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_cohort_retention(current_headers(Tables(spark, root).order_headers, ["customer_id", "order_date"]))


def repeat_customer_rate_job(spark: SparkSession, root: str) -> DataFrame:
    return repeat_customer_rate(current_headers(Tables(spark, root).order_headers, ["customer_id", "order_date"]))


def customer_order_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_order_gaps(current_headers(Tables(spark, root).order_headers, ["customer_id", "order_date"]))


def store_sales_by_city_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return store_sales_by_city(current_headers(t.order_headers, ["customer_id", "order_date"]),
                               current_lines(t.order_details), current_accounts(t.customer_accounts), t.companies)


def sales_by_territory_as_of_order_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sales_by_territory_as_of_order(current_headers(t.order_headers, ["customer_id", "order_date"]),
                                          current_lines(t.order_details), t.customer_accounts)


def territory_sales_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return territory_sales_rollup(current_headers(t.order_headers, ["customer_id", "order_date"]),
                                  current_lines(t.order_details), t.customer_accounts, t.territories)


def customer_value_classes_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return customer_value_classes(current_headers(t.order_headers, ["customer_id"]), current_lines(t.order_details))


def person_master_build_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    return person_master_build(t.persons, t.customer_accounts, out or new_run_dir(spark, "person_master"))


def duplicate_person_candidates_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_person_candidates(Tables(spark, root).persons)


def person_identity_clusters_job(spark: SparkSession, root: str) -> DataFrame:
    return person_identity_clusters(Tables(spark, root).persons)


def customer_account_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the history table into a fresh run folder and return it read back."""
    out = new_run_dir(spark, "account_history")
    write_table(customer_account_history(Tables(spark, root).customer_accounts), out)
    return spark.read.parquet(out)
