"""Load jobs: typed, validated, restartable tables built from the raw extract.

Every job reads with declared schemas, sets failing rows aside with the first
rule they break, and writes plain partitioned Parquet with dynamic partition
overwrite, so re-running a job (or resuming after a stop) rewrites the same
partitions and never duplicates rows.  Output folders are arguments; the
``*_job`` entry points write to ``out``, by default a fresh run folder under
the session's shared work folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlake.functions.dates import in_year, ts_lit
from martlake.functions.money import line_gross, line_net
from martlake.operators.joins import broadcast_if_small
from martlake.operators.keys import dense_keys
from martlake.operators.versions import current_accounts, current_headers, latest_by
from martlake.plans.products import product_category_map
from martlake.session import ensure_checkpoint_dir, new_run_dir, staged
from martlake.sources.store import KeyedTable, read_table, write_table
from martlake.sources.tables import SCHEMAS, Tables, columns_of

STAFF_COLUMNS = [f.name for f in SCHEMAS["staff"].fields]
HEADER_COLUMNS = [f.name for f in SCHEMAS["order_headers"].fields]
ACCOUNT_COLUMNS = [f.name for f in SCHEMAS["customer_accounts"].fields]
LINE_OUTPUT = ["order_id", "line_no", "product_id", "quantity", "unit_price", "discount", "net", "modified_at"]
RAW_LINE_COLUMNS = ["product_id", "quantity", "unit_price", "discount", "carrier_tracking_number"]


RAW_LINES = columns_of("order_details", ["order_id", "line_no", *RAW_LINE_COLUMNS, "modified_at"])


def _first_reason(*rules: tuple[F.Column, str]) -> F.Column:
    """The name of the first rule whose condition is true, else NULL."""
    expr = None
    for cond, name in rules:
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def _flag_known(df: DataFrame, col: str, keys: DataFrame, flag: str, catalog: bool = False) -> DataFrame:
    """Add boolean ``flag``: ``col`` is found among ``keys`` (one column, any name).

    ``catalog`` marks a fixed-size key set (products, companies, departments),
    broadcast behind a row-count check.  Key sets that grow with the data
    (order or customer ids) are left to the planner: a shuffle join, turned
    into a broadcast at run time by adaptive execution when they are small.
    """
    k = keys.select(F.col(keys.columns[0]).alias(col)).distinct().withColumn(flag, F.lit(True))
    if catalog:
        k = broadcast_if_small(k)
    return df.join(k, col, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


# Workforce

def load_workforce_tables(departments: DataFrame, positions: DataFrame, staff: DataFrame, out: str) -> DataFrame:
    """Write departments and positions, then staff checked against them; return accepted staff.

    Pay is stored with 7 digits, 2 of them decimals; a salary or allowance that needs more is rejected.
    """
    spark = staff.sparkSession
    write_table(departments.distinct(), f"{out}/departments")
    write_table(positions.distinct(), f"{out}/positions")
    dep = spark.read.parquet(f"{out}/departments").select("department_id")
    pos = spark.read.parquet(f"{out}/positions").select("position_id")
    s = staff.distinct()
    versions = s.groupBy("employee_id").agg(F.count(F.lit(1)).alias("_versions"))
    s = s.join(versions, "employee_id")
    s = _flag_known(s, "department_id", dep, "_dep", catalog=True)
    s = _flag_known(s, "position_id", pos, "_pos", catalog=True)
    s = _flag_known(s, "manager_id", staff.select("employee_id"), "_mgr")
    pay = {c: F.col(c).cast(T.DecimalType(7, 2)) for c in ("salary", "allowance")}
    misfit = [F.col(c).isNotNull() & ((F.abs(c) >= 100000) | (F.col(c) != F.round(c, 2))) for c in pay]
    reason = _first_reason(
        (F.col("_versions") > 1, "conflicting_rows"),
        (F.col("department_id").isNotNull() & ~F.col("_dep"), "unknown_department"),
        (F.col("position_id").isNotNull() & ~F.col("_pos"), "unknown_position"),
        (F.col("manager_id").isNotNull() & ~F.col("_mgr"), "unknown_manager"),
        (F.char_length("first_name") > 20, "first_name_too_long"),
        (F.char_length("last_name") > 25, "last_name_too_long"),
        (misfit[0] | misfit[1], "pay_out_of_range"),
    )
    checked = s.withColumn("reason", reason).select(*STAFF_COLUMNS, "reason").cache()
    write_table(checked.where(F.col("reason").isNotNull()), f"{out}/staff_rejected")
    write_table(checked.where(F.col("reason").isNull()).select(*STAFF_COLUMNS).withColumns(pay), f"{out}/staff")
    checked.unpersist()
    return spark.read.parquet(f"{out}/staff").select(*STAFF_COLUMNS)


def import_staff_text(staff_text: DataFrame, out: str) -> DataFrame:
    """Type the text fields of a staff export; return every line with its values or the reason it was rejected.

    Accepted rows are written as a typed table, rejected lines as received.
    The first line of an employee that passes all other checks is kept.
    """
    spark = staff_text.sparkSession
    ensure_checkpoint_dir(spark)
    ids, pay = ["employee_id", "department_id", "position_id"], ["salary", "allowance"]
    fields = [c for c in staff_text.columns if c != "line_id"]
    text = {c: F.nullif(F.trim(c), F.lit("")) for c in fields}
    typed = {c: text[c].try_cast("bigint") for c in ids} | {"hire_date": text["hire_date"].try_cast("date")}
    # Three decimals settle how an amount rounds to two.
    typed |= {c: F.round(F.regexp_extract(text[c], r"^-?[0-9]+(\.[0-9]{1,3})?", 0).try_cast(T.DecimalType(38, 3)), 2)
              for c in pay}
    typed |= {c: text[c] for c in ("first_name", "last_name")}

    def broken(columns: Sequence[str], wrong) -> F.Column:
        found = F.lit(False)
        for c in columns:
            found = found | (text[c].isNotNull() & F.coalesce(wrong(c), F.lit(True)))
        return found

    reason = _first_reason(
        (text["employee_id"].isNull() | broken(ids, lambda c: ~text[c].rlike(r"\A[0-9]+\z") | typed[c].isNull()), "bad_id"),
        (broken(["hire_date"], lambda c: ~text[c].rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z") | typed[c].isNull()), "bad_date"),
        (broken(pay, lambda c: ~text[c].rlike(r"\A-?[0-9]+(\.[0-9]+)?\z")), "bad_amount"),
        (broken(pay, lambda c: F.abs(typed[c]) >= 100000), "out_of_range"),
        ((F.char_length(text["first_name"]) > 20) | (F.char_length(text["last_name"]) > 25), "too_long"))
    values = F.struct(*[typed[c].alias(c) for c in fields])
    checked = staff_text.select("line_id", F.struct(*fields).alias("raw"), values.alias("v"), reason.alias("reason")).checkpoint()
    first = checked.where("reason IS NULL").groupBy("v.employee_id").agg(F.min("line_id").alias("first_line"))
    checked = checked.join(first, F.col("v.employee_id") == first.employee_id, "left") \
        .withColumn("reason", F.when(F.col("reason").isNull() & (F.col("line_id") > F.col("first_line")), "repeated_id")
                    .otherwise(F.col("reason"))).checkpoint()
    kinds = {c: SCHEMAS["staff"][c].dataType for c in fields}
    accepted = F.col("reason").isNull()
    write_table(checked.where(accepted).select("line_id", *[F.col(f"v.{c}").try_cast(k).alias(c) for c, k in kinds.items()]),
                f"{out}/staff_imported")
    write_table(checked.where(~accepted).select("line_id", "raw.*", "reason"), f"{out}/staff_text_rejected")
    return checked.select("line_id", *[F.when(accepted, F.col(f"v.{c}")).try_cast(k).alias(c) for c, k in kinds.items()],
                          "reason")


# Order headers

def validate_headers(order_headers: DataFrame, customer_accounts: DataFrame, companies: DataFrame) -> DataFrame:
    """Current headers with ``reason``: the first rule broken, NULL when accepted."""
    cur = current_headers(order_headers, [c for c in HEADER_COLUMNS if c not in ("order_id", "revision")])
    cur = _flag_known(cur, "customer_id", customer_accounts.select("customer_id"), "_cust")
    shippers = companies.where(F.col("kind") == "shipper").select("company_id")
    cur = _flag_known(cur, "shipper_id", shippers, "_ship", catalog=True)
    reason = _first_reason((~F.col("_cust"), "unknown_customer"),
                           (F.col("shipper_id").isNotNull() & ~F.col("_ship"), "unknown_shipper"))
    return cur.withColumn("reason", reason).select(*HEADER_COLUMNS, "reason")


def ingest_order_headers(order_headers: DataFrame, customer_accounts: DataFrame, companies: DataFrame,
                         out: str) -> DataFrame:
    """Write accepted current headers partitioned by order year and month, rejects aside."""
    spark = order_headers.sparkSession
    # Both outputs read the validated headers: computed once, written to the shared work folder.
    checked = staged(validate_headers(order_headers, customer_accounts, companies)
                     .withColumn("order_year", F.year("order_date")).withColumn("order_month", F.month("order_date")), "headers")
    write_table(checked.where(F.col("reason").isNull()).drop("reason"), f"{out}/order_headers",
                ["order_year", "order_month"], whole=True)
    write_table(checked.where(F.col("reason").isNotNull()), f"{out}/order_headers_rejected",
                ["order_year", "order_month"], whole=True)
    return read_table(spark, f"{out}/order_headers", checked.schema).select(*HEADER_COLUMNS)


# Order lines

def validate_lines(lines: DataFrame, order_ids: DataFrame, product_ids: DataFrame) -> DataFrame:
    """Lines with ``reason``: the first of unknown_order, unknown_product, bad_quantity, missing_price."""
    v = _flag_known(lines, "order_id", order_ids, "_order")
    v = _flag_known(v, "product_id", product_ids, "_product", catalog=True)
    reason = _first_reason((~F.col("_order"), "unknown_order"), (~F.col("_product"), "unknown_product"),
                           (F.col("quantity") <= 0, "bad_quantity"), (F.col("unit_price").isNull(), "missing_price"))
    return v.withColumn("reason", reason).drop("_order", "_product")


def accepted_line_values(lines: DataFrame) -> DataFrame:
    """Accepted line columns: discount with NULL as 0 and the exact net."""
    d = F.coalesce(F.col("discount"), F.lit(0)).cast(T.DecimalType(5, 4))
    return lines.withColumn("discount", d).withColumn("net", line_net()).select(*LINE_OUTPUT)


def current_raw_lines(order_details: DataFrame) -> DataFrame:
    return latest_by(order_details, ["order_id", "line_no"], "modified_at", RAW_LINE_COLUMNS)


def checked_lines(order_details: DataFrame, order_headers: DataFrame, products: DataFrame) -> DataFrame:
    return validate_lines(current_raw_lines(order_details), order_headers.select("order_id"),
                          products.select("product_id"))


def ingest_order_details(order_details: DataFrame, order_headers: DataFrame, products: DataFrame,
                         out: str) -> DataFrame:
    """Write accepted current lines partitioned by arrival year and month, rejects to quarantine."""
    spark = order_details.sparkSession
    # The line set is the largest input and both outputs read it: the scan, the current-version
    # shuffle and the validation joins run once, and the result is written to the shared work
    # folder as Parquet, a fraction of the size of a checkpoint's rows.
    checked = staged(checked_lines(order_details, order_headers, products).drop("carrier_tracking_number")
                     .withColumn("arrival_year", F.year("modified_at")).withColumn("arrival_month", F.month("modified_at")),
                     "checked_lines")
    accepted = accepted_line_values(checked.where(F.col("reason").isNull())) \
        .withColumn("arrival_year", F.year("modified_at")).withColumn("arrival_month", F.month("modified_at"))
    write_table(accepted.drop("net"), f"{out}/order_details", ["arrival_year", "arrival_month"], whole=True,
                derived={"net": line_net()})
    write_table(checked.where(F.col("reason").isNotNull()).select("order_id", "line_no", "modified_at", "reason",
                                                                  "arrival_year", "arrival_month"),
                f"{out}/order_details_quarantine", ["arrival_year", "arrival_month"], whole=True)
    return read_table(spark, f"{out}/order_details", accepted.schema).select(*LINE_OUTPUT)


def quarantine_order_details(order_details: DataFrame, order_headers: DataFrame, products: DataFrame,
                             out: str) -> DataFrame:
    """Write and return the current lines that break a rule, with the first rule broken."""
    spark = order_details.sparkSession
    bad = checked_lines(order_details, order_headers, products).where(F.col("reason").isNotNull()) \
        .select("order_id", "line_no", "modified_at", "reason")
    write_table(bad, f"{out}/order_details_quarantine")
    return spark.read.parquet(f"{out}/order_details_quarantine")


def incremental_order_details_load(order_details: DataFrame, order_headers: DataFrame, products: DataFrame,
                                   out: str, stop_after: int | None = None) -> DataFrame:
    """Load lines in batches of a quarter of arrivals, resuming after the last one.

    Each batch holds the raw lines from the latest stored arrival up to the
    end of a quarter.  A later run starts at that arrival again, inclusively: rows
    it has seen merge into themselves, and the rest of a quarter in which the last
    run ended is not missed.  The lines are validated when the table is read, so
    a correction that turns a line invalid removes it and a late header accepts
    its lines.  ``stop_after`` stops after that many batches (to exercise resuming).
    """
    table = KeyedTable(order_details.sparkSession, f"{out}/order_details_log", RAW_LINES, ["order_id", "line_no"], "modified_at")
    low = table.newest()
    pending = order_details if low is None else order_details.where(F.col("modified_at") >= ts_lit(low))
    # One boundary per quarter: a short list, bounded by the time span.
    ends = [r[0] for r in pending.select(F.add_months(F.trunc(F.col("modified_at").cast("date"), "quarter"), 3).alias("e"))
            .where("e IS NOT NULL").distinct().orderBy("e").collect()]
    for end in ends[:stop_after]:
        upper = dt.datetime.combine(end, dt.time())
        batch = pending.where(F.col("modified_at") < ts_lit(upper))
        table.add(batch if low is None else batch.where(F.col("modified_at") >= ts_lit(low)))
        low = upper
    checked = validate_lines(table.rows(), order_headers.select("order_id"), products.select("product_id"))
    return accepted_line_values(checked.where(F.col("reason").isNull()))


# Customer accounts

def account_table(spark: SparkSession, out: str) -> KeyedTable:
    """The merged customer accounts below ``out``: per customer the change with the latest ``modified_at``."""
    return KeyedTable(spark, f"{out}/customer_accounts", SCHEMAS["customer_accounts"], ["customer_id"], "modified_at")


def upsert_customer_accounts(spark: SparkSession, batches: Sequence[DataFrame], out: str) -> DataFrame:
    """Merge change-log batches into the current customer table, a later modified_at winning.

    Neither repeated batches nor their order change the result, and batches of
    earlier calls stay.
    """
    table = account_table(spark, out)
    for b in batches:
        table.add(b)
    return table.rows()


def account_arrival_batches(customer_accounts: DataFrame) -> list[DataFrame]:
    """The change log as it arrived: one batch per calendar year of ``modified_at``.

    The years are a short list bounded by the time span; each batch is a
    half-open time range, pushed into the Parquet scan.
    """
    years = sorted(r[0] for r in customer_accounts.select(F.year("modified_at").alias("y"))
                   .where(F.col("y").isNotNull()).distinct().collect())
    return [customer_accounts.where(in_year("modified_at", y)) for y in years]


# Sales fact

FACT_COLUMNS = ["order_id", "line_no", "order_date", "customer_id", "store_id", "salesperson_id", "shipper_id",
                "product_id", "subcategory_id", "category_id", "quantity", "unit_price", "discount", "gross", "net"]


def sales_fact(lines: DataFrame, headers: DataFrame, customer_accounts: DataFrame, products: DataFrame,
               subcategories: DataFrame) -> DataFrame:
    """One row per accepted line of an accepted order, with order, customer and product attributes."""
    h = headers.select("order_id", "order_date", "customer_id", "salesperson_id", "shipper_id")
    stores = current_accounts(customer_accounts, ["store_id"]).select("customer_id", "store_id")
    prod = product_category_map(products, subcategories, "left")
    # Accounts meet the orders, not their lines: one customer may place a large share of them.
    h = h.join(stores, "customer_id", "left")
    return lines.join(h, "order_id").join(prod, "product_id", "left") \
        .withColumn("gross", line_gross()).select(*FACT_COLUMNS)


def write_sales_fact(fact: DataFrame, out: str) -> DataFrame:
    """Write the fact, rebuilt from all lines, partitioned by order year and month."""
    parted = fact.withColumn("order_year", F.year("order_date")).withColumn("order_month", F.month("order_date"))
    write_table(parted.drop("gross", "net"), f"{out}/sales_fact", ["order_year", "order_month"], whole=True,
                derived={"gross": line_gross(), "net": line_net()})
    return read_table(fact.sparkSession, f"{out}/sales_fact", parted.schema).select(*FACT_COLUMNS)


# Catalog

def _name_key(c: F.Column) -> F.Column:
    return F.rtrim(F.lower(c))


def _catalog_batch(spark: SparkSession, pairs: DataFrame | Sequence[tuple[str, str]]) -> DataFrame:
    """The distinct (category, subcategory) pairs of a batch given as rows or as a DataFrame."""
    if isinstance(pairs, DataFrame):
        return pairs.select(F.col("category").cast("string"), F.col("subcategory").cast("string")).distinct()
    return spark.createDataFrame(list(dict.fromkeys(pairs)), "category string, subcategory string")


def _invalid_name(c: F.Column) -> F.Column:
    """NULL, blank (only white space) or longer than the 50-character column."""
    return c.isNull() | c.rlike(r"(?U)^\s*$") | (F.length(c) > 50)


def append_catalog_entries(categories: DataFrame, subcategories: DataFrame,
                           pairs: DataFrame | Sequence[tuple[str, str]], now: dt.datetime | None,
                           out: str) -> DataFrame:
    """Add categories and subcategories together, or raise and change nothing.

    ``pairs`` holds (category, subcategory) names, as a DataFrame with those
    two columns or as a list of tuples.  The batch is checked first: names
    must be non-blank, at most 50 characters, and new to their table
    (ignoring case and trailing spaces).  New ids continue above the current
    maxima in name order.  Both updated tables are written into one fresh
    version folder, and only then is a pointer to it added to ``CURRENT``, so
    readers see both changes or neither, also after a crash.  ``now`` stamps the new rows; None
    takes the current local time once, on the driver, so every new row and the
    returned rows carry the same stamp.
    """
    spark = categories.sparkSession
    if now is None:
        now = dt.datetime.now()
    batch = _catalog_batch(spark, pairs)
    bad = [tuple(r) for r in batch.where(_invalid_name(F.col("category")) | _invalid_name(F.col("subcategory")))
           .limit(5).collect()]
    if bad:
        raise ValueError(f"invalid catalog names: {bad}")
    clash_cat = batch.select(_name_key(F.col("category")).alias("k")).distinct() \
        .join(categories.select(_name_key(F.col("name")).alias("k")), "k")
    clash_sub = batch.select(_name_key(F.col("subcategory")).alias("k")).distinct() \
        .join(subcategories.select(_name_key(F.col("name")).alias("k")), "k")
    clashes = [r[0] for r in clash_cat.unionByName(clash_sub).limit(5).collect()]
    if clashes:
        raise ValueError(f"catalog names already exist: {clashes}")
    max_cat, = categories.agg(F.coalesce(F.max("category_id"), F.lit(0))).first()
    max_sub, = subcategories.agg(F.coalesce(F.max("subcategory_id"), F.lit(0))).first()
    ts = ts_lit(now)
    new_cats = dense_keys(batch.select("category").distinct(), ["category"], max_cat, "category_id")
    new_subs = dense_keys(batch.join(new_cats, "category"), ["category", "subcategory"], max_sub,
                          "subcategory_id").withColumn("modified_at", ts)
    version = f"{out}/v-{uuid.uuid4().hex}"
    cats_out = categories.unionByName(new_cats.select(
        F.col("category_id").cast("bigint"), F.col("category").alias("name"), ts.alias("modified_at")))
    subs_out = subcategories.unionByName(new_subs.select(
        F.col("subcategory_id").cast("bigint"), F.col("category_id").cast("bigint"),
        F.col("subcategory").alias("name"), "modified_at"))
    write_table(cats_out, f"{version}/product_categories")
    write_table(subs_out, f"{version}/product_subcategories")
    earlier = read_table(spark, f"{out}/CURRENT")
    number = 1 if earlier is None else earlier.agg(F.max("number")).first()[0] + 1
    spark.createDataFrame([(number, version)], "number bigint, version string").coalesce(1) \
        .write.mode("append").parquet(f"{out}/CURRENT")
    added = spark.read.parquet(f"{version}/product_subcategories").where(F.col("subcategory_id") > max_sub) \
        .join(spark.read.parquet(f"{version}/product_categories")
              .select("category_id", F.col("name").alias("category")), "category_id")
    return added.select(F.col("category_id"), "category", "subcategory_id", F.col("name").alias("subcategory"),
                        "modified_at")


def current_catalog(spark: SparkSession, out: str) -> tuple[DataFrame, DataFrame] | None:
    """The committed (categories, subcategories) pair, or None before the first commit."""
    ptr = read_table(spark, f"{out}/CURRENT")
    if ptr is None:
        return None
    version = ptr.orderBy(F.desc("number")).first()["version"]
    return (spark.read.parquet(f"{version}/product_categories"),
            spark.read.parquet(f"{version}/product_subcategories"))


# Jobs over the raw tables in ``root``, each writing into ``out`` or a fresh run folder.
# Called again with the same ``out``, a job goes on from what is there.

def load_workforce_tables_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    return load_workforce_tables(t.departments, t.positions, t.staff, out or new_run_dir(spark, "workforce"))


def import_staff_text_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return import_staff_text(Tables(spark, root).staff_text, out or new_run_dir(spark, "staff_text"))


def ingest_order_headers_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    return ingest_order_headers(t.order_headers, t.customer_accounts, t.companies, out or new_run_dir(spark, "headers"))


def ingest_order_details_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    return ingest_order_details(t.order_details, t.order_headers, t.products, out or new_run_dir(spark, "lines"))


def quarantine_order_details_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    return quarantine_order_details(t.order_details, t.order_headers, t.products, out or new_run_dir(spark, "quarantine"))


def incremental_order_details_load_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    return incremental_order_details_load(t.order_details, t.order_headers, t.products,
                                          out or new_run_dir(spark, "incremental"))


def upsert_customer_accounts_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    accounts = Tables(spark, root).customer_accounts
    return upsert_customer_accounts(spark, account_arrival_batches(accounts), out or new_run_dir(spark, "accounts"))


def sales_fact_build_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    out = out or new_run_dir(spark, "sales")
    headers = ingest_order_headers(t.order_headers, t.customer_accounts, t.companies, out)
    lines = ingest_order_details(t.order_details, t.order_headers, t.products, out)
    fact = sales_fact(lines, headers, t.customer_accounts, t.products, t.product_subcategories)
    return write_sales_fact(fact, out)


def daily_sales_batch(spark: SparkSession, tables: Tables, out: str) -> DataFrame:
    """The daily load: ingest headers and lines, rebuild the sales fact, refresh reports.

    Returns one row per written table with its row count.
    """
    from martlake.plans.sales import monthly_category_sales_from_fact, yearly_sales_from_fact
    t = tables
    headers = ingest_order_headers(t.order_headers, t.customer_accounts, t.companies, out)
    lines = ingest_order_details(t.order_details, t.order_headers, t.products, out)
    fact = write_sales_fact(sales_fact(lines, headers, t.customer_accounts, t.products, t.product_subcategories), out)
    write_table(monthly_category_sales_from_fact(fact), f"{out}/reports/monthly_category_sales")
    write_table(yearly_sales_from_fact(fact), f"{out}/reports/yearly_sales")
    written = ["order_headers", "order_headers_rejected", "order_details", "order_details_quarantine", "sales_fact",
               "reports/monthly_category_sales", "reports/yearly_sales"]
    counts = [read_table(spark, f"{out}/{name}", "no_column int").agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(name).alias("table_name"), "rows") for name in written]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def daily_sales_batch_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return daily_sales_batch(spark, Tables(spark, root), out or new_run_dir(spark, "daily"))
