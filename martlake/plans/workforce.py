"""Payroll, staff lookups and org-chart reports over ``staff``.

The raw staff table may repeat an employee's row exactly; every report first
reduces it to one row per employee with a distinct (a map-side combined hash
aggregate).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlake.functions.dates import calendar_year_diff
from martlake.functions.money import cents, rounded_mean
from martlake.functions.text import fold_name, full_name
from martlake.operators.hierarchy import climb, subtree_totals
from martlake.operators.joins import broadcast_if_small
from martlake.sources.tables import Tables

WORKING_DAYS_PER_MONTH = 23
WORKING_DAYS_PER_WEEK = 5


def unique_staff(staff: DataFrame) -> DataFrame:
    return staff.distinct()


def payroll_breakdown(staff: DataFrame, days: int = WORKING_DAYS_PER_MONTH) -> DataFrame:
    """Daily, weekly, monthly and annual pay; highest salary first.

    weekly is salary × 5 / days rounded once (not 5 × the rounded daily pay).
    """
    s = unique_staff(staff)
    return s.select(
        "employee_id",
        full_name().alias("full_name"),
        cents(F.col("salary") / F.lit(days), 20).alias("daily"),
        cents(F.col("salary") * F.lit(WORKING_DAYS_PER_WEEK) / F.lit(days), 20).alias("weekly"),
        cents("salary", 20).alias("monthly"),
        cents(F.col("salary") * F.lit(12), 20).alias("annual"),
        "salary",
    ).orderBy(F.col("salary").desc_nulls_last(), F.col("employee_id").asc()).drop("salary")


def staff_by_last_name_prefix(staff: DataFrame, prefix: str = "M") -> DataFrame:
    """Employees whose last name starts with ``prefix``, ignoring case."""
    s = unique_staff(staff)
    match = F.startswith(F.lower(F.col("last_name")), F.lower(F.lit(prefix)))
    return s.where(match).select("employee_id", full_name().alias("full_name"))


def staff_in_departments(staff: DataFrame, ids: Sequence[int] = (60, 70)) -> DataFrame:
    """Employees in any of the listed departments; NULL never matches."""
    s = unique_staff(staff)
    ids = list(ids)
    if not ids:
        return s.where(F.lit(False)).select("employee_id", full_name().alias("full_name"), "department_id")
    return s.where(F.col("department_id").isin(ids)) \
        .select("employee_id", full_name().alias("full_name"), "department_id")


def direct_reports_of_named_manager(staff: DataFrame, first_name: str, last_name: str) -> DataFrame:
    """Direct reports of the one employee with the given names.

    Names are compared after NFC, lower-casing and removing trailing spaces.
    No match gives no rows; several distinct matching employees raise an
    error when the query runs (a scalar subquery returning more than one row).
    """
    s = unique_staff(staff)
    manager = s.where((fold_name("first_name") == fold_name(F.lit(first_name)))
                      & (fold_name("last_name") == fold_name(F.lit(last_name)))) \
        .select("employee_id").distinct()
    return s.where(F.col("manager_id") == manager.scalar()) \
        .select("employee_id", full_name().alias("full_name"))


def staff_over_age(staff: DataFrame, as_of: dt.date = dt.date(2022, 1, 1), age: int = 50) -> DataFrame:
    """Employees whose calendar-year age on ``as_of`` exceeds ``age``; oldest first."""
    s = unique_staff(staff)
    years = calendar_year_diff(F.lit(as_of), F.col("birth_date")).cast("int")
    return s.withColumn("age_years", years).where(F.col("age_years") > age).select(
        "employee_id", full_name("last_name", "first_name").alias("name"), "gender", "birth_date",
        "hire_date", "age_years",
    ).orderBy(F.col("age_years").desc(), F.col("name").desc_nulls_last(), F.col("employee_id"))


def hire_cohorts(staff: DataFrame, lo: int = 2009, hi: int = 2012) -> DataFrame:
    """Headcount hired before, within and after [lo, hi]; a NULL hire date is its own cohort."""
    s = unique_staff(staff)
    y = F.year("hire_date")
    cohort = F.when(y < lo, "before").when(y <= hi, "within").when(y > hi, "after")
    return s.groupBy(cohort.alias("cohort")).agg(F.count(F.lit(1)).alias("employee_count")) \
        .orderBy(F.col("cohort").asc_nulls_first())


def salary_band_violations(staff: DataFrame, positions: DataFrame) -> DataFrame:
    """Employees paid below their position's minimum or above its (non-NULL) maximum."""
    s = unique_staff(staff).where(F.col("salary").isNotNull())
    p = broadcast_if_small(positions.select("position_id", "pay_min", "pay_max"))
    joined = s.join(p, "position_id")
    direction = F.when(F.col("salary") < F.col("pay_min"), "below") \
        .when(F.col("pay_max").isNotNull() & (F.col("salary") > F.col("pay_max")), "above")
    return joined.withColumn("direction", direction).where(F.col("direction").isNotNull()) \
        .select("employee_id", "position_id", "salary", "pay_min", "pay_max", "direction")


def department_payroll_summary(staff: DataFrame, departments: DataFrame) -> DataFrame:
    """Headcount and salary totals per department, staff without one included."""
    s = unique_staff(staff)
    agg = s.groupBy("department_id").agg(
        F.count(F.lit(1)).alias("headcount"),
        F.sum("salary").cast(T.DecimalType(17, 2)).alias("salary_total"),
        rounded_mean(F.sum("salary"), F.count("salary"), 2, 11).alias("salary_avg"),
        F.max("salary").alias("salary_max"),
    )
    d = broadcast_if_small(departments.select("department_id", "name"))
    return agg.join(d, "department_id", "left").select(
        "department_id", "name", "headcount", "salary_total", "salary_avg", "salary_max")


def span_of_control(staff: DataFrame) -> DataFrame:
    """Direct reports per manager id, and whether that manager is on staff."""
    s = unique_staff(staff)
    counts = s.where(F.col("manager_id").isNotNull()).groupBy("manager_id") \
        .agg(F.count(F.lit(1)).alias("direct_reports"))
    ids = s.select(F.col("employee_id").alias("manager_id"), F.lit(True).alias("known")).distinct()
    return counts.join(ids, "manager_id", "left").select(
        "manager_id", "direct_reports", F.coalesce("known", F.lit(False)).alias("manager_exists"))


def _edges(staff: DataFrame) -> DataFrame:
    return unique_staff(staff).select(F.col("employee_id").alias("node"), F.col("manager_id").alias("parent"))


def management_chain(staff: DataFrame) -> DataFrame:
    """Depth below the top of the chain, the top itself and how the chain ends."""
    c = climb(_edges(staff))
    return c.select(F.col("node").alias("employee_id"), F.col("depth").cast("int"),
                    F.col("top").alias("top_id"), "status")


def staff_reporting_paths(staff: DataFrame) -> DataFrame:
    """Reporting path from the top down to each employee, ids joined by '/'."""
    c = climb(_edges(staff), with_path=True)
    path = F.array_join(F.transform("path", lambda x: x.cast("string")), "/")
    return c.select(F.col("node").alias("employee_id"), path.alias("path"),
                    F.size("path").cast("int").alias("levels_raw")) \
        .select("employee_id", "path",
                F.when(F.col("path").isNotNull(), F.col("levels_raw")).alias("levels"))


def org_subtree_payroll(staff: DataFrame) -> DataFrame:
    """Headcount and salary total of each employee's whole reporting subtree."""
    s = unique_staff(staff).select(F.col("employee_id").alias("node"), F.col("manager_id").alias("parent"),
                                   "salary")
    t = subtree_totals(s, "salary")
    return t.select(F.col("node").alias("employee_id"), F.col("headcount").cast("bigint"),
                    F.col("total").cast(T.DecimalType(38, 2)).alias("salary_total"))


# Jobs over the raw tables in ``root``.

def payroll_breakdown_job(spark: SparkSession, root: str) -> DataFrame:
    return payroll_breakdown(Tables(spark, root).staff)


def staff_by_last_name_prefix_job(spark: SparkSession, root: str) -> DataFrame:
    return staff_by_last_name_prefix(Tables(spark, root).staff)


def staff_in_departments_job(spark: SparkSession, root: str) -> DataFrame:
    return staff_in_departments(Tables(spark, root).staff)


def direct_reports_of_named_manager_job(spark: SparkSession, root: str) -> DataFrame:
    """Direct reports of the top employee (the smallest id without a manager)."""
    staff = Tables(spark, root).staff
    top = unique_staff(staff).where(F.col("manager_id").isNull() & F.col("first_name").isNotNull()
                                    & F.col("last_name").isNotNull()) \
        .orderBy("employee_id").select("first_name", "last_name").first()
    if top is None:
        return direct_reports_of_named_manager(staff, "", "")
    return direct_reports_of_named_manager(staff, top["first_name"], top["last_name"])


def staff_over_age_job(spark: SparkSession, root: str) -> DataFrame:
    return staff_over_age(Tables(spark, root).staff)


def hire_cohorts_job(spark: SparkSession, root: str) -> DataFrame:
    return hire_cohorts(Tables(spark, root).staff)


def salary_band_violations_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return salary_band_violations(t.staff, t.positions)


def department_payroll_summary_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return department_payroll_summary(t.staff, t.departments)


def span_of_control_job(spark: SparkSession, root: str) -> DataFrame:
    return span_of_control(Tables(spark, root).staff)


def management_chain_job(spark: SparkSession, root: str) -> DataFrame:
    return management_chain(Tables(spark, root).staff)


def staff_reporting_paths_job(spark: SparkSession, root: str) -> DataFrame:
    return staff_reporting_paths(Tables(spark, root).staff)


def org_subtree_payroll_job(spark: SparkSession, root: str) -> DataFrame:
    return org_subtree_payroll(Tables(spark, root).staff)
