"""Reports on the persons behind customer accounts: survey answers and mistyped addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlake.functions.text import normalized_email
from martlake.session import staged
from martlake.sources.tables import Tables

SURVEY = ("TotalPurchaseYTD", "DateFirstPurchase", "YearlyIncome", "Occupation", "TotalChildren", "HomeOwnerFlag",
          "CommuteDistance", "Notes")


def person_survey_extract(persons: DataFrame) -> DataFrame:
    """One typed row of survey answers per person who has a survey text.

    An answer that is missing or has another form than expected is NULL and
    leaves the others alone; of repeated answers the first counts.  A text that is
    not one well-formed survey gives NULL throughout.
    """
    answers = ", ".join(f"{name} array<string>" for name in SURVEY)
    # Inside an outer element, text or a second survey after the first one shows; on its own, the parser stops before it.
    text = F.concat(F.lit("<all>"), F.regexp_replace("demographics", r"\A<\?xml\s[^>]*\?>", ""), F.lit("</all>"))
    parsed = F.from_xml(text, F.lit(f"IndividualSurvey array<struct<{answers}>>, around string, bad string"), {
        "rowTag": "all", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "bad", "valueTag": "around",
        "ignoreSurroundingSpaces": "false"})
    found = persons.where(F.col("demographics").isNotNull()).select("person_id", parsed.alias("p"))
    single = F.col("p.bad").isNull() & (F.size("p.IndividualSurvey") == 1) & (F.coalesce(F.trim("p.around"), F.lit("")) == "")
    found = found.select("person_id", F.when(single, F.col("p.IndividualSurvey")[0]).alias("s"))

    def answer(name: str, form: str = r"(?s)(.*)", group: int = 1) -> Column:
        first = F.get(F.col(f"s.{name}"), F.lit(0))
        return F.when(first.rlike(rf"\A(?:{form})\z"), F.regexp_extract(first, rf"\A(?:{form})\z", group))

    flag = answer("HomeOwnerFlag", "([01])")
    return found.select(
        "person_id", answer("TotalPurchaseYTD", r"(-?[0-9]+(?:\.[0-9]+)?)").try_cast("decimal(19,4)").alias("total_purchase_ytd"),
        answer("DateFirstPurchase", "([0-9]{4}-[0-9]{2}-[0-9]{2})Z?").try_cast("date").alias("first_purchase"),
        answer("YearlyIncome", "([0-9]+)-([0-9]+)", 1).try_cast("int").alias("income_from"),
        answer("YearlyIncome", "([0-9]+)-([0-9]+)", 2).try_cast("int").alias("income_to"),
        answer("Occupation").alias("occupation"), answer("TotalChildren", "([0-9]+)").try_cast("int").alias("total_children"),
        (flag == "1").alias("home_owner"), answer("CommuteDistance", "([0-9]+) Miles").try_cast("int").alias("commute_miles"),
        answer("Notes").alias("notes"))


def misspelled_person_matches(persons: DataFrame) -> DataFrame:
    """Pairs of persons whose normalized e-mails are one inserted, removed or replaced character apart.

    Every address is listed under itself and under each form that lacks one of
    its characters, with the place of the gap.  Two addresses one edit apart share
    an entry: where a character was replaced, the form with the same gap, otherwise
    the shorter address.  Entries hold numbers only, and those that no other
    address shares are dropped before any pair is formed.
    """
    keyed = staged(persons.select("person_id", normalized_email("email").alias("email")).where("email IS NOT NULL"), "emails")
    # Written once, so the numbers stay as they are.
    emails = staged(keyed.select("email").distinct().withColumn("n", F.monotonically_increasing_id()), "numbered_emails")
    gaps = F.transform(F.sequence(F.lit(0), F.char_length("email")), lambda i: F.struct(i.alias("gap"), F.xxhash64(F.when(
        i == 0, F.col("email")).otherwise(F.concat(F.substring(F.col("email"), F.lit(1), i - 1), F.substring(
            F.col("email"), i + 1, F.char_length("email"))))).alias("form")))
    entries = emails.select("n", F.inline(gaps))
    sharing = F.count(F.lit(1)).over(Window.partitionBy("form"))
    shared = staged(entries.withColumn("sharing", sharing).where("sharing > 1").drop("sharing"), "shared_forms")
    other = shared.select("form", F.col("n").alias("m"), F.col("gap").alias("other_gap"))
    near = shared.join(other, "form").where("n < m AND (gap = other_gap OR gap = 0 OR other_gap = 0)").select("n", "m").distinct()
    near = near.join(emails, "n").join(emails.select(F.col("n").alias("m"), F.col("email").alias("other")), "m") \
        .where(F.levenshtein("email", "other", 1) == 1).select("email", "other")
    a = keyed.select(F.col("person_id").alias("a"), "email")
    b = keyed.select(F.col("person_id").alias("b"), F.col("email").alias("other"))
    first = F.col("a") < F.col("b")
    return near.join(a, "email").join(b, "other").where("a != b").select(
        F.least("a", "b").alias("person_a"), F.greatest("a", "b").alias("person_b"),
        F.when(first, F.col("email")).otherwise(F.col("other")).alias("email_a"),
        F.when(first, F.col("other")).otherwise(F.col("email")).alias("email_b"))


def person_survey_extract_job(spark: SparkSession, root: str) -> DataFrame:
    return person_survey_extract(Tables(spark, root).persons)


def misspelled_person_matches_job(spark: SparkSession, root: str) -> DataFrame:
    return misspelled_person_matches(Tables(spark, root).persons)
