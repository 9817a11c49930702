"""User reports: email variants, cohort retention and hackathon conversion."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cupel.functions.binding import let
from cupel.functions.json_text import get_strict_string, parse_typed
from cupel.functions.times import to_month_index, format_month_index
from cupel.functions.values import normalize_text, is_non_empty
from cupel.plans.gold import TOTAL
from cupel.plans.silver import read_applications
from cupel.sinks.scratch import Scratch


def find_email_variants(applications: DataFrame) -> DataFrame:
    """Find emails counted as multiple users due to case or padding, with their most frequent spelling."""
    return (
        applications.groupBy("email")
        .count()
        .groupBy(normalize_text("email").alias("canonical_email"))
        .agg(
            F.count("*").alias("spellings"),
            F.sum("count").alias(TOTAL),
            F.min_by("email", F.struct(-F.col("count"), "email")).alias(
                "main_spelling"
            ),
        )
        .filter(is_non_empty("canonical_email") & (F.col("spellings") > 1))
    )


def measure_retention(applications: DataFrame) -> DataFrame:
    """Compute monthly retention for user cohorts defined by first registration month.

    A user is active in any month with a registration. Rows are first deduplicated by user and month,
    so both windows are bounded by the number of months.
    """
    active_months = (
        applications.filter(is_non_empty("email") & F.col("created_on").isNotNull())
        .select("email", to_month_index("created_on").alias("month"))
        .distinct()
    )
    # Every user is active in the cohort's first month, so the maximum active count is the cohort size.
    cohort_users = F.max("active_users").over(Window.partitionBy("cohort"))
    return (
        active_months.withColumn(
            "cohort", F.min("month").over(Window.partitionBy("email"))
        )
        .groupBy("cohort", "month")
        .agg(F.count("*").alias("active_users"))
        .select(
            format_month_index(F.col("cohort")).alias("cohort_month"),
            (F.col("month") - F.col("cohort")).alias("months_since"),
            "active_users",
            cohort_users.alias("cohort_users"),
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    )


def measure_hackathon_conversion(applications: DataFrame) -> DataFrame:
    """Count each hackathon's participants who later registered a non-hackathon application."""
    raw_name = parse_typed(F.col("hackathon_details"), ["name"])["name"]
    activity = Scratch(applications.sparkSession).store(
        applications.filter(is_non_empty("email") & F.col("created_on").isNotNull())
        .withColumn(
            "hackathon",
            let(raw_name, lambda value: F.nullif(get_strict_string(value), F.lit(""))),
        )
        .groupBy("email", "hackathon")
        .agg(
            F.count("*").alias(TOTAL),
            F.min("created_on").alias("first"),
            F.max("created_on").alias("last"),
        )
    )
    non_hackathon_activity = activity.filter("hackathon IS NULL").select(
        "email", F.col("last").alias("last_ordinary")
    )
    return (
        activity.filter("hackathon IS NOT NULL")
        .join(non_hackathon_activity, "email", "left")
        .groupBy("hackathon")
        .agg(
            F.sum(TOTAL).alias(TOTAL),
            F.count("*").alias("participants"),
            F.count_if(F.col("last_ordinary") > F.col("first")).alias("converted"),
        )
        .withColumn("conversion_rate", F.col("converted") / F.col("participants"))
    )


def email_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find users with multiple spellings of their email in the landed records."""
    return find_email_variants(read_applications(spark, folder, "email"))


def user_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly cohort retention for users in the landed records."""
    return measure_retention(read_applications(spark, folder, "email", "created_on"))


def hackathon_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the participant conversion rate per hackathon in the landed records."""
    return measure_hackathon_conversion(
        read_applications(spark, folder, "email", "created_on", "hackathon_details")
    )
