"""Approximate reports that trade a small, documented error for minimal shuffling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.functions.values import is_finite
from cupel.operators.counting import count_by, distinct_sketch, find_frequent_values
from cupel.plans.gold import (
    BY_CHANNEL,
    BY_DAY,
    BY_DOMAIN,
    BY_STATE,
    TOTAL,
    explode_summary_groups,
)
from cupel.plans.silver import read_applications
from cupel.schemas import GROUPED_FIELDS
from cupel.sinks.warehouse import Warehouse
from cupel.sources.landing import RECORDS, TRIPS

DAILY_SKETCHES = "daily_user_sketches"

HEAVY_HITTER_SHARE = 0.004
FARE_QUANTILES = {"fare_p50": 0.5, "fare_p90": 0.9, "fare_p99": 0.99}

# A quantile's rank error is at most the number of fares divided by this value.
_QUANTILE_ACCURACY = 1000


def estimate_summaries(applications: DataFrame) -> DataFrame:
    """Build the domain, state and channel summaries in one scan, with approximate distinct counts."""
    return count_by(
        applications.select(
            "email",
            "org_name",
            explode_summary_groups([BY_DOMAIN, BY_STATE, BY_CHANNEL]),
        ),
        ["summary", "group_value"],
        TOTAL,
        {"approx_users": "email", "approx_organizations": "org_name"},
        approximate=True,
    )


def sketch_days(applications: DataFrame) -> DataFrame:
    """Return the application count and a mergeable HLL sketch of users for each registration day."""
    grouped_by_day = BY_DAY.keyed(applications).groupBy(BY_DAY.key)
    return grouped_by_day.agg(
        F.count("*").alias(TOTAL), distinct_sketch("email").alias("users")
    )


def estimate_period_users(daily_sketches: DataFrame) -> DataFrame:
    """Roll up :func:`sketch_days` into application and approximate user counts by day, month, year and all time."""
    day = F.col(BY_DAY.key)
    labels = {
        "day": day,
        "month": F.substring_index(day, "-", 2),
        "year": F.substring_index(day, "-", 1),
        "all": F.lit("all"),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), label.alias("period_label"))
        for grain, label in labels.items()
    ]
    return (
        daily_sketches.select(TOTAL, "users", F.inline(F.array(*periods)))
        .groupBy("grain", "period_label")
        .agg(
            F.sum(TOTAL).alias(TOTAL),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
        )
    )


def find_heavy_users(
    records: DataFrame, share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find emails that appear in at least ``share`` of the raw records. These hot keys cause data skew."""
    emails = records.select(F.nullif(F.trim("email"), F.lit("")).alias("email"))
    return find_frequent_values(emails, "email", share).toDF(
        "email", "approx_records", "total_records"
    )


def estimate_fare_quantiles(trips: DataFrame) -> DataFrame:
    """Count finite fares and estimate their median and upper quantiles per pickup zone."""
    quantiles = F.percentile_approx(
        "fare_amount", list(FARE_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        trips.filter(is_finite("fare_amount"))
        .groupBy("pickup_zip")
        .agg(F.count("*").alias("fares"), quantiles.alias("quantiles"))
        .select(
            "pickup_zip",
            "fares",
            *(
                F.col("quantiles")[i].alias(name)
                for i, name in enumerate(FARE_QUANTILES)
            )
        )
    )


def approx_gold_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the landed records by domain, state and channel, with approximate distinct counts."""
    return estimate_summaries(
        read_applications(spark, folder, "email", *GROUPED_FIELDS)
    )


def approx_period_users(spark: SparkSession, folder: str) -> DataFrame:
    """Store daily user sketches for the landed records and merge them to estimate users per period."""
    sketches = sketch_days(read_applications(spark, folder, *BY_DAY.inputs()))
    with Warehouse.scratch(spark) as warehouse:
        return estimate_period_users(warehouse.store(DAILY_SKETCHES, sketches))


def approx_heavy_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return the heavy-hitter accounts in the landed records."""
    return find_heavy_users(RECORDS.read(spark, folder))


def approx_zone_fare_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper fare quantiles per pickup zone in the landed trips."""
    return estimate_fare_quantiles(TRIPS.read(spark, folder))
