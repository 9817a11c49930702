"""Registration trends. All windows run over daily or monthly aggregates, so the date range bounds their size."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cupel.functions.times import extract_date, to_month_index, format_month_index
from cupel.operators.counting import count_by
from cupel.plans.gold import TOTAL, USER_MEASURE
from cupel.plans.silver import read_applications

# UTC offset of the time zone used to schedule the daily job and report its results.
LOCAL_OFFSET = timedelta(hours=5, minutes=30)

ACTIVE_DAYS = 30
BASELINE_DAYS = 28
SPIKE_FACTOR = 3
MIN_SPIKE_COUNT = 2


def extend_daily_trend(applications: DataFrame) -> DataFrame:
    """Build the daily trend with rolling 7-day and cumulative totals, new users and exact 30-day active users.

    A user is active for 30 days from each registration. Overlapping intervals are merged, and each
    emits a delta of +1 on its first day and -1 on the day after its last. The cumulative sum of
    these deltas is the distinct count, which avoids replicating each row into 30 windows.
    """
    day = F.col("day")
    user_window = Window.partitionBy("email").orderBy("day")
    user_days = (
        _with_epoch_day(applications)
        .groupBy("email", "day")
        .count()
        .withColumns(
            {
                "since_last": day - F.lag(day).over(user_window),
                "until_next": F.lead(day).over(user_window) - day,
            }
        )
    )

    def build_event(
        event_day: Column, count: Column, is_new: Column, delta: Column
    ) -> Column:
        return F.struct(
            event_day.alias("day"),
            count.alias("count"),
            is_new.alias("new"),
            delta.alias("active"),
        )

    def flag_interval_boundary(gap_column: str) -> Column:
        return F.when(
            F.col("email").isNull() | (F.col(gap_column) < ACTIVE_DAYS), 0
        ).otherwise(1)

    is_new_user = F.col("email").isNotNull() & F.col("since_last").isNull()
    events = F.array(
        build_event(
            day, F.col("count"), is_new_user, flag_interval_boundary("since_last")
        ),
        build_event(
            day + ACTIVE_DAYS,
            F.lit(0),
            F.lit(False),
            -flag_interval_boundary("until_next"),
        ),
    )
    daily_totals = (
        user_days.select(F.inline(events))
        .groupBy("day")
        .agg(
            F.sum("count").alias(TOTAL),
            F.count_if("new").alias("new_users"),
            F.sum("active").alias("active"),
        )
    )
    day_window = Window.orderBy("day")
    return daily_totals.select(
        _format_application_date(),
        TOTAL,
        F.sum(TOTAL).over(day_window.rangeBetween(-6, 0)).alias("applications_7d"),
        F.sum(TOTAL).over(day_window).alias("cumulative_applications"),
        F.sum("active").over(day_window).alias("unique_users_30d"),
        "new_users",
    ).filter(F.col(TOTAL) > 0)


def measure_monthly_growth(
    applications: DataFrame, offset: timedelta = LOCAL_OFFSET
) -> DataFrame:
    """Compute month-over-month growth per service domain, using calendar months at UTC plus ``offset``."""
    month = to_month_index(F.col("created_on") + F.lit(offset)).alias("month")
    monthly_totals = count_by(
        applications.filter("created_on IS NOT NULL"),
        ["service_domain", month],
        TOTAL,
        USER_MEASURE,
    )
    previous_month_window = (
        Window.partitionBy("service_domain").orderBy("month").rangeBetween(-1, -1)
    )
    previous_total = F.col("previous_applications")
    return monthly_totals.select(
        "service_domain",
        format_month_index(F.col("month")).alias("local_month"),
        TOTAL,
        *USER_MEASURE,
        F.zeroifnull(F.sum(TOTAL).over(previous_month_window)).alias(
            "previous_applications"
        ),
    ).withColumn("growth", F.try_divide(F.col(TOTAL) - previous_total, previous_total))


def find_volume_spikes(applications: DataFrame) -> DataFrame:
    """Find days when a service domain's volume exceeds three times its daily mean over the previous four weeks."""
    baseline_window = (
        Window.partitionBy("service_domain")
        .orderBy("day")
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    daily_total = F.col(TOTAL)
    baseline_total = F.col("earlier")
    return (
        count_by(
            _with_epoch_day(applications),
            ["service_domain", "day"],
            TOTAL,
            USER_MEASURE,
        )
        .withColumn("earlier", F.zeroifnull(F.sum(TOTAL).over(baseline_window)))
        .filter(
            (daily_total >= MIN_SPIKE_COUNT)
            & (daily_total * BASELINE_DAYS > baseline_total * SPIKE_FACTOR)
        )
        .select(
            "service_domain",
            _format_application_date(),
            TOTAL,
            *USER_MEASURE,
            (baseline_total / BASELINE_DAYS).alias("baseline"),
        )
    )


def rolling_application_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily trend of the landed records with rolling and cumulative metrics."""
    return extend_daily_trend(read_applications(spark, folder, "email", "created_on"))


def local_monthly_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute month-over-month growth per service domain in the landed records."""
    return measure_monthly_growth(
        read_applications(spark, folder, "service_domain", "email", "created_on")
    )


def daily_volume_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Find daily volume spikes per service domain in the landed records."""
    return find_volume_spikes(
        read_applications(spark, folder, "service_domain", "email", "created_on")
    )


def _with_epoch_day(applications: DataFrame) -> DataFrame:
    return applications.filter("created_on IS NOT NULL").withColumn(
        "day", F.unix_date(extract_date("created_on"))
    )


def _format_application_date() -> Column:
    return F.date_from_unix_date("day").cast("string").alias("application_date")
