"""Change feed and SCD Type 2 application history, preserving the changes that daily overwrites discard.

Both use a window partitioned by application and ordered by pull date. Each window partition has at
most one row per pull, regardless of how many records the application has.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cupel.functions.times import extract_date
from cupel.functions.values import concat_matching_names
from cupel.plans.pulls import (
    join_previous_pull,
    get_applications_per_pull,
    get_pull_dates,
    shift_pull_date,
)
from cupel.plans.silver import application_table
from cupel.schemas import APPLICATION_KEY, GROUPED_FIELDS, SORT_KEY
from cupel.sinks.warehouse import Warehouse
from cupel.sources.landing import SNAPSHOTS

CHANGES = "snapshot_changes"
HISTORY = "application_history"

_HISTORY_COLUMNS = (
    *APPLICATION_KEY,
    "version_no",
    *GROUPED_FIELDS,
    "valid_from",
    "valid_to",
)


def find_changes(snapshots: DataFrame) -> DataFrame:
    """Return the applications added, removed or changed in each pull relative to the previous pull."""
    dates = get_pull_dates(snapshots)
    window = Window.partitionBy(*SORT_KEY).orderBy("pull_date")
    change_flags = {
        field: ~F.col(field).eqNullSafe(F.lag(field).over(window))
        for field in sorted(GROUPED_FIELDS)
    }
    flagged_df = get_applications_per_pull(
        snapshots, *APPLICATION_KEY, *GROUPED_FIELDS
    ).withColumns(
        {
            "in_previous": F.lag("pull_date")
            .over(window)
            .eqNullSafe(shift_pull_date(dates, -1)),
            "in_next": F.lead("pull_date")
            .over(window)
            .eqNullSafe(shift_pull_date(dates, 1)),
            "differing": concat_matching_names(change_flags),
        }
    )
    upsert_event = F.struct(
        "pull_date",
        F.when(~F.col("in_previous"), "added")
        .when(F.col("differing") != "", "changed")
        .alias("change_type"),
    )
    delete_event = F.struct(
        shift_pull_date(dates, 1).alias("pull_date"),
        F.when(~F.col("in_next"), "removed").alias("change_type"),
    )
    return (
        flagged_df.select(
            *APPLICATION_KEY, "differing", F.inline(F.array(upsert_event, delete_event))
        )
        .select(
            "pull_date",
            *APPLICATION_KEY,
            shift_pull_date(dates, -1).alias("previous_pull"),
            "change_type",
            F.when(F.col("change_type") == "changed", F.col("differing")).alias(
                "changed_fields"
            ),
        )
        .filter("change_type IS NOT NULL AND previous_pull IS NOT NULL")
    )


def update_history(
    snapshots: DataFrame, warehouse: Warehouse, buckets: int | None = None
) -> None:
    """Apply any number of new pulls to the SCD Type 2 history table, closing and opening versions.

    A version covers consecutive pulls in which an application has the same grouped field values.
    It is valid from its first pull (inclusive) to the pull after its last (exclusive). Pulls on or
    before the history's latest change are ignored, which makes the update idempotent.
    The history is bucketed by application, so only the new pulls are shuffled.
    """
    history = application_table(warehouse, HISTORY, buckets)
    watermark = (
        history.read().agg(F.max(F.greatest("valid_from", "valid_to"))).first()[0]
        if history.exists()
        else None
    )
    if watermark:
        snapshots = snapshots.filter(F.col("pull_date") > watermark)
    dates = get_pull_dates(snapshots)
    if watermark and not dates:
        return
    intervals = get_applications_per_pull(
        snapshots, *APPLICATION_KEY, *GROUPED_FIELDS
    ).select(
        *APPLICATION_KEY,
        *GROUPED_FIELDS,
        F.col("pull_date").alias("valid_from"),
        shift_pull_date(dates, 1).alias("valid_to"),
    )
    if watermark:
        existing_versions = history.read().withColumn(
            "valid_to", F.coalesce("valid_to", F.lit(dates[0]))
        )
        intervals = history.union(intervals, existing_versions.drop("version_no"))
    history.replace(_merge_adjacent_intervals(intervals))


def find_restatements(snapshots: DataFrame) -> DataFrame:
    """Return the completed days in the daily trend whose total changed between consecutive pulls."""
    daily_counts = (
        get_applications_per_pull(snapshots, "created_on")
        .filter("created_on IS NOT NULL")
        .groupBy("pull_date", extract_date("created_on").alias("day"))
        .count()
    )
    return (
        join_previous_pull(daily_counts, get_pull_dates(snapshots), ["day"], "count")
        .filter("day < previous_pull AND old != new")
        .withColumn("day", F.col("day").cast("string"))
        .withColumnsRenamed(
            {"day": "application_date", "old": "old_total", "new": "new_total"}
        )
    )


def snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the change feed of the landed pulls."""
    with Warehouse.scratch(spark) as warehouse:
        return warehouse.store(CHANGES, find_changes(SNAPSHOTS.read(spark, folder)))


def application_history(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the history from earlier landed pulls, apply the latest pull incrementally, and return the history."""
    with Warehouse.scratch(spark) as warehouse:
        snapshots = SNAPSHOTS.read(spark, folder)
        latest_pull_date = F.lit(max(get_pull_dates(snapshots), default=None))
        update_history(
            snapshots.filter(F.col("pull_date") < latest_pull_date), warehouse
        )
        update_history(snapshots, warehouse)
        return warehouse.read(HISTORY)


def daily_trend_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Return the completed days in the daily trend that the landed pulls restated."""
    return find_restatements(SNAPSHOTS.read(spark, folder))


def _merge_adjacent_intervals(intervals: DataFrame) -> DataFrame:
    """Merge adjacent validity intervals with identical values into numbered versions (gaps and islands)."""
    window = Window.partitionBy(*SORT_KEY).orderBy("valid_from")
    values = F.struct(*GROUPED_FIELDS)
    is_same_version = (F.lag("valid_to").over(window) == F.col("valid_from")) & (
        F.lag(values).over(window) == values
    )
    return (
        intervals.withColumn("opens", F.when(is_same_version, 0).otherwise(1))
        .withColumn("version_no", F.sum("opens").over(window).cast("int"))
        .groupBy(*APPLICATION_KEY, "version_no", *GROUPED_FIELDS)
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by("valid_to", "valid_from").alias("valid_to"),
        )
        .select(*_HISTORY_COLUMNS)
    )
