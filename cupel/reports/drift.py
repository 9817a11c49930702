"""Data drift reports that explain summary changes between pulls and after updates.

Row counts alone do not reveal that a source renamed a category or stopped populating a field.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.operators.joins import join_null_safe
from cupel.plans.gold import TOTAL
from cupel.plans.incremental import get_latest_versions
from cupel.plans.pulls import (
    join_previous_pull,
    get_applications_per_pull,
    get_pull_dates,
)
from cupel.plans.silver import clean_records, read_applications
from cupel.schemas import APPLICATION_KEY, GROUPED_FIELDS
from cupel.sinks.scratch import Scratch
from cupel.sources.landing import SNAPSHOTS, UPDATES


def measure_drift(snapshots: DataFrame) -> DataFrame:
    """Count added and removed values and compute ``shift`` per grouped field for each pull after the first.

    ``shift`` is the total variation distance between consecutive pulls: the share of applications whose
    value would have to change for the distributions to match. Null counts as a distinct value.
    """
    value_counts = Scratch(snapshots.sparkSession).store(
        get_applications_per_pull(snapshots, *GROUPED_FIELDS)
        .unpivot("pull_date", list(GROUPED_FIELDS), "field_name", "value")
        .groupBy("pull_date", "field_name", "value")
        .count()
    )
    # Safe to broadcast: there is only one row per pull date and field.
    totals = F.broadcast(
        value_counts.groupBy("pull_date", "field_name").agg(
            F.sum("count").alias("total")
        )
    )
    shares = value_counts.join(totals, ["pull_date", "field_name"]).withColumn(
        "share", F.col("count") / F.col("total")
    )
    old_share, new_share = F.col("old"), F.col("new")
    return (
        join_previous_pull(
            shares, get_pull_dates(snapshots), ["field_name", "value"], "share"
        )
        .groupBy("pull_date", "field_name", "previous_pull")
        .agg(
            F.count_if(old_share == 0).alias("new_values"),
            F.count_if(new_share == 0).alias("lost_values"),
            (F.sum(F.abs(new_share - old_share)) / 2).alias("shift"),
        )
    )


def count_group_migrations(applications: DataFrame, updates: DataFrame) -> DataFrame:
    """Count the applications that would move between summary groups if the updates were merged.

    This is a dry run of the merge: an update counts only if it is the latest version of an existing application.
    """
    version = F.struct("updated_on", *GROUPED_FIELDS)
    latest_updates = get_latest_versions(
        clean_records(updates, [*APPLICATION_KEY, *GROUPED_FIELDS, "updated_on", "seq"])
    )
    matched_updates = join_null_safe(
        applications.select(*APPLICATION_KEY, version.alias("old")),
        latest_updates.select(*APPLICATION_KEY, version.alias("new")),
        APPLICATION_KEY,
    ).filter("old.updated_on IS NULL OR new.updated_on >= old.updated_on")
    field_changes = [
        F.expr(
            f"struct('{field}' AS field_name, old.{field} AS old_value, new.{field} AS new_value)"
        )
        for field in GROUPED_FIELDS
    ]
    return (
        matched_updates.select(F.inline(F.array(*field_changes)))
        .filter("old_value IS DISTINCT FROM new_value")
        .groupBy("field_name", "old_value", "new_value")
        .agg(F.count("*").alias(TOTAL))
    )


def pull_value_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure distribution drift in the grouped fields between consecutive landed pulls."""
    return measure_drift(SNAPSHOTS.read(spark, folder))


def update_migrations(spark: SparkSession, folder: str) -> DataFrame:
    """Count the group migrations that the landed updates would cause in the landed records."""
    applications = read_applications(
        spark, folder, *APPLICATION_KEY, *GROUPED_FIELDS, "updated_on"
    )
    return count_group_migrations(applications, UPDATES.read(spark, folder))
