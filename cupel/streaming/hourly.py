"""Streaming hourly aggregations.

The aggregates are held in Spark's state store, which grows with the number of hours, not of records. Each
micro-batch emits the updated totals for the affected hours, so writes are idempotent.
"""

import operator
from collections.abc import Iterable
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.functions.json_text import is_object
from cupel.functions.times import truncate_to_hour, parse_time
from cupel.functions.values import is_non_empty
from cupel.operators.ranking import first_per_key
from cupel.plans.silver import clean_records, parse_error_reason
from cupel.schemas import APPLICATION_KEY, LOAD_TIME, NESTED_FIELDS, TIME_FIELDS
from cupel.sinks.batches import BATCH_ID_COLUMN, BatchTable
from cupel.sinks.warehouse import Warehouse
from cupel.sources.landing import TRIPS, UPDATES
from cupel.streaming.runner import run_available_batches

LOAD_QUALITY = "load_quality"
HOURLY_FARES = "zone_hourly_fares"

# A record is late if its ingestion time is more than this long after its update time.
LATENESS_THRESHOLD = timedelta(hours=24)

_KEYS_BY_TABLE = {
    LOAD_QUALITY: ["load_hour"],
    HOURLY_FARES: ["hour_start", "pickup_zip"],
}


def count_quality_issues_by_hour(records: DataFrame) -> DataFrame:
    """Count total records, malformed JSON, invalid timestamps, incomplete keys and late arrivals per ingestion hour."""
    issue_flags = {
        "bad_json": _any(
            F.col(field).isNotNull() & ~is_object(F.col(field))
            for field in NESTED_FIELDS
        ),
        "bad_time": _any(
            parse_error_reason(field).isNotNull() for field in TIME_FIELDS
        ),
        "late": parse_time(F.col("updated_on"))
        < F.col(LOAD_TIME) - F.lit(LATENESS_THRESHOLD),
    }
    return (
        clean_records(
            records.withColumns(issue_flags),
            [*APPLICATION_KEY, LOAD_TIME, *issue_flags],
        )
        .groupBy(truncate_to_hour(LOAD_TIME).alias("load_hour"))
        .agg(
            F.count("*").alias("records"),
            F.count_if("bad_json").alias("bad_json"),
            F.count_if("bad_time").alias("bad_time"),
            F.count_if(_any(~is_non_empty(field) for field in APPLICATION_KEY)).alias(
                "incomplete_key"
            ),
            F.count_if("late").alias("late"),
        )
    )


def sum_fares_by_hour(trips: DataFrame) -> DataFrame:
    """Return the trip count and total fare per pickup zone and pickup hour."""
    return (
        trips.filter("pickup_time IS NOT NULL")
        .groupBy("pickup_zip", truncate_to_hour("pickup_time").alias("hour_start"))
        .agg(F.count("*").alias("trips"), F.sum("fare_amount").alias("total_fare"))
    )


def hourly_table(warehouse: Warehouse, name: str) -> BatchTable:
    """Return the named hourly table. Batches append updated totals, and reads keep the latest row per key."""
    return BatchTable(
        warehouse,
        name,
        lambda df: first_per_key(df, _KEYS_BY_TABLE[name], [F.desc(BATCH_ID_COLUMN)]),
    )


def watch_load_quality(records: DataFrame, warehouse: Warehouse) -> BatchTable:
    """Update the hourly data quality table from the stream and return it."""
    return _write_totals_stream(
        count_quality_issues_by_hour(records), hourly_table(warehouse, LOAD_QUALITY)
    )


def watch_hourly_fares(trips: DataFrame, warehouse: Warehouse) -> BatchTable:
    """Update the hourly fares table from the stream and return it."""
    return _write_totals_stream(
        sum_fares_by_hour(trips), hourly_table(warehouse, HOURLY_FARES)
    )


def stream_load_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Stream updates from the landing folder and return hourly data quality counts."""
    with Warehouse.scratch(spark) as warehouse:
        return watch_load_quality(UPDATES.stream(spark, folder), warehouse).read()


def stream_zone_hourly_fares(spark: SparkSession, folder: str) -> DataFrame:
    """Stream trips from the landing folder and return hourly fare totals."""
    with Warehouse.scratch(spark) as warehouse:
        return watch_hourly_fares(TRIPS.stream(spark, folder), warehouse).read()


def _write_totals_stream(totals_df: DataFrame, table: BatchTable) -> BatchTable:
    run_available_batches(
        totals_df, table.warehouse, table.name, table.append, output_mode="update"
    )
    return table


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)
