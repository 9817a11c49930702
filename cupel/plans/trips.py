"""The trips job: preview a table of taxi trips, copy it, and aggregate its fares by zone."""

import logging
from collections.abc import Collection
from datetime import timedelta

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cupel.session import create_local_df
from cupel.sinks.warehouse import Warehouse, Written
from cupel.sources.landing import TRIPS

log = logging.getLogger(__name__)

STORED_TRIPS = "sample_trips"
ZONE_TOTALS = "sample_zones"

# Longer trips are assumed to come from a taxi meter that was left running.
MAX_TRIP_DURATION = timedelta(hours=3)


def sample_trips(spark: SparkSession, source: str) -> DataFrame:
    """Return every row of the source table, unchanged."""
    return spark.table(source)


def sample_zones(spark: SparkSession, _source: str) -> DataFrame:
    """Return the total fare per pickup zone from the stored trips in the current schema."""
    return (
        spark.table(STORED_TRIPS)
        .groupBy("pickup_zip")
        .agg(F.sum("fare_amount").alias("total_fare"))
    )


# Datasets are listed in dependency order, and each is stored under its function's name.
DATASETS = {dataset.__name__: dataset for dataset in (sample_trips, sample_zones)}


def refresh_datasets(
    warehouse: Warehouse, source: str, names: Collection[str] = tuple(DATASETS)
) -> list[Written]:
    """Overwrite the named datasets in dependency order. Unqualified names, including ``source``, resolve in the warehouse."""
    unknown = set(names) - set(DATASETS)
    if unknown:
        raise ValueError(
            f"unknown datasets {sorted(unknown)}; there are {list(DATASETS)}"
        )
    with warehouse.as_current():
        return [
            warehouse.replace(name, build_dataset(warehouse.spark, source))
            for name, build_dataset in DATASETS.items()
            if name in names
        ]


def preview(warehouse: Warehouse, table: str, count: int) -> list[Row]:
    """Log and return up to ``count`` arbitrary rows of a table."""
    with warehouse.as_current():
        rows = warehouse.spark.table(table).take(count)
    log.info(
        "%d rows of %s:\n%s",
        len(rows),
        table,
        "\n".join(", ".join(map(str, row)) for row in rows),
    )
    return rows


def run_trips_job(warehouse: Warehouse, source: str) -> DataFrame:
    """Preview the source, refresh both datasets, and return the row count and fare sum of each task.

    The first preview also checks that the source is readable: if it fails, nothing is written.
    """
    preview_limits = {"notebook_preview": 10, "main_preview": 5}
    previews = [
        (task, len(preview(warehouse, source, limit)), None)
        for task, limit in preview_limits.items()
    ]
    refresh_datasets(warehouse, source)
    report_df = create_local_df(
        warehouse.spark, previews, "task string, row_count bigint, fare_sum double"
    )
    for table, fare_column in {
        STORED_TRIPS: "fare_amount",
        ZONE_TOTALS: "total_fare",
    }.items():
        report_df = report_df.union(
            warehouse.read(table).agg(F.lit(table), F.count("*"), F.sum(fare_column))
        )
    return report_df


def trips_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the trips job on the landed trips."""
    with _build_trips_warehouse(spark, folder) as warehouse:
        return run_trips_job(warehouse, TRIPS.name)


def trips_table_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh only the copy of the landed trips and return it."""
    with _build_trips_warehouse(spark, folder) as warehouse:
        refresh_datasets(warehouse, TRIPS.name, [STORED_TRIPS])
        return warehouse.read(STORED_TRIPS)


def zone_fare_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh both datasets from the landed trips and return the fare totals."""
    with _build_trips_warehouse(spark, folder) as warehouse:
        refresh_datasets(warehouse, TRIPS.name)
        return warehouse.read(ZONE_TOTALS)


def _build_trips_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    warehouse.register(TRIPS.name, TRIPS.path_in(folder), TRIPS.struct())
    return warehouse
