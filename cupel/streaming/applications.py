"""Streaming jobs that deduplicate, upsert and summarize applications from bronze records."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cupel.operators.joins import join_null_safe
from cupel.plans.gold import BY_DOMAIN
from cupel.plans.silver import (
    application_table,
    clean_records,
    deduplicate_applications,
    read_applications,
    to_applications,
)
from cupel.schemas import (
    APPLICATION_KEY,
    GROUPED_FIELDS,
    SILVER,
    SILVER_COLUMNS,
    SORT_KEY,
    TIME_FIELDS,
)
from cupel.sinks.batches import BatchTable
from cupel.sinks.scratch import Scratch
from cupel.sinks.warehouse import Warehouse
from cupel.sources.landing import RECORDS, UPDATES
from cupel.streaming.runner import run_available_batches
from cupel.streaming.summaries import SummarizedVersions

SILVER_UPDATES = "silver_updates"
DOMAIN_VERSIONS = "domain_versions"

_PAYLOAD_COLUMNS = [
    column
    for column in SILVER_COLUMNS
    if column not in (*APPLICATION_KEY, "updated_on")
]


def append_new_applications(records: DataFrame, warehouse: Warehouse) -> BatchTable:
    """Append applications that are not yet in silver, and return the silver table.

    The table itself is the only deduplication state, so a redelivered report adds no rows.
    """
    silver_table = BatchTable(warehouse, SILVER)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = to_applications(batch_df, [*SILVER_COLUMNS, "seq"])
        with Scratch(warehouse.spark) as scratch:
            if silver_table.exists():
                # A direct anti join would shuffle all stored keys. A semi join can broadcast a small batch's keys.
                new_df, stored_keys_df = scratch.store(new_df), silver_table.split_at(
                    batch_id
                )[0].select(*APPLICATION_KEY)
                matched_keys_df = join_null_safe(
                    stored_keys_df,
                    new_df.select(*APPLICATION_KEY),
                    APPLICATION_KEY,
                    "left_semi",
                )
                new_df = join_null_safe(
                    new_df, matched_keys_df, APPLICATION_KEY, "left_anti"
                )
            silver_table.append(new_df, batch_id)

    run_available_batches(records, warehouse, "new_applications", process_batch)
    return silver_table


def upsert_updates(updates: DataFrame, warehouse: Warehouse) -> None:
    """Upsert new updates into the merge-on-read view of silver returned by :func:`read_upserted`.

    Each batch writes one row per application to a separate table, with its latest version and record count.
    """
    updates_table = _silver_updates_table(warehouse)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        cleaned_df = clean_records(
            batch_df, [*SILVER_COLUMNS, "seq"]
        ).withColumnRenamed("seq", "update_seq")
        updates_table.append(
            updates_table.fold(cleaned_df.withColumn("updates_seen", F.lit(1))),
            batch_id,
        )

    run_available_batches(updates, warehouse, "upsert_updates", process_batch)


def read_upserted(warehouse: Warehouse) -> DataFrame:
    """Read silver merged with all streamed updates, adding ``updates_seen`` and the latest version's ``update_seq``.

    The latest version has the greatest ``updated_on``; ties prefer a streamed record, then the highest ``seq``.
    A bucketed silver table is not shuffled.
    """
    silver_table = application_table(warehouse)
    updates_table = _silver_updates_table(warehouse)
    default_columns = {
        "update_seq": F.lit(None).cast("bigint"),
        "updates_seen": F.lit(0).cast("bigint"),
    }
    stored_df = silver_table.read().select(*SILVER_COLUMNS).withColumns(default_columns)
    if not updates_table.exists():
        return stored_df
    update_count = F.max("updates_seen").over(Window.partitionBy(*SORT_KEY))
    versions_df = silver_table.union(updates_table.read(), stored_df).withColumn(
        "updates_seen", update_count
    )
    return deduplicate_applications(
        versions_df, [F.desc("updated_on"), F.desc("update_seq")]
    )


def compact_upserted(warehouse: Warehouse) -> None:
    """Compact the streamed updates into the silver table, for jobs that read it directly."""
    _silver_updates_table(warehouse).compact()
    application_table(warehouse).replace(
        read_upserted(warehouse).select(*SILVER_COLUMNS)
    )


def domain_versions(warehouse: Warehouse) -> SummarizedVersions:
    """Return the table of latest streamed application versions, limited to the service domain summary's inputs."""
    return SummarizedVersions(
        warehouse, DOMAIN_VERSIONS, [F.desc("updated_on"), F.desc("seq")], BY_DOMAIN
    )


def summarize_current_versions(updates: DataFrame, warehouse: Warehouse) -> None:
    """Maintain the service domain summary over the latest version of each streamed application."""
    columns = list(
        dict.fromkeys([*APPLICATION_KEY, *BY_DOMAIN.inputs(), "updated_on", "seq"])
    )
    versions = domain_versions(warehouse)
    run_available_batches(
        updates,
        warehouse,
        DOMAIN_VERSIONS,
        lambda batch_df, batch_id: versions.add(
            clean_records(batch_df, columns), batch_id
        ),
    )


def stream_silver_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landed records and return one deduplicated record per application."""
    with Warehouse.scratch(spark) as warehouse:
        silver_table = append_new_applications(RECORDS.stream(spark, folder), warehouse)
        return silver_table.read().select(
            *APPLICATION_KEY, "seq", *GROUPED_FIELDS, *TIME_FIELDS
        )


def stream_silver_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Initialize silver from the landed records, upsert the stream of landed updates and return the result."""
    with Warehouse.scratch(spark) as warehouse:
        application_table(warehouse).replace(read_applications(spark, folder))
        upsert_updates(UPDATES.stream(spark, folder), warehouse)
        silver_df = read_upserted(warehouse)
        return silver_df.select(
            *APPLICATION_KEY,
            *GROUPED_FIELDS,
            *TIME_FIELDS,
            "update_seq",
            "updates_seen"
        )


def stream_service_domain_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landed updates and return the service domain summary of the latest application versions."""
    with Warehouse.scratch(spark) as warehouse:
        summarize_current_versions(UPDATES.stream(spark, folder), warehouse)
        return BY_DOMAIN.read(warehouse)


def _silver_updates_table(warehouse: Warehouse) -> BatchTable:
    def get_latest_with_update_count(versions_df: DataFrame) -> DataFrame:
        latest_version = F.max(F.struct("updated_on", "update_seq", *_PAYLOAD_COLUMNS))
        return (
            versions_df.groupBy(*SORT_KEY)
            .agg(
                latest_version.alias("newest"),
                F.sum("updates_seen").alias("updates_seen"),
            )
            .select("*", "newest.*")
            .select(*SILVER_COLUMNS, "update_seq", "updates_seen")
        )

    return BatchTable(warehouse, SILVER_UPDATES, get_latest_with_update_count)
