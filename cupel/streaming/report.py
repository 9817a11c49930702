"""Streaming updates to the daily job's bronze, silver and gold layers from incoming JSON lines."""

from pyspark.sql import DataFrame, SparkSession

from cupel.plans.bronze import (
    LINE_QUARANTINE,
    find_corrupt_lines,
    line_records,
    add_ingestion_timestamp,
)
from cupel.plans.gold import BY_DAY
from cupel.plans.silver import clean_records
from cupel.plans.validation import count_layer_rows, raise_first_failure
from cupel.schemas import BRONZE, SILVER, SILVER_COLUMNS
from cupel.session import run_concurrently
from cupel.sinks.batches import BatchTable
from cupel.sinks.scratch import Scratch
from cupel.sinks.warehouse import Warehouse
from cupel.sources.files import assign_line_ids
from cupel.sources.landing import LINES
from cupel.streaming.runner import run_available_batches
from cupel.streaming.summaries import SummarizedVersions

SILVER_VERSIONS = "silver_versions"

_LINE_IDS_PER_BATCH = 2**40


def ingest_lines(lines: DataFrame, warehouse: Warehouse) -> None:
    """Append new JSON object lines to bronze and corrupt lines to the quarantine table, exactly once."""
    run_available_batches(
        lines,
        warehouse,
        "ingest_lines",
        lambda batch_df, batch_id: _append_lines(warehouse, batch_df, batch_id),
    )


def streaming_silver_table(warehouse: Warehouse) -> SummarizedVersions:
    """Return the streaming silver layer, which keeps each application's lowest ``line_id`` even if it arrives late."""
    return SummarizedVersions(warehouse, SILVER_VERSIONS, ["line_id"], BY_DAY)


def run_report_stream(lines: DataFrame, warehouse: Warehouse) -> None:
    """Process new lines through bronze and silver into the daily trend, then validate all three layers."""
    silver = streaming_silver_table(warehouse)

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        _append_lines(warehouse, batch_df, batch_id)
        _, bronze_df = BatchTable(warehouse, BRONZE).split_at(batch_id)
        silver.add(clean_records(bronze_df, [*SILVER_COLUMNS, "line_id"]), batch_id)

    run_available_batches(lines, warehouse, "report", handle_batch)
    silver_count = silver.versions.read().count() if silver.versions.exists() else None
    raise_first_failure({**count_layer_rows(warehouse, [BY_DAY]), SILVER: silver_count})


def compact_report(warehouse: Warehouse) -> None:
    """Compact committed batches and publish the current applications as the silver table for downstream jobs."""
    silver = streaming_silver_table(warehouse)
    silver.compact()
    warehouse.replace(SILVER, silver.versions.read().select(*SILVER_COLUMNS))


def stream_bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream lines from the landing folder into bronze and return the table."""
    with Warehouse.scratch(spark) as warehouse:
        ingest_lines(LINES.stream(spark, folder), warehouse)
        return BatchTable(warehouse, BRONZE).read()


def stream_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream lines from the landing folder through all layers and return the daily trend."""
    with Warehouse.scratch(spark) as warehouse:
        run_report_stream(LINES.stream(spark, folder), warehouse)
        return BY_DAY.read(warehouse)


def _append_lines(warehouse: Warehouse, lines: DataFrame, batch_id: int) -> None:
    with Scratch(warehouse.spark) as scratch:
        if "line_id" not in lines.columns:
            lines = assign_line_ids(lines, scratch, batch_id * _LINE_IDS_PER_BATCH)
        tables = {
            BRONZE: add_ingestion_timestamp(line_records(lines)),
            LINE_QUARANTINE: find_corrupt_lines(lines),
        }
        run_concurrently(
            warehouse.spark,
            lambda name: BatchTable(warehouse, name).append(tables[name], batch_id),
            tables,
        )
