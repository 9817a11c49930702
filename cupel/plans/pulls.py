"""Jobs over a series of pulls, each a full snapshot of the report on its ``pull_date``.

There is at most one pull per day, so the list of dates stays small regardless of report size.
"""

from collections.abc import Iterator, Sequence
from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.plans.bronze import add_ingestion_timestamp, store_bronze
from cupel.plans.gold import BY_DOMAIN, TOTAL, Summary, run_gold, stage_summaries
from cupel.plans.silver import run_silver, to_applications
from cupel.plans.validation import Counts, evaluate_checks
from cupel.schemas import BRONZE, SILVER
from cupel.session import run_concurrently, create_local_df
from cupel.sinks.scratch import Scratch
from cupel.sinks.warehouse import Warehouse
from cupel.sources.landing import SNAPSHOTS

RUN_LOG = "pull_runs"
PUBLISH_LOG = "pull_publications"

# A pull with less than this fraction of the last published pull's applications is treated as truncated.
MIN_PUBLISHED_ROW_RATIO = Fraction(80, 100)

_LOG_SCHEMAS = {
    RUN_LOG: (
        "pull_date date, bronze_count bigint, silver_count bigint, removed bigint, domain_rows bigint, "
        "state_rows bigint, organization_rows bigint, channel_rows bigint, trend_rows bigint, passed boolean"
    ),
    PUBLISH_LOG: "pull_date date, bronze_count bigint, silver_count bigint, outcome string, serving_pull date",
}


def get_pull_dates(snapshots: DataFrame) -> list[date]:
    """Return the distinct pull dates in ascending order."""
    return sorted(
        row.pull_date for row in snapshots.select("pull_date").distinct().collect()
    )


def get_applications_per_pull(snapshots: DataFrame, *columns: str) -> DataFrame:
    """Return ``pull_date`` and ``columns`` for each application, deduplicated within each pull."""
    return to_applications(snapshots, ["pull_date", *columns], within=["pull_date"])


def shift_pull_date(
    dates: Sequence[date], offset: int, column: str = "pull_date"
) -> Column:
    """Return the date ``offset`` pulls after the one in ``column``, or null beyond either end of ``dates``."""
    date_array = F.split(F.lit(",".join(map(str, dates))), ",").try_cast("array<date>")
    return F.get(
        date_array,
        (F.array_position(date_array, F.col(column)) - 1 + offset).cast("int"),
    )


def join_previous_pull(
    totals: DataFrame, dates: Sequence[date], keys: Sequence[str], measure: str
) -> DataFrame:
    """Return ``measure`` per pull and key as ``new``, with its value in ``previous_pull`` as ``old``.

    The first pull is omitted, and a key missing from one of the two pulls counts as 0 there. Each row is
    emitted for its own pull and the next, so one aggregation replaces a self-join that would compute ``totals`` twice.
    """
    value = F.col(measure)
    zero = F.lit(0).cast(totals.schema[measure].dataType)
    as_new = F.struct("pull_date", zero.alias("old"), value.alias("new"))
    as_old = F.struct(
        shift_pull_date(dates, 1).alias("pull_date"),
        value.alias("old"),
        zero.alias("new"),
    )
    return (
        totals.select(*keys, F.inline(F.array(as_new, as_old)))
        .withColumn("previous_pull", shift_pull_date(dates, -1))
        .filter("previous_pull IS NOT NULL")
        .groupBy("pull_date", *keys, "previous_pull")
        .agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    )


def run_pulls(snapshots: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite all seven tables from each pull in date order and return the log of row counts per run.

    A validation failure is logged and does not block later runs. Rerunning a pull overwrites
    its row in the log.
    """
    run_log = _collect_log(warehouse, RUN_LOG)
    for pull_date, records in _iter_pulls(snapshots):
        write_results = [
            store_bronze(warehouse, records),
            run_silver(warehouse),
            *run_gold(warehouse),
        ]
        counts = {result.table: result.row_count for result in write_results}
        bronze_count, silver_count, *gold_counts = counts.values()
        run_log[pull_date] = (
            pull_date,
            bronze_count,
            silver_count,
            bronze_count - silver_count,
            *gold_counts,
            _passes_validation(counts),
        )
        _write_log(warehouse, RUN_LOG, run_log)
    return _read_log_df(warehouse, RUN_LOG)


def publish_guarded(snapshots: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Run write-audit-publish on each pull after the last logged one, in date order, and return the log.

    Silver and gold are staged, then published only if they pass validation and silver meets
    ``MIN_PUBLISHED_ROW_RATIO`` against the last published pull. If the job crashes, the previous
    pull remains published and logged.
    """
    publish_log = _collect_log(warehouse, PUBLISH_LOG)
    if publish_log:
        snapshots = snapshots.filter(F.col("pull_date") > max(publish_log))
    published = [
        (row.pull_date, row.silver_count)
        for row in publish_log.values()
        if row.outcome == "published"
    ]
    serving_pull, baseline_count = max(published, default=(None, 0))

    for pull_date, records in _iter_pulls(snapshots):
        staged_silver = warehouse.stage(
            SILVER, to_applications(add_ingestion_timestamp(records))
        )
        staged_writes = [
            staged_silver,
            *stage_summaries(warehouse, warehouse.read_staged(staged_silver)),
        ]
        counts = {BRONZE: records.count()} | {
            staged.table: staged.row_count for staged in staged_writes
        }
        if not _passes_validation(counts):
            outcome = "failed_validation"
        elif staged_silver.row_count < MIN_PUBLISHED_ROW_RATIO * baseline_count:
            outcome = "shrunk"
        else:
            run_concurrently(warehouse.spark, warehouse.publish, staged_writes)
            outcome = "published"
            serving_pull = pull_date
            baseline_count = staged_silver.row_count
        publish_log[pull_date] = (
            pull_date,
            counts[BRONZE],
            staged_silver.row_count,
            outcome,
            serving_pull,
        )
        _write_log(warehouse, PUBLISH_LOG, publish_log)
    return _read_log_df(warehouse, PUBLISH_LOG)


def history_table_name(summary: Summary) -> str:
    """Return the name of the table that stores a summary's history by pull date."""
    return f"{summary.table}_history"


def backfill_summary(
    snapshots: DataFrame,
    warehouse: Warehouse,
    first: date | None = None,
    last: date | None = None,
    summary: Summary = BY_DOMAIN,
) -> list[date]:
    """Backfill the summary for every pull from ``first`` to ``last`` inclusive and return the pull dates.

    The table is partitioned by pull date; partitions outside the range are neither read nor modified.
    """
    if first:
        snapshots = snapshots.filter(F.col("pull_date") >= first)
    if last:
        snapshots = snapshots.filter(F.col("pull_date") <= last)
    dates = get_pull_dates(snapshots)
    summary_df = summary.build(
        get_applications_per_pull(snapshots, *summary.inputs()), within=["pull_date"]
    )
    warehouse.replace_partitions(
        history_table_name(summary),
        summary_df.hint("rebalance", "pull_date"),
        "pull_date",
        dates,
    )
    return dates


def daily_job_consecutive_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily steps on each landed pull and return the row counts of every run."""
    with Warehouse.scratch(spark) as warehouse:
        return run_pulls(SNAPSHOTS.scan(spark, SNAPSHOTS.path_in(folder)), warehouse)


def guarded_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each landed pull that passes the checks, in date order, and return every pull's outcome."""
    with Warehouse.scratch(spark) as warehouse:
        return publish_guarded(
            SNAPSHOTS.scan(spark, SNAPSHOTS.path_in(folder)), warehouse
        )


def gold_history_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the service domain summary for all landed pulls, rerun the latest, and return the table."""
    with Warehouse.scratch(spark) as warehouse:
        snapshots = SNAPSHOTS.read(spark, folder)
        latest_date = max(backfill_summary(snapshots, warehouse), default=None)
        backfill_summary(snapshots, warehouse, latest_date, latest_date)
        history_df = warehouse.read_files(history_table_name(BY_DOMAIN))
        return history_df.select("pull_date", BY_DOMAIN.key, TOTAL, *BY_DOMAIN.distinct)


def _iter_pulls(snapshots: DataFrame) -> Iterator[tuple[date, DataFrame]]:
    """Yield each pull's date and records in order, partitioning by date first so each scans only its own records."""
    with Scratch(snapshots.sparkSession) as scratch:
        partitioned_df = scratch.store(snapshots, partition_by="pull_date")
        for pull_date in get_pull_dates(partitioned_df):
            yield pull_date, partitioned_df.filter(
                F.col("pull_date") == pull_date
            ).drop("pull_date")


def _passes_validation(counts: Counts) -> bool:
    return all(passed for *_, passed in evaluate_checks(counts))


def _read_log_df(warehouse: Warehouse, table: str) -> DataFrame:
    return (
        warehouse.read(table)
        if warehouse.exists(table)
        else create_local_df(warehouse.spark, [], _LOG_SCHEMAS[table])
    )


def _collect_log(warehouse: Warehouse, table: str) -> dict[date, tuple]:
    return {row.pull_date: row for row in _read_log_df(warehouse, table).collect()}


def _write_log(warehouse: Warehouse, table: str, rows: dict[date, tuple]) -> None:
    warehouse.replace(
        table,
        create_local_df(warehouse.spark, rows.values(), _LOG_SCHEMAS[table]).coalesce(
            1
        ),
    )
