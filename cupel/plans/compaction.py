"""Compaction of the small files that hourly loads create in a date-partitioned table."""

import math
from collections.abc import Collection, Mapping
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.errors import ReconciliationError
from cupel.functions.times import extract_date
from cupel.operators.comparison import differing_rows
from cupel.schemas import BRONZE, LOAD_TIME
from cupel.session import create_local_df
from cupel.sinks.scratch import Scratch
from cupel.sinks.warehouse import TableLayout, Warehouse
from cupel.sources.landing import UPDATES

LOAD_DATE = "load_date"
TARGET_FILE_BYTES = 128 * 2**20

_ROWS_PER_LOADED_FILE = 1_000_000


def store_hourly_loads(
    records: DataFrame, warehouse: Warehouse, table: str = BRONZE
) -> None:
    """Overwrite the table with the records, partitioned by load date and with separate files for each hour."""
    epoch_hour = F.unix_date(extract_date(LOAD_TIME)) * 24 + F.hour(LOAD_TIME)
    hourly_counts = records.groupBy(epoch_hour).count().collect()
    file_counts = {
        hour: math.ceil(row_count / _ROWS_PER_LOADED_FILE)
        for hour, row_count in hourly_counts
    }
    dated_df = records.withColumn(LOAD_DATE, extract_date(LOAD_TIME))
    warehouse.replace(
        table,
        _repartition_by_period(dated_df, epoch_hour, file_counts),
        layout=TableLayout(LOAD_DATE),
    )


def get_daily_file_stats(warehouse: Warehouse, table: str = BRONZE) -> DataFrame:
    """Return the number of data ``files`` and their total ``bytes`` for each daily partition."""
    files = (
        warehouse.read_files(table)
        .select(LOAD_DATE, "_metadata.file_path", "_metadata.file_size")
        .distinct()
    )
    return files.groupBy(LOAD_DATE).agg(
        F.count("*").alias("files"), F.sum("file_size").alias("bytes")
    )


def compact_days(
    warehouse: Warehouse, table: str = BRONZE, target_bytes: int = TARGET_FILE_BYTES
) -> list[date]:
    """Compact the daily partitions with too many files for their size, except the latest, and return their dates.

    The partitions are first written to a backup table, which is reconciled with them row by row. Only then are
    they overwritten, and the backup is truncated once the table matches it again. If a run fails while Spark is
    swapping the files, the next run first restores the missing rows from the backup.
    """
    backup_table = f"{warehouse.name_of(table)}_compacting"

    def overwrite_from_backup(file_counts: Mapping[date, int]) -> None:
        backup_df = _filter_by_days(warehouse.read(backup_table), file_counts)
        warehouse.replace_partitions(
            table, _repartition_by_day(backup_df, file_counts), LOAD_DATE, file_counts
        )
        _require_equal(backup_df, _filter_by_days(warehouse.read(table), file_counts))

    if warehouse.exists(backup_table):
        backup_counts, table_counts = (
            dict(warehouse.read(name).groupBy(LOAD_DATE).count().collect())
            for name in (backup_table, table)
        )
        backup_stats = get_daily_file_stats(warehouse, backup_table).collect()
        if incomplete_days := {
            day: num_files
            for day, num_files, _ in backup_stats
            if table_counts.get(day, 0) < backup_counts[day]
        }:
            overwrite_from_backup(incomplete_days)

    closed_day_stats = sorted(get_daily_file_stats(warehouse, table).collect())[:-1]
    target_file_counts = {
        day: target_files
        for day, num_files, size in closed_day_stats
        if num_files > (target_files := math.ceil(size / target_bytes))
    }
    if target_file_counts:
        source_df = _filter_by_days(warehouse.read(table), target_file_counts)
        staged = warehouse.stage(
            backup_table,
            _repartition_by_day(source_df, target_file_counts),
            layout=TableLayout(LOAD_DATE),
        )
        _require_equal(source_df, warehouse.read_staged(staged))
        warehouse.publish(staged)
        overwrite_from_backup(target_file_counts)
    if warehouse.exists(backup_table):
        warehouse.replace(
            backup_table, warehouse.read(backup_table).filter(F.lit(False))
        )
        warehouse.clear_earlier_copy(backup_table)
    return list(target_file_counts)


def bronze_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Write the landed updates as hourly loads, compact them, and return row and file statistics per day."""
    with Warehouse.scratch(spark) as warehouse:
        store_hourly_loads(UPDATES.scan(spark, UPDATES.path_in(folder)), warehouse)
        stats_before, latest = Scratch(spark).store_measured(
            get_daily_file_stats(warehouse), day=F.max(LOAD_DATE)
        )
        compact_days(warehouse)
        records = warehouse.read_files(BRONZE)
        stats_after = get_daily_file_stats(warehouse)

    daily_stats = records.groupBy(
        LOAD_DATE, (F.col(LOAD_DATE) < latest["day"]).alias("finished")
    ).agg(
        F.count_distinct(F.hour(LOAD_TIME)).alias("load_hours"),
        F.count("*").alias("records"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )
    daily_stats = daily_stats.join(
        stats_before.toDF(LOAD_DATE, "files_before", "bytes_before"), LOAD_DATE
    )
    return daily_stats.join(
        stats_after.select(LOAD_DATE, F.col("files").alias("files_after")), LOAD_DATE
    )


def _filter_by_days(df: DataFrame, days: Collection[date]) -> DataFrame:
    return df.filter(F.col(LOAD_DATE).isin(list(days)))


def _repartition_by_day(df: DataFrame, file_counts: Mapping[date, int]) -> DataFrame:
    return _repartition_by_period(
        df,
        F.unix_date(LOAD_DATE),
        {(day - date(1970, 1, 1)).days: n for day, n in file_counts.items()},
    )


def _repartition_by_period(
    df: DataFrame, period: Column, file_counts: Mapping[int, int]
) -> DataFrame:
    """Split each period into exactly its requested number of evenly sized partitions, one per output file.

    The broadcast mapping has one row per period, so its size is bounded by the time range.
    """
    partition_ranges = zip(
        file_counts,
        accumulate(file_counts.values(), initial=0),
        file_counts.values(),
        strict=False,
    )
    partition_ranges = create_local_df(
        df.sparkSession, partition_ranges, "_period int, _first int, _files int"
    )
    partition_id = F.col("_first") + F.pmod(F.hash(*df.columns), F.col("_files"))
    joined_df = df.join(F.broadcast(partition_ranges), period == F.col("_period"))
    return joined_df.repartitionById(
        sum(file_counts.values()) or 1, partition_id
    ).select(df.columns)


def _require_equal(expected_df: DataFrame, actual_df: DataFrame) -> None:
    if mismatch_count := differing_rows(expected_df, actual_df):
        raise ReconciliationError(f"compaction changed {mismatch_count} rows")
