"""Migrate the bronze, silver and five gold tables to another schema, in the target warehouse's file format."""

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.errors import ReconciliationError, UnsupportedStorageError
from cupel.operators.comparison import differing_rows
from cupel.plans.gold import SUMMARIES, build_gold_warehouse
from cupel.schemas import BRONZE, SILVER
from cupel.session import run_concurrently, create_local_df
from cupel.sinks.warehouse import Warehouse, Written

TABLES = (BRONZE, SILVER, *(summary.table for summary in SUMMARIES))


class TableComparator:
    """Compares entire stored tables during one migration, caching results so each pair is scanned only once.

    Spark never modifies a data file or reuses its name, so the same schema and input files imply the same rows.
    """

    def __init__(self):
        self._found: dict[bytes, int] = {}

    def differing_rows(self, source_df: DataFrame, target_df: DataFrame) -> int:
        """Return the cached :func:`differing_rows` count. Always recompute if either table lists no input files."""
        input_files = [sorted(df.inputFiles()) for df in (source_df, target_df)]
        cache_key = hashlib.sha256(
            repr((source_df.dtypes, target_df.dtypes, input_files)).encode()
        ).digest()
        if cache_key not in self._found or not all(input_files):
            self._found[cache_key] = differing_rows(source_df, target_df)
        return self._found[cache_key]


def require_no_overlap(source: Warehouse, target: Warehouse) -> None:
    """Raise ``ValueError`` if writing to the target would overwrite a source table."""
    source_tables, target_tables = (
        {warehouse.qualified(table).lower() for table in TABLES}
        for warehouse in (source, target)
    )
    if source_tables & target_tables or source.location == target.location:
        raise ValueError("the target shares tables or its folder with the source")


def migrate(
    source: Warehouse, target: Warehouse, comparator: TableComparator | None = None
) -> list[Written]:
    """Create or replace the target tables, preserving their layouts. Publish only if all match their sources."""
    require_no_overlap(source, target)
    comparator = comparator or TableComparator()

    def stage_and_reconcile(table: str) -> Written:
        source_df = source.read(table)
        staged = target.stage(table, source_df, layout=source.layout_of(table))
        if diff_count := comparator.differing_rows(
            source_df, target.read_staged(staged)
        ):
            raise ReconciliationError(
                f"{table} as {target.table_format} differs from its source in {diff_count} rows"
            )
        return staged

    return run_concurrently(
        source.spark,
        target.publish,
        run_concurrently(source.spark, stage_and_reconcile, TABLES),
    )


def describe_copies(
    source: Warehouse, target: Warehouse, comparator: TableComparator | None = None
) -> DataFrame:
    """Return each target table's format, row count, null count and number of rows that differ from the source.

    Pass the ``comparator`` used by :func:`migrate` to recompare only the tables that have changed on either side.
    Row and null counts are evaluated lazily, so reports combined in one query plan share each table scan.
    """
    comparator = comparator or TableComparator()

    def get_table_stats(table: str) -> DataFrame:
        target_df = target.read(table)
        return target_df.agg(
            F.lit(table).alias("table_name"),
            F.lit(target.format_of(table)).alias("stored_format"),
            F.count("*").alias("row_count"),
            sum(F.count_if(F.isnull(column)) for column in target_df.columns).alias(
                "null_cells"
            ),
            F.lit(comparator.differing_rows(source.read(table), target_df))
            .cast("bigint")
            .alias("differing_rows"),
        )

    return reduce(
        DataFrame.union, run_concurrently(source.spark, get_table_stats, TABLES)
    )


def warehouse_format_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate tables built from the landed records to ORC, then try an unsupported format, and report both outcomes."""
    run_reports, comparator = [], TableComparator()
    with build_gold_warehouse(spark, folder) as source, Warehouse.scratch(
        spark
    ) as target:
        for run_no, table_format in enumerate(("orc", "no_such_format"), start=1):
            try:
                migrate(source, target.with_format(table_format), comparator)
                outcome = "written"
            except UnsupportedStorageError:
                outcome = "refused"
            table_stats = describe_copies(source, target, comparator)
            name_column, *stat_columns = table_stats.columns
            run_reports.append(
                table_stats.select(
                    F.lit(run_no).alias("run_no"),
                    name_column,
                    F.lit(outcome).alias("outcome"),
                    *stat_columns,
                )
            )
        report_df = DataFrame.union(*run_reports)
        return create_local_df(spark, report_df.collect(), report_df.schema.toDDL())
