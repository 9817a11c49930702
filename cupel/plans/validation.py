"""The validation step: check that every layer exists and is non-empty, and that row counts reconcile across layers."""

import logging
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.errors import ReconciliationError, ValidationError
from cupel.plans.gold import (
    BY_DAY,
    SUMMARIES,
    TOTAL,
    Summary,
    build_gold_warehouse,
    read_gold,
)
from cupel.schemas import BRONZE, SILVER
from cupel.session import run_concurrently, create_local_df
from cupel.sinks.warehouse import Warehouse

log = logging.getLogger(__name__)

Counts = Mapping[str, int | None]


def count_layer_rows(
    warehouse: Warehouse, summaries: Sequence[Summary] = SUMMARIES
) -> Counts:
    """Return the row counts of bronze, silver and the summaries, in that order, with None for a missing table."""
    return warehouse.row_counts(
        [BRONZE, SILVER, *(summary.table for summary in summaries)]
    )


def evaluate_checks(counts: Counts) -> Iterator[tuple[str, str, bool]]:
    """Yield ``(table, failure_type, passed)`` for each check, in evaluation order."""
    for table, count in counts.items():
        yield table, "missing", count is not None
        yield table, "empty", bool(count)
        if table == SILVER:
            removed_count = _count_removed_rows(counts)
            yield table, "above_bronze", removed_count is not None and removed_count >= 0


def raise_first_failure(counts: Counts) -> None:
    """Raise a :class:`ValidationError` for the first failure reported by :func:`evaluate_checks`, if any."""
    for checks_passed, (table, failure_type, passed) in enumerate(
        evaluate_checks(counts)
    ):
        if not passed:
            raise ValidationError(table, failure_type, counts[table], checks_passed)


def validate(warehouse: Warehouse, summaries: Sequence[Summary] = SUMMARIES) -> Counts:
    """Return all row counts, or raise a :class:`ValidationError` for the first check that fails."""
    counts = count_layer_rows(warehouse, summaries)
    raise_first_failure(counts)
    log.info(
        "validation passed: %s; silver removed %d records",
        counts,
        _count_removed_rows(counts),
    )
    return counts


def describe_checks(warehouse: Warehouse) -> DataFrame:
    """Return the outcome of every check without failing fast. ``row_count`` is null for a missing table."""
    counts = count_layer_rows(warehouse)
    check_names = {"empty": "exists_with_rows", "above_bronze": "not_above_bronze"}
    rows = [
        (
            table,
            check_names[failure_type],
            counts[table],
            _count_removed_rows(counts) if failure_type == "above_bronze" else None,
            passed,
        )
        for table, failure_type, passed in evaluate_checks(counts)
        if failure_type in check_names
    ]
    return create_local_df(
        warehouse.spark,
        [(check_no, *row) for check_no, row in enumerate(rows, start=1)],
        "check_no int, table_name string, check_name string, row_count bigint, removed bigint, passed boolean",
    )


def reconcile(warehouse: Warehouse, *, fail_on_mismatch: bool = False) -> DataFrame:
    """Reconcile each stored summary's total with the silver row count; the daily trend excludes undated rows."""
    silver_stats = warehouse.read(SILVER).agg(
        F.count("*"), F.count_if(F.col("created_on").isNull())
    )
    gold_stats = (
        read_gold(warehouse)
        .groupBy("summary")
        .agg(
            F.count("*"),
            F.sum(TOTAL),
            F.sum(F.when(F.col("group_value").isNull(), F.col(TOTAL)).otherwise(0)),
            F.sum("unique_users"),
        )
    )
    [(silver_count, undated_count)], gold_rows = run_concurrently(
        warehouse.spark, lambda df: df.collect(), [silver_stats, gold_stats]
    )
    metrics_by_summary = {name: metrics for name, *metrics in gold_rows}
    report_rows = []
    for summary in SUMMARIES:
        group_count, gold_total, null_total, user_total = metrics_by_summary.get(
            summary.table, (0, 0, 0, 0)
        )
        excluded_count = undated_count if summary is BY_DAY else 0
        passed = gold_total + excluded_count == silver_count
        if fail_on_mismatch and not passed:
            raise ReconciliationError(
                f"{summary.table} holds {gold_total} applications of {silver_count - excluded_count}"
            )
        report_rows.append(
            (
                summary.table,
                group_count,
                gold_total,
                null_total,
                user_total,
                silver_count,
                excluded_count,
                passed,
            )
        )
    return create_local_df(
        warehouse.spark,
        report_rows,
        "summary string, group_count bigint, gold_total bigint, null_group_total bigint, user_total bigint, "
        "silver_count bigint, left_out bigint, passed boolean",
    )


def validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build the seven tables from the landed records and return the outcome of every check."""
    with build_gold_warehouse(spark, folder) as warehouse:
        return describe_checks(warehouse)


def gold_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Build silver and gold from the landed records and return each summary's reconciliation result."""
    with build_gold_warehouse(spark, folder) as warehouse:
        return reconcile(warehouse)


def _count_removed_rows(counts: Counts) -> int | None:
    return (
        None
        if None in (counts[BRONZE], counts[SILVER])
        else counts[BRONZE] - counts[SILVER]
    )
