"""Incremental processing between full loads: upsert into silver and refresh only the affected gold groups."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cupel.operators.joins import join_null_safe
from cupel.plans.gold import (
    BY_ORGANIZATION,
    TOTAL,
    Summary,
    explode_summary_groups,
    run_gold,
)
from cupel.plans.silver import (
    application_table,
    clean_records,
    deduplicate_applications,
    read_applications,
)
from cupel.schemas import (
    APPLICATION_KEY,
    GROUPED_FIELDS,
    LOAD_TIME,
    SILVER,
    SILVER_COLUMNS,
    SORT_KEY,
    TIME_FIELDS,
)
from cupel.session import run_concurrently
from cupel.sinks.scratch import Scratch
from cupel.sinks.warehouse import Warehouse
from cupel.sources.landing import UPDATES

log = logging.getLogger(__name__)

MERGE_CHANGES = "silver_merge_changes"
STALE_GROUPS = "silver_stale_groups"


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest row per application by ``updated_on``, breaking ties by highest ``seq``. Nulls rank lowest."""
    return deduplicate_applications(versions, [F.desc("updated_on"), F.desc("seq")])


def merge_updates(
    updates: DataFrame,
    warehouse: Warehouse,
    summaries: Sequence[Summary] = (),
    buckets: int | None = None,
) -> dict[str, int]:
    """Upsert bronze records into silver and return the counts of applications inserted, updated and kept.

    The latest ``updated_on`` takes precedence, so late-arriving older versions are ignored and the
    merge is idempotent. Ties go to the incoming record with the highest ``seq``. The upserted keys
    are written to the ``MERGE_CHANGES`` table.
    Silver is written bucketed by its key, so only the first merge may need to shuffle it.
    """
    silver = application_table(warehouse, buckets=buckets)
    with Scratch(warehouse.spark) as scratch:
        latest_updates = scratch.store(
            get_latest_versions(clean_records(updates, [*SILVER_COLUMNS, "seq"]))
        )
        versions = silver.union(latest_updates, silver.read().select(*SILVER_COLUMNS))
        metrics = {
            outcome: F.count_if(F.col("outcome") == outcome)
            for outcome in ("inserted", "updated")
        }
        upserts, counts = scratch.store_measured(
            _find_upserts(versions, summaries), **metrics
        )
        with summaries_following(
            warehouse, upserts.select(F.inline("versions")), summaries
        ):
            write_result = silver.replace(
                get_latest_versions(versions).select(*SILVER_COLUMNS)
            )
            warehouse.replace(MERGE_CHANGES, upserts.drop("versions"))

    counts["kept"] = write_result.row_count - sum(counts.values())
    log.info("merged into %s: %s", warehouse.qualified(SILVER), counts)
    return counts


@contextmanager
def summaries_following(
    warehouse: Warehouse, touched: DataFrame, summaries: Sequence[Summary]
) -> Iterator[int | None]:
    """Refresh the summaries after a ``with`` block that adds the ``touched`` rows to silver or deletes them.

    Only the groups containing those rows are recomputed. They are recorded as stale before the block
    runs, because an application's previous group cannot be determined afterwards. This also lets a
    job that fails midway pick them up on retry.

    Yields the number of touched rows, or None if there are no summaries, since the rows are then not read.
    """
    if not summaries:
        yield None
        return
    affected_groups = (
        touched.select(explode_summary_groups(summaries))
        .groupBy("summary", "group_value")
        .count()
    )
    observation = Observation()
    warehouse.append(
        STALE_GROUPS,
        affected_groups.observe(observation, F.sum("count").alias("rows")).drop(
            "count"
        ),
    )
    # Each row is counted exactly once per summary, even when its grouping key is null.
    yield (observation.get["rows"] or 0) // len(summaries)
    stale_groups = warehouse.read(STALE_GROUPS)
    run_concurrently(
        warehouse.spark,
        lambda summary: refresh_stale_groups(summary, warehouse, stale_groups),
        summaries,
    )
    warehouse.replace(
        STALE_GROUPS,
        stale_groups.filter(
            ~F.col("summary").isin([summary.table for summary in summaries])
        ),
    )


def refresh_stale_groups(
    summary: Summary, warehouse: Warehouse, stale_groups: DataFrame
) -> None:
    """Recompute ``stale_groups`` and delete any that are now empty. Build the full summary if it does not exist."""
    applications = warehouse.read(SILVER)
    if not warehouse.exists(summary.table):
        warehouse.replace(summary.table, summary.build(applications))
        return
    stale_keys = stale_groups.filter(F.col("summary") == summary.table).select(
        F.col("group_value").alias(summary.key)
    )
    affected_applications = join_null_safe(
        summary.keyed(applications), stale_keys, [summary.key], "left_semi"
    )
    unaffected_groups = join_null_safe(
        warehouse.read(summary.table), stale_keys, [summary.key], "left_anti"
    )
    warehouse.replace(
        summary.table,
        unaffected_groups.unionByName(summary.build(affected_applications)),
    )


def compare_summaries(
    summary: Summary, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Return the old total, new measures and change type for each group in either version of the summary."""
    measures = [TOTAL, *summary.distinct]
    old_df, new_df = (
        df.select(summary.key, F.struct(*measures).alias(name))
        for name, df in (("old", before), ("new", after))
    )
    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(F.col("old") != F.col("new"), "changed")
        .otherwise("unchanged")
    )
    return join_null_safe(old_df, new_df, [summary.key], "full").select(
        summary.key,
        F.zeroifnull(f"old.{TOTAL}").alias("old_applications"),
        *(F.zeroifnull(f"new.{measure}").alias(measure) for measure in measures),
        change_type.alias("change_type"),
    )


def silver_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Build silver from the landed records, upsert the landed updates, and return it with each row's outcome."""
    with _build_bucketed_silver_warehouse(spark, folder) as warehouse:
        merge_updates(UPDATES.read(spark, folder), warehouse)
        merged_df = warehouse.read(SILVER).select(
            *APPLICATION_KEY, *GROUPED_FIELDS, *TIME_FIELDS, LOAD_TIME
        )
        return join_null_safe(
            merged_df, warehouse.read(MERGE_CHANGES), APPLICATION_KEY, "left"
        ).fillna({"outcome": "kept"})


def gold_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Propagate the landed updates to the organization summary and return a before/after comparison."""
    with _build_bucketed_silver_warehouse(spark, folder) as warehouse:
        run_gold(warehouse, [BY_ORGANIZATION])
        before = Scratch(spark).store(warehouse.read(BY_ORGANIZATION.table))
        merge_updates(UPDATES.read(spark, folder), warehouse, [BY_ORGANIZATION])
        return compare_summaries(
            BY_ORGANIZATION, before, warehouse.read(BY_ORGANIZATION.table)
        )


def _build_bucketed_silver_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    application_table(warehouse).replace(read_applications(spark, folder))
    return warehouse


def _find_upserts(versions: DataFrame, summaries: Sequence[Summary]) -> DataFrame:
    """Return the keys whose incoming row (non-null ``seq``) is new or at least as recent as the stored row.

    Each key has an ``outcome`` and a ``versions`` array with the summary input columns of its one or two rows.
    """
    is_incoming = F.col("seq").isNotNull()
    incoming_updated_on = F.max(F.when(is_incoming, F.col("updated_on")))
    input_columns = dict.fromkeys(
        ["seq", *(column for summary in summaries for column in summary.inputs())]
    )
    return (
        versions.groupBy(*SORT_KEY)
        .agg(
            (
                F.bool_or(is_incoming)
                & incoming_updated_on.eqNullSafe(F.max("updated_on"))
            ).alias("won"),
            F.when(F.bool_and(is_incoming), "inserted")
            .otherwise("updated")
            .alias("outcome"),
            F.collect_list(F.struct(*input_columns)).alias("versions"),
        )
        .filter("won")
        .select(*APPLICATION_KEY, "outcome", "versions")
    )
