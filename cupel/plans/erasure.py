"""Apply user erasure requests to the bronze, silver and history tables."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.functions.values import normalize_text
from cupel.operators.joins import join_null_safe
from cupel.plans.gold import (
    DOMAIN_MEASURE,
    ORGANIZATION_MEASURE,
    SUMMARIES,
    TOTAL,
    USER_MEASURE,
    read_gold,
    run_gold,
)
from cupel.plans.history import HISTORY, update_history
from cupel.plans.incremental import summaries_following
from cupel.plans.silver import run_silver
from cupel.schemas import BRONZE, SILVER
from cupel.session import run_concurrently, create_local_df
from cupel.sinks.scratch import Scratch
from cupel.sinks.warehouse import Warehouse
from cupel.sources.landing import ERASURE_REQUESTS, RECORDS, SNAPSHOTS

log = logging.getLogger(__name__)

PII_TABLES = (BRONZE, SILVER, HISTORY)


def erase_users(
    requests: DataFrame, warehouse: Warehouse, tables: Sequence[str] = PII_TABLES
) -> dict[str, int]:
    """Delete rows whose email matches an erasure request and return the deleted row count per table.

    Matching ignores padding and ASCII case. Each existing table in ``tables`` is rewritten without the
    matching rows, then the previous copy in its alternate folder is overwritten too. Only summary groups
    that lose applications are recomputed. Rerun to complete a failed run. The requested emails are not
    retained, and landed files are left untouched because the warehouse does not own them.
    """
    existing_tables = [
        table for table in dict.fromkeys(tables) if warehouse.exists(table)
    ]
    # Skip silver: its deleted rows are counted while finding the affected summary groups.
    counts_before = warehouse.row_counts(
        [table for table in existing_tables if table != SILVER]
    )
    with Scratch(warehouse.spark) as scratch:
        requested_emails = requests.select(
            normalize_text("email").alias("asked")
        ).filter("asked != ''")
        requested_emails = scratch.store(requested_emails.distinct())
        email_matches = normalize_text("email") == F.col("asked")

        def erase_from_table(table: str) -> int:
            retained_df = warehouse.read(table).join(
                requested_emails, email_matches, "left_anti"
            )
            retained_count = warehouse.replace(
                table, retained_df, layout=warehouse.layout_of(table)
            ).row_count
            warehouse.clear_earlier_copy(table)
            return retained_count

        silver_deletes = warehouse.read(SILVER).join(
            requested_emails, email_matches, "left_semi"
        )
        with summaries_following(
            warehouse, silver_deletes, SUMMARIES
        ) as silver_delete_count:
            counts_after = dict(
                zip(
                    existing_tables,
                    run_concurrently(
                        warehouse.spark, erase_from_table, existing_tables
                    ),
                    strict=True,
                )
            )
    erased_counts = {
        table: (
            silver_delete_count
            if table == SILVER
            else counts_before[table] - counts_after[table]
        )
        for table in existing_tables
    }
    log.info("rows erased: %s", erased_counts)
    return erased_counts


def user_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """Build all layers from the landed data, apply the erasure requests, and return erased and remaining counts."""
    with Warehouse.scratch(spark) as warehouse:
        warehouse.replace(BRONZE, RECORDS.read(spark, folder))
        run_silver(warehouse)
        run_gold(warehouse)
        update_history(SNAPSHOTS.read(spark, folder), warehouse)
        gold_before = Scratch(spark).store(read_gold(warehouse))
        erased_counts = erase_users(ERASURE_REQUESTS.read(spark, folder), warehouse)

        def get_table_stats(table: str) -> tuple:
            remaining_counts = (
                warehouse.read(table)
                .agg(F.count("*"), F.count_distinct("email"))
                .first()
            )
            return (
                "history" if table == HISTORY else table,
                erased_counts[table],
                *remaining_counts,
            )

        schema = (
            "table_name string, erased bigint, remaining bigint, unique_users bigint"
        )
        table_stats = create_local_df(
            spark, run_concurrently(spark, get_table_stats, erased_counts), schema
        )
        return _compare_groups(gold_before, read_gold(warehouse)).unionByName(
            table_stats, allowMissingColumns=True
        )


def _compare_groups(before: DataFrame, after: DataFrame) -> DataFrame:
    join_keys = ["summary", "group_value"]
    measures = [*USER_MEASURE, *ORGANIZATION_MEASURE, *DOMAIN_MEASURE]
    remaining = F.zeroifnull(f"after.{TOTAL}")
    return join_null_safe(
        before,
        after.select(*join_keys, F.struct(TOTAL, *measures).alias("after")),
        join_keys,
        "left",
    ).select(
        F.col("summary").alias("table_name"),
        "group_value",
        (F.col(TOTAL) - remaining).alias("erased"),
        remaining.alias("remaining"),
        *(
            F.when(F.isnotnull(name), F.zeroifnull(f"after.{name}")).alias(name)
            for name in measures
        ),
    )
