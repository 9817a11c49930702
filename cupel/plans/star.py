"""Model silver as a star schema for dashboards: a fact table and four dimensions with stable surrogate keys."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.errors import ReconciliationError
from cupel.operators.joins import join_groups
from cupel.plans.incremental import merge_updates
from cupel.plans.silver import build_silver_warehouse
from cupel.schemas import APPLICATION_KEY, SILVER
from cupel.session import run_concurrently
from cupel.sinks.scratch import Scratch
from cupel.sinks.warehouse import Warehouse, Written
from cupel.sources.landing import UPDATES

FACTS = "application_facts"

_FACT_COLUMNS = ("api_key_name", "application_name", "created_on")


@dataclass(frozen=True)
class Dimension:
    """A dimension table with one member and surrogate ``key`` per combination of ``columns``, including nulls."""

    table: str
    key: str
    columns: tuple[str, ...]

    def member(self) -> Column:
        """Return the natural key columns as a struct, which makes equality comparisons null-safe."""
        return F.struct(*self.columns).alias("member")


DIMENSIONS = (
    Dimension("user_dimension", "user_key", ("email",)),
    Dimension("organization_dimension", "organization_key", ("org_name",)),
    Dimension("place_dimension", "place_key", ("state", "city")),
    Dimension("service_dimension", "service_key", ("service_domain", "usage_channel")),
)


def append_dimension_members(
    warehouse: Warehouse, dimension: Dimension, scratch: Scratch
) -> tuple[DataFrame, int]:
    """Append silver's new members to the dimension. Each task assigns surrogate keys above the stored maximum.

    Members containing a null sort last in their partition. Returns silver's members, each with its key and
    application ``count``, and the sum of those counts.
    """
    is_new = F.col("copies") == 0
    is_referenced = F.col("count") > 0
    has_null = F.expr(" OR ".join(f"{column} IS NULL" for column in dimension.columns))
    members = _count_members(warehouse, dimension).sortWithinPartitions(has_null)
    # Materialize the generated IDs before use so that the dimension and the facts get the same keys.
    members, metrics = scratch.store_measured(
        members.withColumn("number", F.when(is_new, F.monotonically_increasing_id())),
        greatest=F.max(dimension.key),
        applications=F.sum("count"),
        doubled=F.count_if(is_referenced & (F.col("copies") > 1)),
    )
    if metrics["doubled"]:
        raise ReconciliationError(
            f"some applications have more than one member in {dimension.table}"
        )
    new_key = F.col("number") + (metrics["greatest"] or 0) + 1
    members = members.withColumn(dimension.key, F.coalesce(dimension.key, new_key))
    warehouse.append(
        dimension.table,
        members.filter(is_new).select(dimension.key, *dimension.columns),
    )
    return (
        members.filter(is_referenced).select(
            dimension.member(), dimension.key, "count"
        ),
        metrics["applications"] or 0,
    )


def load_star(warehouse: Warehouse) -> Written:
    """Append silver's new members to the dimensions and overwrite the fact table.

    The facts are published only if there is one per application and each references exactly one member in each
    dimension. Lookups on skewed join keys are spread across multiple tasks.
    """
    applications = warehouse.read(SILVER)
    facts = applications.select(
        *_FACT_COLUMNS,
        *(column for dimension in DIMENSIONS for column in dimension.columns),
    )
    with Scratch(warehouse.spark) as scratch:
        results = run_concurrently(
            warehouse.spark,
            lambda dimension: append_dimension_members(warehouse, dimension, scratch),
            DIMENSIONS,
        )
        lookups, application_counts = zip(*results, strict=True)
        for dimension, members in zip(DIMENSIONS, lookups, strict=True):
            facts = facts.withColumn("member", dimension.member()).drop(
                *dimension.columns
            )
            facts = join_groups(facts, members, ["member"], scratch).drop(
                "member", "count"
            )
        staged = warehouse.stage(FACTS, facts)

    if set(application_counts) != {staged.row_count} or _count_invalid_foreign_keys(
        warehouse, warehouse.read_staged(staged)
    ):
        raise ReconciliationError(
            "not every application has one fact with one member in each dimension"
        )
    return warehouse.publish(staged)


def read_star(warehouse: Warehouse) -> DataFrame:
    """Return the fact table joined to its dimensions."""
    facts = warehouse.read(FACTS)
    for dimension in DIMENSIONS:
        facts = facts.join(warehouse.read(dimension.table), dimension.key)
    attribute_columns = [
        *APPLICATION_KEY,
        *_FACT_COLUMNS,
        *(column for dimension in DIMENSIONS for column in dimension.columns),
    ]
    return facts.select(
        *dict.fromkeys(attribute_columns), *(dimension.key for dimension in DIMENSIONS)
    )


def application_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Load the star schema from the landed records, reload it after the landed updates, and return both snapshots."""
    with build_silver_warehouse(spark, folder) as warehouse:
        load_star(warehouse)
        first_load_df = Scratch(spark).store(
            read_star(warehouse).selectExpr("1 AS load_no", "*")
        )
        merge_updates(UPDATES.read(spark, folder), warehouse)
        load_star(warehouse)
        return first_load_df.union(read_star(warehouse).selectExpr("2 AS load_no", "*"))


def _count_members(warehouse: Warehouse, dimension: Dimension) -> DataFrame:
    """Return each member of silver or the dimension with its application ``count``, stored ``copies`` and key.

    Both tables are scanned once, and each task shuffles one row per member regardless of its application count.
    """
    null_key = F.lit(None).cast("bigint").alias(dimension.key)
    combined_df = warehouse.read(SILVER).select(
        *dimension.columns, null_key, F.lit(False).alias("is_stored")
    )
    if warehouse.exists(dimension.table):
        combined_df = combined_df.union(
            warehouse.read(dimension.table).select(
                *dimension.columns, dimension.key, F.lit(True)
            )
        )
    return combined_df.groupBy(*dimension.columns).agg(
        F.count_if(~F.col("is_stored")).alias("count"),
        F.count_if("is_stored").alias("copies"),
        F.max(dimension.key).alias(dimension.key),
    )


def _count_invalid_foreign_keys(warehouse: Warehouse, facts: DataFrame) -> int:
    """Count the distinct foreign keys that do not match exactly one dimension row, scanning the facts once."""
    foreign_keys = F.array(*(dimension.key for dimension in DIMENSIONS))
    combined_df = facts.select(
        F.posexplode(foreign_keys).alias("dimension", "key"),
        F.lit(False).alias("is_member"),
    )
    for position, dimension in enumerate(DIMENSIONS):
        combined_df = combined_df.union(
            warehouse.read(dimension.table).select(
                F.lit(position), dimension.key, F.lit(True)
            )
        )
    return (
        combined_df.groupBy("dimension", "key")
        .agg(
            F.bool_or(~F.col("is_member")).alias("used"),
            F.count_if("is_member").alias("members"),
        )
        .filter("used AND (members != 1 OR key IS NULL)")
        .count()
    )
