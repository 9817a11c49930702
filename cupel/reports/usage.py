"""Application usage reports: the summary cube, service domain co-occurrence and plugin usage."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cupel.functions.binding import evaluate_once
from cupel.functions.json_text import (
    object_texts,
    get_strict_boolean,
    get_strict_string,
    parse_typed,
)
from cupel.functions.values import is_non_empty
from cupel.operators.cooccurrence import count_pairs
from cupel.plans.gold import ORGANIZATION_MEASURE, TOTAL, USER_MEASURE
from cupel.plans.silver import read_applications
from cupel.schemas import APPLICATION_KEY
from cupel.sinks.scratch import Scratch

CUBE_DIMENSIONS = ("state", "service_domain", "usage_channel")


def build_cube(applications: DataFrame) -> DataFrame:
    """Count applications, users and organizations for every grouping set of state, service domain and usage channel.

    ``rolled_up`` is a bitmask of the rolled-up dimensions, with the first dimension as the most
    significant bit. It distinguishes a subtotal from a group whose value is null.

    A plain cube with two distinct counts would shuffle every application 24 times. Instead, applications
    are pre-aggregated to one row per finest-grain cell and member (a user or an organization), then sorted
    by member. Flagging one row per member in each group of each grouping set makes the distinct counts
    additive: flags are counted per finest-grain cell, and only those counts are expanded to the eight
    grouping sets. No task tracks members per grouping set, and even the most frequent member has no more
    rows than the cube has cells.
    """
    distinct_measures = USER_MEASURE | ORGANIZATION_MEASURE
    bits = {
        dimension: 1 << position
        for position, dimension in enumerate(reversed(CUBE_DIMENSIONS))
    }
    grouping_sets = [
        {name for name, bit in bits.items() if not grouping_id & bit}
        for grouping_id in range(2 ** len(bits))
    ]
    first_row_flags = {
        f"first_{grouping_id}": _is_first_member_row(subset)
        for grouping_id, subset in enumerate(grouping_sets)
    }
    cells = (
        applications.select(
            *CUBE_DIMENSIONS,
            F.posexplode(F.array(*distinct_measures.values())).alias("kind", "member"),
        )
        .groupBy("member", "kind", *CUBE_DIMENSIONS)
        .count()
        .withColumns(first_row_flags)
        .groupBy("kind", *CUBE_DIMENSIONS)
        .agg(
            F.sum("count").alias("count"),
            F.array(
                *(
                    F.count(F.when(F.col(flag), F.col("member")))
                    for flag in first_row_flags
                )
            ).alias("marked"),
        )
        .select("*", F.posexplode("marked").alias("rolled_up", "members"))
        .withColumns(
            {
                name: F.when(F.col("rolled_up").bitwiseAND(bit) == 0, F.col(name))
                for name, bit in bits.items()
            }
        )
    )

    def sum_for_kind(column: str, kind: int) -> Column:
        return F.sum(F.when(F.col("kind") == kind, F.col(column)))

    return cells.groupBy("rolled_up", *CUBE_DIMENSIONS).agg(
        sum_for_kind("count", 0).alias(TOTAL),
        *(
            F.coalesce(sum_for_kind("members", kind), F.lit(0)).alias(name)
            for kind, name in enumerate(distinct_measures)
        ),
    )


def pair_service_domains(applications: DataFrame) -> DataFrame:
    """Compute co-occurrence counts and lift for pairs of service domains used by the same organization."""
    org_domains = Scratch(applications.sparkSession).store(
        applications.filter(is_non_empty("org_name") & is_non_empty("service_domain"))
        .select("org_name", "service_domain")
        .distinct()
    )
    total_orgs = org_domains.agg(F.count_distinct("org_name")).scalar()
    orgs_per_domain = org_domains.groupBy("service_domain").count()
    lift = (
        F.col("organizations_both")
        / F.col("organizations_a")
        * total_orgs
        / F.col("organizations_b")
    )
    return (
        count_pairs(org_domains, "org_name", "service_domain")
        .toDF("domain_a", "domain_b", "organizations_both")
        .join(orgs_per_domain.toDF("domain_a", "organizations_a"), "domain_a")
        .join(orgs_per_domain.toDF("domain_b", "organizations_b"), "domain_b")
        .select(
            "domain_a",
            "domain_b",
            "organizations_both",
            "organizations_a",
            "organizations_b",
            lift.alias("lift"),
        )
    )


def summarize_plugins(applications: DataFrame) -> DataFrame:
    """Count each plugin's entries, applications that list it, applications that enable it and distinct users.

    ``plugin_details`` holds a single entry or an array of entries; each entry is a JSON object with a name.
    """
    return (
        applications.select(
            *APPLICATION_KEY,
            F.explode(object_texts(F.col("plugin_details"))).alias("entry"),
        )
        .withColumn(
            "entry", evaluate_once(parse_typed(F.col("entry"), ["name", "enabled"]))
        )
        .withColumn("plugin_name", get_strict_string(F.col("entry.name")))
        .filter(is_non_empty("plugin_name"))
        .groupBy("plugin_name", *APPLICATION_KEY)
        .agg(
            F.count("*").alias("entries"),
            F.bool_or(get_strict_boolean(F.col("entry.enabled"))).alias("enabled"),
        )
        .groupBy("plugin_name")
        .agg(
            F.sum("entries").alias("entries"),
            F.count("*").alias(TOTAL),
            F.count_if("enabled").alias("enabled_applications"),
            F.count_distinct("email").alias("unique_users"),
        )
    )


def summary_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Build the dashboard cube from the landed records."""
    return build_cube(
        read_applications(spark, folder, *CUBE_DIMENSIONS, "email", "org_name")
    )


def service_domain_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairs of service domains used by the same organization in the landed records."""
    return pair_service_domains(
        read_applications(spark, folder, "org_name", "service_domain")
    )


def plugin_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize plugin usage in the landed records."""
    return summarize_plugins(
        read_applications(spark, folder, *APPLICATION_KEY, "plugin_details")
    )


def _is_first_member_row(subset: set[str]) -> Column:
    """Flag each member's first row in each group defined by the ``subset`` dimensions.

    Every subset of three dimensions is a prefix of one of their rotations, so three sorts cover all eight.
    """
    rotations = [
        CUBE_DIMENSIONS[i:] + CUBE_DIMENSIONS[:i] for i in range(len(CUBE_DIMENSIONS))
    ]
    sort_columns = next(
        rotation for rotation in rotations if set(rotation[: len(subset)]) == subset
    )
    member_window = Window.partitionBy("member", "kind").orderBy(*sort_columns)
    change_flags = [
        ~F.col(name).eqNullSafe(F.lag(name).over(member_window))
        for name in sort_columns[: len(subset)]
    ]
    return reduce(or_, change_flags, F.lag("kind").over(member_window).isNull())
