"""Record linkage for related organization names and accounts that the summaries count separately."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.functions.values import ascii_lower, is_non_empty
from cupel.operators.components import (
    connected_components,
    label_nodes,
    build_edges_by_shared_key,
)
from cupel.operators.joins import join_groups
from cupel.operators.similarity import find_similar_pairs
from cupel.plans.gold import BY_ORGANIZATION, TOTAL
from cupel.plans.silver import read_applications
from cupel.sinks.scratch import Scratch
from cupel.sinks.warehouse import Warehouse

# A tax number has 15 alphanumeric characters; anything else is a placeholder such as NA or 0.
_TAX_NUMBER_PATTERN = r"\A[a-z0-9]{15}\z"

# Short names produce false matches, so both names must have at least this many characters per edit.
CHARACTERS_PER_EDIT = 6


def find_similar_names(applications: DataFrame, max_edits: int = 2) -> DataFrame:
    """Find same-city organization name pairs within edit distance ``max_edits``, ignoring ASCII case."""
    scratch = Scratch(applications.sparkSession)
    names = scratch.store(
        applications.filter(is_non_empty("org_name") & is_non_empty("city"))
        .groupBy("city", "org_name")
        .count()
        .select(
            "city",
            ascii_lower("org_name").alias("folded"),
            F.struct("org_name", "count").alias("spelling"),
        )
    )
    lowercase_names = scratch.store(names.groupBy("city", "folded").count())
    # Case variants of the same name are the only pairs at distance 0.
    case_variants = lowercase_names.filter("count > 1").select(
        "city", "folded", "folded", F.lit(0)
    )
    pairs = (
        find_similar_pairs(lowercase_names, "city", "folded", max_edits)
        .union(case_variants)
        .join(names.toDF("city", "text_a", "one"), ["city", "text_a"])
        .join(names.toDF("city", "text_b", "other"), ["city", "text_b"])
        .filter("distance > 0 OR one < other")
    )
    spelling_a = F.least("one", "other")
    spelling_b = F.greatest("one", "other")
    return pairs.select(
        "city",
        spelling_a["org_name"].alias("name_a"),
        spelling_b["org_name"].alias("name_b"),
        "distance",
        spelling_a["count"].alias("applications_a"),
        spelling_b["count"].alias("applications_b"),
    )


def summarize_resolved_organizations(applications: DataFrame) -> DataFrame:
    """Build the organization summary with misspelled names merged, excluding null or empty names.

    Names transitively matched by :func:`find_similar_names` resolve to one organization, labeled with
    its most frequent spelling. ``spellings`` is its row count in the unresolved summary.
    """
    scratch = Scratch(applications.sparkSession)
    counts = scratch.store(
        applications.filter(is_non_empty("org_name"))
        .groupBy("city", *BY_ORGANIZATION.inputs())
        .count()
    )
    has_min_length = F.least(
        F.length("name_a"), F.length("name_b")
    ) >= CHARACTERS_PER_EDIT * F.col("distance")
    labels = connected_components(
        find_similar_names(counts)
        .filter(has_min_length)
        .selectExpr("name_a AS a", "name_b AS b")
    )

    labeled_counts = label_nodes(counts, labels, "org_name")
    canonical_name = F.min_by("org_name", F.struct(-F.col("count"), "org_name"))
    organizations = (
        labeled_counts.groupBy("component", "org_name")
        .agg(F.sum("count").alias("count"))
        .groupBy("component")
        .agg(
            canonical_name.alias("org_name"),
            F.count("*").alias("spellings"),
            F.sum("count").alias(TOTAL),
        )
    )
    distinct_counts = [
        F.count_distinct(column).alias(name)
        for name, column in BY_ORGANIZATION.distinct.items()
    ]
    return organizations.join(
        labeled_counts.groupBy("component").agg(*distinct_counts), "component"
    ).drop("component")


def cluster_organizations(applications: DataFrame) -> DataFrame:
    """Assign each organization name to a cluster of names transitively linked by tax number or website."""
    scratch = Scratch(applications.sparkSession)
    gst, website = (ascii_lower(F.trim(field)) for field in ("gst", "org_website"))
    # Websites contain a dot and tax numbers do not, so both match keys can share a column without colliding.
    match_keys = F.array(
        F.when(gst.rlike(_TAX_NUMBER_PATTERN), gst),
        F.when(website.contains("."), website),
    )
    counts = scratch.store(
        applications.filter(is_non_empty("org_name"))
        .groupBy("org_name", "email", match_keys.alias("evidence"))
        .count()
    )
    links = counts.select("org_name", F.explode("evidence").alias("evidence")).filter(
        "evidence IS NOT NULL"
    )
    labels = connected_components(
        build_edges_by_shared_key(links, "org_name", "evidence")
    )

    labeled_counts = scratch.store(
        label_nodes(counts.drop("evidence"), labels, "org_name")
    )
    clusters = labeled_counts.groupBy("component").agg(
        F.min("org_name").alias("cluster_name"),
        F.count_distinct("org_name").alias("count"),
        F.sum("count").alias("cluster_applications"),
        F.count_distinct("email").alias("cluster_users"),
    )
    assignments = join_groups(
        labeled_counts.select("org_name", "component").distinct(),
        clusters,
        ["component"],
        scratch,
    )
    return assignments.withColumnRenamed("count", "cluster_size").drop("component")


def find_account_networks(applications: DataFrame) -> DataFrame:
    """Return one row per connected component of users and organizations linked by applications.

    Users only link organizations, so components are computed on the much smaller organization graph.
    """
    links = Scratch(applications.sparkSession).store(
        applications.filter(is_non_empty("email") & is_non_empty("org_name"))
        .groupBy("email", "org_name")
        .count()
    )
    labels = connected_components(build_edges_by_shared_key(links, "org_name", "email"))
    return (
        label_nodes(links, labels, "org_name")
        .groupBy("component")
        .agg(
            F.min("email").alias("first_email"),
            F.count_distinct("email").alias("users"),
            F.count_distinct("org_name").alias("organizations"),
            F.sum("count").alias(TOTAL),
        )
        .drop("component")
    )


def similar_organization_names(spark: SparkSession, folder: str) -> DataFrame:
    """Find likely misspellings of organization names in the landed records."""
    return find_similar_names(read_applications(spark, folder, "city", "org_name"))


def resolved_organization_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the landed records by organization after merging misspelled names."""
    return summarize_resolved_organizations(
        read_applications(spark, folder, "city", *BY_ORGANIZATION.inputs())
    )


def organization_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return the cluster of every organization name in the landed records."""
    applications = read_applications(
        spark, folder, "org_name", "email", "gst", "org_website"
    )
    with Warehouse.scratch(spark) as warehouse:
        return warehouse.store(
            "organization_clusters", cluster_organizations(applications)
        )


def account_networks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the networks of users and organizations in the landed records."""
    return find_account_networks(read_applications(spark, folder, "email", "org_name"))
