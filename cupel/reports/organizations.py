"""Organization reports: rankings, geographic rollups and master records."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cupel.functions.values import is_non_empty
from cupel.operators.ranking import top_n, top_n_per_key
from cupel.plans.gold import BY_ORGANIZATION, TOTAL
from cupel.plans.silver import read_applications, get_record_id_columns
from cupel.schemas import APPLICATION_KEY, FLAG_FIELDS, TIME_FIELDS
from cupel.session import create_local_df
from cupel.sinks.warehouse import Warehouse

MASTER_FIELDS = (
    "org_type",
    "org_website",
    "state",
    "city",
    "industry_type",
    "gst",
    "is_startup",
)


def rank_organizations(applications: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` rows of the organization summary with their ranks."""
    return top_n(BY_ORGANIZATION.build(applications), BY_ORGANIZATION.order(), count)


def rank_within_states(applications: DataFrame, count: int = 3) -> DataFrame:
    """Return the top named organizations per state, with their share of all applications in that state.

    The state subtotal is ranked with the organizations and sorts first. This makes it available to
    the top rows without a join or a window over all of the state's organizations.
    """
    totals = (
        applications.groupingSets(
            [["state", "org_name"], ["state"]], "state", "org_name"
        )
        .agg(F.count("*").alias(TOTAL), (F.grouping("org_name") == 1).alias("is_state"))
        .filter(F.col("is_state") | is_non_empty("org_name"))
    )
    top_rows = top_n_per_key(
        totals, ["state"], [F.desc("is_state"), F.desc(TOTAL), "org_name"], count + 1
    )
    share = F.col(TOTAL) / F.max(TOTAL).over(Window.partitionBy("state"))
    return top_rows.select(
        "state",
        (F.col("place") - 1).alias("place"),
        "org_name",
        TOTAL,
        share.alias("state_share"),
    ).filter("place > 0")


def roll_up_geography(applications: DataFrame) -> DataFrame:
    """Count distinct organizations (all, startup, certified startup, API-interested) by city, state and overall."""
    flags = {
        "startups": F.col("is_startup"),
        "certified_startups": F.col("is_startup") & F.col("is_dpiit_certified"),
        "interested": F.col("is_interested_in_api_integration"),
    }
    grouping_sets = [["org_name", "state", "city"], ["org_name", "state"], ["org_name"]]
    level = (
        F.when(F.grouping("state") == 1, "all")
        .when(F.grouping("city") == 1, "state")
        .otherwise("city")
    )
    # Emit the grand total row even when there are no organizations.
    total_placeholder = create_local_df(
        applications.sparkSession, [("all",)], "geo_level string"
    )
    return (
        applications.filter(is_non_empty("org_name"))
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            level.alias("geo_level"),
            *(F.bool_or(condition).alias(name) for name, condition in flags.items())
        )
        .unionByName(total_placeholder, allowMissingColumns=True)
        .groupBy("geo_level", "state", "city")
        .agg(
            F.count("org_name").alias("organizations"),
            *(F.count_if(name).alias(name) for name in flags)
        )
    )


def build_master_records(applications: DataFrame) -> DataFrame:
    """Build one master record per organization from the most recently updated non-empty value of each field.

    Ties are broken by the highest record id, or by the greatest application key if there are no id columns.
    """
    recency = F.struct(
        "updated_on", *(get_record_id_columns(applications) or APPLICATION_KEY)
    )

    def get_latest_value(field: str) -> Column:
        is_populated = (
            F.col(field).isNotNull() if field in FLAG_FIELDS else is_non_empty(field)
        )
        return F.max_by(field, F.when(is_populated, recency)).alias(field)

    return (
        applications.filter(is_non_empty("org_name"))
        .groupBy("org_name")
        .agg(
            *map(get_latest_value, MASTER_FIELDS),
            F.min("created_on").alias("first_created_on"),
            F.count("*").alias(TOTAL)
        )
    )


def top_organizations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten organizations by application count in the landed records."""
    return rank_organizations(
        read_applications(spark, folder, *BY_ORGANIZATION.inputs())
    )


def top_organizations_per_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three organizations per state in the landed records."""
    return rank_within_states(read_applications(spark, folder, "state", "org_name"))


def startup_geography_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up organization and startup counts in the landed records by location."""
    return roll_up_geography(
        read_applications(spark, folder, "org_name", "state", "city", *FLAG_FIELDS)
    )


def organization_master(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return one master record per organization in the landed records."""
    applications = read_applications(
        spark, folder, "seq", "org_name", *MASTER_FIELDS, *TIME_FIELDS
    )
    with Warehouse.scratch(spark) as warehouse:
        return warehouse.store(
            "organization_master", build_master_records(applications)
        )
