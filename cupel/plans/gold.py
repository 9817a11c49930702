"""Gold step: aggregate the silver applications into five summary tables."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.functions.times import format_date
from cupel.operators.counting import count_by
from cupel.plans.silver import build_silver_warehouse
from cupel.schemas import SILVER
from cupel.session import run_concurrently
from cupel.sinks.warehouse import Warehouse, Written

log = logging.getLogger(__name__)

TOTAL = "total_applications"

# Distinct-count measures, as {output column: source column}.
USER_MEASURE = {"unique_users": "email"}
ORGANIZATION_MEASURE = {"unique_organizations": "org_name"}
DOMAIN_MEASURE = {"service_domains_used": "service_domain"}


@dataclass(frozen=True)
class Summary:
    """A gold table of application counts and distinct counts grouped by ``key``. Null keys form their own group."""

    table: str
    key: str
    distinct: Mapping[str, str]

    def inputs(self) -> list[str]:
        """Return the silver columns that the summary reads."""
        return [self.key, *self.distinct.values()]

    def group(self) -> Column:
        """Return the grouping key expression."""
        return F.col(self.key)

    def keyed(self, applications: DataFrame) -> DataFrame:
        """Return the applications to aggregate, including the ``key`` column."""
        return applications

    def order(self) -> list[Column]:
        """Return the sort order applied on read."""
        return [F.desc(TOTAL), F.asc_nulls_last(self.key)]

    def build(
        self,
        applications: DataFrame,
        within: Sequence[str] = (),
        approximate: bool = False,
    ) -> DataFrame:
        """Aggregate the applications by the ``within`` columns and ``key``."""
        return count_by(
            self.keyed(applications),
            [*within, self.key],
            TOTAL,
            self.distinct,
            approximate,
        )

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read the stored summary. Sorting happens on read because tables do not preserve row order."""
        return (
            warehouse.read(self.table)
            .select(self.key, TOTAL, *self.distinct)
            .orderBy(*self.order())
        )


class DailyTrend(Summary):
    """A summary by UTC registration date, excluding applications with a null ``created_on``."""

    def inputs(self) -> list[str]:
        return ["created_on", *self.distinct.values()]

    def group(self) -> Column:
        return format_date("created_on")

    def keyed(self, applications: DataFrame) -> DataFrame:
        return applications.filter("created_on IS NOT NULL").withColumn(
            self.key, self.group()
        )

    def order(self) -> list[Column]:
        return [F.asc(self.key)]


BY_DOMAIN = Summary(
    "service_domain_summary", "service_domain", USER_MEASURE | ORGANIZATION_MEASURE
)
BY_STATE = Summary("state_summary", "state", USER_MEASURE | ORGANIZATION_MEASURE)
BY_ORGANIZATION = Summary(
    "organization_summary", "org_name", USER_MEASURE | DOMAIN_MEASURE
)
BY_CHANNEL = Summary("usage_channel_summary", "usage_channel", USER_MEASURE)
BY_DAY = DailyTrend("daily_application_trend", "application_date", USER_MEASURE)
SUMMARIES = (BY_DOMAIN, BY_STATE, BY_ORGANIZATION, BY_CHANNEL, BY_DAY)


def explode_summary_groups(summaries: Sequence[Summary]) -> Column:
    """Return a generator column that explodes an application into one (``summary``, ``group_value``) per summary."""
    groups = [
        F.struct(F.lit(s.table).alias("summary"), s.group().alias("group_value"))
        for s in summaries
    ]
    return F.inline(F.array(*groups))


def stage_summaries(
    warehouse: Warehouse,
    applications: DataFrame,
    summaries: Sequence[Summary] = SUMMARIES,
    approximate: bool = False,
) -> list[Written]:
    """Stage the summaries concurrently without publishing them. Each scans only the two or three columns it needs."""
    return run_concurrently(
        warehouse.spark,
        lambda summary: warehouse.stage(
            summary.table, summary.build(applications, approximate=approximate)
        ),
        summaries,
    )


def run_gold(
    warehouse: Warehouse,
    summaries: Sequence[Summary] = SUMMARIES,
    *,
    approximate: bool = False
) -> list[Written]:
    """Rebuild the summaries from the silver table. If any staging write fails, none is published."""
    applications = warehouse.read(SILVER)
    if log.isEnabledFor(logging.INFO):
        log.info("%s: %d rows", warehouse.qualified(SILVER), applications.count())
    staged = stage_summaries(warehouse, applications, summaries, approximate)
    return run_concurrently(warehouse.spark, warehouse.publish, staged)


def read_gold(warehouse: Warehouse) -> DataFrame:
    """Return the union of all five stored summaries, with nulls for measures that a summary lacks."""
    summary_dfs = [
        warehouse.read(summary.table).select(
            F.lit(summary.table).alias("summary"),
            F.col(summary.key).alias("group_value"),
            TOTAL,
            *summary.distinct
        )
        for summary in SUMMARIES
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), summary_dfs
    )


def build_gold_warehouse(
    spark: SparkSession, folder: str, summaries: Sequence[Summary] = SUMMARIES
) -> Warehouse:
    """Return a scratch warehouse with silver and gold built from the landed records."""
    warehouse = build_silver_warehouse(spark, folder)
    run_gold(warehouse, summaries)
    return warehouse


def gold_summaries_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write all five summaries of the landed records and return their union."""
    with build_gold_warehouse(spark, folder) as warehouse:
        return read_gold(warehouse)


def gold_service_domain_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return application, user and organization counts per service domain, largest first."""
    with build_gold_warehouse(spark, folder, [BY_DOMAIN]) as warehouse:
        return BY_DOMAIN.read(warehouse)


def gold_state_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return application, user and organization counts per state, largest first."""
    with build_gold_warehouse(spark, folder, [BY_STATE]) as warehouse:
        return BY_STATE.read(warehouse)


def gold_organization_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return application, user and service domain counts per organization, largest first."""
    with build_gold_warehouse(spark, folder, [BY_ORGANIZATION]) as warehouse:
        return BY_ORGANIZATION.read(warehouse)


def gold_usage_channel_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return application and user counts per usage channel, largest first."""
    with build_gold_warehouse(spark, folder, [BY_CHANNEL]) as warehouse:
        return BY_CHANNEL.read(warehouse)


def gold_daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return application and user counts per registration date, in date order."""
    with build_gold_warehouse(spark, folder, [BY_DAY]) as warehouse:
        return BY_DAY.read(warehouse)
