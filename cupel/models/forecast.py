"""Forecast daily registrations per service domain.

Most domains have too little data to estimate their own weekly seasonality, so the forecast is made for
the whole portal and allocated to domains by their recent shares. Medians make it robust to one-off
spikes such as hackathons.
"""

import logging
from collections.abc import Mapping
from datetime import date
from statistics import median

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cupel.functions.times import extract_date
from cupel.plans.silver import read_applications
from cupel.sinks.scratch import Scratch
from cupel.sinks.warehouse import Warehouse

log = logging.getLogger(__name__)

FORECAST = "application_forecast"

FIRST_DAY = date(2025, 6, 1)
HORIZON_DAYS = 28

_NAIVE_DAYS = 28
_LEVEL_WEEKS = 5
_PATTERN_WEEKS = 16


def forecast_week(daily_totals: Mapping[int, int]) -> list[float]:
    """Forecast portal-wide registrations for day offsets 0 to 6 from the totals at offsets -1, -2 and so on."""
    weeks = [
        [daily_totals.get(day - 7 * weeks_ago, 0) for day in range(7)]
        for weeks_ago in range(1, _PATTERN_WEEKS + 1)
    ]
    level = median(sum(week) for week in weeks[:_LEVEL_WEEKS])
    seasonality = [
        median(weekday_totals) for weekday_totals in zip(*weeks, strict=True)
    ]
    if not any(seasonality):
        seasonality = [1] * 7
    return [level * weekday_weight / sum(seasonality) for weekday_weight in seasonality]


def run_forecast(
    applications: DataFrame,
    warehouse: Warehouse,
    first_day: date = FIRST_DAY,
    days: int = HORIZON_DAYS,
) -> dict[str, float | None]:
    """Store daily forecast and actual counts for each previously seen domain, starting at ``first_day``.

    The forecast uses only earlier applications. Returns the total absolute ``error`` and the
    ``naive_error`` of a baseline that predicts the mean of the previous four weeks.
    """
    day_offset = F.col("day")

    def trailing_total(lookback_days: int) -> Column:
        return F.zeroifnull(
            F.sum(F.when(day_offset.between(-lookback_days, -1), F.col("count")))
        )

    with Scratch(warehouse.spark) as scratch:
        daily_counts = scratch.store(
            applications.withColumn(
                "day", F.date_diff(extract_date("created_on"), F.lit(first_day))
            )
            .filter(day_offset < days)
            .groupBy("service_domain", "day")
            .count()
        )
        recent_totals = dict(
            daily_counts.filter(day_offset.between(-7 * _PATTERN_WEEKS, -1))
            .groupBy("day")
            .sum("count")
            .collect()
        )
        domain_stats = daily_counts.groupBy("service_domain").agg(
            F.min("day").alias("first_seen"),
            (
                trailing_total(7 * _PATTERN_WEEKS) / max(sum(recent_totals.values()), 1)
            ).alias("share"),
            (trailing_total(_NAIVE_DAYS) / _NAIVE_DAYS).alias("naive"),
            F.map_from_entries(
                F.collect_list(F.when(day_offset >= 0, F.struct("day", "count")))
            ).alias("actuals"),
        )
        forecast = (
            domain_stats.filter("first_seen < 0")
            .withColumn("day", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
            .select(
                "service_domain",
                F.date_add(F.lit(first_day), day_offset)
                .cast("string")
                .alias("application_date"),
                F.zeroifnull(F.col("actuals")[day_offset]).alias("actual"),
                (
                    F.col("share") * F.lit(forecast_week(recent_totals))[day_offset % 7]
                ).alias("forecast"),
                "naive",
            )
        )
        observation = Observation()
        error_metrics = [
            F.sum(F.abs(F.col(prediction_column) - F.col("actual"))).alias(name)
            for name, prediction_column in {
                "error": "forecast",
                "naive_error": "naive",
            }.items()
        ]
        warehouse.replace(
            FORECAST, forecast.observe(observation, *error_metrics).drop("naive")
        )
    log.info("forecast from %s: %s", first_day, observation.get)
    return observation.get


def daily_application_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return four weeks of forecast and actual registrations for the landed records."""
    with Warehouse.scratch(spark) as warehouse:
        run_forecast(
            read_applications(spark, folder, "service_domain", "created_on"), warehouse
        )
        return warehouse.read(FORECAST)
