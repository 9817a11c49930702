"""Predict fares from distance and duration to identify outlier trips that distort the zone totals.

The model is a linear tariff: a base fare, a price per mile and a price per minute. Least squares needs only
12 sums, so each fit is a single aggregation, and the model is stored as a human-readable table.
"""

import logging
import sys
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cupel.functions.values import is_positive
from cupel.plans.trips import MAX_TRIP_DURATION
from cupel.session import create_local_df
from cupel.sinks.warehouse import Warehouse
from cupel.sources.landing import TRIPS

log = logging.getLogger(__name__)

TARIFF = "fare_tariff"
PREDICTIONS = "fare_predictions"

# Every fifth day of the month is held out to test the model.
_HELD_OUT_DAYS = (5, 10, 15, 20, 25, 30)

# Lower bounds on the expected residual when weighting trips: a fixed amount and an amount per mile.
_LEAST_ERROR, _LEAST_ERROR_PER_MILE = 1.0, 0.1
_REFITS = 3

# The ridge penalty keeps a coefficient at zero when the trips vary too little to estimate it.
_RIDGE = 1e-6


class Tariff(NamedTuple):
    """Coefficients of the linear fare model."""

    base: float
    per_mile: float
    per_minute: float

    def fare(self) -> Column:
        """Return the expected fare from ``miles`` and ``minutes``, clamped to the finite double range on overflow."""
        fare = (
            self.base
            + self.per_mile * F.col("miles")
            + self.per_minute * F.col("minutes")
        )
        return F.signum(fare) * F.least(F.abs(fare), F.lit(sys.float_info.max))


def filter_valid_trips(trips: DataFrame) -> DataFrame:
    """Keep trips with a positive fare, positive distance and plausible duration, adding ``miles`` and ``minutes``."""
    pickup = F.col("pickup_time")
    dropoff = F.col("dropoff_time")
    has_valid_duration = (dropoff > pickup) & (
        dropoff <= pickup + F.lit(MAX_TRIP_DURATION)
    )
    return trips.filter(
        is_positive("fare_amount") & is_positive("trip_distance") & has_valid_duration
    ).withColumns(
        {
            "miles": F.col("trip_distance"),
            "minutes": F.timestamp_diff("MICROSECOND", pickup, dropoff) / 60e6,
        }
    )


def train(trips: DataFrame) -> Tariff | None:
    """Fit a tariff to the output of :func:`filter_valid_trips`, or return None if there are no trips.

    Uses iteratively reweighted least squares. The first fit scales each residual by the trip's magnitude, so
    no single trip dominates. Later fits scale it by the trip's previous residual. This keeps the fit robust to
    incorrect distances and to the flat or incorrect fares the model should detect, however large they are.
    """
    tariff = _fit(
        trips, F.greatest("miles", "minutes", "fare_amount", F.lit(_LEAST_ERROR))
    )
    for _ in range(_REFITS if tariff else 0):
        abs_residual = F.abs(F.col("fare_amount") - tariff.fare())
        tariff = _fit(
            trips,
            F.greatest(
                abs_residual,
                _LEAST_ERROR_PER_MILE * F.col("miles"),
                F.lit(_LEAST_ERROR),
            ),
        )
    return tariff


def predict(trips: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add ``predicted_fare`` to the output of :func:`filter_valid_trips`; null if there is no stored tariff."""
    if not warehouse.exists(TARIFF):
        return trips.withColumn("predicted_fare", F.lit(None).cast("double"))
    return trips.withColumn(
        "predicted_fare", Tariff(*warehouse.read(TARIFF).first()).fare()
    )


def run_fare_model(trips: DataFrame, warehouse: Warehouse) -> float | None:
    """Fit on the training days, store predictions for the held-out days and return their mean absolute error."""
    valid_trips = filter_valid_trips(trips)
    is_held_out = F.dayofmonth("pickup_time").isin(*_HELD_OUT_DAYS)
    if tariff := train(valid_trips.filter(~is_held_out)):
        schema = ", ".join(f"{field} double" for field in Tariff._fields)
        warehouse.replace(TARIFF, create_local_df(warehouse.spark, [tariff], schema))
    scored = predict(valid_trips.filter(is_held_out), warehouse).select(
        "pickup_time",
        "dropoff_time",
        "pickup_zip",
        "trip_distance",
        "fare_amount",
        "predicted_fare",
    )
    observation = Observation()
    mae = F.avg(F.abs(F.col("predicted_fare") - F.col("fare_amount"))).alias("error")
    warehouse.replace(PREDICTIONS, scored.observe(observation, mae))
    log.info(
        "held-out mean absolute error of the fare model: %s", observation.get["error"]
    )
    return observation.get["error"]


def fare_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return the actual and predicted fares for landed trips in the holdout set."""
    with Warehouse.scratch(spark) as warehouse:
        run_fare_model(TRIPS.read(spark, folder), warehouse)
        return warehouse.read(PREDICTIONS)


def _fit(trips: DataFrame, scale: Column) -> Tariff | None:
    """Fit weighted least squares via the normal equations, dividing each residual by ``scale``."""
    features = ("1", "miles", "minutes")
    product_exprs = [
        f"avg(({a} / scale) * ({b} / scale))"
        for a in features
        for b in (*features, "fare_amount")
    ]
    means = trips.withColumn("scale", scale).selectExpr(*product_exprs).first()
    if means[0] is None:
        return None
    normal_equations = np.reshape(list(means), (len(features), -1))
    ridge = means[0] * np.diag([0, _RIDGE, _RIDGE])
    return Tariff(
        *np.linalg.lstsq(normal_equations[:, :-1] + ridge, normal_equations[:, -1])[0]
        .round(5)
        .tolist()
    )
