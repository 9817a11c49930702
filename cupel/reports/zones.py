"""Reports on the traffic between taxi zones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.functions.values import is_positive
from cupel.operators.pagerank import pagerank
from cupel.plans.trips import MAX_TRIP_DURATION
from cupel.sources.landing import TRIPS


def measure_flows(trips: DataFrame) -> DataFrame:
    """Aggregate trips and fares per zone pair. Fare per mile uses only trips with positive fare and distance."""
    is_valid = is_positive("fare_amount") & is_positive("trip_distance")
    fare_sum, distance_sum = (
        F.sum(F.when(is_valid, F.col(column)))
        for column in ("fare_amount", "trip_distance")
    )
    return trips.groupBy("pickup_zip", "dropoff_zip").agg(
        F.count("*").alias("trips"),
        F.sum("fare_amount").alias("total_fare"),
        (fare_sum / distance_sum).alias("fare_per_mile"),
    )


def rank_zones(trips: DataFrame) -> DataFrame:
    """Return each zone's outbound and inbound trip counts and its PageRank, with edges weighted by trip count."""
    flows = (
        trips.dropna(subset=["pickup_zip", "dropoff_zip"])
        .groupBy("pickup_zip", "dropoff_zip")
        .count()
    )
    return pagerank(flows.toDF("source", "target", "weight")).toDF(
        "zip", "trips_out", "trips_in", "score"
    )


def audit_fares(trips: DataFrame) -> DataFrame:
    """Break down each pickup zone's trip count and total fare by data quality finding.

    ``finding`` is the first match among ``unpaid``, ``no_distance``, ``bad_times`` and
    ``meter_left_running``, or ``sound`` if every rule passes. Duplicates after a row's first occurrence
    are ``repeated``. A zone's findings reconcile with its row in the zone totals.
    """
    pickup = F.col("pickup_time")
    dropoff = F.col("dropoff_time")
    rules = {
        "unpaid": is_positive("fare_amount"),
        "no_distance": is_positive("trip_distance"),
        "bad_times": dropoff > pickup,
        "meter_left_running": dropoff <= pickup + F.lit(MAX_TRIP_DURATION),
    }
    finding = F.coalesce(
        *(F.when(is_valid, None).otherwise(name) for name, is_valid in rules.items()),
        F.lit("sound")
    )
    counts_by_finding = F.create_map(
        finding, F.lit(1), F.lit("repeated"), F.col("count") - 1
    )
    return (
        trips.groupBy(*trips.columns)
        .count()
        .select(
            "pickup_zip",
            "fare_amount",
            F.explode(counts_by_finding).alias("finding", "trips"),
        )
        .filter("trips > 0")
        .groupBy("pickup_zip", "finding")
        .agg(
            F.sum("trips").alias("trips"),
            F.sum(F.col("fare_amount") * F.col("trips")).alias("total_fare"),
        )
    )


def zone_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the origin-destination flows between zones in the landed trips."""
    return measure_flows(TRIPS.read(spark, folder))


def zone_flow_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Score the zones in the landed trips by PageRank."""
    return rank_zones(TRIPS.read(spark, folder))


def zone_fare_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each zone's total fare in the landed trips comes from invalid or duplicate rows."""
    return audit_fares(TRIPS.read(spark, folder))
