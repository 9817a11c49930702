"""Cluster organizations into segments by size and breadth of use."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.functions.values import is_non_empty
from cupel.plans.gold import BY_ORGANIZATION, TOTAL
from cupel.plans.silver import read_applications
from cupel.session import create_local_df
from cupel.sinks.scratch import Scratch
from cupel.sinks.warehouse import Warehouse

SEGMENTS = "organization_segments"
CENTRES = "segment_centres"

MEASURES = (TOTAL, *BY_ORGANIZATION.distinct)


def run_segmentation(
    applications: DataFrame, warehouse: Warehouse, segments: int = 4
) -> None:
    """Store each named organization's segment and the centroids, numbered by ascending organization size.

    Runs k-means on the three log-transformed measures of the organization summary. Most
    organizations have the same small counts as many others, so the model is fitted on distinct
    points, each weighted by its number of organizations.
    """
    with Scratch(warehouse.spark) as scratch:
        organizations = scratch.store(
            BY_ORGANIZATION.build(applications.filter(is_non_empty("org_name")))
        )
        points, metrics = scratch.store_measured(
            organizations.groupBy(*MEASURES).count().sortWithinPartitions(*MEASURES),
            points=F.count("*"),
        )
        centroids = sorted(_fit_centroids(points, metrics["points"], segments))
        warehouse.replace(
            SEGMENTS,
            organizations.withColumn("segment", _find_nearest_centroid(centroids)),
        )
    schema = ", ".join(
        ["segment int", *(f"log_{measure} double" for measure in MEASURES)]
    )
    centroid_rows = [
        (segment_id, *centroid) for segment_id, centroid in enumerate(centroids)
    ]
    warehouse.replace(
        CENTRES, create_local_df(warehouse.spark, centroid_rows, schema).coalesce(1)
    )


def organization_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Return each organization in the landed records with its measures and segment (0 to 3)."""
    with Warehouse.scratch(spark) as warehouse:
        run_segmentation(
            read_applications(spark, folder, *BY_ORGANIZATION.inputs()), warehouse
        )
        return warehouse.read(SEGMENTS)


def _fit_centroids(
    points: DataFrame, point_count: int, segments: int
) -> list[list[float]]:
    points = points.withColumn(
        "features", array_to_vector(F.array(*map(F.log1p, MEASURES)))
    )
    if point_count <= segments:
        return [row.features.tolist() for row in points.collect()]
    model = KMeans(k=segments, weightCol="count", seed=0, maxIter=100, tol=1e-4).fit(
        points
    )
    return [centroid.tolist() for centroid in model.clusterCenters()]


def _find_nearest_centroid(centroids: list[list[float]]) -> Column:
    squared_distances = F.array(
        *(
            sum(
                (F.log1p(measure) - coord) ** 2
                for measure, coord in zip(MEASURES, centroid, strict=True)
            )
            for centroid in centroids
        )
    ).cast("array<double>")
    return (
        F.array_position(squared_distances, F.array_min(squared_distances)) - 1
    ).cast("int")
