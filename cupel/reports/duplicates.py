"""Reports on the application versions and field conflicts that deduplication hides.

Both reports use plain aggregations, so each task shuffles one row per application regardless of duplicates.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.functions.values import concat_matching_names
from cupel.plans.silver import clean_records, get_record_id_columns
from cupel.schemas import APPLICATION_KEY, GROUPED_FIELDS, SORT_KEY, TIME_FIELDS
from cupel.sources.landing import RECORDS

# Fields that can change a summary depending on which duplicate is retained.
_SUMMARISED_FIELDS = sorted(("created_on", *GROUPED_FIELDS))


def pick_latest_versions(records: DataFrame) -> DataFrame:
    """Return each application's last updated record and its ``copies`` count, breaking ties by highest record id."""
    id_columns = get_record_id_columns(records)
    columns = [*APPLICATION_KEY, *id_columns, *GROUPED_FIELDS, *TIME_FIELDS]
    version = F.struct("updated_on", *id_columns, "created_on", *GROUPED_FIELDS)
    return (
        clean_records(records, columns)
        .groupBy(*SORT_KEY)
        .agg(F.max(version).alias("latest"), F.count("*").alias("copies"))
        .select(*APPLICATION_KEY, "latest.*", "copies")
        .select(*columns, "copies")
    )


def find_conflicts(records: DataFrame) -> DataFrame:
    """Return duplicated applications with their first record id and any conflicting summary fields."""
    id_columns = get_record_id_columns(records)
    first_record_id = {
        f"first_{column}": F.min(F.struct(*id_columns))[column] for column in id_columns
    }
    conflicts = concat_matching_names(
        {field: _has_multiple_values(field) for field in _SUMMARISED_FIELDS}
    )
    measures = {
        "copies": F.count("*"),
        **first_record_id,
        "conflicting_fields": conflicts,
    }
    return (
        clean_records(records, [*APPLICATION_KEY, *id_columns, *_SUMMARISED_FIELDS])
        .groupBy(*SORT_KEY)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .filter("copies > 1")
        .select(*APPLICATION_KEY, *measures)
    )


def silver_latest_version(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each application in the landed records."""
    return pick_latest_versions(RECORDS.read(spark, folder))


def duplicate_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicated applications in the landed records, with their conflicting fields."""
    return find_conflicts(RECORDS.read(spark, folder))


def _has_multiple_values(field: str) -> Column:
    """Check whether a field varies within a group, counting null as a value. Avoids count_distinct's row expansion."""
    return (F.min(field) != F.max(field)) | F.count(field).between(1, F.count("*") - 1)
