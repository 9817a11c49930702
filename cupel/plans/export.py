"""Export silver as JSON Lines in the source report's nested schema, so the bronze step can re-ingest it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.operators.nesting import nested_to_json
from cupel.plans.silver import read_applications
from cupel.schemas import (
    APPLICATION_KEY,
    NESTED_FIELDS,
    PASSTHROUGH_FIELDS,
    TIME_FIELDS,
)
from cupel.sinks.warehouse import Warehouse, Written

REPORT_EXPORT = "report_export"


def export_report(applications: DataFrame, warehouse: Warehouse) -> Written:
    """Overwrite the export table, which is stored as JSON Lines in the folder given in the result.

    Timestamps are cast to strings because the JSON writer would truncate them to milliseconds.
    """
    records = applications.select(
        "api_key_name",
        "email",
        *(F.struct(*fields).alias(name) for name, fields in NESTED_FIELDS.items()),
        *(F.col(name).cast("string") for name in TIME_FIELDS),
        *PASSTHROUGH_FIELDS,
    )
    return warehouse.with_format("json").replace(REPORT_EXPORT, records)


def read_export(warehouse: Warehouse) -> DataFrame:
    """Read the export with its declared schema and return the key, both structs as JSON, and parsed timestamps."""
    derived_columns = {name: F.col(name).cast("timestamp_ntz") for name in TIME_FIELDS}
    derived_columns["application_name"] = F.col("application_details.application_name")
    records = warehouse.read(REPORT_EXPORT).withColumns(derived_columns)
    return nested_to_json(
        records.select(*APPLICATION_KEY, "org", "application_details", *TIME_FIELDS)
    )


def nested_report_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the applications from the landed records and read the export back."""
    with Warehouse.scratch(spark) as warehouse:
        export_report(read_applications(spark, folder), warehouse)
        return read_export(warehouse)
