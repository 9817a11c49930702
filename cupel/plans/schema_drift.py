"""Schema drift: infer the schema of raw records and reject loads that would add fields to bronze."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.functions.binding import evaluate_once
from cupel.functions.json_text import (
    member_kind,
    member_name,
    get_object_keys,
    member_text,
    members,
)
from cupel.functions.times import extract_date
from cupel.plans.bronze import (
    line_records,
    add_ingestion_timestamp,
    store_bronze,
    get_stored_fields,
)
from cupel.schemas import BRONZE
from cupel.session import create_local_df
from cupel.sinks.scratch import Scratch
from cupel.sinks.warehouse import Warehouse
from cupel.sources.landing import LINES

# Maps each count column of an inferred schema to the JSON types it counts.
_JSON_TYPE_COUNTS = {
    "null_count": ["null"],
    "boolean_count": ["boolean"],
    "integer_count": ["integer"],
    "fraction_count": ["fraction"],
    "string_count": ["string"],
    "nested_count": ["array", "object"],
}
_LOAD_REPORT_SCHEMA = "load_date date, records bigint, new_fields string, absent_fields string, accepted boolean, table_rows bigint"
_SCALAR_TYPES = {
    "boolean_count": "boolean",
    "integer_count": "bigint",
    "fraction_count": "double",
}


def list_fields(lines: DataFrame) -> DataFrame:
    """Explode JSON object lines into one row per top-level field, with its value as scalar text or JSON text."""
    member = F.col("member")
    json_type = F.col("json_kind")
    return (
        lines.select("line_id", F.explode(members(F.col("line_text"))).alias("member"))
        .withColumn("json_kind", member_kind(member))
        .select(
            "line_id",
            member_name(member).alias("field_name"),
            "json_kind",
            F.when(
                json_type.isin("string", "boolean", "integer"), member_text(member)
            ).alias("scalar_text"),
            F.when(
                json_type.isin("fraction", "array", "object"), member_text(member)
            ).alias("json_text"),
        )
    )


def infer_schema(lines: DataFrame) -> DataFrame:
    """Count each field's values by JSON type across the object lines and infer its column type.

    Any string or nested value makes the field a ``string``, which can represent every value. Otherwise the
    result is the single scalar type observed, ``conflict`` if there are several or ``undetermined`` if there is none.
    """
    fields_df = (
        lines.select(evaluate_once(members(F.col("line_text"))).alias("members"))
        .filter("members IS NOT NULL")
        .select(F.posexplode_outer("members").alias("position", "member"))
        .withColumns(
            {
                "field_name": member_name(F.col("member")),
                "kind": member_kind(F.col("member")),
            }
        )
    )
    # Count each line once: at its first member, or at the null row that posexplode_outer emits for `{}`.
    field_counts = fields_df.groupBy("field_name").agg(
        F.count_if(F.coalesce("position", F.lit(0)) == 0).alias("lines_begun"),
        F.count("*").alias("present"),
        *(
            F.count_if(F.col("kind").isin(json_types)).alias(name)
            for name, json_types in _JSON_TYPE_COUNTS.items()
        ),
    )
    field_counts, metrics = Scratch(lines.sparkSession).store_measured(
        field_counts, lines=F.sum("lines_begun")
    )

    non_null_count = F.col("present") - F.col("null_count")
    inferred_type = F.when(
        F.col("string_count") + F.col("nested_count") > 0, "string"
    ).when(non_null_count == 0, "undetermined")
    for count_column, scalar_type in _SCALAR_TYPES.items():
        inferred_type = inferred_type.when(
            F.col(count_column) == non_null_count, scalar_type
        )
    return field_counts.filter("field_name IS NOT NULL").select(
        "field_name",
        (F.lit(metrics["lines"] or 0) - F.col("present")).alias("missing_count"),
        *_JSON_TYPE_COUNTS,
        inferred_type.otherwise("conflict").alias("inferred_type"),
    )


def load_days_with_schema_check(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite bronze with each day's lines, rejecting any load with a field that is not in the bronze schema.

    Loads are applied in date order, starting from an empty table if bronze does not exist. Returns one row
    per load, including the table's row count after that load.
    """
    if not warehouse.exists(BRONZE):
        warehouse.replace(
            BRONZE, add_ingestion_timestamp(line_records(lines.filter(F.lit(False))))
        )
    expected_fields = get_stored_fields(warehouse)
    outcomes = []
    with Scratch(warehouse.spark) as scratch:
        partitioned_df = scratch.store(
            lines.withColumn("load_date", extract_date("landed_at")),
            partition_by="load_date",
        )
        for load in sorted(_describe_loads(partitioned_df, expected_fields).collect()):
            if load.accepted:
                store_bronze(
                    warehouse,
                    line_records(
                        partitioned_df.filter(F.col("load_date") == load.load_date),
                        expected_fields,
                    ),
                )
            outcomes.append((*load, warehouse.read(BRONZE).count()))
    return create_local_df(warehouse.spark, outcomes, _LOAD_REPORT_SCHEMA)


def normalize_record_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Return every top-level field of every landed object line, with its JSON type."""
    return list_fields(LINES.read(spark, folder))


def infer_bronze_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Infer a single schema from all landed object lines."""
    return infer_schema(LINES.read(spark, folder))


def bronze_schema_guard(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landed lines day by day into a new bronze table and return each load's outcome."""
    with Warehouse.scratch(spark) as warehouse:
        return load_days_with_schema_check(LINES.read(spark, folder), warehouse)


def _describe_loads(lines: DataFrame, expected_fields: list[str]) -> DataFrame:
    field_names_df = (
        lines.select(
            "load_date",
            evaluate_once(get_object_keys(F.col("line_text"))).alias("names"),
        )
        .filter("names IS NOT NULL")
        .select("load_date", F.posexplode_outer("names").alias("position", "name"))
    )
    daily_loads = field_names_df.groupBy("load_date").agg(
        F.count_if(F.coalesce("position", F.lit(0)) == 0).alias("records"),
        F.collect_set("name").alias("names"),
    )
    new_fields = F.array_except("names", F.lit(expected_fields))
    absent_fields = F.array_except(F.lit(expected_fields), "names")
    return daily_loads.select(
        "load_date",
        "records",
        F.array_join(F.sort_array(new_fields), ",").alias("new_fields"),
        F.array_join(F.sort_array(absent_fields), ",").alias("absent_fields"),
        (F.size(new_fields) == 0).alias("accepted"),
    )
