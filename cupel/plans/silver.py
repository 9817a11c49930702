"""The silver step: parse, flatten, trim and cast bronze records, and deduplicate to one row per application."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.errors import MissingColumnError
from cupel.functions.json_text import (
    is_json,
    is_object,
    may_contain_quoted_boolean,
    object_field,
    get_strict_boolean,
    parse_object,
    parse_typed,
)
from cupel.functions.times import parse_time
from cupel.operators.ranking import first_per_key
from cupel.schemas import (
    APPLICATION_FIELDS,
    APPLICATION_KEY,
    BRONZE,
    FLAG_FIELDS,
    NESTED_FIELDS,
    ORG_FIELDS,
    RECORD_ID_COLUMNS,
    SILVER,
    SILVER_COLUMNS,
    SORT_KEY,
    TIME_FIELDS,
    TRIMMED_FIELDS,
)
from cupel.sinks.keyed import KeyedTable
from cupel.sinks.warehouse import Warehouse, Written
from cupel.sources.landing import RECORDS, repartition_for_parsing

log = logging.getLogger(__name__)

VALUE_QUARANTINE = "value_quarantine"

_SOURCE_COLUMN_BY_FIELD = {
    field: source for source, fields in NESTED_FIELDS.items() for field in fields
}


def flatten(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns``, extracting organization and application fields from their JSON objects.

    If a value is not a JSON object, its fields are null and the record is retained. Only the requested
    fields are parsed, and a JSON column with no requested fields is not read. Only the few values
    in which a flag may be ``"true"`` instead of ``true`` are parsed a second time.
    """
    missing = {_SOURCE_COLUMN_BY_FIELD.get(column, column) for column in columns} - set(
        records.columns
    )
    if missing:
        raise MissingColumnError(
            f"the records lack the columns {', '.join(sorted(missing))}"
        )
    parsed_columns = {
        source: parse_object(F.col(source), requested_fields)
        for source, fields in NESTED_FIELDS.items()
        if (requested_fields := [field for field in fields if field in columns])
    }
    if flags := [field for field in FLAG_FIELDS if field in columns]:
        parsed_columns["typed_flags"] = F.when(
            may_contain_quoted_boolean(F.col("org")), parse_typed(F.col("org"), flags)
        )
    return records.withColumns(parsed_columns).select(
        *(_flat_column(column) for column in columns)
    )


def clean_records(
    records: DataFrame, columns: Sequence[str], strict_times: bool = False
) -> DataFrame:
    """Apply :func:`flatten`, then trim spaces from the identifying fields and parse timestamps in UTC.

    An unparseable timestamp becomes null, or fails the job if ``strict_times`` is set.
    """
    trimmed_columns = {name: F.trim(name) for name in TRIMMED_FIELDS if name in columns}
    timestamp_columns = {
        name: _parse_time_field(name, strict_times)
        for name in TIME_FIELDS
        if name in columns
    }
    return flatten(records, columns).withColumns(trimmed_columns | timestamp_columns)


def to_applications(
    records: DataFrame,
    columns: Sequence[str] = SILVER_COLUMNS,
    *,
    within: Sequence[str] = (),
    strict_times: bool = False,
) -> DataFrame:
    """Clean and deduplicate the records, keeping the first per application in each ``within`` group.

    Trimming runs first, so keys that differ only in padding are duplicates. If there are no record ID
    columns, an arbitrary record is kept for each application.
    """
    id_columns = get_record_id_columns(records)
    cleaned_df = clean_records(
        records,
        list(dict.fromkeys([*within, *APPLICATION_KEY, *id_columns, *columns])),
        strict_times,
    )
    return deduplicate_applications(cleaned_df, id_columns, within).select(*columns)


def deduplicate_applications(
    cleaned_df: DataFrame, order_by: Sequence[Column | str], within: Sequence[str] = ()
) -> DataFrame:
    """Return the first row per application in each ``within`` group, ranked by ``order_by``."""
    return first_per_key(cleaned_df, [*SORT_KEY, *within], order_by)


def get_record_id_columns(records: DataFrame) -> list[str]:
    """Return the record ID columns present in ``records``."""
    return [column for column in RECORD_ID_COLUMNS if column in records.columns]


def parse_error_reason(field: str) -> Column:
    """Return the reason a JSON or timestamp field fails to parse, or null if it is valid or null."""
    text = F.col(field)
    if field in TIME_FIELDS:
        return F.when(text.isNotNull() & parse_time(text).isNull(), "bad_timestamp")
    reason = F.when(is_json(text), "not_an_object").otherwise("invalid_json")
    return F.when(text.isNotNull() & ~is_object(text), reason)


def find_invalid_values(records: DataFrame) -> DataFrame:
    """Return one row per record and field that cleaning would silently set to null, with the raw value."""
    field_checks = [
        F.struct(
            F.lit(field).alias("field_name"),
            parse_error_reason(field).alias("reason"),
            F.col(field).alias("raw_value"),
        )
        for field in (*NESTED_FIELDS, *TIME_FIELDS)
    ]
    failed_checks = F.filter(
        F.array(*field_checks), lambda check: check["reason"].isNotNull()
    )
    return records.select(*get_record_id_columns(records), F.inline(failed_checks))


def application_table(
    warehouse: Warehouse, name: str = SILVER, buckets: int | None = None
) -> KeyedTable:
    """Return a table bucketed by the application key, so that merges do not shuffle the target."""
    return KeyedTable.bucketed(warehouse, name, SORT_KEY, buckets)


def run_silver(
    warehouse: Warehouse, *, strict_times: bool = False, quarantine: bool = False
) -> Written:
    """Rebuild the silver table from the stored bronze table.

    If ``quarantine`` is set, unparseable values are written to a separate table; their
    records continue to silver either way.
    """
    bronze_df = warehouse.read(BRONZE)
    if log.isEnabledFor(logging.INFO):
        log.info("%s: %d rows", warehouse.qualified(BRONZE), bronze_df.count())
    records = repartition_for_parsing(bronze_df, *get_record_id_columns(bronze_df))
    applications = to_applications(records, strict_times=strict_times)
    if quarantine:
        warehouse.replace(VALUE_QUARANTINE, find_invalid_values(records))
    return store_silver(warehouse, applications)


def store_silver(warehouse: Warehouse, applications: DataFrame) -> Written:
    """Overwrite the silver table, preserving any bucketing introduced by earlier merges."""
    if warehouse.layout_of(SILVER).buckets:
        return application_table(warehouse).replace(applications)
    return warehouse.replace(SILVER, applications)


def read_applications(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Derive applications from the landed records on the fly, computing only what ``columns`` requires."""
    return to_applications(RECORDS.read(spark, folder), columns or SILVER_COLUMNS)


def build_bronze_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """Create a scratch warehouse with the landed records registered in place as its bronze table."""
    warehouse = Warehouse.scratch(spark)
    warehouse.register(BRONZE, RECORDS.path_in(folder), RECORDS.struct())
    return warehouse


def build_silver_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """Create a warehouse with :func:`build_bronze_warehouse` and run the silver step on it."""
    warehouse = build_bronze_warehouse(spark, folder)
    run_silver(warehouse)
    return warehouse


def silver_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Run the silver step on the landed records and return the stored table."""
    with build_silver_warehouse(spark, folder) as warehouse:
        return warehouse.read(SILVER)


def silver_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Run the silver step on the landed records and return the values that failed to parse."""
    with build_bronze_warehouse(spark, folder) as warehouse:
        run_silver(warehouse, quarantine=True)
        return warehouse.read(VALUE_QUARANTINE)


def flatten_report_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sixteen nested fields of every landed record, without cleaning."""
    return flatten(
        RECORDS.read(spark, folder), ["seq", *APPLICATION_FIELDS, *ORG_FIELDS]
    )


def clean_report_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Return the four trimmed fields and two parsed timestamps of every landed record."""
    return clean_records(
        RECORDS.read(spark, folder), ["seq", *TRIMMED_FIELDS, *TIME_FIELDS]
    )


def _flat_column(column: str) -> Column | str:
    if column not in _SOURCE_COLUMN_BY_FIELD:
        return column
    field = object_field(F.col(_SOURCE_COLUMN_BY_FIELD[column]), column)
    if column in FLAG_FIELDS:
        field = get_strict_boolean(F.coalesce(f"typed_flags.{column}", field))
    return field.alias(column)


def _parse_time_field(field: str, strict: bool) -> Column:
    text = F.col(field)
    if not strict:
        return parse_time(text)
    parse_error = F.raise_error(
        F.format_string(f"{field} is not a readable time: '%s'", text)
    )
    return F.coalesce(parse_time(text), F.when(text.isNotNull(), parse_error))
