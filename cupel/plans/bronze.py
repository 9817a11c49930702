"""Bronze ingestion: load the raw report records, storing every field as a string.

The report arrives either as responses from the report service, each a JSON array, or as a JSON Lines
export. Invalid input is written to a quarantine table, or fails the load if quarantine is disabled.
A failed load leaves the existing bronze table unchanged.

A load takes two shuffle-free scans: one to parse the records, and one to check only syntax and field names.
This is cheaper than caching the entire parsed report on the executors between the two writes.
"""

import logging
import re
from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.errors import EmptySourceError, InvalidInputError, SchemaChangeError
from cupel.functions.binding import evaluate_once
from cupel.functions.json_text import (
    is_blank_json,
    is_json,
    is_object,
    parse_records,
    parse_value,
    get_record_keys,
    record_type,
)
from cupel.functions.times import utc_now
from cupel.schemas import BRONZE, LOAD_TIME, RECORD_ID_COLUMNS, REPORT_FIELDS
from cupel.session import run_concurrently
from cupel.sinks.scratch import Scratch
from cupel.sinks.warehouse import Warehouse, Written
from cupel.sources.landing import LINES, RESPONSES

log = logging.getLogger(__name__)

RESPONSE_QUARANTINE = "response_quarantine"
LINE_QUARANTINE = "line_quarantine"
NEW_FIELDS = "new_report_fields"

# More new fields than this means data values are being used as keys, and they should not become columns.
MAX_NEW_FIELDS = 1000

# Lineage columns for records ingested from JSON Lines.
LINE_METADATA_COLUMNS = ("line_id", "landed_at")

_LOADER_COLUMNS = {*RECORD_ID_COLUMNS, *LINE_METADATA_COLUMNS, LOAD_TIME}
_ESCAPE_PREFIX = "field_"

# Valid JSON with no content: an empty array, object or string, null, false or zero.
_EMPTY_VALUE_PATTERN = (
    r'\A\s*+(?:\[\s*+]|\{\s*+}|""|null|false|-?0(?:\.0++)?(?:[eE][+-]?\d++)?)\s*+\z'
)


class NewFieldPolicy(StrEnum):
    """How a load handles fields missing from the bronze schema, besides listing them in the ``NEW_FIELDS`` table."""

    REPORT = "report"
    REFUSE = "refuse"
    ALLOW = "allow"


def column_of(field: str) -> str:
    """Return the bronze column name for a source field.

    Column names are case-insensitive and some are reserved by the loader, so anything other than a plain,
    unreserved lower-case name is escaped: ``Email`` becomes ``field__45_mail``.
    """
    if (
        re.fullmatch("[a-z][a-z0-9_]*", field)
        and field not in _LOADER_COLUMNS
        and not field.startswith(_ESCAPE_PREFIX)
    ):
        return field
    return _ESCAPE_PREFIX + re.sub(
        "[^a-z0-9]", lambda match: f"_{ord(match[0]):x}_", field
    )


def get_stored_fields(warehouse: Warehouse) -> list[str]:
    """Return the source field names in the bronze table, or an empty list if the table does not exist."""

    def unescape_column(column: str) -> str:
        if not column.startswith(_ESCAPE_PREFIX):
            return column
        return re.sub(
            "_([0-9a-f]+)_",
            lambda match: chr(int(match[1], 16)),
            column.removeprefix(_ESCAPE_PREFIX),
        )

    columns = warehouse.read(BRONZE).columns if warehouse.exists(BRONZE) else []
    return [
        unescape_column(column) for column in columns if column not in _LOADER_COLUMNS
    ]


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add each response's ``verdict`` and, if ``accepted``, its ``record_count`` and each record's field ``names``.

    A rejected response gets the first matching verdict of ``no_response``, ``http_error``, ``invalid_json``,
    ``empty`` and ``not_records``. Accepted bodies are parsed once; only rejected ones are parsed again
    to determine the reason.
    """
    body = F.col("body")
    verdict = (
        F.when(F.col("status_code").isNull(), "no_response")
        .when(_is_http_error(), "http_error")
        .when(F.col("record_count") > 0, "accepted")
        .when(~is_json(body), "invalid_json")
        .when(body.rlike(_EMPTY_VALUE_PATTERN), "empty")
        .otherwise("not_records")
    )
    parsed_df = responses.withColumn(
        "names", evaluate_once(F.when(~_is_http_error(), get_record_keys(body)))
    )
    counted_df = parsed_df.withColumn(
        "record_count", F.array_size("names").cast("bigint")
    )
    return counted_df.withColumns(
        {"verdict": verdict, "record_count": F.nullifzero("record_count")}
    )


def count_fields(classified_df: DataFrame) -> DataFrame:
    """Count ``records`` per ``field_name`` in the output of :func:`classify_responses`, including null values."""
    field_names = classified_df.select(
        F.explode(F.flatten("names")).alias("field_name")
    )
    return field_names.groupBy("field_name").agg(F.count("*").alias("records"))


def response_records(
    responses: DataFrame, fields: Sequence[str] = REPORT_FIELDS
) -> DataFrame:
    """Explode accepted responses into one row per record. Rejected responses yield no rows, even if partly valid."""
    records = F.when(~_is_http_error(), parse_records(F.col("body"), fields)).cast(
        f"array<{_bronze_record_type(fields)}>"
    )
    exploded_df = responses.select("response_id", F.posexplode(records))
    return exploded_df.select(
        "response_id", F.col("pos").alias("record_position"), "col.*"
    )


def line_records(lines: DataFrame, fields: Sequence[str] = REPORT_FIELDS) -> DataFrame:
    """Parse ``fields`` from each line that is a single JSON object."""
    record = parse_value(F.col("line_text"), record_type(fields)).cast(
        _bronze_record_type(fields)
    )
    parsed_df = lines.select(
        *LINE_METADATA_COLUMNS, evaluate_once(record).alias("record")
    )
    return parsed_df.filter("record IS NOT NULL").select(
        *LINE_METADATA_COLUMNS, "record.*"
    )


def find_corrupt_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that are neither blank nor a single JSON object, with their text as ``corrupt_text``."""
    text = F.col("line_text")
    return lines.filter(~is_object(text) & ~is_blank_json(text)).withColumnRenamed(
        "line_text", "corrupt_text"
    )


def load_responses(
    responses: DataFrame,
    warehouse: Warehouse,
    fields: Sequence[str] = REPORT_FIELDS,
    *,
    quarantine: bool = True,
    new_fields: NewFieldPolicy = NewFieldPolicy.REPORT,
) -> Written:
    """Overwrite the bronze table with the records of all accepted responses.

    Loads ``fields`` plus the fields already in the table. The ``new_fields`` policy determines whether
    any other field is dropped, fails the load or is added as a column.
    """
    known_fields = list(dict.fromkeys([*fields, *get_stored_fields(warehouse)]))

    def validate_responses() -> list[str]:
        return _quarantine_and_find_new_fields(
            responses, warehouse, known_fields, quarantine
        )

    def write_records(added_fields: Sequence[str] = ()) -> Written:
        return store_bronze(
            warehouse,
            response_records(responses, [*known_fields, *added_fields]),
            keep_schema=not added_fields,
        )

    if quarantine and new_fields == NewFieldPolicy.REPORT:
        # No validation result can fail this load, so both steps can run concurrently.
        return run_concurrently(
            warehouse.spark, lambda step: step(), [write_records, validate_responses]
        )[0]
    unknown_fields = validate_responses()
    if not unknown_fields or new_fields == NewFieldPolicy.REPORT:
        return write_records()
    if new_fields == NewFieldPolicy.REFUSE or len(unknown_fields) > MAX_NEW_FIELDS:
        raise SchemaChangeError(
            f"the report has new fields, listed in {NEW_FIELDS}: {', '.join(unknown_fields)}"
        )
    return write_records(unknown_fields)


def load_lines(
    lines: DataFrame,
    warehouse: Warehouse,
    fields: Sequence[str] = REPORT_FIELDS,
    *,
    quarantine: bool = True,
) -> Written:
    """Overwrite the bronze table with ``fields`` parsed from each line that is a single JSON object."""
    steps = [lambda: store_bronze(warehouse, line_records(lines, fields))]
    if quarantine:
        steps.append(
            lambda: warehouse.replace(LINE_QUARANTINE, find_corrupt_lines(lines))
        )
    else:
        _fail_if_rejected(find_corrupt_lines(lines))
    return run_concurrently(warehouse.spark, lambda step: step(), steps)[0]


def add_ingestion_timestamp(records: DataFrame) -> DataFrame:
    """Add the load timestamp, which is the same for every record."""
    return records.withColumn(LOAD_TIME, utc_now())


def store_bronze(
    warehouse: Warehouse, records: DataFrame, *, keep_schema: bool = True
) -> Written:
    """Overwrite the bronze table. Raises on empty input and, if ``keep_schema`` is set, on a schema change."""
    staged = warehouse.stage(
        BRONZE, add_ingestion_timestamp(records), keep_schema=keep_schema
    )
    if not staged.row_count:
        raise EmptySourceError("the source holds no usable record")
    return warehouse.publish(staged)


def bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landed responses and return the resulting bronze table."""
    with Warehouse.scratch(spark) as warehouse:
        load_responses(RESPONSES.read(spark, folder), warehouse)
        return warehouse.read(BRONZE)


def response_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify the landed responses, quarantine the rejected ones, and return every response's verdict."""
    classified_df = classify_responses(RESPONSES.read(spark, folder))
    with Warehouse.scratch(spark) as warehouse:
        warehouse.replace(RESPONSE_QUARANTINE, _filter_rejected(classified_df))
        return classified_df.select("response_id", "verdict", "record_count")


def json_lines_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landed lines and return the union of the bronze records and the quarantined lines."""
    with Warehouse.scratch(spark) as warehouse:
        load_lines(LINES.read(spark, folder), warehouse)
        combined_df = warehouse.read(BRONZE).unionByName(
            warehouse.read(LINE_QUARANTINE), allowMissingColumns=True
        )
        return combined_df.select("line_id", *REPORT_FIELDS, "corrupt_text")


def _is_http_error() -> Column:
    return F.col("status_code").between(400, 599)


def _bronze_record_type(fields: Sequence[str]) -> str:
    return record_type([column_of(field) for field in fields])


def _filter_rejected(classified_df: DataFrame) -> DataFrame:
    return classified_df.filter("verdict != 'accepted'").drop("record_count", "names")


def _quarantine_and_find_new_fields(
    responses: DataFrame,
    warehouse: Warehouse,
    known_fields: list[str],
    quarantine: bool,
) -> list[str]:
    """Quarantine rejected responses and record new fields, returning up to ``MAX_NEW_FIELDS + 1`` field names."""
    unknown_names = F.transform(
        "names", lambda names: F.array_except(names, F.lit(known_fields))
    )
    classified_df = classify_responses(responses).withColumns(
        {
            "body": F.when(F.col("verdict") != "accepted", F.col("body")),
            "names": F.filter(unknown_names, lambda names: F.size(names) > 0),
        }
    )
    with Scratch(warehouse.spark) as scratch:
        classified_df = scratch.store(classified_df)
        tables = {NEW_FIELDS: count_fields(classified_df)}
        if quarantine:
            tables[RESPONSE_QUARANTINE] = _filter_rejected(classified_df)
        else:
            _fail_if_rejected(_filter_rejected(classified_df))
        run_concurrently(
            warehouse.spark,
            lambda table: warehouse.replace(table, tables[table]),
            tables,
        )
    unknown_fields = [
        row.field_name
        for row in warehouse.read(NEW_FIELDS)
        .orderBy("field_name")
        .take(MAX_NEW_FIELDS + 1)
    ]
    if unknown_fields:
        log.warning("the report has new fields: %s", ", ".join(unknown_fields))
    return unknown_fields


def _fail_if_rejected(rejected_df: DataFrame) -> None:
    if example := rejected_df.drop("body", "corrupt_text").first():
        raise InvalidInputError(
            f"the source holds unusable input, such as {example.asDict()}"
        )
