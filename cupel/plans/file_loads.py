"""Load folders of small CSV and JSON files containing flat application records.

The input has one row per file, with ``file_id``, ``file_name`` and ``body``. It comes from a landing
table or from a folder read by :func:`cupel.sources.files.read_files`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.errors import UnsupportedFileError
from cupel.functions.csv_text import find_header_index, split_csv_cells, split_csv_rows
from cupel.functions.json_text import parse_records
from cupel.functions.values import ascii_lower
from cupel.session import run_concurrently
from cupel.sinks.warehouse import Warehouse
from cupel.sources.files import read_files
from cupel.sources.landing import FILES

FILE_RECORDS = "file_records"
FILE_OUTCOMES = "file_outcomes"

# The fields of a flat application record.
FILE_FIELDS = (
    "api_key_name",
    "email",
    "application_name",
    "service_domain",
    "use_case",
    "created_on",
)


def parse_csv_records(
    files: DataFrame, fields: Sequence[str] = FILE_FIELDS
) -> DataFrame:
    """Parse the data rows of ``.csv`` files into string columns, mapped to ``fields`` by each file's header.

    Empty cells become empty strings. Fields missing from the header or from a short row become null.
    """
    rows_df = files.filter(_file_format() == "csv").select(
        "file_id", split_csv_rows(F.col("body")).alias("rows")
    )
    indexed_df = rows_df.withColumn(
        "header", split_csv_cells(F.get("rows", 0))
    ).withColumn(
        "indexes",
        F.array(*(find_header_index(F.col("header"), field) for field in fields)),
    )
    data_rows = F.explode(F.slice("rows", 2, F.size("rows"))).alias("row")
    cells_df = indexed_df.select("file_id", "indexes", data_rows).withColumn(
        "cells", split_csv_cells(F.col("row"))
    )
    return cells_df.select(
        "file_id",
        *(
            F.get("cells", F.col("indexes")[i]).alias(field)
            for i, field in enumerate(fields)
        ),
    )


def parse_json_records(
    files: DataFrame, fields: Sequence[str] = FILE_FIELDS
) -> DataFrame:
    """Parse ``.json`` files into rows of string columns, skipping files that are not a valid array of objects."""
    return files.filter(_file_format() == "json").select(
        "file_id", F.inline(parse_records(F.col("body"), fields))
    )


def classify_files(files: DataFrame) -> DataFrame:
    """Return each file's format, based only on its extension, and its outcome: loaded, invalid or unsupported."""
    outcome = (
        F.when(F.col("file_format").isNull(), "unsupported")
        .when(
            (F.col("file_format") == "json")
            & parse_records(F.col("body"), []).isNull(),
            "invalid",
        )
        .otherwise("loaded")
    )
    return files.withColumn("file_format", _file_format()).select(
        "file_id", "file_name", "file_format", outcome.alias("outcome")
    )


def load_files(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the records table from all loadable files and return each file's outcome and counts."""
    fields = (*FILE_FIELDS, "usage_channel")
    tables = {
        FILE_RECORDS: parse_csv_records(files, fields).union(
            parse_json_records(files, fields)
        ),
        FILE_OUTCOMES: classify_files(files),
    }
    run_concurrently(
        warehouse.spark, lambda name: warehouse.replace(name, tables[name]), tables
    )

    counts = (
        warehouse.read(FILE_RECORDS)
        .groupBy("file_id")
        .agg(
            F.count("*").alias("record_count"),
            F.count_distinct(F.nullif("email", F.lit(""))).alias("unique_users"),
        )
    )
    is_loaded = F.col("outcome") == "loaded"
    return (
        warehouse.read(FILE_OUTCOMES)
        .join(counts, "file_id", "left")
        .withColumns(
            {
                name: F.when(is_loaded, F.zeroifnull(name))
                for name in ("record_count", "unique_users")
            }
        )
    )


def load_folder(warehouse: Warehouse, folder: str) -> DataFrame:
    """Run :func:`load_files` on a folder or a single file. Raise an error if only unsupported files are found."""
    files = read_files(warehouse.spark, folder)
    if files.filter(_file_format().isNotNull()).isEmpty() and (
        unsupported_file := files.select("file_name").first()
    ):
        raise UnsupportedFileError(
            f"{unsupported_file.file_name} is neither a .json nor a .csv file"
        )
    return load_files(files, warehouse)


def csv_files_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the records parsed from the landed CSV files."""
    return parse_csv_records(FILES.read(spark, folder))


def files_load_by_suffix(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landed files and return each file's format, outcome and counts."""
    with Warehouse.scratch(spark) as warehouse:
        return load_files(FILES.read(spark, folder), warehouse).drop("file_name")


def _file_format() -> Column:
    name = ascii_lower("file_name")
    return F.when(name.endswith(".json"), "json").when(name.endswith(".csv"), "csv")
