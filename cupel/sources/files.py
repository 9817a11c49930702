"""Readers that map raw files to the landing table schemas, so that the same jobs can load both.

Responses and lines get IDs in arrival order: by file modification time, then file path, then position
within the file. A redelivered record therefore never takes precedence over the original.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cupel.errors import UnsupportedFileError
from cupel.functions.times import to_utc_ntz
from cupel.session import create_local_df
from cupel.sinks.scratch import Scratch
from cupel.sources.landing import create_stream_reader

_TEXT_SCHEMA = "value string"
_FILE_PATH_COLUMN = "_metadata.file_path"


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per file, with ``file_id``, ``file_name`` (the full path) and ``body``."""
    files_df = _read_whole_files(spark, folder)
    return files_df.select(
        F.xxhash64("source_file").alias("file_id"),
        F.col("source_file").alias("file_name"),
        "body",
    )


def read_response_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read saved report service responses, one JSON array per file, and assign them status 200.

    Only the file listing is sorted, which Spark already holds in memory. Empty files have no timestamp and sort last.
    """
    response_id = (
        F.row_number()
        .over(Window.orderBy(F.asc_nulls_last("fetched_at"), "source_file"))
        .cast("bigint")
    )
    files_df = _list_nonempty_files(spark, folder).unionByName(
        _list_empty_files(spark, folder), allowMissingColumns=True
    )
    response_ids_df = Scratch(spark).store(
        files_df.withColumn("response_id", response_id)
    )
    responses_df = _read_whole_files(spark, folder).join(response_ids_df, "source_file")
    return responses_df.select(
        "response_id",
        "fetched_at",
        F.lit(200).alias("status_code"),
        "body",
        "source_file",
    )


def read_line_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a JSON Lines export as one row per line. Files of any size are split across tasks."""
    return assign_line_ids(
        _with_line_metadata(spark.read.schema(_TEXT_SCHEMA).text(folder)),
        Scratch(spark),
    )


def stream_line_files(
    spark: SparkSession, folder: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream lines from files arriving in a directory. Use :func:`assign_line_ids` to add IDs per micro-batch."""
    return _with_line_metadata(
        create_stream_reader(spark, _TEXT_SCHEMA, batch_bytes).text(folder)
    )


def assign_line_ids(
    lines_df: DataFrame, scratch: Scratch, start_id: int = 0
) -> DataFrame:
    """Assign a sequential ``line_id``, starting at ``start_id``, to lines read directly from their files.

    The lines are materialized with their read positions, since a second scan might split the files differently.
    Only the block listing is sorted, which Spark already holds in memory. IDs do not depend on block boundaries.
    """
    block_key = ["source_file", "block_start"]
    stored_df = scratch.store(
        lines_df.withColumn("as_read", F.monotonically_increasing_id())
    )
    blocks_df = stored_df.groupBy("landed_at", *block_key).agg(
        F.count("*").alias("lines"), F.min("as_read").alias("as_read")
    )
    preceding_lines = F.sum("lines").over(
        Window.orderBy("landed_at", *block_key)
    ) - F.col("lines")
    offsets_df = blocks_df.select(
        *block_key, (start_id + preceding_lines - F.col("as_read")).alias("shift")
    )
    joined_df = stored_df.join(scratch.store(offsets_df), block_key)
    return joined_df.selectExpr(
        "as_read + shift AS line_id", "landed_at", "line_text", "source_file"
    )


def read_data_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a single file with no declared schema, choosing the format from its extension.

    A ``.json`` file is an array of objects, whose types are inferred. A ``.csv`` file has a header
    row; all values are read as strings, and missing values become empty strings.
    """
    if path.lower().endswith(".json"):
        return spark.read.json(path, multiLine=True, mode="FAILFAST")
    if path.lower().endswith(".csv"):
        return spark.read.csv(path, header=True, multiLine=True, escape='"').fillna("")
    raise UnsupportedFileError(f"{path} is neither a .json nor a .csv file")


def _read_whole_files(spark: SparkSession, folder: str) -> DataFrame:
    text_df = spark.read.schema(_TEXT_SCHEMA).text(
        folder, wholetext=True, recursiveFileLookup=True
    )
    nonempty_df = text_df.select(
        F.col(_FILE_PATH_COLUMN).alias("source_file"), _text_without_bom().alias("body")
    )
    return nonempty_df.union(
        _list_empty_files(spark, folder).withColumn("body", F.lit(""))
    )


def _list_nonempty_files(spark: SparkSession, folder: str) -> DataFrame:
    """List non-empty files without reading their contents."""
    files_df = spark.read.format("binaryFile").load(folder, recursiveFileLookup=True)
    return files_df.select(
        F.col(_FILE_PATH_COLUMN).alias("source_file"),
        _landing_time().alias("fetched_at"),
    )


def _list_empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """List input files that yield no rows. Listed and scanned paths may differ in the slashes after the URI scheme."""
    nonempty_df = _list_nonempty_files(spark, folder)
    all_files_df = create_local_df(
        spark, zip(nonempty_df.inputFiles()), "listed string"
    )
    paths_match = F.regexp_replace("listed", ":/+", ":/") == F.regexp_replace(
        "source_file", ":/+", ":/"
    )
    return all_files_df.join(nonempty_df, paths_match, "left_anti").toDF("source_file")


def _with_line_metadata(lines_df: DataFrame) -> DataFrame:
    return lines_df.select(
        _landing_time().alias("landed_at"),
        F.col("value").alias("line_text"),
        F.col(_FILE_PATH_COLUMN).alias("source_file"),
        F.col("_metadata.file_block_start").alias("block_start"),
    )


def _text_without_bom() -> Column:
    return F.regexp_replace("value", "\\A\ufeff", "")


def _landing_time() -> Column:
    return to_utc_ntz(F.col("_metadata.file_modification_time"))
