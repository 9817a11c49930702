"""Parquet landing tables with declared schemas, for batch and streaming reads."""

from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from cupel.filesystem import count_input_files, get_row_group_sizes
from cupel.schemas import LOAD_TIME, REPORT_FIELDS

# Below this size, parsing in a single task is faster than shuffling.
_MIN_REPARTITION_BYTES = 2**21

_REPORT_COLUMNS = ", ".join(f"{name} string" for name in REPORT_FIELDS)


@dataclass(frozen=True)
class LandingTable:
    """An input Parquet file or directory. ``row_id`` is the repartition key, set if rows are expensive to parse."""

    name: str
    schema: str
    row_id: str | None = None

    def struct(self) -> StructType:
        """Return the declared schema as a ``StructType``."""
        return StructType.fromDDL(self.schema)

    def path_in(self, landing_dir: str) -> str:
        """Return the table's default path in the landing directory."""
        return f"{landing_dir}/{self.name}.parquet"

    def scan(self, spark: SparkSession, path: str) -> DataFrame:
        """Read ``path`` with the declared schema."""
        return spark.read.schema(self.schema).parquet(path)

    def read(self, spark: SparkSession, landing_dir: str) -> DataFrame:
        """Call :meth:`read_path` on the table's default path in ``landing_dir``."""
        return self.read_path(spark, self.path_in(landing_dir))

    def read_path(self, spark: SparkSession, path: str) -> DataFrame:
        """Like :meth:`scan`, but repartition if needed so that parsing uses all cores."""
        df = self.scan(spark, path)
        return repartition_for_parsing(df, self.row_id) if self.row_id else df

    def stream(self, spark: SparkSession, landing_dir: str) -> DataFrame:
        """Call :meth:`stream_path` on the table's default path in ``landing_dir``."""
        return self.stream_path(spark, self.path_in(landing_dir))

    def stream_path(
        self, spark: SparkSession, path: str, batch_bytes: int | None = None
    ) -> DataFrame:
        """Stream a directory or a single file, optionally limiting each micro-batch to ``batch_bytes``."""
        parent, separator, basename = path.rstrip("/").rpartition("/")
        # The file stream source rejects a single file path but accepts a glob that matches one.
        pattern = f"{parent}{separator}{{{basename}}}"
        stream_df = create_stream_reader(spark, self.schema, batch_bytes).parquet(
            pattern
        )
        if self.row_id and _needs_repartition(self.scan(spark, path)):
            return stream_df.repartition(
                spark.sparkContext.defaultParallelism, self.row_id
            )
        return stream_df


RECORDS = LandingTable(
    "report_records", f"seq bigint, {_REPORT_COLUMNS}, {LOAD_TIME} timestamp_ntz", "seq"
)
UPDATES = LandingTable("report_updates", RECORDS.schema, "seq")
SNAPSHOTS = LandingTable(
    "report_snapshots", f"seq bigint, pull_date date, {_REPORT_COLUMNS}", "seq"
)
RESPONSES = LandingTable(
    "report_responses",
    "response_id bigint, fetched_at timestamp_ntz, status_code int, body string",
    "response_id",
)
LINES = LandingTable(
    "report_lines",
    "line_id bigint, landed_at timestamp_ntz, line_text string",
    "line_id",
)
FILES = LandingTable(
    "landed_files", "file_id bigint, file_name string, body string", "file_id"
)
TRIPS = LandingTable(
    "taxi_trips",
    "pickup_time timestamp_ntz, dropoff_time timestamp_ntz, trip_distance double, fare_amount double, "
    "pickup_zip bigint, dropoff_zip bigint",
)
ERASURE_REQUESTS = LandingTable(
    "erasure_requests", "request_id bigint, email string, requested_at timestamp_ntz"
)


def create_stream_reader(
    spark: SparkSession, schema: str, batch_bytes: int | None
) -> DataStreamReader:
    """Create a streaming reader for newly arriving files.

    Without ``batch_bytes``, the whole backlog is one micro-batch, so the target table is merged only once.
    With it, the backlog is split up and a failure reprocesses only one size-limited micro-batch.
    """
    reader = spark.readStream.schema(schema)
    return reader.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else reader


def repartition_for_parsing(df: DataFrame, *id_columns: str) -> DataFrame:
    """Repartition input with few Parquet row groups across all cores before parsing.

    Each row group is read by a single task, which would otherwise do all of its parsing. Input with enough
    row groups to keep the cluster busy is returned unchanged, so this shuffle never grows with the data.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parallelism, *id_columns) if _needs_repartition(df) else df


def _needs_repartition(df: DataFrame) -> bool:
    spark = df.sparkSession
    half_parallelism = spark.sparkContext.defaultParallelism // 2
    if count_input_files(df) > half_parallelism:
        return False
    files = [unquote(file) for file in df.inputFiles() if file.endswith(".parquet")]
    row_group_sizes = [
        size for file in files for size in get_row_group_sizes(spark, file)
    ]
    return (
        len(row_group_sizes) <= half_parallelism
        and sum(row_group_sizes) >= _MIN_REPARTITION_BYTES
    )
