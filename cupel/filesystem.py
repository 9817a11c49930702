"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from contextlib import closing

from pyspark.sql import DataFrame, SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path, using the application's Hadoop configuration."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return []
    return [entry.getPath().getName() for entry in filesystem.listStatus(hadoop_path)]


def count_input_files(df: DataFrame) -> int:
    """Count a DataFrame's input files without transferring their paths from the JVM to Python."""
    return len(df._jdf.inputFiles())


def get_row_group_sizes(spark: SparkSession, path: str) -> list[int]:
    """Read the uncompressed size in bytes of each row group from a Parquet file's footer."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(
        spark._jvm.org.apache.parquet.hadoop.ParquetFileReader.open(
            filesystem.getConf(), hadoop_path
        )
    ) as reader:
        return [
            row_group.getTotalByteSize()
            for row_group in reader.getRowGroups().toArray()
        ]


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(filesystem.create(hadoop_path)) as stream:
        stream.write(text.encode())


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return None if it does not exist."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return None
    with closing(filesystem.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()
