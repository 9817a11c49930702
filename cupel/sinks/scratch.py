"""Shared storage for intermediate results, readable by all executors and unaffected by executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from cupel.filesystem import resolve_hadoop_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). It may be unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*])?", sc.master):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"


class Scratch:
    """A temporary directory under the shared checkpoint directory.

    As a context manager, it is deleted when the ``with`` block exits. Otherwise its results stay
    readable until it is deleted at application exit.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = (
            f"{get_checkpoint_dir(spark).rstrip('/')}/cupel-{uuid.uuid4().hex}"
        )
        self._filesystem, self._path = resolve_hadoop_path(spark, self.folder)
        self._filesystem.mkdirs(self._path)
        self._filesystem.deleteOnExit(self._path)
        self._stored: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._filesystem.cancelDeleteOnExit(self._path)
        self._filesystem.delete(self._path, True)

    def store(self, rows: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Materialize the rows as Parquet and read them back.

        This truncates their lineage and gives the optimizer accurate size statistics, so that a join
        broadcasts them only if they are under the session's broadcast threshold.
        """
        path = f"{self.folder}/{uuid.uuid4().hex}"
        with _shuffle_file_cleanup(self.spark):
            rows.write.parquet(path, partitionBy=partition_by)
        stored_df = self.spark.read.schema(rows.schema).parquet(path)
        self._stored[stored_df] = path
        return stored_df

    def store_measured(
        self, rows: DataFrame, /, **metrics: Column
    ) -> tuple[DataFrame, dict]:
        """Like :meth:`store`, but also return aggregate metrics observed during the write."""
        observation = Observation()
        stored_df = self.store(
            rows.observe(
                observation, *(metric.alias(name) for name, metric in metrics.items())
            )
        )
        return stored_df, observation.get

    def release(self, *stored_dfs: DataFrame) -> None:
        """Delete the files backing DataFrames returned by :meth:`store`. They must not be read again."""
        for df in stored_dfs:
            self._filesystem.delete(
                resolve_hadoop_path(self.spark, self._stored.pop(df))[1], True
            )


@contextmanager
def _shuffle_file_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete an action's shuffle files on completion instead of at a later garbage collection."""
    if spark.conf.get(_SHUFFLE_CLEANUP_CONF, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_CONF)
