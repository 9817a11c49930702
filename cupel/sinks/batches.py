"""Merge-on-read tables with one partition per micro-batch.

A batch writes only its own rows regardless of table size, and replaying the batch overwrites them.
Read cost grows with the number of batches until a separate compaction merges them into one partition.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.sinks.warehouse import TableLayout, Warehouse

BATCH_ID_COLUMN = "batch_id"

_COMPACTED_BATCH_ID = -1

type Fold = Callable[[DataFrame], DataFrame]


def all_rows(rows: DataFrame) -> DataFrame:
    """Return the rows unchanged. This is the reducer for append-only tables."""
    return rows


def make_sum_reducer(keys: Sequence[str], *sum_columns: str) -> Fold:
    """Build a reducer that sums deltas per key and drops keys whose sums are all zero."""

    def sum_deltas(deltas_df: DataFrame) -> DataFrame:
        totals_df = deltas_df.groupBy(*keys).agg(
            *(F.sum(column).alias(column) for column in sum_columns)
        )
        return totals_df.filter(
            F.exists(F.array(*sum_columns), lambda total: total != 0)
        )

    return sum_deltas


@dataclass(frozen=True, eq=False)
class BatchTable:
    """A warehouse table whose current rows are computed by applying the ``fold`` reducer to its batches.

    The reducer must be associative: reducing some batches first must not change the overall result.
    """

    warehouse: Warehouse
    name: str
    fold: Fold = all_rows

    def exists(self) -> bool:
        return self.warehouse.exists(self.name)

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Write the rows as this batch's partition, creating the table if it does not exist."""
        self.warehouse.replace_partitions(
            self.name, _with_batch_id(rows, batch_id), BATCH_ID_COLUMN, []
        )

    def stored(self) -> DataFrame:
        """Return the rows of all batches without applying the reducer."""
        return self.warehouse.read_files(self.name)

    def split_at(self, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Return the rows of earlier batches and the rows of this batch."""
        stored_df = self.stored()
        return stored_df.filter(F.col(BATCH_ID_COLUMN) < batch_id), stored_df.filter(
            F.col(BATCH_ID_COLUMN) == batch_id
        )

    def read(self) -> DataFrame:
        """Return the current rows by applying the reducer to all batches."""
        return self.fold(self.stored()).drop(BATCH_ID_COLUMN)

    def compact(self) -> None:
        """Compact all batches except the latest, which may still be replayed. The stream must not be running."""
        latest_batch_id = (
            self.stored().agg(F.max(BATCH_ID_COLUMN)).first()[0]
            if self.exists()
            else None
        )
        if latest_batch_id is not None:
            committed_df, latest_df = self.split_at(latest_batch_id)
            compacted_df = _with_batch_id(self.fold(committed_df), _COMPACTED_BATCH_ID)
            self.warehouse.replace(
                self.name,
                latest_df.unionByName(compacted_df),
                layout=TableLayout(BATCH_ID_COLUMN),
            )


def _with_batch_id(rows: DataFrame, batch_id: int) -> DataFrame:
    return rows.withColumn(BATCH_ID_COLUMN, F.lit(batch_id).cast("bigint"))
