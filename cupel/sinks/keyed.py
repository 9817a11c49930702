"""Tables bucketed by key, so that a merge does not shuffle the existing rows.

Parquet files are immutable, so a merge writes new ones. A bucketed scan is already partitioned by key:
only the incoming rows are shuffled, and existing rows are read and rewritten within the same task.
This suits large merges. For frequent small ones, see :mod:`cupel.sinks.batches`.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from cupel.session import get_shuffle_partitions
from cupel.sinks.warehouse import TableLayout, Warehouse, Written


@dataclass(frozen=True, eq=False)
class KeyedTable:
    """A warehouse table with its key columns and bucket count."""

    warehouse: Warehouse
    name: str
    keys: Sequence[str]
    buckets: int

    @classmethod
    def bucketed(
        cls,
        warehouse: Warehouse,
        name: str,
        keys: Sequence[str],
        num_buckets: int | None = None,
    ) -> Self:
        """Return a keyed table. ``num_buckets`` defaults to its current count, or else one per shuffle partition."""
        num_buckets = (
            num_buckets
            or warehouse.layout_of(name).buckets
            or get_shuffle_partitions(warehouse.spark)
        )
        return cls(warehouse, name, keys, num_buckets)

    def exists(self) -> bool:
        return self.warehouse.exists(self.name)

    def read(self) -> DataFrame:
        return self.warehouse.read(self.name)

    def union(self, new_df: DataFrame, stored_df: DataFrame) -> DataFrame:
        """Union new rows with rows read from this table, filling missing columns with nulls.

        The new rows are repartitioned to match the table's buckets. Spark then recognizes both sides
        as co-partitioned and groups the union by key without another shuffle.
        """
        return new_df.repartition(self.buckets, *self.keys).unionByName(
            stored_df, allowMissingColumns=True
        )

    def replace(self, df: DataFrame) -> Written:
        """Overwrite the whole table."""
        return self.warehouse.replace(
            self.name, df, layout=TableLayout(None, list(self.keys), self.buckets)
        )
