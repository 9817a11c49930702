"""Incremental maintenance of a summary table from a stream of record versions.

A new version can move an application out of a group, which a streaming aggregate cannot retract. Each
batch therefore emits a delta of -1 for every superseded version and +1 for its replacement. Distinct counts
stay exact because the deltas form a reference count per group and value: a value is counted as long as
at least one application in the group has it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.operators.joins import join_null_safe
from cupel.plans.gold import TOTAL, Summary
from cupel.plans.silver import deduplicate_applications
from cupel.schemas import APPLICATION_KEY
from cupel.sinks.batches import BATCH_ID_COLUMN, BatchTable, make_sum_reducer
from cupel.sinks.warehouse import Warehouse


class SummarizedVersions:
    """A versions table, deduplicated to each application's first row by ``order``, and its materialized ``summary``."""

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        order: Sequence[Column | str],
        summary: Summary,
    ):
        self.warehouse = warehouse
        self.order = order
        self.summary = summary
        self._member = [summary.key, "measure", "value"]
        self._measures = [TOTAL, *summary.distinct]
        self.versions = BatchTable(
            warehouse, name, lambda df: deduplicate_applications(df, order)
        )
        self.members = BatchTable(
            warehouse,
            f"{summary.table}_members",
            make_sum_reducer(self._member, "change"),
        )
        self.changes = BatchTable(
            warehouse,
            f"{summary.table}_changes",
            make_sum_reducer([summary.key], *self._measures),
        )

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a batch of cleaned records and update the summary.

        Each step reads only the current and earlier batches, so replays are idempotent. Earlier rows
        are scanned for just a few columns and filtered to the keys that the batch affects.
        """
        self.versions.append(self.versions.fold(batch_df), batch_id)
        self.members.append(self._member_changes(batch_id), batch_id)
        self.changes.append(self._summary_changes(batch_id), batch_id)
        self.warehouse.replace(self.summary.table, self.changes.read())

    def compact(self) -> None:
        """Compact the committed batches of all three tables."""
        for table in (self.versions, self.members, self.changes):
            table.compact()

    def _member_changes(self, batch_id: int) -> DataFrame:
        """Compute the batch's reference count deltas per group, measure and value.

        Earlier versions are ranked twice: to select the previous version (-1) and the current one (+1).
        """
        signs = F.when(F.col(BATCH_ID_COLUMN) < batch_id, F.lit([-1, 1])).otherwise(
            F.lit([1])
        )
        versions_df = _read_affected_rows(
            self.versions, APPLICATION_KEY, batch_id
        ).withColumn("change", F.explode(signs))
        deduplicated_df = self.summary.keyed(
            deduplicate_applications(versions_df, self.order, ["change"])
        )
        measure_columns = {TOTAL: F.lit("")} | {
            measure: F.col(column) for measure, column in self.summary.distinct.items()
        }
        measure_structs = [
            F.struct(F.lit(measure).alias("measure"), value.alias("value"))
            for measure, value in measure_columns.items()
        ]
        members_df = deduplicated_df.select(
            self.summary.key, F.inline(F.array(*measure_structs)), "change"
        )
        return self.members.fold(members_df.filter("value IS NOT NULL"))

    def _summary_changes(self, batch_id: int) -> DataFrame:
        old_count = F.sum(
            F.when(F.col(BATCH_ID_COLUMN) < batch_id, F.col("change")).otherwise(0)
        )
        new_count = F.sum("change")
        distinct_delta = (new_count > 0).cast("int") - (old_count > 0).cast("int")
        delta = F.when(F.col("measure") == TOTAL, new_count - old_count).otherwise(
            distinct_delta
        )
        members_df = (
            _read_affected_rows(self.members, self._member, batch_id)
            .groupBy(self._member)
            .agg(delta.alias("change"))
        )
        deltas_by_measure = {
            name: F.when(F.col("measure") == name, F.col("change")).otherwise(0)
            for name in self._measures
        }
        return self.changes.fold(members_df.withColumns(deltas_by_measure))


def _read_affected_rows(
    table: BatchTable, keys: Sequence[str], batch_id: int
) -> DataFrame:
    """Return a batch's rows together with earlier rows that have the same keys."""
    previous_df, batch_df = table.split_at(batch_id)
    return batch_df.union(
        join_null_safe(previous_df, batch_df.select(*keys), keys, "left_semi")
    )
