"""Run streaming queries with the ``availableNow`` trigger.

Every streaming job processes all available input and then stops, so it can be scheduled as often
as freshness requires. Its checkpoint is stored alongside its tables, and the next run resumes from it.
Spark replays interrupted micro-batches, so every job is idempotent.
No job sets a watermark, because late records must never be dropped.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from cupel.sinks.warehouse import Warehouse


def run_available_batches(
    stream_df: DataFrame,
    warehouse: Warehouse,
    checkpoint_name: str,
    handle_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Resume from the named checkpoint and call ``handle_batch`` on each available micro-batch."""
    query = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(handle_batch)
        .option("checkpointLocation", warehouse.side_folder("streams", checkpoint_name))
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
