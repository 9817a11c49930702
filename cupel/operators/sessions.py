"""Per-key event sessionization that avoids sorting a hot key's events in a single task."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.functions.times import epoch_micros


def sessionize(
    events: DataFrame, key_col: str, time_col: str, gap: timedelta, *aggs: Column
) -> DataFrame:
    """Return one row per session, with ``key_col``, ``session_start``, ``session_end`` and the aggregates ``aggs``.

    Inactivity longer than ``gap`` ends a session. Events are bucketed into time slots of length ``gap``,
    so a key's events in one slot always share a session. The window function sees only one row per slot,
    which bounds its size by the time range. Events are then joined to their session on key and slot.
    """
    micros = epoch_micros(time_col)
    events = events.withColumn(
        "slot", micros - F.pmod(micros, F.lit(gap // timedelta(microseconds=1)))
    )
    slot_window = Window.partitionBy(key_col).orderBy("slot")
    is_same_session = F.col("first") - F.lag("last").over(slot_window) <= F.lit(gap)
    slots = (
        events.groupBy(key_col, "slot")
        .agg(F.min(time_col).alias("first"), F.max(time_col).alias("last"))
        .withColumn("opening", F.when(is_same_session, None).otherwise(F.col("first")))
        .select(
            key_col, "slot", F.max("opening").over(slot_window).alias("session_start")
        )
    )
    return (
        events.join(slots, [key_col, "slot"])
        .groupBy(key_col, "session_start")
        .agg(F.max(time_col).alias("session_end"), *aggs)
    )
