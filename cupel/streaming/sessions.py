"""Incremental sessionization of each user's save events.

Spark's session windows finalize a session once the watermark passes it. Here an arbitrarily late event
can still extend a session or merge two. Events are therefore stored in a narrow table, and each micro-batch
recomputes only the sessions that overlap a day within the session gap of one of its events. It appends the
recomputed sessions with a ``sign`` of 1 and retracts those they replace with a ``sign`` of -1.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.functions.values import is_non_empty
from cupel.operators.sessions import sessionize
from cupel.plans.silver import clean_records
from cupel.schemas import APPLICATION_KEY
from cupel.sinks.batches import BatchTable, make_sum_reducer
from cupel.sinks.scratch import Scratch
from cupel.sinks.warehouse import Warehouse
from cupel.sources.landing import UPDATES
from cupel.streaming.runner import run_available_batches

SAVE_EVENTS = "user_saves"
SESSIONS = "user_sessions"

SESSION_GAP = timedelta(minutes=30)

_SESSION_COLUMNS = ["email", "session_start", "session_end", "records", "applications"]


def to_save_events(records: DataFrame) -> DataFrame:
    """Return one row per application and update time for known users, with its ``records`` count and epoch ``day``."""
    return (
        clean_records(records, [*APPLICATION_KEY, "updated_on"])
        .filter(is_non_empty("email") & F.col("updated_on").isNotNull())
        .groupBy(*APPLICATION_KEY, "updated_on")
        .agg(F.count("*").alias("records"))
        .withColumn("day", _epoch_day(F.col("updated_on")))
    )


def to_sessions(events_df: DataFrame) -> DataFrame:
    """Sessionize the output of :func:`to_save_events`, counting records and distinct applications per session."""
    application_count = F.count_distinct(
        F.struct("api_key_name", "application_name")
    ).alias("applications")
    return sessionize(
        events_df,
        "email",
        "updated_on",
        SESSION_GAP,
        F.sum("records").alias("records"),
        application_count,
    )


def session_table(warehouse: Warehouse) -> BatchTable:
    """Return the sessions table, in which retractions cancel out superseded sessions."""
    return BatchTable(warehouse, SESSIONS, make_sum_reducer(_SESSION_COLUMNS, "sign"))


def read_sessions(warehouse: Warehouse) -> DataFrame:
    """Return the current sessions."""
    return session_table(warehouse).read().drop("sign")


def track_sessions(records: DataFrame, warehouse: Warehouse) -> None:
    """Incrementally update the sessions table from the stream."""
    events_table = BatchTable(warehouse, SAVE_EVENTS)
    sessions_table = session_table(warehouse)

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        events_table.append(
            to_save_events(batch_df).sortWithinPartitions("day"), batch_id
        )
        previous_events_df, new_events_df = events_table.split_at(batch_id)
        if not sessions_table.exists():
            sessions_table.append(_with_sign(to_sessions(new_events_df), 1), batch_id)
            return
        with Scratch(warehouse.spark) as scratch:
            candidates_df = scratch.store(
                sessions_table.fold(
                    _find_candidate_sessions(
                        sessions_table.split_at(batch_id)[0], new_events_df
                    )
                )
            )
            recomputed_df = to_sessions(
                new_events_df.union(
                    _get_session_events(candidates_df, previous_events_df)
                )
            )
            sessions_table.append(
                sessions_table.fold(
                    _with_sign(recomputed_df, 1).union(_with_sign(candidates_df, -1))
                ),
                batch_id,
            )

    run_available_batches(records, warehouse, SESSIONS, handle_batch)


def stream_user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Stream updates from the landing folder and return the user sessions."""
    with Warehouse.scratch(spark) as warehouse:
        track_sessions(UPDATES.stream(spark, folder), warehouse)
        return read_sessions(warehouse)


def _find_candidate_sessions(sessions: DataFrame, events_df: DataFrame) -> DataFrame:
    """Return sessions that overlap a day within the session gap of an event from the same user.

    The size of the day arrays is bounded by the number of calendar days.
    """
    event_time = F.col("updated_on")
    gap = F.lit(SESSION_GAP)
    affected_days_df = (
        events_df.select(
            "email",
            F.explode(
                F.array(_epoch_day(event_time - gap), _epoch_day(event_time + gap))
            ).alias("day"),
        )
        .groupBy("email")
        .agg(F.collect_set("day").alias("reach"))
    )
    return sessions.join(affected_days_df, "email").filter(
        F.arrays_overlap(_session_epoch_days(), "reach")
    )


def _get_session_events(sessions: DataFrame, events_df: DataFrame) -> DataFrame:
    """Return the events in the given sessions, reading only the days those sessions span."""
    session_days_df = sessions.select(
        "email",
        "session_start",
        "session_end",
        F.explode(_session_epoch_days()).alias("day"),
    )
    [days] = session_days_df.agg(F.collect_set("day")).first()
    in_session = F.col("updated_on").between(
        F.col("session_start"), F.col("session_end")
    )
    return (
        events_df.filter(F.col("day").isin(days))
        .join(session_days_df, ["email", "day"])
        .filter(in_session)
        .select(events_df.columns)
    )


def _with_sign(sessions: DataFrame, sign: int) -> DataFrame:
    return sessions.withColumn("sign", F.lit(sign).cast("bigint"))


def _session_epoch_days() -> Column:
    return F.sequence(
        _epoch_day(F.col("session_start")), _epoch_day(F.col("session_end"))
    )


def _epoch_day(timestamp: Column) -> Column:
    return F.unix_date(timestamp.cast("date"))
