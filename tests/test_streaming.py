"""Streaming results match batch results regardless of arrival order, restarts and micro-batch replay."""

import json
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from cupel.equivalent_sql import load_equivalent_sql
from cupel.errors import ValidationError
from cupel.plans.bronze import LINE_QUARANTINE
from cupel.plans.gold import BY_DAY, BY_DOMAIN
from cupel.plans.silver import read_applications, to_applications
from cupel.schemas import (
    APPLICATION_KEY,
    BRONZE,
    GROUPED_FIELDS,
    LOAD_TIME,
    SILVER,
    SILVER_COLUMNS,
    TIME_FIELDS,
)
from cupel.sinks.batches import BATCH_ID_COLUMN
from cupel.sources.files import stream_line_files
from cupel.sources.landing import LINES, RECORDS, TRIPS, UPDATES
from cupel.streaming import applications, hourly, report, sessions
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_landing_df,
    make_record,
    run_sql,
    tuples,
)


@pytest.fixture
def feed(spark, awkward, warehouse, tmp_path, monkeypatch):
    """Write a table's rows in random order to three landing files, running the job after each.

    The second run fails after writing its batch but before Spark commits it to the checkpoint, so the
    third run replays that batch. ``before_restart`` is called before the third run.
    """
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, handle_batch):
        def handle_batch_then_fail(batch_df, batch_id):
            handle_batch(batch_df, batch_id)
            raise OSError("made-up failure")

        return original_foreach_batch(writer, handle_batch_then_fail)

    def run(table, job, before_restart=lambda warehouse: None):
        rows = pq.read_table(table.path_in(awkward))
        shuffled_indices = random.Random(6).sample(range(len(rows)), len(rows))

        def write_and_run(file_index):
            pq.write_table(
                rows.take(shuffled_indices[file_index::3]),
                tmp_path / f"{file_index}.parquet",
            )
            return job(table.stream_path(spark, str(tmp_path)), warehouse)

        write_and_run(0)
        with monkeypatch.context() as patched, pytest.raises(
            StreamingQueryException, match="made-up failure"
        ):
            patched.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
            write_and_run(1)
        before_restart(warehouse)
        return write_and_run(2)

    return run


def assert_one_cleaned_record_per_application(emitted_df, data_dir):
    columns = ", ".join(emitted_df.columns)
    cleaned_rows = set(
        tuples(
            run_sql(
                data_dir,
                f"SELECT {columns} FROM ({load_equivalent_sql('cleaned_report')})",
            )
        )
    )
    rows = tuples(emitted_df)
    assert set(rows) <= cleaned_rows
    assert tuples([row[:3] for row in rows]) == tuples(
        {row[:3] for row in cleaned_rows}
    )


def test_each_line_is_written_to_bronze_or_quarantine_exactly_once(
    feed, warehouse, awkward
):
    feed(LINES, report.ingest_lines)
    bronze_df = warehouse.read(BRONZE).filter(f"{LOAD_TIME} IS NOT NULL")
    assert_matches_sql(
        bronze_df.drop(LOAD_TIME, BATCH_ID_COLUMN),
        awkward,
        load_equivalent_sql("line_records"),
    )
    assert_matches_sql(
        warehouse.read(LINE_QUARANTINE).select("line_id", "corrupt_text"),
        awkward,
        "SELECT line_id, corrupt_text FROM ({{json_lines_ingest}}) WHERE corrupt_text IS NOT NULL",
    )


def test_late_lines_update_daily_trend(feed, warehouse, awkward):
    feed(LINES, report.run_report_stream, report.compact_report)
    assert_matches_sql(
        BY_DAY.read(warehouse), awkward, load_equivalent_sql("stream_report_job")
    )


def test_each_application_is_emitted_exactly_once(feed, warehouse, awkward):
    feed(RECORDS, applications.append_new_applications)
    emitted_df = warehouse.read(SILVER).select(
        *APPLICATION_KEY, "seq", *GROUPED_FIELDS, *TIME_FIELDS
    )
    assert_one_cleaned_record_per_application(emitted_df, awkward)


def test_updates_are_upserted_and_counted_exactly_once(spark, feed, warehouse, awkward):
    warehouse.replace(SILVER, read_applications(spark, awkward))
    feed(UPDATES, applications.upsert_updates, applications.compact_upserted)
    columns = [
        *APPLICATION_KEY,
        *GROUPED_FIELDS,
        *TIME_FIELDS,
        "update_seq",
        "updates_seen",
    ]
    upserted_df = applications.read_upserted(warehouse)
    assert_matches_sql(
        upserted_df.select(columns),
        awkward,
        load_equivalent_sql("stream_silver_upsert"),
    )
    rows_before_compaction = tuples(upserted_df.select(*SILVER_COLUMNS))
    applications.compact_upserted(warehouse)
    assert_same_rows(warehouse.read(SILVER), rows_before_compaction)


def test_domain_summary_reflects_domain_changes(feed, warehouse, awkward):
    feed(
        UPDATES,
        applications.summarize_current_versions,
        lambda _: applications.domain_versions(warehouse).compact(),
    )
    assert_matches_sql(
        BY_DOMAIN.read(warehouse),
        awkward,
        load_equivalent_sql("stream_service_domain_summary"),
    )


def test_load_quality(feed, awkward):
    table = feed(UPDATES, hourly.watch_load_quality)
    assert_matches_sql(
        table.read(), awkward, load_equivalent_sql("stream_load_quality")
    )


def test_late_updates_merge_sessions(feed, warehouse, awkward):
    feed(
        UPDATES,
        sessions.track_sessions,
        lambda _: sessions.session_table(warehouse).compact(),
    )
    assert_matches_sql(
        sessions.read_sessions(warehouse),
        awkward,
        load_equivalent_sql("stream_user_sessions"),
    )


def test_update_arriving_days_late_merges_two_sessions_across_midnight(
    spark, warehouse, tmp_path
):
    def write_and_sessionize(*times):
        rows = [
            make_record(seq, application_name=ts[-2:], updated_on=f"2025-01-{ts}:00")
            for seq, ts in enumerate(times)
        ]
        make_landing_df(spark, UPDATES, rows).write.parquet(str(tmp_path), "append")
        sessions.track_sessions(UPDATES.stream_path(spark, str(tmp_path)), warehouse)
        sessions_df = sessions.read_sessions(warehouse).drop("email")
        return [
            (f"{start:%d %H:%M}", f"{end:%d %H:%M}", *counts)
            for start, end, *counts in tuples(sessions_df)
        ]

    assert (
        len(
            write_and_sessionize(
                "01 23:10", "01 23:40", "02 00:40", "02 01:11", "09 12:00"
            )
        )
        == 4
    )
    assert write_and_sessionize("02 00:10", "02 00:10") == [
        ("01 23:10", "02 00:40", 5, 2),
        ("02 01:11", "02 01:11", 1, 1),
        ("09 12:00", "09 12:00", 1, 1),
    ]


def test_late_trips_update_their_hourly_window(feed, warehouse, awkward):
    table = hourly.hourly_table(warehouse, hourly.HOURLY_FARES)
    feed(TRIPS, hourly.watch_hourly_fares, lambda _: table.compact())
    assert_matches_sql(
        table.read(), awkward, load_equivalent_sql("stream_zone_hourly_fares")
    )


def test_stream_can_start_with_empty_source(spark, warehouse, tmp_path):
    assert not hourly.watch_load_quality(
        UPDATES.stream_path(spark, str(tmp_path)), warehouse
    ).exists()


def test_batch_bytes_splits_backlog_into_micro_batches(spark, warehouse, tmp_path):
    for email in "abc":
        (tmp_path / f"{email}.jsonl").write_text(f'{{"email": "{email}"}}')
    report.ingest_lines(
        stream_line_files(spark, str(tmp_path), batch_bytes=1), warehouse
    )
    emails, batch_ids = zip(
        *tuples(warehouse.read(BRONZE).select("email", BATCH_ID_COLUMN)), strict=True
    )
    assert (emails, sorted(batch_ids)) == (("a", "b", "c"), [0, 1, 2])


def test_report_stream_ingests_raw_line_files_and_validates_output(
    spark, warehouse, tmp_path
):
    (tmp_path / "first.jsonl").write_text('{"email": "undated"}\n')
    with pytest.raises(ValidationError, match="daily_application_trend failed: empty"):
        report.run_report_stream(stream_line_files(spark, str(tmp_path)), warehouse)
    (tmp_path / "second.jsonl").write_text(
        '{"email": "a", "created_on": "2025-01-01"}\n' * 2
    )
    report.run_report_stream(stream_line_files(spark, str(tmp_path)), warehouse)
    report.compact_report(warehouse)
    assert warehouse.row_counts([BRONZE, SILVER]) == {BRONZE: 3, SILVER: 2}
    emails_by_line_id = dict(
        sorted(warehouse.read(BRONZE).select("line_id", "email").collect())
    )
    assert list(emails_by_line_id.values()) == ["undated", "a", "a"]
    assert tuples(BY_DAY.read(warehouse)) == [("2025-01-01", 1, 1)]


def get_row_counts_by_file(warehouse):
    files = Path(warehouse.location.removeprefix("file:")).rglob("*.parquet")
    return {file: pq.read_metadata(file).num_rows for file in files}


@pytest.mark.parametrize(
    ("table", "job", "rows_written"),
    [
        (UPDATES, applications.upsert_updates, 40),
        # 40 versions, 82 deltas (two per group change, one per group total), and both groups written twice.
        (UPDATES, applications.summarize_current_versions, 40 + 82 + 4),
        (LINES, report.run_report_stream, 40 + 40 + 82 + 4),
        (UPDATES, sessions.track_sessions, 40 + 80),
        (RECORDS, applications.append_new_applications, 0),
    ],
)
def test_incremental_updates_write_only_affected_rows(
    spark, warehouse, tmp_path, table, job, rows_written
):
    def write_and_run(seq_numbers, **fields):
        rows = [
            make_record(seq, email=f"user{abs(seq)}", **fields) for seq in seq_numbers
        ]
        if table is LINES:
            rows = [
                {"line_id": row["seq"], "line_text": json.dumps(row, default=str)}
                for row in rows
            ]
        make_landing_df(spark, table, rows).write.parquet(str(tmp_path), "append")
        job(table.stream_path(spark, str(tmp_path)), warehouse)
        return get_row_counts_by_file(warehouse)

    if job is applications.upsert_updates:
        existing_records = [make_record(seq, email=f"user{seq}") for seq in range(900)]
        warehouse.replace(
            SILVER, to_applications(make_landing_df(spark, RECORDS, existing_records))
        )
    before = write_and_run(
        range(2000), service_domain="A", updated_on="2025-02-01 10:00:00"
    )
    after = write_and_run(
        range(-40, 0),
        service_domain="B",
        updated_on="2025-02-01 10:10:00",
        created_on="2025-01-02",
    )
    assert (
        before.keys() <= after.keys()
        and sum(after.values()) - sum(before.values()) == rows_written
    )
    assert not list(
        Path(warehouse.location.removeprefix("file:")).glob("streams.d/*/state/*")
    )
