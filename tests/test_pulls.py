from datetime import date

import pytest
from pyspark.sql import functions as F

from cupel.plans import gold, history, pulls
from cupel.reports import drift
from cupel.schemas import SILVER
from cupel.sinks.warehouse import Warehouse
from cupel.sources.landing import SNAPSHOTS
from tests.support import make_landing_df, make_record, tuples


def june_date(day):
    return date(2025, 6, day)


def make_snapshots(spark, records_by_day):
    """Build a snapshots DataFrame from a mapping of day in June to a list of record fields."""
    rows = [
        fields | {"pull_date": june_date(day)}
        for day, records in records_by_day.items()
        for fields in records
    ]
    return make_landing_df(
        spark,
        SNAPSHOTS,
        [make_record(seq, **fields) for seq, fields in enumerate(rows)],
    )


def make_users(count, **fields):
    return [{"email": f"user{i}", **fields} for i in range(count)]


def test_failed_run_does_not_block_next_run_or_leave_stale_data(spark, warehouse):
    log_df = pulls.run_pulls(
        make_snapshots(
            spark, {1: make_users(3, created_on=None), 2: make_users(1) * 2}
        ),
        warehouse,
    )
    assert tuples(log_df) == [
        (june_date(1), 3, 3, 0, 1, 1, 1, 1, 0, False),
        (june_date(2), 2, 1, 1, 1, 1, 1, 1, 1, True),
    ]
    assert tuples(gold.BY_STATE.read(warehouse)) == [(None, 1, 1, 0)]


def test_rerunning_pull_replaces_its_log_row(spark, warehouse):
    pulls.run_pulls(
        make_snapshots(spark, {1: make_users(1), 2: make_users(1)}), warehouse
    )
    log_df = pulls.run_pulls(make_snapshots(spark, {2: make_users(3)}), warehouse)
    assert tuples(log_df.select("pull_date", "silver_count")) == [
        (june_date(1), 1),
        (june_date(2), 3),
    ]


def test_publishes_each_valid_pull_and_keeps_previous_pull_on_failure(
    spark, warehouse, monkeypatch
):
    published = []
    original_stage = Warehouse.stage
    original_publish = Warehouse.publish

    def failing_stage(self, table, df, **options):
        staged = original_stage(self, table, df, **options)
        if staged.row_count == 7:
            raise OSError("made-up failure")
        return staged

    monkeypatch.setattr(
        Warehouse,
        "publish",
        lambda self, staged: published.append(staged) or original_publish(self, staged),
    )
    snapshots_df = make_snapshots(
        spark, {1: make_users(5), 2: make_users(6), 3: make_users(7)}
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(Warehouse, "stage", failing_stage)
        pulls.publish_guarded(snapshots_df, warehouse)
    assert warehouse.row_counts([SILVER, pulls.PUBLISH_LOG]) == {
        SILVER: 6,
        pulls.PUBLISH_LOG: 2,
    }
    assert pulls.publish_guarded(snapshots_df, warehouse).count() == 3
    assert [staged.row_count for staged in published if staged.table == SILVER] == [
        5,
        6,
        7,
    ]


def test_publishes_only_valid_pulls(spark, warehouse):
    records_by_day = {
        1: make_users(9, created_on=None),
        2: make_users(5),
        3: make_users(3),
        4: make_users(3),
        5: make_users(4),
    }
    for last_day, serving_count in ((2, 5), (4, 5), (5, 4)):
        log_df = pulls.publish_guarded(
            make_snapshots(spark, records_by_day).filter(
                F.col("pull_date") <= june_date(last_day)
            ),
            warehouse,
        )
        assert warehouse.read(SILVER).count() == serving_count
        assert {
            row.total_applications for row in gold.read_gold(warehouse).collect()
        } == {serving_count}
    assert tuples(log_df.select("pull_date", "outcome", "serving_pull")) == [
        (june_date(1), "failed_validation", None),
        (june_date(2), "published", june_date(2)),
        (june_date(3), "shrunk", june_date(2)),
        (june_date(4), "shrunk", june_date(2)),
        (june_date(5), "published", june_date(5)),
    ]


def test_backfill_overwrites_only_requested_dates(spark, warehouse):
    pulls.backfill_summary(
        make_snapshots(spark, {day: make_users(1) for day in (1, 2, 3)}), warehouse
    )
    corrected_df = make_snapshots(
        spark, {day: make_users(2, service_domain="Health") for day in (1, 2, 3)}
    )
    assert pulls.backfill_summary(
        corrected_df, warehouse, june_date(2), june_date(2)
    ) == [june_date(2)]
    history_df = warehouse.read(pulls.history_table_name(gold.BY_DOMAIN))
    assert tuples(
        history_df.select("pull_date", "service_domain", "total_applications")
    ) == [
        (june_date(1), None, 1),
        (june_date(2), "Health", 2),
        (june_date(3), None, 1),
    ]


def test_history_update_is_incremental_and_idempotent(spark, warehouse):
    state_by_day = {1: "A", 2: "A", 4: "A", 5: None, 6: "absent", 7: None}
    records_by_day = {
        day: [{"email": "b"}, *make_users(state != "absent", state=state)]
        for day, state in state_by_day.items()
    }
    for day in (1, 2, 2, 4, 5, 6, 7, 7):
        history.update_history(
            make_snapshots(spark, {day: records_by_day[day]}), warehouse
        )
    versions_df = warehouse.read(history.HISTORY).select(
        "email", "version_no", "state", "valid_from", "valid_to"
    )
    assert tuples(versions_df) == [
        ("b", 1, None, june_date(1), None),
        ("user0", 1, "A", june_date(1), june_date(5)),
        ("user0", 2, None, june_date(5), june_date(6)),
        ("user0", 3, None, june_date(7), None),
    ]


def test_detects_changes_restatements_and_drift_across_pull_date_gap(spark):
    previous_rows = [{"email": "moves", "state": "A"}, {"email": "leaves"}]
    current_rows = [
        {"email": "moves", "state": "B", "org_name": ""},
        {"email": "comes", "created_on": "2025-06-02"},
    ]
    snapshots_df = make_snapshots(spark, {1: previous_rows, 3: current_rows})
    assert tuples(
        history.find_changes(snapshots_df).drop("api_key_name", "application_name")
    ) == [
        (june_date(3), "comes", june_date(1), "added", None),
        (june_date(3), "leaves", june_date(1), "removed", None),
        (june_date(3), "moves", june_date(1), "changed", "org_name,state"),
    ]
    assert tuples(history.find_restatements(snapshots_df)) == [
        (june_date(3), "2025-01-01", june_date(1), 2, 1)
    ]
    assert tuples(
        drift.measure_drift(snapshots_df)
        .filter("shift > 0")
        .drop("pull_date", "previous_pull")
    ) == [
        ("org_name", 1, 0, 0.5),
        ("state", 1, 1, 0.5),
    ]
