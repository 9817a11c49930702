import pytest

from cupel.plans import gold, incremental
from cupel.plans.silver import to_applications
from cupel.schemas import SILVER, SILVER_COLUMNS
from cupel.sources.landing import RECORDS
from tests.support import assert_same_rows, make_landing_df, make_record, tuples

SUMMARIES = [gold.BY_ORGANIZATION, gold.BY_DAY]
EXISTING_RECORDS = [
    make_record(
        1,
        email="moves",
        org_name="Left",
        updated_on="2025-02-01",
        created_on="2025-01-09",
    ),
    make_record(2, email="stays", org_name="Kept", updated_on="2025-02-01"),
    make_record(9, email="tied", org_name="Kept"),
    make_record(4, email="untouched", org_name="Apart"),
]
UPDATES = [
    make_record(1, email="moves", org_name=None, updated_on="2025-02-02"),
    make_record(
        2, email="stays", org_name="Late", updated_on="2025-02-01T05:00:00+05:30"
    ),
    make_record(3, email="tied", org_name="Lower"),
    make_record(4, email="tied", org_name="Higher"),
    make_record(5, email=None, org_name="Kept"),
]


@pytest.fixture
def stored(spark, warehouse):
    warehouse.replace(
        SILVER, to_applications(make_landing_df(spark, RECORDS, EXISTING_RECORDS))
    )
    gold.run_gold(warehouse, SUMMARIES)
    return warehouse


def assert_summaries_match_full_rebuild(warehouse):
    for summary in SUMMARIES:
        assert_same_rows(summary.read(warehouse), summary.build(warehouse.read(SILVER)))


def test_merge_keeps_latest_version_and_is_idempotent(spark, stored):
    updates_df = make_landing_df(spark, RECORDS, UPDATES)
    assert incremental.merge_updates(updates_df, stored, SUMMARIES) == {
        "inserted": 1,
        "updated": 2,
        "kept": 2,
    }
    merged_rows = tuples(stored.read(SILVER).select(*SILVER_COLUMNS))
    assert tuples(stored.read(SILVER).select("email", "org_name")) == tuples(
        [
            ("moves", None),
            ("stays", "Kept"),
            ("tied", "Higher"),
            ("untouched", "Apart"),
            (None, "Kept"),
        ]
    )
    assert_summaries_match_full_rebuild(stored)

    assert incremental.merge_updates(updates_df, stored) == {
        "inserted": 0,
        "updated": 3,
        "kept": 2,
    }
    assert tuples(stored.read(SILVER).select(*SILVER_COLUMNS)) == merged_rows


def test_merge_retry_after_failed_refresh_removes_empty_groups(
    spark, stored, monkeypatch
):
    def simulate_failure(*_):
        raise OSError("made-up failure")

    updates_df = make_landing_df(spark, RECORDS, UPDATES)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(incremental, "refresh_stale_groups", simulate_failure)
        incremental.merge_updates(updates_df, stored, SUMMARIES)
    incremental.merge_updates(updates_df, stored, SUMMARIES)
    assert_summaries_match_full_rebuild(stored)
