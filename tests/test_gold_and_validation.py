import pytest

from cupel.errors import ReconciliationError, ValidationError
from cupel.plans import gold, validation
from cupel.plans.silver import run_silver
from cupel.schemas import BRONZE, SILVER
from cupel.sinks.warehouse import Warehouse
from cupel.sources.landing import RECORDS
from tests.support import make_landing_df, make_record, tuples

ROWS = [
    make_record(
        1, email="a", state="S", org_name="O", created_on="2025-01-02T03:00:00+05:30"
    ),
    make_record(2, email="a", state="dropped copy"),
    make_record(3, email="", state="S", created_on="2024-12-31"),
    make_record(4, email=None, state="S", org_name=" O", created_on="never"),
    make_record(5, email="b", created_on="2025-01-01 23:59:59"),
]


@pytest.fixture(scope="module")
def built(spark):
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(BRONZE, make_landing_df(spark, RECORDS, ROWS))
    run_silver(warehouse)
    gold.run_gold(warehouse)
    warehouse.replace("nothing", warehouse.read(gold.BY_STATE.table).limit(0))
    warehouse.replace("too_many", spark.range(6))
    return warehouse


def test_summaries_are_read_in_sorted_order(built):
    assert list(map(tuple, gold.BY_STATE.read(built).collect())) == [
        ("S", 3, 2, 1),
        (None, 1, 1, 0),
    ]
    assert list(map(tuple, gold.BY_DAY.read(built).collect())) == [
        ("2024-12-31", 1, 1),
        ("2025-01-01", 2, 2),
    ]


def test_estimates_are_exact_for_small_groups(built):
    assert tuples(gold.BY_STATE.build(built.read(SILVER), approximate=True)) == [
        ("S", 3, 2, 1),
        (None, 1, 1, 0),
    ]


def test_no_summary_is_replaced_if_any_write_fails(built, warehouse):
    warehouse.replace(SILVER, built.read(SILVER).drop("usage_channel"))
    with pytest.raises(Exception, match="usage_channel"):
        gold.run_gold(warehouse)
    assert not any(warehouse.exists(summary.table) for summary in gold.SUMMARIES)


def test_validation_returns_all_counts(built):
    assert list(validation.validate(built).values()) == [5, 4, 1, 2, 2, 1, 2]


@pytest.mark.parametrize(
    ("damage", "expected"),
    [
        ({"bronze": "absent"}, ("bronze", "missing", None, 0)),
        ({"bronze": "nothing"}, ("bronze", "empty", 0, 1)),
        ({"silver": "nothing", "state_summary": "absent"}, ("silver", "empty", 0, 3)),
        ({"silver": "too_many"}, ("silver", "above_bronze", 6, 4)),
        (
            {"daily_application_trend": "nothing"},
            ("daily_application_trend", "empty", 0, 14),
        ),
    ],
)
def test_validation_stops_at_first_failed_check(built, damage, expected):
    with pytest.raises(
        ValidationError, match=f"{expected[0]} failed: {expected[1]}"
    ) as exc_info:
        validation.validate(built.with_table_names(**damage))
    error = exc_info.value
    assert (
        error.table,
        error.failure,
        error.row_count,
        error.checks_passed,
    ) == expected


def test_report_distinguishes_missing_from_empty_tables(built):
    report_df = validation.describe_checks(
        built.with_table_names(silver="absent", state_summary="nothing")
    )
    assert tuples(
        report_df.filter("NOT passed").select("check_no", "row_count", "removed")
    ) == [
        (2, None, None),
        (3, None, None),
        (5, 0, None),
    ]


def test_reconciliation_detects_summary_with_missing_rows(built):
    corrupted_warehouse = built.with_table_names(state_summary="nothing")
    assert tuples(validation.reconcile(corrupted_warehouse).filter("NOT passed")) == [
        ("state_summary", 0, 0, 0, 0, 4, 0, False)
    ]
    with pytest.raises(ReconciliationError, match="state_summary"):
        validation.reconcile(corrupted_warehouse, fail_on_mismatch=True)
