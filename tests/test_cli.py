"""Tests that each CLI entry point runs independently, sharing state only through stored tables."""

import json
from datetime import datetime

import pytest

from cupel import cli
from cupel.errors import StepFailedError, ValidationError
from cupel.models.forecast import FORECAST
from cupel.plans.gold import BY_DOMAIN, BY_STATE, SUMMARIES
from cupel.plans.history import HISTORY
from cupel.plans.pulls import PUBLISH_LOG, history_table_name
from cupel.plans.repair import REPAIRS
from cupel.plans.star import FACTS
from cupel.schemas import BRONZE, LOAD_TIME, SILVER, SILVER_COLUMNS
from cupel.sinks.warehouse import Warehouse
from cupel.sources.landing import (
    ERASURE_REQUESTS,
    LINES,
    RESPONSES,
    SNAPSHOTS,
    TRIPS,
    UPDATES,
)
from cupel.streaming.sessions import SESSIONS
from tests.support import assert_same_rows, make_landing_df, make_record, tuples


def run(warehouse, *args):
    cli.main([*map(str, args), "--schema", warehouse.schema])


@pytest.fixture(scope="module")
def landing(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def filled(spark, landing):
    """Return a warehouse populated by the daily job, the trips job and the user sketches report."""
    warehouse = Warehouse.scratch(spark)
    run(warehouse, "daily", "--source", RESPONSES.path_in(landing))
    run(
        warehouse,
        "trips",
        "--catalog",
        "spark_catalog",
        "--source-table",
        f"parquet.`{TRIPS.path_in(landing)}`",
    )
    run(warehouse, "report", "daily_user_sketches")
    return warehouse


def test_pipeline_steps_run_individually(warehouse, tmp_path, caplog):
    record = {"email": "a", "org": {"state": "S"}, "created_on": "2025-01-01"}
    (tmp_path / "report.json").write_text(json.dumps([record, record], indent=1))
    run(warehouse, "bronze", "--source", tmp_path, "--raw")
    with pytest.raises(ValidationError, match="silver failed: missing"):
        run(warehouse, "validate")
    for args in (
        ["silver"],
        ["gold"],
        ["validate"],
        ["reconcile"],
        ["report", "top_organizations"],
    ):
        run(warehouse, *args, "--table", "silver=applications")
    assert tuples(BY_STATE.read(warehouse)) == [("S", 1, 1, 0)]
    assert list(
        warehouse.row_counts(
            [BRONZE, SILVER, "applications", "top_organizations"]
        ).values()
    ) == [2, None, 1, 1]
    assert (
        "`bronze`: 2 rows" in caplog.text
        and "`applications`: 1 rows, struct<api_key_name:string" in caplog.text
    )


def test_schema_drift_is_rejected_or_allowed_and_downstream_jobs_run(
    spark, warehouse, tmp_path, monkeypatch
):
    records = [
        {
            "email": email,
            "phone": "1",
            "created_on": "2025-01-01",
            "updated_on": "02/01/2025",
        }
        for email in "ab"
    ]
    (tmp_path / "report.json").write_text(json.dumps(records))
    daily_args = [
        "daily",
        "--source",
        tmp_path / "report.json",
        "--raw",
        "--pause",
        0,
        "--format",
        "orc",
        "--new-fields",
    ]
    with pytest.raises(StepFailedError, match="bronze"):
        run(warehouse, *daily_args, "refuse")
    run(warehouse, *daily_args, "allow")
    make_landing_df(spark, ERASURE_REQUESTS, [{"email": "B"}]).write.parquet(
        str(tmp_path / "requests")
    )
    for args in (
        ["silver", "--quarantine"],
        ["repair"],
        ["erase", "--source", tmp_path / "requests"],
        ["star"],
    ):
        run(warehouse, *args)
    assert tuples(warehouse.read(BRONZE).select("email", "phone")) == [("a", "1")]
    assert warehouse.row_counts([REPAIRS, FACTS]) == {REPAIRS: 2, FACTS: 1}

    monkeypatch.setenv("MASKING_SECRET", "made up for the test")
    with Warehouse.scratch(spark) as masked, Warehouse.scratch(spark) as migrated:
        run(
            warehouse,
            "mask",
            "--to-schema",
            masked.schema,
            "--secret-from",
            "MASKING_SECRET",
        )
        run(warehouse, "migrate", "--to-schema", migrated.schema, "--format", "orc")
        assert (len(masked.read(SILVER).first().email), migrated.format_of(SILVER)) == (
            64,
            "orc",
        )


def test_hourly_loads_are_partitioned_by_day_and_compacted(spark, warehouse, tmp_path):
    records = [
        make_record(hour, **{LOAD_TIME: datetime(2025, 7, day, hour)})
        for day in (1, 2)
        for hour in range(3)
    ]
    make_landing_df(spark, UPDATES, records).write.parquet(str(tmp_path / "loads"))
    run(warehouse, "bronze-by-day", "--source", tmp_path / "loads")
    run(warehouse, "compact")
    assert len(warehouse.read(BRONZE).inputFiles()) == 1 + 3


def test_file_command_creates_table_with_source_columns(warehouse, tmp_path):
    (tmp_path / "codes.csv").write_text("code,name\n1,\n")
    run(warehouse, "file", "--source", tmp_path / "codes.csv", "--name", "codes")
    assert tuples(warehouse.read("codes")) == [("1", "")]


def test_bronze_keeps_only_requested_extra_fields(warehouse, tmp_path):
    (tmp_path / "export.jsonl").write_text(
        '{"email": "a", "tags": ["x"], "unasked": 1}'
    )
    run(
        warehouse,
        "bronze-lines",
        "--source",
        tmp_path,
        "--raw",
        "--field",
        "tags",
        "--format",
        "orc",
    )
    assert tuples(warehouse.read(BRONZE).select("email", "tags")) == [("a", '["x"]')]
    assert "unasked" not in warehouse.read(BRONZE).columns


def test_trips_job_requires_catalog_and_schema(warehouse, landing):
    warehouse.register("source", TRIPS.path_in(landing), TRIPS.struct())
    with pytest.raises(SystemExit):
        run(warehouse, "trips", "--source-table", "source")
    run(warehouse, "trips", "--source-table", "source", "--catalog", "spark_catalog")
    assert (
        warehouse.read("sample_trips").count() == warehouse.read("source").count() > 5
    )


@pytest.mark.parametrize("name", cli.REPORTS)
def test_report_columns_resolve_against_stored_tables(filled, name):
    table, build_report = cli.REPORTS[name]
    assert build_report(filled.read(table)).columns


def test_merge_refreshes_summaries_and_rebuild_preserves_bucketing(filled, landing):
    initial_count = filled.read(SILVER).count()
    run(filled, "merge", "--source", UPDATES.path_in(landing), "--dry-run")
    assert filled.read(SILVER).count() == initial_count
    run(filled, "merge", "--source", UPDATES.path_in(landing), "--buckets", 3)
    assert (
        filled.read(SILVER).count() > initial_count
        and tuple(filled.read(SILVER).columns) == SILVER_COLUMNS
    )
    for summary in SUMMARIES:
        assert_same_rows(summary.read(filled), summary.build(filled.read(SILVER)))
    run(filled, "reconcile")
    run(filled, "silver")
    assert (filled.read(SILVER).count(), filled.layout_of(SILVER).buckets) == (
        initial_count,
        3,
    )


def test_cutoff_is_accepted_only_by_models_that_support_it(filled):
    with pytest.raises(SystemExit, match="--cutoff applies only to"):
        run(filled, "model", "fares", "--cutoff", "2025-05-01")
    run(filled, "model", "forecast", "--cutoff", "2025-05-01")
    assert min(tuples(filled.read(FORECAST).select("application_date"))) == (
        "2025-05-01",
    )


@pytest.mark.parametrize(
    ("command", "source", "table"),
    [
        ("publish", SNAPSHOTS, PUBLISH_LOG),
        ("history", SNAPSHOTS, HISTORY),
        ("backfill --first 2025-06-29", SNAPSHOTS, history_table_name(BY_DOMAIN)),
        ("audit response_delivery_audit", RESPONSES, "response_delivery_audit"),
        ("stream sessions --compact", UPDATES, SESSIONS),
        ("stream report --compact", LINES, SILVER),
    ],
)
def test_job_populates_target_table_from_landing_data(
    warehouse, landing, command, source, table
):
    run(warehouse, *command.split(), "--source", source.path_in(landing))
    assert warehouse.read(table).count() > 0
