import json

import pytest

from cupel.errors import StepFailedError, ValidationError
from cupel.plans import daily, gold
from cupel.schemas import SILVER
from cupel.sources.files import read_response_files
from cupel.sources.landing import RESPONSES
from tests.support import LOADED_AT, make_landing_df, tuples


def report(spark, *emails, created_on="2025-01-01"):
    """Return a reader function that produces a single response with one record per email."""
    body = json.dumps([{"email": email, "created_on": created_on} for email in emails])
    response = {
        "response_id": 1,
        "fetched_at": LOADED_AT,
        "status_code": 200,
        "body": body,
    }
    return lambda: make_landing_df(spark, RESPONSES, [response])


def get_step_outcomes(warehouse, run_no):
    rows = warehouse.read(daily.STEP_LOG).filter(f"run_no = {run_no}").collect()
    return {row.step: (row.status, row.attempts, row.row_count) for row in rows}


def make_flaky_action(num_failures, action):
    failures = [OSError("made-up failure")] * num_failures

    def flaky_action(*args, **kwargs):
        if failures:
            raise failures.pop()
        return action(*args, **kwargs)

    return flaky_action


def test_restart_resumes_from_first_incomplete_step(spark, warehouse, monkeypatch):
    monkeypatch.setattr(daily, "run_silver", make_flaky_action(1, daily.run_silver))
    monkeypatch.setattr(daily, "run_gold", make_flaky_action(3, daily.run_gold))
    with pytest.raises(StepFailedError, match="gold failed after 3"):
        daily.run_daily_job(
            report(spark, "a", "a", "b"), warehouse, label="monday", pause_seconds=0
        )
    assert get_step_outcomes(warehouse, 1) == {
        "bronze": ("succeeded", 1, 3),
        "silver": ("succeeded", 2, 2),
        "gold": ("failed", 3, None),
        "validation": ("skipped", 0, None),
    }

    daily.run_daily_job(
        report(spark, "not read"), warehouse, label="monday", pause_seconds=0
    )
    assert get_step_outcomes(warehouse, 2) == {
        "bronze": ("reused", 0, 3),
        "silver": ("reused", 0, 2),
        "gold": ("succeeded", 1, 5),
        "validation": ("succeeded", 1, None),
    }
    assert tuples(gold.BY_DAY.read(warehouse)) == [("2025-01-01", 2, 2)]

    daily.run_daily_job(report(spark, "c"), warehouse, label="tuesday", pause_seconds=0)
    assert tuples(warehouse.read(SILVER).select("email")) == [("c",)]


def test_retry_picks_up_late_arriving_report(spark, warehouse, tmp_path, monkeypatch):
    folder = tmp_path / "today"

    def write_report(_seconds):
        folder.mkdir()
        (folder / "report.json").write_text(
            '[{"email": "a", "created_on": "2025-01-01"}]'
        )

    monkeypatch.setattr(daily, "sleep", write_report)
    daily.run_daily_job(lambda: read_response_files(spark, str(folder)), warehouse)
    assert get_step_outcomes(warehouse, 1)["bronze"] == ("succeeded", 2, 1)


def test_rejected_report_skips_downstream_steps(spark, warehouse):
    with pytest.raises(StepFailedError, match="bronze"):
        daily.run_daily_job(report(spark), warehouse, pause_seconds=0)
    assert not warehouse.exists(SILVER)


def test_report_without_dates_fails_validation_after_two_attempts(spark, warehouse):
    with pytest.raises(StepFailedError, match="validation failed after 2") as exc_info:
        daily.run_daily_job(
            report(spark, "a", created_on=None), warehouse, pause_seconds=0
        )
    assert isinstance(exc_info.value.__cause__, ValidationError)


def test_step_sleeps_only_between_attempts(monkeypatch):
    sleep_calls = []
    monkeypatch.setattr(daily, "sleep", sleep_calls.append)
    assert daily.Step("step", 3, make_flaky_action(2, lambda: 7)).run(30) == (3, 7)
    assert sleep_calls == [30, 30]
