"""Daily job: runs bronze, silver, gold and validation in order, with retries and resume after failure.

Steps are idempotent: they share state only through stored tables, and each fully overwrites its
output. Each step's status is appended to a log table as soon as it is known.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from time import sleep

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.errors import SchemaChangeError, StepFailedError
from cupel.functions.times import utc_now
from cupel.plans.bronze import (
    NewFieldPolicy,
    column_of,
    count_fields,
    classify_responses,
    load_responses,
    get_stored_fields,
)
from cupel.plans.gold import read_gold, run_gold
from cupel.plans.silver import run_silver
from cupel.plans.validation import count_layer_rows, validate
from cupel.schemas import BRONZE, REPORT_FIELDS
from cupel.session import create_local_df
from cupel.sinks.scratch import Scratch
from cupel.sinks.warehouse import Warehouse
from cupel.sources.landing import RESPONSES

log = logging.getLogger(__name__)

STEP_LOG = "daily_job_steps"
RETRY_PAUSE_SECONDS = 30.0

_LOG_SCHEMA = "run_no int, label string, step string, status string, attempts int, row_count bigint"


@dataclass(frozen=True)
class Step:
    """A retryable job step. ``action`` returns the number of rows written, if any."""

    name: str
    max_attempts: int
    action: Callable[[], int | None]

    def run(self, pause_seconds: float) -> tuple[int, int | None]:
        """Run the action with retries and return the attempt count and its result."""
        attempt = 1
        while True:
            try:
                return attempt, self.action()
            except Exception as error:
                if attempt == self.max_attempts:
                    raise StepFailedError(self.name, attempt) from error
                log.warning(
                    "attempt %d of step %s failed: %s", attempt, self.name, error
                )
            sleep(pause_seconds)
            attempt += 1


def build_daily_steps(
    read_responses: Callable[[], DataFrame],
    warehouse: Warehouse,
    strict_times: bool,
    new_fields: NewFieldPolicy,
) -> list[Step]:
    """Return the steps in execution order. Each bronze attempt re-reads the source in case the report landed late."""

    def run_validation() -> None:
        validate(warehouse)

    return [
        Step(
            "bronze",
            3,
            lambda: load_responses(
                read_responses(), warehouse, new_fields=new_fields
            ).row_count,
        ),
        Step(
            "silver",
            3,
            lambda: run_silver(warehouse, strict_times=strict_times).row_count,
        ),
        Step(
            "gold", 3, lambda: sum(result.row_count for result in run_gold(warehouse))
        ),
        Step("validation", 2, run_validation),
    ]


def run_daily_job(
    read_responses: Callable[[], DataFrame],
    warehouse: Warehouse,
    *,
    label: str | None = None,
    pause_seconds: float = RETRY_PAUSE_SECONDS,
    strict_times: bool = False,
    new_fields: NewFieldPolicy = NewFieldPolicy.REPORT,
) -> None:
    """Run the four steps. If one exhausts its retries, the rest are skipped and the job fails.

    ``label`` identifies the report, usually by date. If the previous run had the same label, this run
    resumes it: completed steps are reused and execution starts at the first incomplete step.
    ``new_fields`` is the schema drift policy: fields new to bronze are only reported, fail the job or are added.
    """
    steps = build_daily_steps(read_responses, warehouse, strict_times, new_fields)
    run_no, completed = _plan_next_run(warehouse, label, len(steps))

    def log_outcomes(*outcomes: tuple[str, str, int, int | None]) -> None:
        log_df = create_local_df(
            warehouse.spark,
            [(run_no, label, *outcome) for outcome in outcomes],
            _LOG_SCHEMA,
        )
        warehouse.append(
            STEP_LOG, log_df.withColumn("logged_at", utc_now()).coalesce(1)
        )

    if completed:
        log_outcomes(
            *((name, "reused", 0, row_count) for name, row_count in completed.items())
        )
    pending = [step for step in steps if step.name not in completed]
    while pending:
        step = pending.pop(0)
        try:
            log_outcomes((step.name, "succeeded", *step.run(pause_seconds)))
        except StepFailedError as error:
            log_outcomes(
                (step.name, "failed", error.attempts, None),
                *((s.name, "skipped", 0, None) for s in pending),
            )
            raise


def daily_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily job on the landed responses and return the union of its five gold summaries."""
    with Warehouse.scratch(spark) as warehouse:
        run_daily_job(lambda: RESPONSES.read(spark, folder), warehouse, pause_seconds=0)
        return read_gold(warehouse)


def daily_job_new_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily job, rerun it rejecting and then allowing new fields, and return per-field results."""
    responses = RESPONSES.read(spark, folder)
    run_reports = []
    field_counts = Scratch(spark).store(count_fields(classify_responses(responses)))
    with Warehouse.scratch(spark) as warehouse:
        run_daily_job(lambda: responses, warehouse, pause_seconds=0)
        for run_no, policy in enumerate(
            (NewFieldPolicy.REFUSE, NewFieldPolicy.ALLOW), start=1
        ):
            try:
                run_daily_job(
                    lambda: responses, warehouse, pause_seconds=0, new_fields=policy
                )
                outcome = "loaded"
            except StepFailedError as error:
                if not isinstance(error.__cause__, SchemaChangeError):
                    raise
                outcome = "refused"
            run_reports.append(
                _describe_fields(warehouse, field_counts, run_no, outcome)
            )
    return DataFrame.union(*run_reports)


def _describe_fields(
    warehouse: Warehouse, field_counts: DataFrame, run_no: int, outcome: str
) -> DataFrame:
    fields = get_stored_fields(warehouse)
    non_null_counts = (
        warehouse.read(BRONZE)
        .agg(*(F.count(column_of(field)) for field in fields))
        .first()
    )
    bronze_counts = create_local_df(
        warehouse.spark,
        zip(fields, non_null_counts, strict=True),
        "field_name string, stored_values bigint",
    )
    _, silver_count, *gold_counts = count_layer_rows(warehouse).values()
    return field_counts.join(bronze_counts, "field_name", "full").select(
        F.lit(run_no).alias("run_no"),
        "field_name",
        (~F.col("field_name").isin(*REPORT_FIELDS)).alias("is_new"),
        F.zeroifnull("records").alias("records"),
        F.lit(outcome).alias("outcome"),
        "stored_values",
        F.lit(silver_count).cast("bigint").alias("silver_count"),
        F.lit(sum(gold_counts)).cast("bigint").alias("gold_count"),
    )


def _plan_next_run(
    warehouse: Warehouse, label: str | None, step_count: int
) -> tuple[int, dict[str, int | None]]:
    """Return the next run number and the row counts of the completed steps it can reuse."""
    if not warehouse.exists(STEP_LOG):
        return 1, {}
    latest_rows = warehouse.read(STEP_LOG).orderBy(F.desc("run_no")).take(step_count)
    last_run = max((row.run_no for row in latest_rows), default=0)
    resumed_rows = [
        row
        for row in latest_rows
        if row.run_no == last_run and label is not None and row.label == label
    ]
    return last_run + 1, {
        row.step: row.row_count
        for row in resumed_rows
        if row.status in ("succeeded", "reused")
    }
