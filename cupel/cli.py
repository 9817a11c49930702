"""Command-line interface: ``python -m cupel JOB --schema NAME ...``. A failed job exits with a non-zero status."""

import argparse
import logging
import os
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from cupel.models import domains, fares, forecast, interest, segments, suspicion, topics
from cupel.plans import (
    bronze,
    compaction,
    daily,
    erasure,
    export,
    file_loads,
    gold,
    history,
    incremental,
    masking,
    migration,
    pulls,
    repair,
    schema_drift,
    silver,
    star,
    trips,
    validation,
)
from cupel.reports import (
    audits,
    drift,
    duplicates,
    estimates,
    linkage,
    organizations,
    profile,
    trends,
    usage,
    users,
    zones,
)
from cupel.schemas import BRONZE, REPORT_FIELDS, SILVER
from cupel.session import build_session
from cupel.sinks.warehouse import FILE_FORMATS, SESSION_CATALOG, Warehouse
from cupel.sources import files
from cupel.sources.landing import (
    ERASURE_REQUESTS,
    LINES,
    RECORDS,
    RESPONSES,
    SNAPSHOTS,
    TRIPS,
    UPDATES,
    LandingTable,
)
from cupel.streaming import applications, hourly, report, sessions

type Job = Callable[[Warehouse, Namespace], object]

# Reports on warehouse tables: name -> (source table, builder). The name is also the output table name.
REPORTS = {
    "silver_latest_version": (BRONZE, duplicates.pick_latest_versions),
    "duplicate_conflicts": (BRONZE, duplicates.find_conflicts),
    "nested_field_audit": (BRONZE, audits.audit_nested_fields),
    "approx_heavy_users": (BRONZE, estimates.find_heavy_users),
    "silver_column_profile": (SILVER, profile.profile_columns),
    "category_spellings": (SILVER, audits.find_category_spellings),
    "email_variants": (SILVER, users.find_email_variants),
    "user_cohort_retention": (SILVER, users.measure_retention),
    "hackathon_conversion": (SILVER, users.measure_hackathon_conversion),
    "suspicious_accounts": (SILVER, suspicion.score_accounts),
    "top_organizations": (SILVER, organizations.rank_organizations),
    "top_organizations_per_state": (SILVER, organizations.rank_within_states),
    "startup_geography_rollup": (SILVER, organizations.roll_up_geography),
    "organization_master": (SILVER, organizations.build_master_records),
    "similar_organization_names": (SILVER, linkage.find_similar_names),
    "resolved_organization_summary": (SILVER, linkage.summarize_resolved_organizations),
    "organization_clusters": (SILVER, linkage.cluster_organizations),
    "account_networks": (SILVER, linkage.find_account_networks),
    "summary_cube": (SILVER, usage.build_cube),
    "service_domain_pairs": (SILVER, usage.pair_service_domains),
    "plugin_usage": (SILVER, usage.summarize_plugins),
    "rolling_application_trend": (SILVER, trends.extend_daily_trend),
    "local_monthly_growth": (SILVER, trends.measure_monthly_growth),
    "daily_volume_spikes": (SILVER, trends.find_volume_spikes),
    "approx_gold_summaries": (SILVER, estimates.estimate_summaries),
    estimates.DAILY_SKETCHES: (SILVER, estimates.sketch_days),
    "approx_period_users": (estimates.DAILY_SKETCHES, estimates.estimate_period_users),
    "zone_flows": (trips.STORED_TRIPS, zones.measure_flows),
    "zone_flow_rank": (trips.STORED_TRIPS, zones.rank_zones),
    "zone_fare_audit": (trips.STORED_TRIPS, zones.audit_fares),
    "approx_zone_fare_quantiles": (
        trips.STORED_TRIPS,
        estimates.estimate_fare_quantiles,
    ),
}

# Reports on landing data: name -> (landing table, builder). The name is also the output table name.
AUDITS = {
    "response_delivery_audit": (RESPONSES, audits.audit_deliveries),
    "infer_bronze_schema": (LINES, schema_drift.infer_schema),
    "normalize_record_fields": (LINES, schema_drift.list_fields),
    "snapshot_changes": (SNAPSHOTS, history.find_changes),
    "daily_trend_restatements": (SNAPSHOTS, history.find_restatements),
    "pull_value_drift": (SNAPSHOTS, drift.measure_drift),
}

# Models: name -> (source table, job that trains the model and saves its results).
MODELS = {
    "domains": (SILVER, domains.run_domain_classifier),
    "interest": (SILVER, interest.run_interest_model),
    "forecast": (SILVER, forecast.run_forecast),
    "segments": (SILVER, segments.run_segmentation),
    "topics": (SILVER, topics.run_topic_model),
    "fares": (trips.STORED_TRIPS, fares.run_fare_model),
}
_MODELS_WITH_CUTOFF = ("domains", "interest", "forecast")

# Streams: name -> (landing table, streaming job).
STREAMS = {
    "bronze": (LINES, report.ingest_lines),
    "report": (LINES, report.run_report_stream),
    "dedupe": (RECORDS, applications.append_new_applications),
    "upsert": (UPDATES, applications.upsert_updates),
    "domains": (UPDATES, applications.summarize_current_versions),
    "quality": (UPDATES, hourly.watch_load_quality),
    "sessions": (UPDATES, sessions.track_sessions),
    "fares": (TRIPS, hourly.watch_hourly_fares),
}

# Functions that compact the micro-batch output of streams that update existing rows.
STREAM_COMPACTIONS = {
    "report": report.compact_report,
    "upsert": applications.compact_upserted,
    "domains": lambda warehouse: applications.domain_versions(warehouse).compact(),
    "quality": lambda warehouse: hourly.hourly_table(
        warehouse, hourly.LOAD_QUALITY
    ).compact(),
    "sessions": lambda warehouse: sessions.session_table(warehouse).compact(),
    "fares": lambda warehouse: hourly.hourly_table(
        warehouse, hourly.HOURLY_FARES
    ).compact(),
}

_RAW_READERS = {RESPONSES: files.read_response_files, LINES: files.read_line_files}

_OPTIONS = {
    "--source": {"required": True, "help": "path of the landed input"},
    "--raw": {
        "action": "store_true",
        "help": "the source is a folder of JSON files, not a Parquet landing table",
    },
    "--field": {
        "action": "append",
        "default": list(REPORT_FIELDS),
        "help": "also keep this field of the records",
    },
    "--new-fields": {
        "type": bronze.NewFieldPolicy,
        "choices": list(bronze.NewFieldPolicy),
        "default": bronze.NewFieldPolicy.REPORT,
        "help": "whether fields that bronze lacks are only listed, stop the load or are kept",
    },
    "--no-quarantine": {
        "action": "store_true",
        "help": "fail on unusable input instead of setting it aside",
    },
    "--quarantine": {
        "action": "store_true",
        "help": "also list the values that became null",
    },
    "--strict-times": {"action": "store_true", "help": "fail on an unreadable time"},
    "--approximate": {"action": "store_true", "help": "estimate the distinct counts"},
    "--label": {
        "help": "name of the report, such as its day; the same label again restarts the job"
    },
    "--pause": {
        "type": float,
        "default": daily.RETRY_PAUSE_SECONDS,
        "help": "seconds between attempts",
    },
    "--first": {"type": date.fromisoformat, "help": "first pull date"},
    "--last": {"type": date.fromisoformat, "help": "last pull date"},
    "--cutoff": {
        "type": date.fromisoformat,
        "help": "first day that is not learned from",
    },
    "--buckets": {
        "type": int,
        "help": "buckets of the table that is changed by key; about one per GB suits",
    },
    "--batch-bytes": {
        "type": int,
        "help": "work a backlog off in micro-batches of about this size",
    },
    "--compact": {
        "action": "store_true",
        "help": "afterwards fold the stream's batches, and store its silver table",
    },
    "--target-bytes": {
        "type": int,
        "default": compaction.TARGET_FILE_BYTES,
        "help": "size of the files to make",
    },
    "--to-catalog": {"default": SESSION_CATALOG, "help": "catalog of the copy"},
    "--to-schema": {"required": True, "help": "schema of the copy"},
    "--to-location": {
        "help": "folder of the copy's schema, if the catalog does not know it yet"
    },
    "--secret-from": {
        "required": True,
        "metavar": "VARIABLE",
        "help": "environment variable that holds the secret",
    },
    "--also": {
        "action": "append",
        "default": list(erasure.PII_TABLES),
        "help": "also erase from this table",
    },
    "--name": {"required": True, "help": "name of the table to make"},
    "--dry-run": {
        "action": "store_true",
        "help": "only show between which groups applications would move",
    },
    "--source-table": {"required": True, "help": "name of the table of trips"},
    "--dataset": {
        "action": "append",
        "choices": list(trips.DATASETS),
        "help": "refresh only this dataset",
    },
    "report": {
        "choices": list(REPORTS),
        "metavar": "REPORT",
        "help": "one of %(choices)s",
    },
    "audit": {
        "choices": list(AUDITS),
        "metavar": "AUDIT",
        "help": "one of %(choices)s",
    },
    "model": {
        "choices": list(MODELS),
        "metavar": "MODEL",
        "help": "one of %(choices)s",
    },
    "stream": {
        "choices": list(STREAMS),
        "metavar": "STREAM",
        "help": "one of %(choices)s",
    },
}
_JOBS: dict[str, tuple[Job, Sequence[str]]] = {}


def _register_job(name: str, *options: str) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        _JOBS[name] = (job, options)
        return job

    return register


@_register_job(
    "daily", "--source", "--raw", "--label", "--pause", "--strict-times", "--new-fields"
)
def _run_daily(warehouse: Warehouse, args: Namespace) -> None:
    """run bronze, silver, gold and validation, with retries"""
    daily.run_daily_job(
        lambda: _read_landed_input(RESPONSES, warehouse, args),
        warehouse,
        label=args.label,
        pause_seconds=args.pause,
        strict_times=args.strict_times,
        new_fields=args.new_fields,
    )


@_register_job(
    "bronze", "--source", "--raw", "--field", "--new-fields", "--no-quarantine"
)
def _load_bronze(warehouse: Warehouse, args: Namespace) -> None:
    """overwrite bronze from report service responses"""
    responses = _read_landed_input(RESPONSES, warehouse, args)
    quarantine = not args.no_quarantine
    bronze.load_responses(
        responses,
        warehouse,
        args.field,
        quarantine=quarantine,
        new_fields=args.new_fields,
    )


@_register_job("bronze-lines", "--source", "--raw", "--field", "--no-quarantine")
def _load_bronze_lines(warehouse: Warehouse, args: Namespace) -> None:
    """overwrite bronze from a JSON Lines export"""
    bronze.load_lines(
        _read_landed_input(LINES, warehouse, args),
        warehouse,
        args.field,
        quarantine=not args.no_quarantine,
    )


@_register_job("bronze-guarded", "--source", "--raw")
def _load_bronze_with_schema_check(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """overwrite bronze with each daily JSON Lines batch that adds no new fields"""
    return schema_drift.load_days_with_schema_check(
        _read_landed_input(LINES, warehouse, args), warehouse
    )


@_register_job("files", "--source")
def _load_files(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """load a directory of CSV and JSON files"""
    return file_loads.load_folder(warehouse, args.source)


@_register_job("file", "--source", "--name")
def _load_file(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """load a single CSV or JSON file with any schema into a table"""
    return warehouse.store(
        args.name, files.read_data_file(warehouse.spark, args.source)
    )


@_register_job("silver", "--strict-times", "--quarantine")
def _build_silver(warehouse: Warehouse, args: Namespace) -> None:
    """rebuild silver from bronze"""
    silver.run_silver(
        warehouse, strict_times=args.strict_times, quarantine=args.quarantine
    )


@_register_job("gold", "--approximate")
def _build_gold(warehouse: Warehouse, args: Namespace) -> None:
    """rebuild the five gold summaries from silver"""
    gold.run_gold(warehouse, approximate=args.approximate)


@_register_job("validate")
def _validate(warehouse: Warehouse, _args: Namespace) -> None:
    """check that the seven tables exist and have rows, and that silver is no larger than bronze"""
    validation.validate(warehouse)


@_register_job("reconcile")
def _reconcile(warehouse: Warehouse, _args: Namespace) -> DataFrame:
    """reconcile each summary's totals against silver"""
    return validation.reconcile(warehouse, fail_on_mismatch=True)


@_register_job("merge", "--source", "--buckets", "--dry-run")
def _merge(warehouse: Warehouse, args: Namespace) -> object:
    """merge updates into silver and refresh the affected summary groups"""
    updates = _read_landed_input(UPDATES, warehouse, args)
    if args.dry_run:
        return drift.count_group_migrations(warehouse.read(SILVER), updates).orderBy(
            gold.TOTAL, ascending=False
        )
    return incremental.merge_updates(updates, warehouse, gold.SUMMARIES, args.buckets)


@_register_job("export")
def _export(warehouse: Warehouse, _args: Namespace) -> None:
    """export silver as JSON Lines in the source report's schema and print the output directory"""
    print(export.export_report(warehouse.read(SILVER), warehouse).folder)


@_register_job("repair")
def _repair(warehouse: Warehouse, _args: Namespace) -> None:
    """recover quarantined values that can be parsed unambiguously, and rebuild silver and gold"""
    repair.repair_quarantine(warehouse)


@_register_job("star")
def _publish_star_schema(warehouse: Warehouse, _args: Namespace) -> None:
    """publish silver as a fact table and four dimensions"""
    star.load_star(warehouse)


@_register_job("erase", "--source", "--also")
def _erase(warehouse: Warehouse, args: Namespace) -> None:
    """apply user erasure requests to bronze, silver and the history table"""
    erasure.erase_users(
        _read_landed_input(ERASURE_REQUESTS, warehouse, args), warehouse, args.also
    )


@_register_job("bronze-by-day", "--source")
def _load_bronze_by_day(warehouse: Warehouse, args: Namespace) -> None:
    """overwrite bronze with hourly loads, partitioned by load date"""
    compaction.store_hourly_loads(UPDATES.scan(warehouse.spark, args.source), warehouse)


@_register_job("compact", "--target-bytes")
def _compact(warehouse: Warehouse, args: Namespace) -> None:
    """compact small files in the completed partitions of a date-partitioned bronze table"""
    compaction.compact_days(warehouse, BRONZE, args.target_bytes)


@_register_job("mask", "--to-catalog", "--to-schema", "--to-location", "--secret-from")
def _mask(warehouse: Warehouse, args: Namespace) -> None:
    """populate a development schema from silver, pseudonymizing identifying values"""
    masking.copy_masked(
        warehouse,
        _get_target_warehouse(warehouse, args),
        os.environ[args.secret_from].encode(),
    )


@_register_job("migrate", "--to-catalog", "--to-schema", "--to-location")
def _migrate(warehouse: Warehouse, args: Namespace) -> None:
    """copy the seven tables to another schema in the given --format, and verify that the copies match"""
    migration.migrate(warehouse, _get_target_warehouse(warehouse, args))


@_register_job("pulls", "--source")
def _process_pulls(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """run the daily steps on each pull in order"""
    return pulls.run_pulls(_read_landed_input(SNAPSHOTS, warehouse, args), warehouse)


@_register_job("publish", "--source")
def _publish(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """publish silver and gold for each new pull that passes the validity and row count checks"""
    return pulls.publish_guarded(
        _read_landed_input(SNAPSHOTS, warehouse, args), warehouse
    )


@_register_job("backfill", "--source", "--first", "--last")
def _backfill(warehouse: Warehouse, args: Namespace) -> None:
    """backfill the service domain summary for each pull date in a range"""
    pulls.backfill_summary(
        _read_landed_input(SNAPSHOTS, warehouse, args), warehouse, args.first, args.last
    )


@_register_job("history", "--source", "--buckets")
def _update_history(warehouse: Warehouse, args: Namespace) -> None:
    """apply new pulls to the version history table"""
    history.update_history(
        _read_landed_input(SNAPSHOTS, warehouse, args), warehouse, args.buckets
    )


@_register_job("trips", "--source-table", "--dataset")
def _refresh_trips(warehouse: Warehouse, args: Namespace) -> object:
    """preview the source trips and refresh the stored trips and fare totals"""
    if args.dataset:
        return trips.refresh_datasets(warehouse, args.source_table, args.dataset)
    return trips.run_trips_job(warehouse, args.source_table)


@_register_job("report", "report")
def _run_report(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """build a report from warehouse tables and save it to a table of the same name"""
    table, build_report = REPORTS[args.report]
    return warehouse.store(args.report, build_report(warehouse.read(table)))


@_register_job("audit", "audit", "--source", "--raw")
def _run_audit(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """build a report from landing data and save it to a table of the same name"""
    landing_table, build_report = AUDITS[args.audit]
    return warehouse.store(
        args.audit, build_report(_read_landed_input(landing_table, warehouse, args))
    )


@_register_job("model", "model", "--cutoff")
def _train_model(warehouse: Warehouse, args: Namespace) -> None:
    """train a model on warehouse tables and save it with its results"""
    table, run_job = MODELS[args.model]
    run_job(
        warehouse.read(table),
        warehouse,
        *_get_optional_args("--cutoff", args.cutoff, args.model, _MODELS_WITH_CUTOFF),
    )


@_register_job("stream", "stream", "--source", "--raw", "--batch-bytes", "--compact")
def _run_stream(warehouse: Warehouse, args: Namespace) -> None:
    """process all input that has landed since the stream last ran"""
    landing_table, run_job = STREAMS[args.stream]
    if args.raw and landing_table is not LINES:
        raise SystemExit("only the streams of JSON lines can read raw files")
    read_stream = files.stream_line_files if args.raw else landing_table.stream_path
    run_job(read_stream(warehouse.spark, args.source, args.batch_bytes), warehouse)
    if args.compact and args.stream in STREAM_COMPACTIONS:
        STREAM_COMPACTIONS[args.stream](warehouse)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, each taking the common warehouse options plus its own."""
    parser = argparse.ArgumentParser(
        prog="cupel", description="Jobs for the application report."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, (job, options) in _JOBS.items():
        command = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job)
        command.add_argument(
            "--catalog",
            default=SESSION_CATALOG,
            required=job is _refresh_trips,
            help="the schema's catalog",
        )
        command.add_argument(
            "--schema", required=True, help="schema that holds the tables"
        )
        command.add_argument(
            "--location",
            help="folder of the schema, if the catalog does not know it yet",
        )
        command.add_argument(
            "--table",
            action="append",
            default=[],
            metavar="ROLE=NAME",
            help="name a role's table",
        )
        command.add_argument(
            "--format",
            default="parquet",
            help=f"format to write: {', '.join(FILE_FORMATS)}",
        )
        for option in options:
            command.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and show the first rows of the result if it is a DataFrame."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("cupel").setLevel(logging.INFO)
    warehouse = Warehouse(
        build_session(),
        args.schema,
        catalog=args.catalog,
        location=args.location,
        table_format=args.format,
        table_names=dict(override.split("=", 1) for override in args.table),
    )
    result = args.job(warehouse, args)
    if isinstance(result, DataFrame):
        result.show()


def _read_landed_input(
    landing_table: LandingTable, warehouse: Warehouse, args: Namespace
) -> DataFrame:
    if not getattr(args, "raw", False):
        return landing_table.read_path(warehouse.spark, args.source)
    if landing_table not in _RAW_READERS:
        raise SystemExit(f"{landing_table.name} cannot be read from raw files")
    return _RAW_READERS[landing_table](warehouse.spark, args.source)


def _get_target_warehouse(source: Warehouse, args: Namespace) -> Warehouse:
    return Warehouse(
        source.spark,
        args.to_schema,
        catalog=args.to_catalog,
        location=args.to_location,
        table_format=args.format,
    )


def _get_optional_args(
    option: str, value: object, choice: str, supported_choices: Sequence[str]
) -> list:
    """Return ``[value]``, or ``[]`` if the option is unset. Exit if it is set for a choice that does not support it."""
    if value is not None and choice not in supported_choices:
        raise SystemExit(f"{option} applies only to {', '.join(supported_choices)}")
    return [] if value is None else [value]
