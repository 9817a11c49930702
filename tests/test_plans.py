"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from cupel.plans import bronze, gold, silver
from cupel.reports import duplicates, organizations, trends, usage, users, zones
from cupel.schemas import SILVER
from cupel.sources.landing import RECORDS, RESPONSES, TRIPS, repartition_for_parsing
from tests.support import get_physical_plan


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def applications(spark, folder):
    return silver.build_silver_warehouse(spark, folder).read(SILVER)


def get_scanned_columns(df):
    [schema] = re.findall(
        r"ReadSchema: struct<(.*)>", get_physical_plan(df, "formatted")
    )
    return set(re.findall(r"(\w+):", schema))


def get_plan_before_first_shuffle(df):
    return get_physical_plan(df).rpartition("Exchange")[2]


def test_bronze_needs_no_shuffle(spark, folder):
    responses_df = RESPONSES.read(spark, folder)
    assert "Exchange" not in get_physical_plan(
        bronze.response_records(responses_df)
    ) + get_physical_plan(bronze.classify_responses(responses_df))


def test_silver_parses_json_once_and_partially_deduplicates_before_single_shuffle(
    spark, folder
):
    silver_df = silver.read_applications(spark, folder)
    assert get_physical_plan(silver_df).count("Exchange") == 1
    assert re.search(
        "WindowGroupLimit.*Partial", get_plan_before_first_shuffle(silver_df)
    )
    from_json_inputs = re.findall(
        r"from_json\(.*?, (org|application_details|concat)[#(]",
        get_physical_plan(silver_df, "formatted"),
    )
    # The "concat" input is a second parse of the boolean flags, which only a few rows need.
    assert sorted(from_json_inputs) == ["application_details", "concat", "org"]


def test_report_prunes_unused_json_column(spark, folder):
    scanned_columns = get_scanned_columns(users.email_variants(spark, folder))
    assert scanned_columns == {"seq", "api_key_name", "email", "application_details"}


@pytest.mark.parametrize("summary", gold.SUMMARIES, ids=lambda summary: summary.table)
def test_summary_scans_only_input_columns(applications, summary):
    assert get_scanned_columns(summary.build(applications)) == set(summary.inputs())


def test_null_date_filter_is_pushed_down(applications):
    assert "PushedFilters: [IsNotNull(created_on)]" in get_physical_plan(
        gold.BY_DAY.build(applications)
    )


@pytest.mark.parametrize(
    "build",
    [
        gold.BY_ORGANIZATION.build,
        organizations.build_master_records,
        organizations.rank_within_states,
        trends.extend_daily_trend,
        trends.find_volume_spikes,
        usage.build_cube,
        users.measure_retention,
    ],
)
def test_silver_report_aggregates_before_shuffle_and_has_no_joins(applications, build):
    report_df = build(applications)
    assert "Aggregate" in get_plan_before_first_shuffle(report_df)
    assert not re.search("Join|Cartesian|Python", get_physical_plan(report_df))


@pytest.mark.parametrize(
    ("table", "build"),
    [
        (RECORDS, duplicates.pick_latest_versions),
        (RECORDS, duplicates.find_conflicts),
        (TRIPS, zones.measure_flows),
    ],
)
def test_landing_report_aggregates_before_single_shuffle(spark, folder, table, build):
    report_df = build(table.read(spark, folder))
    assert get_physical_plan(report_df).count(
        "Exchange"
    ) == 1 and "Aggregate" in get_plan_before_first_shuffle(report_df)


def test_cube_expands_cell_counts_rather_than_members_into_grouping_sets(applications):
    plan = get_physical_plan(usage.build_cube(applications))
    grouping_keys = [
        set(re.findall(r"(\w+)#", key_text))
        for key_text in re.findall(r"Aggregate\(keys?=\[(.*?)]", plan)
    ]
    assert grouping_keys and not any(
        {"member", "rolled_up"} <= keys for keys in grouping_keys
    )
    assert plan.count("Sort [") == 3


def test_top_organizations_avoids_global_sort(applications):
    plan = get_physical_plan(organizations.rank_organizations(applications))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_repartitions_only_when_input_has_fewer_files_than_cores(spark, tmp_path):
    num_cores = spark.sparkContext.defaultParallelism
    for num_files in {1, num_cores}:
        path = str(tmp_path / str(num_files))
        spark.range(0, 50_000, 1, num_files).withColumn(
            "text", F.sha2(F.col("id").cast("string"), 256)
        ).write.parquet(path)
        assert (
            "Exchange"
            in get_physical_plan(
                repartition_for_parsing(spark.read.parquet(path), "id")
            )
        ) == (num_files < num_cores)
