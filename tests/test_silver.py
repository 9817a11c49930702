"""Flattening, cleaning and deduplication. The damaged values are made up for the tests."""

import pytest

from cupel.errors import MissingColumnError
from cupel.operators.nesting import nested_to_json
from cupel.plans import export, silver
from cupel.plans.bronze import load_lines
from cupel.schemas import (
    APPLICATION_FIELDS,
    BRONZE,
    LOAD_TIME,
    ORG_FIELDS,
    SILVER,
    SILVER_COLUMNS,
    TIME_FIELDS,
)
from cupel.sources.files import read_line_files
from cupel.sources.landing import RECORDS
from tests.support import assert_same_rows, make_landing_df, make_record, tuples

ORG_CASES = {
    '{"pincode": 302007, "org_address": {"b": 1, "a": [ true ]}}': (
        "302007",
        '{"b":1,"a":[true]}',
        None,
    ),
    '{"pincode": "1", "pincode": "2", "Pincode": "3", "org_address": " \\u0939 "}': (
        "2",
        " ह ",
        None,
    ),
    '{"is_startup": "true", "pincode": "1"}': ("1", None, None),
    '{"is_startup": {"a": [1]}, "pincode": "1"}': ("1", None, None),
    '{"is_startup": {"a": 1, "a": 2}, "pincode": "1"}': ("1", None, None),
    '{"is_startup": "tru\\u0065", "pincode": "1"}': ("1", None, None),
    '{"is_startup": false, "pincode": "false"}': ("false", None, False),
    '{"is_startup": true, "is_startup": "true"}': (None, None, None),
    '{"is_startup": 1, "is_startup": false}': (None, None, False),
    '[{"pincode": "1"}]': (None, None, None),
    '{"pincode": "1", "org_address": [1,,]}': (None, None, None),
    '{"pincode": "1", "is_startup": tr': (None, None, None),
    "": (None, None, None),
    None: (None, None, None),
}


def test_flatten_preserves_source_values(spark):
    records_df = make_landing_df(
        spark, RECORDS, [make_record(seq, org=org) for seq, org in enumerate(ORG_CASES)]
    )
    flattened_df = silver.flatten(
        records_df, ["seq", "pincode", "org_address", "is_startup"]
    )
    assert_same_rows(
        flattened_df, [(seq, *fields) for seq, fields in enumerate(ORG_CASES.values())]
    )


def test_deduplication_keeps_lowest_seq_regardless_of_partitioning(spark):
    rows = [
        make_record(5, email="a", city="later"),
        make_record(2, email=" a ", application_name="App ", city=" first "),
        make_record(3, email="A"),
        make_record(4, email="a\t"),
        make_record(7, email=None, city="later"),
        make_record(6, email=None),
        make_record(8, email=" "),
    ]
    expected = [
        (2, "a", " first "),
        (3, "A", None),
        (4, "a\t", None),
        (6, None, None),
        (8, "", None),
    ]
    for num_partitions in (1, 7):
        records_df = make_landing_df(spark, RECORDS, rows).repartition(num_partitions)
        assert (
            tuples(silver.to_applications(records_df, ["seq", "email", "city"]))
            == expected
        )


def test_deduplicates_records_without_seq_column(spark):
    records_df = make_landing_df(
        spark, RECORDS, [make_record(1), make_record(2), make_record(3, email="b")]
    ).drop("seq")
    assert silver.to_applications(records_df).count() == 2


def test_strict_times_rejects_invalid_timestamps_but_allows_null(spark):
    records_df = make_landing_df(
        spark,
        RECORDS,
        [make_record(1, created_on=None), make_record(2, created_on="30/02/2024")],
    )
    assert (
        len(
            silver.clean_records(
                records_df.filter("seq = 1"), TIME_FIELDS, strict_times=True
            ).collect()
        )
        == 1
    )
    with pytest.raises(
        Exception, match="created_on is not a readable time: '30/02/2024'"
    ):
        silver.clean_records(records_df, TIME_FIELDS, strict_times=True).collect()


def test_run_silver_reports_missing_bronze_columns(spark, warehouse):
    warehouse.replace(
        BRONZE,
        make_landing_df(spark, RECORDS, [make_record(1)]).drop("org", "plugin_details"),
    )
    with pytest.raises(MissingColumnError, match="org, plugin_details"):
        silver.run_silver(warehouse)


def test_run_silver_overwrites_schema_and_keeps_records_with_quarantined_values(
    spark, warehouse
):
    warehouse.replace(SILVER, spark.range(5))
    records_df = make_landing_df(
        spark,
        RECORDS,
        [
            make_record(1, org="[]", created_on="N/A"),
            make_record(2, email="b", state="inner"),
        ],
    )
    warehouse.replace(BRONZE, records_df.selectExpr("*", "'outer' AS state"))
    assert silver.run_silver(warehouse, quarantine=True).row_count == 2
    assert tuple(warehouse.read(SILVER).columns) == SILVER_COLUMNS
    assert tuples(warehouse.read(SILVER).select("state")) == [("inner",), (None,)]
    assert tuples(warehouse.read(silver.VALUE_QUARANTINE)) == [
        (1, "created_on", "bad_timestamp", "N/A"),
        (1, "org", "not_an_object", "[]"),
    ]


def test_run_silver_preserves_bucketing_of_merged_table(spark, warehouse):
    records_df = warehouse.store(
        BRONZE, make_landing_df(spark, RECORDS, [make_record(1)])
    )
    silver.application_table(warehouse, buckets=3).replace(
        silver.to_applications(records_df)
    )
    silver.run_silver(warehouse)
    assert (
        tuple(warehouse.read(SILVER).columns),
        warehouse.layout_of(SILVER).buckets,
    ) == (SILVER_COLUMNS, 3)


def test_flattened_export_matches_silver(spark, awkward):
    columns = ["api_key_name", "email", *APPLICATION_FIELDS, *ORG_FIELDS, *TIME_FIELDS]
    exported_df = export.nested_report_export(spark, awkward)
    assert_same_rows(
        silver.flatten(exported_df, columns),
        silver.read_applications(spark, awkward, *columns),
    )


def test_exported_report_round_trips_through_bronze(spark, warehouse, awkward):
    applications_df = silver.read_applications(spark, awkward)
    export.export_report(applications_df.limit(3), warehouse)
    load_lines(
        read_line_files(spark, export.export_report(applications_df, warehouse).folder),
        warehouse,
    )
    assert_same_rows(
        silver.to_applications(warehouse.read(BRONZE)).drop(LOAD_TIME),
        applications_df.drop(LOAD_TIME),
    )


def test_serializes_nested_columns_to_json(spark):
    df = spark.sql(
        "SELECT 1 AS n, 'x' AS s, array(1, 2) AS a, map('k', true) AS m, struct('v' AS f, NULL AS g) AS o"
    )
    assert tuples(nested_to_json(df)) == [
        (1, "x", "[1,2]", '{"k":true}', '{"f":"v","g":null}')
    ]
