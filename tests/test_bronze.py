"""Loading responses and lines. The damaged bodies and lines are made up for the tests."""

import json
import os
from datetime import date, datetime

import pytest

from cupel.equivalent_sql import load_equivalent_sql
from cupel.errors import EmptySourceError, InvalidInputError, SchemaChangeError
from cupel.plans import bronze, daily, schema_drift, silver
from cupel.schemas import BRONZE, LOAD_TIME, REPORT_FIELDS, SILVER
from cupel.sources.files import read_line_files, read_response_files
from cupel.sources.landing import LINES, RESPONSES
from tests.support import (
    LOADED_AT,
    assert_matches_sql,
    assert_same_rows,
    make_landing_df,
    run_sql,
    tuples,
)

VALID_BODY = '[{"email": "a"}, {"email": "b"}]'


def make_responses(spark, *responses):
    rows = [
        {
            "response_id": response_id,
            "fetched_at": LOADED_AT,
            "status_code": status,
            "body": body,
        }
        for response_id, (status, body) in enumerate(responses)
    ]
    return make_landing_df(spark, RESPONSES, rows)


def make_lines(spark, *texts_by_day):
    rows = [
        {
            "line_id": 100 * day + i,
            "landed_at": datetime(2025, 7, day, 23, 59),
            "line_text": text,
        }
        for day, texts in enumerate(texts_by_day, start=1)
        for i, text in enumerate(texts)
    ]
    return make_landing_df(spark, LINES, rows)


def read_bronze_emails(warehouse):
    return [email for (email,) in tuples(warehouse.read(BRONZE).select("email"))]


def test_ingests_all_accepted_records_with_single_load_time(spark, awkward):
    bronze_df = bronze.bronze_ingest(spark, awkward)
    assert_matches_sql(
        bronze_df.drop(LOAD_TIME), awkward, load_equivalent_sql("response_records")
    )
    [(load_time,)] = set(tuples(bronze_df.select(LOAD_TIME)))
    assert load_time is not None


def test_rejected_responses_are_quarantined_with_reason(spark, warehouse):
    responses_df = make_responses(
        spark,
        (200, VALID_BODY),
        (503, VALID_BODY),
        (None, None),
        (200, VALID_BODY[:-1]),
        (200, "[]"),
        (200, "[{}, 1]"),
    )
    assert bronze.load_responses(responses_df, warehouse).row_count == 2
    assert tuples(
        warehouse.read(bronze.RESPONSE_QUARANTINE).select(
            "response_id", "verdict", "body"
        )
    ) == [
        (1, "http_error", VALID_BODY),
        (2, "no_response", None),
        (3, "invalid_json", VALID_BODY[:-1]),
        (4, "empty", "[]"),
        (5, "not_records", "[{}, 1]"),
    ]


def test_failed_load_leaves_bronze_unchanged(spark, warehouse):
    bronze.load_responses(make_responses(spark, (200, VALID_BODY)), warehouse)
    with pytest.raises(EmptySourceError):
        bronze.load_responses(
            make_responses(spark, (200, "[]"), (500, VALID_BODY)), warehouse
        )
    with pytest.raises(InvalidInputError, match="invalid_json"):
        bronze.load_responses(
            make_responses(spark, (200, '[{"email": "c"}]'), (200, "[")),
            warehouse,
            quarantine=False,
        )
    with pytest.raises(SchemaChangeError):
        bronze.store_bronze(
            warehouse, warehouse.read(BRONZE).withColumnRenamed("org", "organization")
        )
    assert read_bronze_emails(warehouse) == ["a", "b"]


def test_loads_multiline_json_array_files(spark, warehouse, tmp_path):
    (tmp_path / "one.json").write_text(
        json.dumps([{"email": "a", "org": {"city": "X"}}, {"org": 5}], indent=2)
    )
    (tmp_path / "two.json").write_text("﻿" + VALID_BODY)
    (tmp_path / "cut.json").write_text(VALID_BODY[:-3])
    bronze.load_responses(read_response_files(spark, str(tmp_path)), warehouse)
    assert tuples(warehouse.read(BRONZE).select("email", "org")) == tuples(
        [("a", '{"city":"X"}'), (None, "5"), ("a", None), ("b", None)]
    )
    assert (
        warehouse.read(bronze.RESPONSE_QUARANTINE)
        .first()
        .source_file.endswith("cut.json")
    )


def test_loads_valid_lines_and_quarantines_corrupt_lines(spark, warehouse, tmp_path):
    (tmp_path / "export.jsonl").write_text(
        '{"email": "a"}\n\n{"email": "a"}\r\n[{"email": "b"}]\n{"email": 7}\n{"em'
    )
    lines_df = read_line_files(spark, str(tmp_path))
    bronze.load_lines(lines_df, warehouse)
    assert tuples(warehouse.read(bronze.LINE_QUARANTINE).select("corrupt_text")) == [
        ('[{"email": "b"}]',),
        ('{"em',),
    ]
    with pytest.raises(InvalidInputError):
        bronze.load_lines(lines_df, warehouse, quarantine=False)
    with pytest.raises(EmptySourceError):
        bronze.load_lines(make_lines(spark, ["", "7"]), warehouse)
    assert read_bronze_emails(warehouse) == ["7", "a", "a"]


def test_schema_check_retains_latest_day_without_new_fields(spark, warehouse):
    days = (
        ['{"email": "a"}'],
        ['{"email": "b"}', "{}", "broken"],
        ['{"email": "c"}', '{"Email": null}'],
    )
    report_df = schema_drift.load_days_with_schema_check(
        make_lines(spark, *days), warehouse
    )
    assert tuples(report_df.drop("absent_fields")) == [
        (date(2025, 7, 1), 1, "", True, 1),
        (date(2025, 7, 2), 2, "", True, 2),
        (date(2025, 7, 3), 2, "Email", False, 2),
    ]
    columns = warehouse.read(BRONZE).columns
    rejected = schema_drift.load_days_with_schema_check(
        make_lines(spark, ['{"line_id": 1}']), warehouse
    ).first()
    assert (rejected.accepted, rejected.table_rows) == (False, 2)
    assert (read_bronze_emails(warehouse), warehouse.read(BRONZE).columns) == (
        ["b", None],
        columns,
    )


def test_schema_check_initializes_empty_table_and_writes_each_accepted_day(
    spark, warehouse, monkeypatch
):
    assert (
        schema_drift.load_days_with_schema_check(
            make_lines(spark, ['{"phone": 1}']), warehouse
        )
        .first()
        .table_rows
        == 0
    )
    assert bronze.get_stored_fields(warehouse) == list(REPORT_FIELDS)
    write_results = []
    monkeypatch.setattr(
        schema_drift,
        "store_bronze",
        lambda *args: write_results.append(bronze.store_bronze(*args)),
    )
    schema_drift.load_days_with_schema_check(
        make_lines(spark, ["{}"] * 3, ['{"phone": 1}'], ["{}"], ["{}"] * 2), warehouse
    )
    assert [result.row_count for result in write_results] == [3, 1, 2]


def test_response_ids_follow_arrival_order_so_redelivery_keeps_first_record(
    spark, tmp_path
):
    for name, landed_at, state in [
        ("z 1.json", 1, "first"),
        ("b.json", 2, "second"),
        ("c.json", 2, "second"),
    ]:
        (tmp_path / name).write_text(
            json.dumps([{"email": "a", "org": {"state": state}}])
        )
        os.utime(tmp_path / name, (landed_at, landed_at))
        responses_df = read_response_files(spark, str(tmp_path))
        assert tuples(
            silver.to_applications(bronze.response_records(responses_df), ["state"])
        ) == [("first",)]
    assert [
        (response_id, path[-6:])
        for response_id, path in tuples(
            responses_df.select("response_id", "source_file")
        )
    ] == [
        (1, "1.json"),
        (2, "b.json"),
        (3, "c.json"),
    ]


@pytest.mark.parametrize("split_bytes", [64, 2**27])
def test_duplicate_lines_get_sequential_ids_regardless_of_split_size(
    spark, tmp_path, split_bytes
):
    texts = [f'{{"email": "{i % 7}"}}' for i in range(60)]
    for name, landed_at, file_lines in [
        ("b.jsonl", 1, texts[:45]),
        ("a.jsonl", 2, texts[45:]),
    ]:
        (tmp_path / name).write_text("\n".join(file_lines))
        os.utime(tmp_path / name, (landed_at, landed_at))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    lines_df = read_line_files(session, str(tmp_path)).select("line_id", "line_text")
    assert sorted(lines_df.collect()) == list(enumerate(texts))


def test_new_field_policies_handle_arbitrary_field_names(spark, warehouse):
    new_fields = {
        "Email": "b",
        "phone": 1,
        "state": "outer",
        "seq": -1,
        "response_id": None,
    }
    new_fields |= {"a`.b 🙂": [1], "field_x": 2, "": 3}
    drifted_df = make_responses(
        spark,
        (
            200,
            json.dumps(
                [{"email": "a"}, {"email": "a", "org": {"state": "S"}} | new_fields]
            ),
        ),
    )
    bronze.load_responses(drifted_df, warehouse)
    assert tuples(warehouse.read(bronze.NEW_FIELDS)) == tuples(
        [(name, 1) for name in new_fields]
    )
    rows_before = tuples(warehouse.read(BRONZE))
    with pytest.raises(SchemaChangeError, match="Email.*phone"):
        bronze.load_responses(
            drifted_df, warehouse, new_fields=bronze.NewFieldPolicy.REFUSE
        )
    assert tuples(warehouse.read(BRONZE)) == rows_before

    bronze.load_responses(drifted_df, warehouse, new_fields=bronze.NewFieldPolicy.ALLOW)
    new_columns_df = (
        warehouse.read(BRONZE)
        .filter("record_position = 1")
        .select(*map(bronze.column_of, new_fields))
    )
    assert tuples(new_columns_df) == [("b", "1", "outer", "-1", None, "[1]", "2", "3")]
    silver.run_silver(warehouse)
    assert tuples(warehouse.read(SILVER).select("email", "state")) == [("a", None)]
    for responses_df in (make_responses(spark, (200, VALID_BODY)), drifted_df):
        bronze.load_responses(
            responses_df, warehouse, new_fields=bronze.NewFieldPolicy.REFUSE
        )
    assert set(bronze.get_stored_fields(warehouse)) == {*REPORT_FIELDS, *new_fields}


def test_daily_job_field_counts_match_python_json_parser(spark, awkward):
    accepted_sql = "SELECT body FROM report_responses JOIN ({{response_verdicts}}) USING (response_id)"
    accepted_sql += " WHERE verdict = 'accepted'"
    records = [
        record
        for (body,) in tuples(run_sql(awkward, accepted_sql))
        for record in json.loads(body)
    ]
    summaries = tuples(run_sql(awkward, "{{daily_report_job}}"))
    layer_counts = sum(
        total for summary, _, total, *_ in summaries if summary == "state_summary"
    ), len(summaries)
    expected = []
    for name in set(REPORT_FIELDS).union(*records):
        is_new = name not in REPORT_FIELDS
        present_count = sum(name in record for record in records)
        non_null_count = sum(record.get(name) is not None for record in records)
        expected.append(
            (
                1,
                name,
                is_new,
                present_count,
                "refused",
                None if is_new else non_null_count,
                *layer_counts,
            )
        )
        expected.append(
            (2, name, is_new, present_count, "loaded", non_null_count, *layer_counts)
        )
    assert_same_rows(daily.daily_job_new_fields(spark, awkward), expected)


def test_zero_byte_file_is_quarantined(spark, warehouse, tmp_path):
    (tmp_path / "good 1%.json").write_text(VALID_BODY)
    (tmp_path / "nothing.json").touch()
    assert (
        bronze.load_responses(
            read_response_files(spark, str(tmp_path)), warehouse
        ).row_count
        == 2
    )
    [rejected] = warehouse.read(bronze.RESPONSE_QUARANTINE).collect()
    assert (rejected.response_id, rejected.verdict, rejected.source_file[-12:]) == (
        2,
        "invalid_json",
        "nothing.json",
    )
