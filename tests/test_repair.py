"""Repairs of quarantined values. The damaged values are made up for the tests."""

import json
import re
from contextlib import suppress
from datetime import datetime, timedelta

from cupel.plans import gold, repair, silver
from cupel.schemas import BRONZE, SILVER, SILVER_COLUMNS, TIME_FIELDS
from cupel.sources.landing import RECORDS
from tests.support import (
    assert_same_rows,
    evaluate,
    make_landing_df,
    make_record,
    run_sql,
    tuples,
)


def try_parse_json(text):
    with suppress(ValueError):
        return json.loads(text)


def plain_closed(text):
    candidates = [text[: comma.start()] + "}" for comma in re.finditer(",", text)]
    return next(
        (
            candidate
            for candidate in reversed(candidates)
            if isinstance(try_parse_json(candidate), dict)
        ),
        None,
    )


def reference_repair(field, reason, text):
    if field in TIME_FIELDS:
        with suppress(ValueError):
            if re.fullmatch(r" *\d\d/\d\d/\d{4} *", text, re.ASCII):
                return "day_first", datetime.strptime(text.strip(), "%d/%m/%Y")
        if re.fullmatch(r" *\d{10} *", text, re.ASCII):
            return "epoch", datetime(1970, 1, 1) + timedelta(seconds=int(text))
    elif reason == "invalid_json" and plain_closed(text):
        return "closed", None
    elif isinstance(try_parse_json(text), list) and list(
        map(type, try_parse_json(text))
    ) == [dict]:
        return "unwrapped", None
    return "none", None


def test_truncated_json_repair_matches_brute_force_for_every_prefix(spark):
    full_text = ' {"a": "x, \\"y\\", 🙂\\\\", "b": [1, {"c": 2, "d": 3}], "e": {"f": 1, "g": ","}, "h": nul, "i": 1}'
    texts = [
        *(full_text[:length] for length in range(len(full_text) + 1)),
        "{,",
        '{"a": 1, "b": "' + "x, " * 50_000,
    ]
    assert evaluate(spark, repair.closed, texts) == [
        *map(plain_closed, texts[:-1]),
        '{"a": 1}',
    ]


def test_quarantine_repair_matches_brute_force(spark, awkward):
    quarantined = tuples(run_sql(awkward, "{{silver_quarantine}}"))
    expected = [
        (seq, field, *reference_repair(field, *error_details))
        for seq, field, *error_details in quarantined
    ]
    actual_df = repair.quarantine_repair(spark, awkward).select(
        "seq", "field_name", "repair", "recovered_time"
    )
    assert_same_rows(actual_df, expected)


def test_repair_deduplicates_on_recovered_name_and_is_idempotent(
    spark, warehouse, tmp_path
):
    records = [
        make_record(
            1,
            application_details='{"application_name": " App ", "use_case": "cut, of',
            created_on=" 02/01/2024",
        ),
        make_record(2, updated_on="30/02/2024"),
        make_record(
            3, email="other", org='[{"org_name": "Org"}]', updated_on="1704164645"
        ),
        make_record(4, email="other", org="[{}, {}]"),
    ]
    make_landing_df(spark, RECORDS, records).write.parquet(RECORDS.path_in(tmp_path))
    assert tuples(repair.quarantine_repair(spark, str(tmp_path))) == [
        (1, "application_details", "closed", "App", None, True),
        (1, "created_on", "day_first", None, datetime(2024, 1, 2), True),
        (2, "updated_on", "none", None, None, False),
        (3, "org", "unwrapped", "Org", None, True),
        (3, "updated_on", "epoch", None, datetime(2024, 1, 2, 3, 4, 5), True),
        (4, "org", "none", None, None, False),
    ]

    bronze_rows = tuples(
        warehouse.store(BRONZE, make_landing_df(spark, RECORDS, records))
    )
    silver.run_silver(warehouse, quarantine=True)
    for _ in range(2):
        repair.repair_quarantine(warehouse)
        assert tuples(gold.BY_ORGANIZATION.read(warehouse)) == [
            ("Org", 1, 1, 0),
            (None, 1, 1, 0),
        ]
        assert tuples(warehouse.read(silver.VALUE_QUARANTINE).select("seq")) == [
            (2,),
            (4,),
        ]
    assert (tuples(warehouse.read(BRONZE)), tuple(warehouse.read(SILVER).columns)) == (
        bronze_rows,
        SILVER_COLUMNS,
    )
