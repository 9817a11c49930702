"""Landing tables with awkward rows. All of them, the damaged ones too, are made up for the tests.

Values come from small pools, so that keys collide, times tie and groups overlap.
"""

import json
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

KEY_NAMES = [None, "", " ", "k", " k ", "K", "k\t"]
EMAILS = [
    None,
    "",
    "a@x.test",
    " a@x.test",
    "A@x.test",
    "a@x.test\n",
    " a@x.test",
    "\t",
    "É@x.test",
    "é@x.test",
]
EMAILS += ["Acme", *(f"user{number}@x.test" for number in range(12))]
ORG_NAMES = [
    None,
    "",
    " ",
    "Acme",
    " Acme ",
    "ACME",
    "Acne",
    "Acmee\t",
    "Ac",
    "A",
    "B",
    "Café",
    "Café",
]
ORG_NAMES += ["🙂", "🙂🙂", "￮", "NA", 7, "x" * 90, "x" * 45 + "y" + "x" * 45]
CATEGORIES = [None, "", "One", "one", "One ", "Two", "🙂", "￮", ["One", "Two"]]
FLAGS = [None, True, True, False, "true", 1, [True], {}]
TIMES = [
    None,
    "",
    "N/A",
    "2024-02-30",
    "0000-00-00 00:00:00",
    "1709634672",
    "05/03/2024",
    "1970-01-01T00:00:00+05:30",
]
TIMES += ["2024-03-10 02:30:00", "2024-11-03T01:30:00.5Z", " 2024-12-31 "]
TIMES += [
    "2024-12-31T18:30:00Z",
    "2024-12-31 18:29:59",
    "1582-10-10",
    "2262-04-12 10:11:12.123456789",
]
TIMES += [
    "2025-01-29",
    "2025-01-30",
    "2025-06-02 10:00:00",
    "2025-06-02 10:30:00",
    "2025-06-02 11:00:00.000001",
]
TIMES += [
    "2025-06-02T15:30:00+05:30",
    "2025-06-30 06:00:00",
    "2025-06-30 05:59:59.999999",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "plain",
    "7",
    "null",
    '"text"',
    "[]",
    '[{"org_name": "Acme"}]',
]
EDGE_CASE_TEXTS += ['{"org_name": "Ac', "{} x"]
EDGE_CASE_TEXTS += [
    '{"is_startup": {"a": 1, "a": 2}, "org_name": "A", "org_name": "B", "damaged": true}'
]
HACKATHONS = [
    None,
    None,
    "",
    "[]",
    "{}",
    '{"name": ""}',
    '{"name": 5}',
    '{"name": "Jam"}',
    '{"name": "Fest"}',
]
HACKATHONS += ['[{"name": "Jam"}]', '{"name": "Jam", "name": null}', '{"name": " "}']
PLUGINS = [
    None,
    "none",
    "[]",
    '{"name": "p", "enabled": true}',
    '[{"name": "p"}, {"name": "p", "enabled": true}]',
]
PLUGINS += [
    '[1, null, "{\\"name\\": \\"q\\"}", [{"name": "q"}], {"name": 5}, {"name": "r", "enabled": "true"}]'
]
PLUGINS += [
    '[{"name": "p"}',
    ' [{"name": ""}, {"name": "P", "enabled": false}]',
    '{"name": "p"}, {"name": "q"}',
]
PLUGINS += ['[{"name": "q", "name": "p", "enabled": {"a": 1, "a": 2}}]']
BODIES = [
    None,
    "",
    " ",
    "[",
    "[] []",
    "[ ]",
    "{}",
    '""',
    "null",
    "false",
    "0",
    "-0.0",
    "0e3",
]
BODIES += ["true", "1", '"0"', '" "']
BODIES += ["[{}]", "[{}] x", "[{}, null]", '[{}, ""]', "[{}, []]", "[[{}]]", '["{}"]']
BODIES += ['{"email": "a"}', "[{'a': 1}]"]
BODIES += [
    '\n[ {"email": "a", "email": null, "org": "{\\"a\\": 1}", "api_key_name": 12345678901234567890123} ]\n'
]
LINES = [
    None,
    "",
    " \t\r\n",
    " ",
    "{}",
    " {} \n",
    "{}{}",
    "[{}]",
    "null",
    '{"a": 1',
    '{"": 0, "a.b": "1"}',
]
LINES += [
    '{"email": 1, "email": "1", "\\u0045mail": 1.0, "n": 1e2, "o": {"k": "\\"", "k": []}, "t": "true"}'
]
AMOUNTS = [None, 0.0, -2.5, 0.1, 7.25, 7.25, 30.0]


def write_edge_case_tables(source_dir, target_dir):
    """Copy the landing tables from ``source_dir`` to ``target_dir``, adding edge-case rows."""
    choice = random.Random(5).choice
    load_time = datetime(2025, 7, 1, 6)
    timestamps = [
        load_time,
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 11, 2, 1, 59),
        datetime(1969, 12, 31, 23, 1),
    ]
    pull_dates = [date(2025, 6, day) for day in (23, 24, 25, 27, 28, 29, 30)]
    rows_by_table = {
        "report_records": [
            _serialize_nested_fields(_random_record(choice))
            | {"_ingestion_timestamp": load_time}
            for _ in range(600)
        ],
        "report_updates": [
            _serialize_nested_fields(_random_record(choice))
            | {"_ingestion_timestamp": choice(timestamps)}
            for _ in range(300)
        ],
        "report_snapshots": [
            *(
                _serialize_nested_fields(_random_record(choice))
                | {"pull_date": choice(pull_dates), "api_key_name": None}
                for _ in range(400)
            ),
            {"pull_date": date(2025, 6, 20), "email": "undated@x.test"},
        ],
        "report_responses": [
            {"fetched_at": load_time, "status_code": status, "body": body}
            for body in [
                *BODIES,
                *(
                    json.dumps([_random_record(choice) for _ in range(40)], indent=i)
                    for i in (None, 1)
                ),
            ]
            for status in (200, choice([None, 302, 399, 400, 599, 600]))
        ],
        "report_lines": [
            {
                "landed_at": load_time
                + timedelta(days=choice([-3, 2, 20]) + (text in LINES)),
                "line_text": text,
            }
            for text in [
                *LINES,
                *(json.dumps(_random_record(choice)) for _ in range(200)),
            ]
        ],
        "landed_files": [
            {"file_name": name, "body": body}
            for name in ("a.csv", "b.Json", "csv", "c.json.gz")
            for body in (
                "",
                "email",
                'email,x\r\n\r\n"a\n,""b",1,2\n""\n,\n \n',
                "[]",
                "[1]",
                '[{"email": ""}, {}]',
            )
        ],
        "erasure_requests": [
            {"email": email, "requested_at": load_time}
            for email in (None, "\t", "A@X.test", "É@x.test", "%")
        ],
        "taxi_trips": [
            *(_random_trip(choice, [None, *timestamps]) for _ in range(200)),
            *(
                {"pickup_zip": 9, "fare_amount": float(fare), "trip_distance": 1.0}
                for fare in ("nan", "inf", "1")
            ),
        ],
    }
    for name, rows in rows_by_table.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        if name != "taxi_trips":
            row_ids = random.Random(name).sample(range(10**6, 2 * 10**6), len(rows))
            rows = [
                row | {table.column_names[0]: row_id}
                for row, row_id in zip(rows, row_ids, strict=True)
            ]
        pq.write_table(
            pa.concat_tables([pa.Table.from_pylist(rows, table.schema), table]),
            target_dir / f"{name}.parquet",
        )


def _random_record(choice):
    org = {
        "org_name": choice(ORG_NAMES),
        "org_type": choice(CATEGORIES),
        "state": choice(CATEGORIES),
        "city": choice(CATEGORIES[:4]),
        "org_address": choice(
            [{"street": 'The "Long" Road', "floor": 1}, "line\nbreak \\ é", None]
        ),
        "pincode": choice([302007, "007", None]),
        "gst": choice(
            [
                None,
                "",
                "NA",
                "ZZ000000000000A",
                " zz000000000000a ",
                "ZZ00000000000B",
                *[None] * 30,
            ]
        ),
        "org_website": choice(
            [None, "", "NA", "a.test", " A.TEST", "b.test", *[None] * 60]
        ),
        "is_startup": choice(FLAGS),
        "is_dpiit_certified": choice(FLAGS),
        "is_interested_in_api_integration": choice(FLAGS),
        "State": "ignored",
    }
    details = {
        "application_name": choice([None, "", "App", " App", "app"]),
        "service_domain": choice(CATEGORIES),
        "usage_channel": choice(CATEGORIES),
        "use_case": choice(
            [None, "", "NA", "...", "Translate lessons", "शब्द " * 3000]
        ),
    }
    return {
        "api_key_name": choice(KEY_NAMES),
        "email": choice(EMAILS),
        "org": choice([org] * 5 + [choice(EDGE_CASE_TEXTS)]),
        "application_details": choice([details] * 5 + [choice(EDGE_CASE_TEXTS)]),
        "created_on": choice(TIMES),
        "updated_on": choice(TIMES),
        "hackathon_details": choice(HACKATHONS),
        "plugin_details": choice(PLUGINS),
    }


def _serialize_nested_fields(record):
    return {
        name: json.dumps(value) if isinstance(value, dict) else value
        for name, value in record.items()
    }


def _random_trip(choice, timestamps):
    return {
        "pickup_time": choice(timestamps),
        "dropoff_time": choice(timestamps),
        "trip_distance": choice(AMOUNTS),
        "fare_amount": choice(AMOUNTS),
        "pickup_zip": choice([None, 1, 2, -3]),
        "dropoff_zip": choice([None, 1, 4]),
    }
