"""Test CSV and JSON file loading against Python's standard library parsers."""

import csv
import io
import json
import random

import pyarrow.parquet as pq
import pytest

from cupel.errors import UnsupportedFileError
from cupel.plans import file_loads
from cupel.plans.file_loads import FILE_FIELDS
from cupel.sources.files import read_data_file
from cupel.sources.landing import FILES
from tests.support import assert_same_rows, make_landing_df, tuples


def read_csv(body):
    header, *rows = [
        row for row in csv.reader(io.StringIO(body, newline="")) if row
    ] or [[]]
    return [dict(zip(header, row + [None] * len(header), strict=False)) for row in rows]


def expected_csv_records(files):
    return [
        (file["file_id"], *map(row.get, FILE_FIELDS))
        for file in files
        if file["file_name"].lower().endswith(".csv")
        for row in read_csv(file["body"])
    ]


def expected_load_result(file):
    name_parts = file["file_name"].lower().rpartition(".")
    if not name_parts[1] or name_parts[2] not in ("csv", "json"):
        return None, "unsupported", None, None
    try:
        records = (
            read_csv(file["body"])
            if name_parts[2] == "csv"
            else json.loads(file["body"])
        )
    except ValueError:
        records = None
    if not isinstance(records, list) or not all(
        isinstance(record, dict) for record in records
    ):
        return "json", "invalid", None, None
    return (
        name_parts[2],
        "loaded",
        len(records),
        len({record.get("email") for record in records} - {None, ""}),
    )


def random_csv(rng):
    cells = [
        "",
        " ",
        "plain",
        "a,b",
        'say "hi"',
        '"',
        "two\nlines",
        "\r\n",
        "back\\",
        '\\"',
        "é🙂",
        '","' * 9000,
    ]
    header = rng.choices([*FILE_FIELDS, "Email", "other"], k=rng.randint(1, 8))
    rows = [
        rng.choices(cells, [50] * 11 + [1], k=rng.randint(0, 9))
        for _ in range(rng.randrange(5))
    ]
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    line_end = rng.choice(["\n", "\r\n"])
    csv.writer(buffer, quoting=quoting, lineterminator=line_end).writerows(
        [header, *rows]
    )
    return buffer.getvalue().removesuffix(rng.choice(["", line_end]))


def test_landing_csv_files_match_python_parser(spark, awkward):
    files = pq.read_table(FILES.path_in(awkward)).to_pylist()
    assert_same_rows(
        file_loads.csv_files_load(spark, awkward), expected_csv_records(files)
    )


def test_random_csv_files_match_python_parser(spark):
    rng = random.Random(2)
    files = [
        {"file_id": file_id, "file_name": "a.CSV", "body": random_csv(rng)}
        for file_id in range(300)
    ]
    assert_same_rows(
        file_loads.parse_csv_records(make_landing_df(spark, FILES, files)),
        expected_csv_records(files),
    )


def test_landing_file_format_is_detected_by_extension(spark, awkward):
    files = pq.read_table(FILES.path_in(awkward)).to_pylist()
    expected = [(file["file_id"], *expected_load_result(file)) for file in files]
    assert_same_rows(file_loads.files_load_by_suffix(spark, awkward), expected)


def test_loads_mixed_format_folder_into_one_table(warehouse, tmp_path):
    (tmp_path / "a.csv").write_text('use_case,email\n"two\nlines",a\n,b\nshort\n')
    (tmp_path / "b.JSON").write_text('[\n {"email": "c"}\n]')
    (tmp_path / "notes.txt").write_text("email\nd\n")
    report_df = file_loads.load_folder(warehouse, str(tmp_path))
    assert tuples(report_df.select("outcome", "record_count")) == [
        ("loaded", 1),
        ("loaded", 3),
        ("unsupported", None),
    ]

    with pytest.raises(UnsupportedFileError, match="notes.txt"):
        file_loads.load_folder(warehouse, str(tmp_path / "notes.txt"))
    loaded_df = warehouse.read(file_loads.FILE_RECORDS).select("email", "use_case")
    assert tuples(loaded_df) == [
        ("a", "two\nlines"),
        ("b", ""),
        ("c", None),
        (None, "short"),
    ]


def test_single_file_is_read_with_its_own_schema(spark, tmp_path):
    (tmp_path / "a.csv").write_text('name,note\n007,\nx,"a ""b""\nc\\"\n')
    (tmp_path / "b.Json").write_text('[{"name": "x", "size": 1},\n {"name": "y"}]')
    assert tuples(read_data_file(spark, str(tmp_path / "a.csv"))) == [
        ("007", ""),
        ("x", 'a "b"\nc\\'),
    ]
    assert tuples(read_data_file(spark, str(tmp_path / "b.Json"))) == [
        ("x", 1),
        ("y", None),
    ]
    with pytest.raises(UnsupportedFileError, match="c.xml"):
        read_data_file(spark, str(tmp_path / "c.xml"))
