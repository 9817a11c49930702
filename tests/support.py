"""Helpers for building test data and comparing results."""

import io
import json
import math
import re
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from datetime import datetime

import duckdb
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from cupel.equivalent_sql import expand_sql
from cupel.plans.silver import to_applications
from cupel.schemas import APPLICATION_FIELDS, LOAD_TIME, ORG_FIELDS
from cupel.session import create_local_df
from cupel.sources import landing

LANDING_TABLES = (
    landing.RECORDS,
    landing.UPDATES,
    landing.SNAPSHOTS,
    landing.RESPONSES,
    landing.LINES,
    landing.FILES,
    landing.TRIPS,
    landing.ERASURE_REQUESTS,
)
LOADED_AT = datetime(2025, 7, 1, 6)


def make_record(seq, **fields):
    """Build a synthetic bronze record, nesting organization and application fields in their JSON columns."""
    org = {name: fields.pop(name) for name in ORG_FIELDS if name in fields}
    details = {"application_name": "App"} | {
        name: fields.pop(name) for name in APPLICATION_FIELDS if name in fields
    }
    defaults = {
        "seq": seq,
        "api_key_name": "key",
        "email": "someone@mail.test",
        "org": json.dumps(org),
        "application_details": json.dumps(details),
        "created_on": "2025-01-01",
        LOAD_TIME: LOADED_AT,
    }
    return defaults | fields


def make_landing_df(spark, table, rows):
    """Build a DataFrame from dicts using a landing table's schema. Missing fields are null."""
    columns = table.struct().names
    return create_local_df(
        spark, [[row.get(name) for name in columns] for row in rows], table.schema
    )


def make_applications(spark, rows):
    """Build synthetic silver rows from field overrides. Each row gets a unique email unless it specifies one."""
    records = [
        make_record(seq, **({"email": f"user{seq}"} | fields))
        for seq, fields in enumerate(rows)
    ]
    return to_applications(make_landing_df(spark, landing.RECORDS, records))


def evaluate(spark, column_fn, texts):
    """Apply a column function to each text and return the results in input order."""
    df = create_local_df(spark, enumerate(texts), "at int, text string")
    return [row[1] for row in sorted(df.select("at", column_fn(df["text"])).collect())]


def get_physical_plan(df, mode="simple"):
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


@contextmanager
def table_reads():
    """Count the Spark actions in the block that read each warehouse table. The Counter is populated on exit."""
    tables, read_counts = [], Counter()

    def track_reads(action):
        def wrapper(self, *args, **kwargs):
            df = self._df if isinstance(self, DataFrameWriter) else self
            folders = set(re.findall(r"(.*)/(\w+)\.[ab]/", "\n".join(df.inputFiles())))
            tables.extend([table for _, table in folders])
            return action(self, *args, **kwargs)

        return wrapper

    actions = {
        DataFrame: ("collect", "count", "toArrow"),
        DataFrameWriter: ("save", "parquet", "insertInto", "saveAsTable"),
    }
    with pytest.MonkeyPatch.context() as patch:
        for cls, method_names in actions.items():
            for name in method_names:
                patch.setattr(cls, name, track_reads(getattr(cls, name)))
        yield read_counts
    read_counts.update(tables)


def run_sql(folder, query):
    """Run a DuckDB query against the folder's landing tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in LANDING_TABLES:
            connection.read_parquet(table.path_in(str(folder))).create_view(table.name)
        return connection.sql(expand_sql(query)).to_arrow_table()


def tuples(rows):
    """Convert a DataFrame, Arrow table or list of rows to tuples in a deterministic order."""
    if hasattr(rows, "toArrow"):
        rows = rows.toArrow()
    if hasattr(rows, "to_pylist"):
        rows = [row.values() for row in rows.to_pylist()]

    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [f"{value:.6e}" for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, tolerating floating-point error from summation order."""
    actual = tuples(actual)
    expected = tuples(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert all(
            _values_match(*values)
            for values in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows in place of {len(expected)}"


def assert_matches_sql(df, folder, query):
    expected = run_sql(folder, query)
    assert (
        df.columns == expected.column_names
    ), f"{df.columns} != {expected.column_names}"
    assert_same_rows(df, expected)


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return (
            math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(actual)
            and math.isnan(expected)
        )
    return (
        actual == expected
        or isinstance(actual, str)
        and _unescape_surrogate_pairs(actual) == expected
    )


def _unescape_surrogate_pairs(text):
    """Decode surrogate pairs in JSON text. Spark escapes characters above U+FFFF, while DuckDB does not."""
    return re.sub(
        r"\\uD[89AB]\w\w\\uD\w{3}", lambda match: json.loads(f'"{match[0]}"'), text
    )
