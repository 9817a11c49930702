from contextlib import nullcontext

import pytest

from cupel.errors import ReconciliationError
from cupel.plans import star
from cupel.schemas import SILVER
from tests.support import (
    make_applications,
    assert_matches_sql,
    assert_same_rows,
    table_reads,
    tuples,
)

TABLES = [star.FACTS, *(dimension.table for dimension in star.DIMENSIONS)]


def test_both_loads_match_silver_with_stable_unique_surrogate_keys(spark, awkward):
    loads_df = star.application_star_schema(spark, awkward)
    attributes_df = loads_df.drop(*(dimension.key for dimension in star.DIMENSIONS))
    expected_sql = "SELECT 1 AS load_no, * FROM ({{applications}})"
    expected_sql += (
        " UNION ALL BY NAME SELECT 2 AS load_no, * FROM ({{merged_applications}})"
    )
    assert_matches_sql(
        attributes_df,
        awkward,
        f"SELECT {', '.join(attributes_df.columns)} FROM ({expected_sql})",
    )
    rows = loads_df.collect()
    for dimension in star.DIMENSIONS:
        pairs = {
            (row[dimension.key], tuple(row[column] for column in dimension.columns))
            for row in rows
        }
        surrogate_keys, members = map(set, zip(*pairs, strict=True))
        assert (
            len(pairs) == len(surrogate_keys) == len(members)
            and None not in surrogate_keys
        )


def test_load_is_idempotent_and_fails_on_duplicate_dimension_member(spark, warehouse):
    warehouse.replace(
        SILVER,
        make_applications(
            spark, [{"state": None}, {"state": ""}, {"state": "", "city": "X"}]
        ),
    )
    star.load_star(warehouse)
    initial_tables = [tuples(warehouse.read(table)) for table in TABLES]
    star.load_star(warehouse)
    assert [tuples(warehouse.read(table)) for table in TABLES] == initial_tables
    assert list(map(len, initial_tables)) == [3, 3, 1, 3, 1]

    warehouse.append(
        "user_dimension", spark.sql("SELECT -1L AS user_key, 'user0' AS email")
    )
    with pytest.raises(ReconciliationError):
        star.load_star(warehouse)
    assert tuples(warehouse.read(star.FACTS)) == initial_tables[0]


def test_load_reads_silver_once_per_table_and_validates_keys_in_one_fact_scan(
    spark, warehouse
):
    warehouse.replace(
        SILVER, make_applications(spark, [{"state": "S"}, {"state": "T"}])
    )
    for _ in range(2):
        with table_reads() as read_counts:
            star.load_star(warehouse)
        assert (read_counts[SILVER], read_counts[star.FACTS]) == (len(TABLES), 1)


def test_dimension_is_read_once_for_inserts_and_once_for_key_validation(
    spark, warehouse
):
    warehouse.replace(
        SILVER,
        make_applications(spark, [{"email": email} for email in (None, "", "former")]),
    )
    star.load_star(warehouse)
    existing_users = set(tuples(warehouse.read("user_dimension")))
    new_rows = [
        {"email": email, "api_key_name": name}
        for email in (None, "new")
        for name in ("first", "second")
    ]
    warehouse.replace(SILVER, make_applications(spark, new_rows))
    with table_reads() as read_counts:
        star.load_star(warehouse)
    assert [read_counts[dimension.table] for dimension in star.DIMENSIONS] == [2] * len(
        star.DIMENSIONS
    )
    assert set(tuples(warehouse.read("user_dimension"))) == existing_users | {
        (4, "new")
    }
    assert sorted(row.email or "" for row in star.read_star(warehouse).collect()) == [
        "",
        "",
        "new",
        "new",
    ]


def test_load_handles_empty_silver_then_preserves_duplicate_rows_with_nulls(
    spark, warehouse
):
    edge_cases_df = make_applications(
        spark,
        [{"email": None}, {"email": "", "state": "X"}, {"city": "X", "org_name": ""}],
    )
    for silver_df in (
        edge_cases_df.filter("false"),
        edge_cases_df.union(edge_cases_df),
    ):
        warehouse.replace(SILVER, silver_df)
        star.load_star(warehouse)
        attributes_df = star.read_star(warehouse).drop(
            *(dimension.key for dimension in star.DIMENSIONS)
        )
        assert_same_rows(attributes_df, silver_df.select(attributes_df.columns))
    assert list(warehouse.row_counts(TABLES).values()) == [6, 3, 2, 3, 1]


@pytest.mark.parametrize(
    ("users", "published"),
    [
        ("(1, 'user0'), (1, 'former')", False),
        ("(1, 'user0'), (1, 'user0')", False),
        ("(NULL, 'user0')", False),
        ("(1, 'former'), (1, 'earlier'), (NULL, 'gone')", True),
    ],
)
def test_duplicate_or_null_surrogate_key_fails_load_only_if_referenced_by_fact(
    spark, warehouse, users, published
):
    warehouse.replace(SILVER, make_applications(spark, [{}]))
    # The corrupt dimension rows are synthetic test data.
    corrupt_dim_df = spark.sql(
        f"SELECT bigint(col1) AS user_key, col2 AS email FROM VALUES {users}"
    )
    warehouse.replace("user_dimension", corrupt_dim_df)
    with nullcontext() if published else pytest.raises(ReconciliationError):
        star.load_star(warehouse)
    assert warehouse.exists(star.FACTS) == published
