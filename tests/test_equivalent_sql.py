"""Check that every job and report expressible in plain SQL matches its equivalent SQL query."""

from inspect import signature

import pytest

from cupel.equivalent_sql import load_equivalent_sql, has_equivalent_sql
from cupel.plans import (
    bronze,
    daily,
    erasure,
    gold,
    history,
    incremental,
    pulls,
    schema_drift,
    silver,
    trips,
    validation,
)
from cupel.reports import (
    audits,
    drift,
    duplicates,
    organizations,
    profile,
    trends,
    usage,
    users,
    zones,
)
from cupel.streaming import applications, hourly, report, sessions
from tests.support import assert_matches_sql

MODULES = (
    *(
        bronze,
        daily,
        erasure,
        gold,
        history,
        incremental,
        pulls,
        schema_drift,
        silver,
        trips,
        validation,
    ),
    *(audits, drift, duplicates, organizations, profile, trends, usage, users, zones),
    *(applications, hourly, report, sessions),
)
QUERIES = {
    name: query
    for module in MODULES
    for name, query in vars(module).items()
    if has_equivalent_sql(name)
    and list(signature(query).parameters) == ["spark", "folder"]
}


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_equivalent_sql(spark, awkward, name):
    assert_matches_sql(
        QUERIES[name](spark, awkward), awkward, load_equivalent_sql(name)
    )
