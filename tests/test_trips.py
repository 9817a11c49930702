import pytest

from cupel.plans import trips
from cupel.sinks.warehouse import Warehouse
from cupel.sources.landing import TRIPS
from tests.support import make_landing_df, tuples

FARES = [(1, 2.5), (1, 2.5), (1, -1.0), (None, 4.0), (2, None), (1, None)]


@pytest.fixture(scope="module")
def source(spark):
    upstream = Warehouse.scratch(spark)
    upstream.replace(
        "sample_trips",
        make_landing_df(
            spark, TRIPS, [{"pickup_zip": z, "fare_amount": f} for z, f in FARES]
        ),
    )
    return upstream


def test_job_is_idempotent_and_writes_only_to_target_schema(spark, warehouse, source):
    original_database = spark.catalog.currentDatabase()
    for _ in range(2):
        assert tuples(
            trips.run_trips_job(warehouse, source.qualified("sample_trips"))
        ) == [
            ("main_preview", 5, None),
            ("notebook_preview", 6, None),
            ("sample_trips", 6, 8.0),
            ("sample_zones", 3, 8.0),
        ]
    assert tuples(warehouse.read("sample_zones")) == [(1, 4.0), (2, None), (None, 4.0)]
    assert not source.exists("sample_zones")
    assert spark.catalog.currentDatabase() == original_database


def test_refreshes_only_selected_dataset(warehouse, source):
    trips.refresh_datasets(
        warehouse, source.qualified("sample_trips"), ["sample_trips"]
    )
    assert warehouse.row_counts(list(trips.DATASETS)) == {
        "sample_trips": 6,
        "sample_zones": None,
    }
    with pytest.raises(ValueError, match="sample_fares"):
        trips.refresh_datasets(warehouse, "unused", ["sample_fares"])


def test_nothing_is_written_if_the_preview_fails(warehouse):
    with pytest.raises(Exception, match="no_such_table"):
        trips.run_trips_job(warehouse, "no_such_table")
    assert not warehouse.exists("sample_trips")
