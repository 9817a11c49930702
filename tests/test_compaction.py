import math
from datetime import date, datetime

import pytest

from cupel.plans.compaction import (
    bronze_compaction,
    compact_days,
    get_daily_file_stats,
    store_hourly_loads,
)
from cupel.schemas import BRONZE, LOAD_TIME
from cupel.sinks.warehouse import Warehouse
from cupel.sources.landing import UPDATES
from tests.support import assert_matches_sql, make_landing_df, make_record, tuples

HOURS_BY_DAY = {1: 6, 2: 1, 3: 2, 4: 3}


@pytest.fixture
def loaded(spark, warehouse):
    load_times = [
        datetime(2025, 7, day, hour)
        for day, hours in HOURS_BY_DAY.items()
        for hour in range(hours)
    ]
    rows = [
        make_record(seq, **{LOAD_TIME: load_time})
        for load_time in load_times
        for seq in (0, *range(20))
    ]
    store_hourly_loads(make_landing_df(spark, UPDATES, rows), warehouse)
    return warehouse


def file_counts(warehouse):
    return {
        load_date.day: num_files
        for load_date, num_files, _ in get_daily_file_stats(warehouse).collect()
    }


def test_compacts_each_completed_day_to_one_file_without_losing_rows(spark, awkward):
    daily_stats_df = bronze_compaction(spark, awkward)
    query = f"""
        SELECT {LOAD_TIME}::DATE AS load_date, load_date < max(load_date) OVER () AS finished,
            count(DISTINCT hour({LOAD_TIME})) AS load_hours, count(*) AS records, min(seq) AS first_seq,
            max(seq) AS last_seq, load_hours AS files_before, if(finished, 1, load_hours) AS files_after
        FROM report_updates GROUP BY load_date
    """
    assert_matches_sql(daily_stats_df.drop("bytes_before"), awkward, query)


def test_rewrites_only_partitions_with_too_many_files_for_target_size(loaded):
    rows_before = tuples(loaded.read(BRONZE))
    files_before = set(loaded.read(BRONZE).inputFiles())
    assert file_counts(loaded) == HOURS_BY_DAY
    target_bytes = math.ceil(min(get_daily_file_stats(loaded).collect()).bytes / 2)
    assert compact_days(loaded, BRONZE, target_bytes) == [
        date(2025, 7, 1),
        date(2025, 7, 3),
    ]
    assert file_counts(loaded) == {1: 2, 2: 1, 3: 1, 4: 3}
    assert (
        len(files_before & set(loaded.read(BRONZE).inputFiles())) == 4
        and tuples(loaded.read(BRONZE)) == rows_before
    )


def test_partition_lost_during_overwrite_is_recovered_idempotently(loaded, monkeypatch):
    rows_before = tuples(loaded.read(BRONZE))
    replace_partitions = Warehouse.replace_partitions

    def drop_partition_and_fail(warehouse, table, df, *args):
        replace_partitions(warehouse, table, df.filter("day(load_date) != 3"), *args)
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(Warehouse, "replace_partitions", drop_partition_and_fail)
        compact_days(loaded)
    for _ in range(2):
        assert compact_days(loaded) == []
        assert tuples(loaded.read(BRONZE)) == rows_before and file_counts(loaded) == {
            1: 1,
            2: 1,
            3: 1,
            4: 3,
        }
