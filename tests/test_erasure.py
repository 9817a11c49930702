from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cupel.plans import erasure, gold, incremental, silver
from cupel.schemas import BRONZE, SILVER
from cupel.sinks.warehouse import Warehouse
from cupel.sources.landing import ERASURE_REQUESTS, RECORDS
from tests.support import (
    make_applications,
    assert_same_rows,
    make_landing_df,
    make_record,
    table_reads,
)

RETAINED_EMAILS = [None, "", "a_b@mail.test", "gone@mail.test.org"]
ERASED_EMAILS = ["gone@mail.test", "\tGONE@mail.test ", "aXb@mail.test"]


@pytest.mark.parametrize(
    "dying", [(Warehouse, "clear_earlier_copy"), (incremental, "refresh_stale_groups")]
)
def test_retry_after_failed_erasure_removes_users_from_all_files(
    spark, warehouse, monkeypatch, dying
):
    def simulate_failure(*_):
        raise OSError("made-up failure")

    records = [
        make_record(seq, email=email, org_name=f"Org {seq // 3}")
        for seq, email in enumerate(RETAINED_EMAILS + ERASED_EMAILS)
    ]
    warehouse.replace(BRONZE, make_landing_df(spark, RECORDS, records))
    silver.application_table(warehouse, buckets=2).replace(
        silver.to_applications(warehouse.read(BRONZE))
    )
    gold.run_gold(warehouse)
    requested_emails = [
        None,
        " ",
        " Gone@mail.test",
        "gone@mail.test",
        "axb@mail.test",
        "%",
    ]
    requests_df = make_landing_df(
        spark, ERASURE_REQUESTS, [{"email": email} for email in requested_emails]
    )

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(*dying, simulate_failure)
        erasure.erase_users(requests_df, warehouse)
    assert erasure.erase_users(requests_df, warehouse) == {BRONZE: 0, SILVER: 0}

    parquet_tables = [
        pq.read_table(path)
        for path in Path(warehouse.location.removeprefix("file:")).rglob("*.parquet")
    ]
    assert {
        row.get("email") for table in parquet_tables for row in table.to_pylist()
    } == set(RETAINED_EMAILS)
    assert warehouse.layout_of(SILVER).buckets == 2
    for summary in gold.SUMMARIES:
        assert_same_rows(summary.read(warehouse), summary.build(warehouse.read(SILVER)))


def test_silver_is_scanned_only_for_group_lookup_rewrite_and_each_summary(
    spark, warehouse
):
    warehouse.replace(
        SILVER,
        make_applications(
            spark, [{"email": email} for email in RETAINED_EMAILS + ERASED_EMAILS]
        ),
    )
    gold.run_gold(warehouse)
    requests_df = make_landing_df(
        spark, ERASURE_REQUESTS, [{"email": email} for email in ERASED_EMAILS]
    )
    with table_reads() as read_counts:
        assert erasure.erase_users(requests_df, warehouse) == {
            SILVER: len(ERASED_EMAILS)
        }
    # Clearing the previous copy of the table does not scan any files.
    assert read_counts[SILVER] == 2 + len(gold.SUMMARIES)


@pytest.mark.parametrize(
    ("kept", "tables", "erased"),
    [
        ("true", erasure.PII_TABLES, {BRONZE: 6, SILVER: 6}),
        ("true", [BRONZE], {BRONZE: 6}),
        ("false", erasure.PII_TABLES, {BRONZE: 0, SILVER: 0}),
    ],
)
def test_erasure_counts_handle_duplicates_null_group_keys_and_empty_tables(
    spark, warehouse, kept, tables, erased
):
    df = make_applications(
        spark,
        [
            {"email": email, "created_on": None}
            for email in RETAINED_EMAILS + ERASED_EMAILS
        ],
    ).filter(kept)
    counts_before = {
        table: warehouse.replace(table, df.union(df)).row_count
        for table in (BRONZE, SILVER)
    }
    requests_df = make_landing_df(
        spark,
        ERASURE_REQUESTS,
        [{"email": email} for email in [None, "", *ERASED_EMAILS, *ERASED_EMAILS]],
    )
    assert erasure.erase_users(requests_df, warehouse, tables) == erased
    assert warehouse.row_counts(list(counts_before)) == {
        table: counts_before[table] - erased.get(table, 0) for table in counts_before
    }
