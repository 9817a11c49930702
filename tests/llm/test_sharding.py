from collections import Counter

import pytest
import xxhash

from cupel.llm.sharding import (
    NUM_SHARDS,
    TABLE_SIZE,
    assign_shards,
    document_shards,
    build_lookup_table,
    write_shards,
)
from tests.llm.support import EDGE_CASE_TEXTS, corpus, with_conflicting_columns
from tests.support import assert_same_rows, get_physical_plan


def test_assigns_shards_by_lookup_without_shuffle_or_python_udf(
    spark, sample_folder, sample_texts
):
    def get_slot(doc_id):
        return (
            int.from_bytes(
                xxhash.xxh64_digest(doc_id.to_bytes(8, "little"), 42), signed=True
            )
            % TABLE_SIZE
        )

    sharded_df = document_shards(spark, sample_folder)
    lookup = build_lookup_table(range(NUM_SHARDS))
    assert_same_rows(
        sharded_df.select("doc_id", "shard"),
        [(doc_id, lookup[get_slot(doc_id)]) for doc_id, _ in sample_texts],
    )
    assert not any(
        node in get_physical_plan(sharded_df)
        for node in ("hashpartitioning", "Python", "Arrow", "ExistingRDD")
    )


def test_lookup_table_is_balanced_and_removing_a_shard_remaps_few_slots():
    before = build_lookup_table(range(100))
    after = build_lookup_table(set(range(100)) - {17})
    assert set(Counter(before).values()) == {655, 656} and 17 not in after
    assert (
        sum(old != new for old, new in zip(before, after, strict=True))
        < 0.02 * TABLE_SIZE
    )


@pytest.mark.parametrize(
    ("shards", "size"), [(range(3), 9), (range(8), 7), ([], 7), (range(1), 1)]
)
def test_lookup_table_rejects_invalid_size_or_shard_count(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(shards, size)


def test_edge_case_and_duplicate_rows_are_each_written_once(spark, tmp_path):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "a"), (None, "b")]
    sharded_df = assign_shards(
        with_conflicting_columns(corpus(spark, rows), "shard", "slot", "id"),
        range(3),
        table_size=31,
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(
        stored_df.select("doc_id", "text", "id"), [(*row, "mine") for row in rows]
    )
    assert stored_df.select("doc_id", "shard").distinct().count() == len(dict(rows))
    assert assign_shards(corpus(spark, [])).isEmpty()


def test_duplicate_texts_do_not_skew_shards(spark):
    sizes = (
        assign_shards(corpus(spark, ["same"] * 4000), range(4))
        .groupBy("shard")
        .count()
        .collect()
    )
    assert len(sizes) == 4 and all(900 < count < 1100 for _, count in sizes)
