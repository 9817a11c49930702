import pytest
from pyspark.sql import functions as F

from cupel.errors import SchemaChangeError
from cupel.filesystem import list_folder
from cupel.session import create_local_df
from cupel.sinks.batches import BatchTable, make_sum_reducer
from cupel.sinks.keyed import KeyedTable
from cupel.sinks.scratch import Scratch, get_checkpoint_dir
from cupel.sinks.warehouse import TableLayout, Warehouse
from tests.support import get_physical_plan, tuples


def inject_task_failure(df):
    """Return ``df`` with an ``id`` column that fails the task evaluating the row where ``id`` is 3."""
    return df.withColumn(
        "id",
        F.when(F.col("id") == 3, F.raise_error("made-up failure")).otherwise(
            F.col("id")
        ),
    )


def test_replace_overwrites_rows_and_schema_and_reports_row_count(spark, warehouse):
    assert warehouse.replace("t", spark.range(3)).row_count == 3
    assert warehouse.replace("t", spark.range(0)).row_count == 0
    assert warehouse.row_counts(["t", "absent"]) == {"t": 0, "absent": None}
    assert tuples(warehouse.store("t", spark.sql("SELECT 'x' AS word"))) == [("x",)]


def test_replace_can_read_from_target_table(spark, warehouse):
    warehouse.replace("t", spark.range(2))
    for _ in range(3):
        warehouse.replace(
            "t", warehouse.read("t").select((F.col("id") + 10).alias("id"))
        )
    assert tuples(warehouse.read("t")) == [(30,), (31,)]


def test_failed_write_preserves_existing_rows(spark, warehouse):
    warehouse.replace("t", spark.range(1))
    with pytest.raises(Exception, match="made-up failure"):
        warehouse.replace("t", inject_task_failure(spark.range(8)))
    assert tuples(warehouse.read("t")) == [(0,)]
    assert tuples(warehouse.store("t", spark.range(5, 6))) == [(5,)]


@pytest.mark.parametrize(
    "columns",
    ["1 AS a", "1 AS a, 'x' AS b, 2 AS c", "'1' AS a, 'x' AS b", "1 AS A, 'x' AS b"],
)
def test_keep_schema_rejects_schema_changes(spark, warehouse, columns):
    warehouse.replace("t", spark.sql("SELECT 0 AS a, 'old' AS b"))
    with pytest.raises(SchemaChangeError):
        warehouse.replace("t", spark.sql(f"SELECT {columns}"), keep_schema=True)
    assert tuples(warehouse.read("t")) == [(0, "old")]


def test_keep_schema_accepts_columns_in_any_order(spark, warehouse):
    warehouse.replace("t", spark.sql("SELECT 0 AS a, 'old' AS b"))
    warehouse.replace("t", spark.sql("SELECT 'new' AS b, 1 AS a"), keep_schema=True)
    warehouse.append("t", spark.sql("SELECT 'more' AS b, 2 AS a"))
    assert tuples(warehouse.read("t")) == [(1, "new"), (2, "more")]


def test_only_specified_partitions_are_overwritten_or_cleared(spark, warehouse):
    def make_df(*rows):
        return create_local_df(spark, rows, "word string, part int")

    warehouse.replace_partitions(
        "t", make_df(("a", 1), ("b", 2), ("c", 3)), "part", [1, 2, 3]
    )
    warehouse.replace_partitions("t", make_df(("B", 2), ("D", 4)), "part", [2, 3, 4])
    assert tuples(warehouse.read("t")) == [("B", 2), ("D", 4), ("a", 1)]


def test_published_tables_are_recovered_when_schema_is_missing_from_catalog(
    spark, tmp_path
):
    location = str(tmp_path / "it's a folder")
    original = Warehouse(spark, "earlier_process", location=location)
    for row_count in (1, 2):
        original.replace("t", spark.range(row_count))
    original.stage("t", spark.range(9))
    original.stage("never_published", spark.range(9))
    original.with_format("orc").replace(
        "parts", spark.sql("SELECT 'x' AS word, 7L AS part"), layout=TableLayout("part")
    )

    reopened = Warehouse(spark, "later_process", location=location)
    assert reopened.row_counts(["t", "never_published"]) == {
        "t": 2,
        "never_published": None,
    }
    assert tuples(reopened.read("parts")) == [("x", 7)]
    assert tuples(reopened.store("t", reopened.read("t").filter("id = 1"))) == [(1,)]


def test_replacing_registered_table_preserves_source_files(spark, warehouse, tmp_path):
    source_path = str(tmp_path / "source")
    spark.range(2).write.parquet(source_path)
    warehouse.register("t", source_path, spark.range(0).schema)
    warehouse.replace("t", spark.range(1))
    warehouse.replace("t", spark.sql("SELECT 'x' AS word"))
    assert spark.read.parquet(source_path).count() == 2


def test_table_names_can_be_overridden(spark, warehouse):
    warehouse.with_table_names(silver="applications").replace("silver", spark.range(1))
    assert warehouse.row_counts(["silver", "applications"]) == {
        "silver": None,
        "applications": 1,
    }


def test_layers_can_use_separate_schemas(spark, warehouse):
    layered = warehouse.with_table_names(
        bronze="raw_layer.report", silver="clean_layer.report"
    )
    assert layered.row_counts(["bronze", "silver"]) == {"bronze": None, "silver": None}
    layered.replace("bronze", spark.range(2))
    layered.replace("silver", spark.range(1))
    layered.replace("silver", spark.sql("SELECT 'x' AS word"))
    assert tuples(spark.table("raw_layer.report")) == [(0,), (1,)]
    assert tuples(spark.table("clean_layer.report")) == [("x",)]


def test_scratch_dir_is_under_checkpoint_dir_and_deletes_only_its_own_files(spark):
    other_scratch = Scratch(spark)
    with Scratch(spark) as scratch:
        assert scratch.folder.startswith(get_checkpoint_dir(spark))
        retained_df = other_scratch.store(scratch.store(spark.range(3)))
    assert list_folder(spark, scratch.folder) == []
    assert retained_df.count() == 3


def make_old_rows(spark, count):
    return spark.range(count).withColumn("word", F.lit("old"))


@pytest.mark.parametrize("changed", [2, 50])
def test_bucketed_merge_shuffles_only_incoming_rows(spark, warehouse, changed):
    table = KeyedTable.bucketed(warehouse, "t", ["id"], 5)
    table.replace(make_old_rows(spark, 50))
    for word in ("newer", "new"):
        versions_df = table.union(
            spark.range(changed).withColumn("word", F.lit(word)), table.read()
        )
        merged_df = versions_df.groupBy("id").agg(F.min("word").alias("word"))
        assert get_physical_plan(merged_df).count("Exchange") == 1
        table.replace(merged_df)
    assert sorted(tuples(table.read())) == [
        (key, "new" if key < changed else "old") for key in range(50)
    ]
    assert [
        catalog_table.name
        for catalog_table in spark.catalog.listTables(warehouse.schema)
    ] == ["t"]


@pytest.mark.parametrize(("stored", "new"), [(50, 20), (50, 0), (0, 20)])
def test_bucketed_union_groups_matching_keys_when_shuffle_is_small_enough_to_coalesce(
    spark, warehouse, stored, new
):
    table = KeyedTable.bucketed(warehouse, "t", ["id"])
    table.replace(spark.range(stored))
    shuffled_df = (
        spark.range(100).filter(F.col("id") < new).selectExpr("id + 0 AS id").distinct()
    )
    counts_df = table.union(shuffled_df, table.read()).groupBy("id").count()
    assert sorted(tuples(counts_df)) == [
        (key, (key < stored) + (key < new)) for key in range(max(stored, new))
    ]


def test_replace_can_change_bucket_count(spark, warehouse):
    KeyedTable.bucketed(warehouse, "t", ["id"], 5).replace(make_old_rows(spark, 50))
    table = KeyedTable.bucketed(warehouse, "t", ["id"], 3)
    assert table.replace(table.read()).row_count == 50
    assert (
        warehouse.layout_of("t") == TableLayout(None, ["id"], 3)
        and len(table.read().inputFiles()) == 3
    )


def test_batch_append_tolerates_failure_and_replay_after_compaction(spark, warehouse):
    table = BatchTable(warehouse, "t", make_sum_reducer(["id"], "change"))
    batches = [[(None, 1), (1, 1), (2, 1)], [], [(None, 1), (1, -1)], [(2, -1), (3, 1)]]
    batches = [
        create_local_df(spark, rows, "id bigint, change bigint") for rows in batches
    ]
    table.compact()
    for batch_id, batch_df in enumerate(batches):
        table.append(batch_df, batch_id)
    with pytest.raises(Exception, match="made-up failure"):
        table.append(inject_task_failure(batches[3]), 3)
    assert tuples(table.read()) == [(3, 1), (None, 2)]
    table.compact()
    table.append(batches[3], 3)
    assert (tuples(table.read()), table.stored().count()) == ([(3, 1), (None, 2)], 4)


def test_scratch_warehouse_drops_schema_on_exit_but_results_remain_readable(spark):
    with Warehouse.scratch(spark) as scratch_warehouse:
        scratch_warehouse.replace(
            "parts",
            spark.sql("SELECT 'x' AS word, 7L AS part"),
            layout=TableLayout("part"),
        )
        results = scratch_warehouse.store(
            "t", spark.range(1)
        ), scratch_warehouse.read_files("parts")
    assert not spark.catalog.databaseExists(scratch_warehouse.schema)
    assert list(map(tuples, results)) == [[(0,)], [("x", 7)]]


def test_release_deletes_only_files_of_released_dataframe(spark):
    with Scratch(spark) as scratch:
        released_df = scratch.store(spark.range(1))
        retained_df = scratch.store(spark.range(2))
        scratch.release(released_df)
        assert (len(list_folder(spark, scratch.folder)), retained_df.count()) == (1, 2)
