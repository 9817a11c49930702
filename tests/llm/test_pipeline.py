import random

import pytest

import corpus_pipeline
from cupel.llm.tables import BENCHMARK, DOCUMENTS
from cupel.session import create_local_df
from tests.llm.support import generate_words, with_conflicting_columns
from tests.support import assert_same_rows


def write_corpus(spark, folder, rows, benchmark_items):
    documents = [
        (doc_id, text, lang, None, len(text or "")) for doc_id, text, lang in rows
    ]
    create_local_df(spark, documents, DOCUMENTS.schema).write.parquet(
        DOCUMENTS.path_in(folder)
    )
    create_local_df(spark, enumerate(benchmark_items), BENCHMARK.schema).write.parquet(
        BENCHMARK.path_in(folder)
    )


def test_stages_are_chained_and_restart_skips_completed_stages(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(14)

    def make_text(num_words):
        return " ".join(generate_words(rng, num_words))

    clean = [(n, make_text(300), "aa") for n in range(10)]
    clean += [
        (n, " ".join(generate_words(rng, 300, "sch ung pf tz ber")), "bb")
        for n in range(10, 20)
    ]
    clean += [(20, make_text(30_000), None)]
    benchmark_item = make_text(30)
    unique_text = make_text(80)
    passage = " ".join(clean[1][1].split()[100:160])
    non_alphabetic = [(30, None, "aa"), (31, "", None), (32, "12 34 !!", "aa")]
    duplicates = [(40, clean[0][1].upper(), "aa"), clean[2]]
    overlapping = [(50, f"{unique_text} {passage}", "aa"), (51, passage, "aa")]
    contaminated = [(60, f"{make_text(100)} {benchmark_item} {make_text(100)}", "aa")]
    write_corpus(
        spark,
        tmp_path,
        clean + non_alphabetic + duplicates + overlapping + contaminated,
        [benchmark_item],
    )

    plan_df = corpus_pipeline.write_stages(spark, str(tmp_path), str(tmp_path / "out"))
    *stage_dfs, _ = (
        spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES
    )
    for stage_df, extra_ids in zip(
        stage_dfs, [[2, 40, 50, 51, 60], [50, 51, 60], [50, 60], [50]], strict=True
    ):
        assert stage_df.schema == DOCUMENTS.struct()
        assert sorted(row.doc_id for row in stage_df.collect()) == sorted(
            [*range(21), *extra_ids]
        )
    expected = [*clean, (50, unique_text, "aa")]
    assert_same_rows(
        stage_dfs[-1],
        [(doc_id, text, lang, None, len(text)) for doc_id, text, lang in expected],
    )
    assert {row.doc_id for row in plan_df.collect()} == {*range(21), 50}

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert_same_rows(
        corpus_pipeline.write_stages(spark, str(tmp_path), str(tmp_path / "out")),
        plan_df,
    )


def test_empty_corpus_returns_empty_plan(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_conflicting_column_names(spark, sample_folder, name, stage):
    documents = create_local_df(
        spark, [(1, "some plain words", "en", None, None)], DOCUMENTS.schema
    )
    input_df = with_conflicting_columns(
        documents, "rejected", "component_id", "n_removed", "item_id", "n_tokens"
    )
    assert [row.doc_id for row in stage(spark, input_df, sample_folder).collect()] == [
        1
    ]
