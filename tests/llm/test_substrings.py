import hashlib
import random
import re

import duckdb
import pytest

from cupel.equivalent_sql import load_equivalent_sql
from cupel.llm.substrings import remove_repeated_passages, repeated_passage_removal
from cupel.llm.tables import DOCUMENTS
from cupel.llm.words import WORD_PATTERN
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def reference_substring_dedup(rows, window_size=50):
    """Deduplicate by indexing every window and return ``(doc_id, n_words, n_removed, remaining text)`` tuples."""
    tokenized = [
        (doc_id, re.findall(WORD_PATTERN, text or "")) for doc_id, text in rows
    ]
    first_doc_by_window, results = {}, []
    for doc_id, words in sorted(tokenized):
        removed = set()
        for start in range(len(words) - window_size + 1):
            if (
                first_doc_by_window.setdefault(
                    " ".join(words[start : start + window_size]), doc_id
                )
                < doc_id
            ):
                removed.update(range(start, start + window_size))
        results.append(
            (
                doc_id,
                len(words),
                len(removed),
                " ".join(w for i, w in enumerate(words) if i not in removed),
            )
        )
    return results


def collect_outcomes(df):
    return [
        (
            r.doc_id,
            r.n_words,
            r.n_removed,
            " ".join(re.findall(WORD_PATTERN, r.text or "")),
        )
        for r in df.collect()
    ]


def test_sample_corpus_matches_reference_and_sql(spark, sample_folder, sample_texts):
    expected = [
        (*row, hashlib.sha256(text.encode()).hexdigest())
        for *row, text in reference_substring_dedup(sample_texts)
    ]
    actual = repeated_passage_removal(spark, sample_folder).toArrow()
    assert_same_rows(actual, expected)
    documents = duckdb.read_parquet(DOCUMENTS.path_in(sample_folder))
    assert_same_rows(
        actual,
        documents.query(
            "documents", load_equivalent_sql("repeated_passage_removal")
        ).fetchall(),
    )


@pytest.mark.parametrize(("size", "vocabulary"), [(1, 900), (4, 6), (11, 2)])
def test_overlapping_repeats_across_shards_match_reference(spark, size, vocabulary):
    rng = random.Random(size)
    texts = [
        " ".join(str(rng.randrange(vocabulary)) for _ in range(rng.randrange(60)))
        for _ in range(50)
    ]
    rows = [(rng.randrange(-20, 20), text) for text in texts]
    deduped_df = remove_repeated_passages(corpus(spark, rows), size, shard_bytes=400)
    assert_same_rows(
        collect_outcomes(deduped_df), reference_substring_dedup(rows, size)
    )


def test_frequent_passage_long_duplicates_and_edge_cases_match_reference(spark):
    rng = random.Random(2)
    frequent_passage = generate_words(rng, 70)
    long_doc = generate_words(rng, 5000)
    overlapping = [
        generate_words(rng, rng.randrange(30))
        + frequent_passage[rng.randrange(25) :]
        + generate_words(rng, 9)
        for _ in range(200)
    ]
    variants = [
        long_doc,
        long_doc[:2000] + ["changed"] + long_doc[2001:],
        long_doc[100:149],
        long_doc[100:150],
        long_doc[-50:] + long_doc[:50],
    ]
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, *map(" ".join, overlapping + variants), *EDGE_CASE_TEXTS]
        )
    )
    deduped_df = remove_repeated_passages(
        corpus(spark, rows + rows[5:20]), shard_bytes=50_000
    )
    assert_same_rows(
        collect_outcomes(deduped_df), reference_substring_dedup(rows + rows[5:20])
    )


def test_preserves_whitespace_and_extra_columns(spark):
    rows = [
        (1, " a b c "),
        (2, "x\ny\n\na  b\tc z  a b c\n"),
        (3, "aa b c"),
        (None, "a b c"),
        (4, None),
    ]
    documents = with_conflicting_columns(
        corpus(spark, rows), "shard", "row", "source", "n_words"
    )
    deduped_df = remove_repeated_passages(documents, 3)
    assert deduped_df.columns == [*documents.columns, "n_removed", "removed"]
    rows_by_id = {row.doc_id: row for row in deduped_df.collect()}
    assert {doc_id: row.text for doc_id, row in rows_by_id.items()} == dict(rows) | {
        2: "x\ny\n\nz"
    }
    assert (rows_by_id[2].n_words, rows_by_id[2].removed) == (9, [(2, 5), (6, 9)])
    assert {
        (row.shard, row.row, row.source, row["odd.name"]) for row in rows_by_id.values()
    } == {("mine",) * 4}


@pytest.mark.parametrize("texts", [[], ["too short", None]])
def test_corpus_without_full_windows_is_unchanged(spark, texts):
    assert_same_rows(
        remove_repeated_passages(corpus(spark, texts)).select("doc_id", "text"),
        list(enumerate(texts)),
    )
