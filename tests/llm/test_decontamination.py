import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from cupel.llm.decontamination import (
    HammingIndex,
    WindowFingerprints,
    benchmark_contamination,
    drop_contaminated,
    find_benchmark_items,
)
from cupel.llm.words import hash_ngrams
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def make_benchmark(spark, texts):
    return corpus(spark, texts).toDF("item_id", "text")


def test_sample_contamination_matches_naive_substring_search(
    spark, sample_folder, sample_texts
):
    def normalize(text):
        return f" {' '.join(re.findall(r'[^\W_]+', text.lower()))} "

    items = list(
        map(
            normalize,
            pq.read_table(f"{sample_folder}/benchmark.parquet")["text"].to_pylist(),
        )
    )
    expected = [
        (doc_id, sum(map(normalize(text).__contains__, items)))
        for doc_id, text in sample_texts
    ]
    actual_df = benchmark_contamination(spark, sample_folder).select(
        "doc_id", "n_items", "contaminated"
    )
    assert any(count for _, count in expected)
    assert_same_rows(
        actual_df, [(doc_id, count, count > 0) for doc_id, count in expected]
    )


@pytest.mark.parametrize("radius", [0, 3, 7, 11, 12])
def test_hamming_index_returns_exactly_the_fingerprints_within_radius(radius):
    rng = random.Random(radius)
    fingerprints = [rng.getrandbits(64) for _ in range(40)] * 2
    queries = [
        rng.choice(fingerprints)
        ^ sum(1 << bit for bit in rng.sample(range(64), n % 15))
        for n in range(900)
    ]
    distances = {
        ((a ^ b).bit_count(), i, j)
        for i, a in enumerate(queries)
        for j, b in enumerate(fingerprints)
    }
    actual = HammingIndex(np.array(fingerprints, np.uint64), radius).search(
        np.array(queries, np.uint64)
    )
    assert actual == {triple for triple in distances if triple[0] <= radius}


@pytest.mark.parametrize("size", [2, 30, 254, 700])
def test_prefix_sum_fingerprints_match_naive_simhash(size):
    hashes = np.random.default_rng(size).integers(2**64, size=1500, dtype=np.uint64)
    fingerprints = WindowFingerprints(hashes, size).of_size(size)
    assert len(fingerprints) == len(hashes) - size + 1
    for start in (0, 1, 600, len(fingerprints) - 1):
        bigram_hashes = hash_ngrams(hashes[start : start + size], 2).tolist()
        bit_counts = [
            sum(bigram_hash >> bit & 1 for bigram_hash in bigram_hashes)
            for bit in range(64)
        ]
        assert fingerprints[start] == sum(
            1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(bigram_hashes)
        )


@pytest.mark.parametrize("index_bytes", [2**26, 2**18])
def test_matches_items_of_any_length_ignoring_case_and_punctuation(spark, index_bytes):
    rng = random.Random(3)
    items = [
        [f"q{length}", *generate_words(rng, length - 1)]
        for length in [*range(1, 70), 300, 900]
    ]
    offsets = [rng.choice([0, 5, 200]) for _ in items[:-1]] + [8000]
    texts = [
        " ".join(generate_words(rng, offset))
        + " “"
        + ",\n".join(item).upper()
        + "” "
        + " ".join(generate_words(rng, offset % 7))
        for item, offset in zip(items, offsets, strict=True)
    ]
    documents_df = corpus(
        spark, [*texts, " ".join(generate_words(rng, 20_000)), *EDGE_CASE_TEXTS]
    )
    matches_df = find_benchmark_items(
        documents_df,
        make_benchmark(spark, map(" ".join, items)),
        index_bytes=index_bytes,
    )
    assert_same_rows(
        matches_df,
        [
            (n, n, offset, offset + len(items[n]), 1.0)
            for n, offset in enumerate(offsets)
        ],
    )


def test_matches_single_word_edit_but_not_partial_or_shuffled_items(spark):
    rng = random.Random(4)
    item = generate_words(rng, 58)
    edited = [*item[:30], "changed", *item[31:]]
    texts = [edited, item[:29], item[29:], rng.sample(item, 58), edited + item + item]
    matches_df = find_benchmark_items(
        corpus(spark, map(" ".join, texts)), make_benchmark(spark, [" ".join(item)])
    )
    weights = [len(" ".join(item[start : start + 5])) for start in range(54)]
    assert_same_rows(
        matches_df,
        [(0, 0, 0, 58, 1 - sum(weights[26:31]) / sum(weights)), (4, 0, 58, 116, 1.0)],
    )


def test_handles_edge_case_items_duplicate_rows_and_conflicting_columns(spark):
    benchmark_df = make_benchmark(
        spark,
        [(1, None), (2, ""), (3, "?!"), (None, "again " * 20), (None, "again " * 20)],
    )
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one")]
    documents_df = with_conflicting_columns(
        corpus(spark, rows), "item_id", "similarity"
    )
    assert_same_rows(
        find_benchmark_items(documents_df, benchmark_df), [(9, None, 0, 20, 1.0)] * 2
    )
    assert_same_rows(
        drop_contaminated(documents_df, benchmark_df),
        [(*row, *["mine"] * 3) for row in rows if row[0] != 9],
    )


def test_broadcast_size_stays_bounded_with_duplicate_items(spark, monkeypatch):
    sizes = []
    original_broadcast = spark.sparkContext.broadcast

    def broadcast_spy(block):
        sizes.append(len(block))
        return original_broadcast(block)

    monkeypatch.setattr(spark.sparkContext, "broadcast", broadcast_spy)
    benchmark_df = make_benchmark(spark, [(1, "the very same item")] * 30)
    matches_df = find_benchmark_items(
        corpus(spark, ["here is the very same item"]), benchmark_df, index_bytes=2**17
    )
    assert_same_rows(matches_df, [(0, 1, 2, 6, 1.0)] * 30)
    assert sum(sizes) == 30 and max(sizes) <= 16


@pytest.mark.parametrize(("texts", "items"), [([], ["a b"]), (["a b"], [])])
def test_empty_input_returns_no_matches(spark, texts, items):
    assert find_benchmark_items(
        corpus(spark, texts), make_benchmark(spark, items)
    ).isEmpty()
