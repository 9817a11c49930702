import random
from functools import reduce
from itertools import pairwise

import pytest
import xxhash
from pyspark.sql import functions as F

from cupel.llm.syncmers import (
    CHARACTER_PATTERN,
    WORD_PATTERN,
    closed_syncmers,
    fingerprint_documents,
    jaccard_similarity,
    find_matching_positions,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_words,
    with_conflicting_columns,
)
from tests.support import evaluate, get_physical_plan


def reference_syncmer_positions(tokens, k, s):
    def hash_smer(smer):
        unsigned = reduce(
            lambda seed, token: xxhash.xxh64_intdigest(token.encode(), seed), smer, 42
        )
        return unsigned - (unsigned >> 63 << 64)

    hashes = [hash_smer(tokens[i : i + s]) for i in range(len(tokens) - s + 1)]
    return [
        i
        for i in range(len(tokens) - k + 1)
        if min(hashes[i : i + k - s + 1]) in (hashes[i], hashes[i + k - s])
    ]


@pytest.mark.parametrize(
    ("k", "s", "unit", "split"),
    [(8, 2, WORD_PATTERN, str.split), (11, 4, CHARACTER_PATTERN, list)],
)
def test_closed_syncmers_match_reference_and_have_bounded_gaps(
    spark, k, s, unit, split
):
    text = " ".join(generate_words(random.Random(6), 400) + ["é🙂"] * 20)
    [anchors] = evaluate(
        spark, lambda column: closed_syncmers(column, k, s, unit), [text]
    )
    tokens = split(text)
    positions = [anchor.position for anchor in anchors]
    assert positions == reference_syncmer_positions(tokens, k, s)
    assert max(after - before for before, after in pairwise(positions)) <= k - s
    kmer_hash_pairs = {
        (tuple(tokens[i : i + k]), kmer_hash) for i, kmer_hash in anchors
    }
    assert (
        len(kmer_hash_pairs)
        == len(dict(kmer_hash_pairs))
        == len({kmer_hash for _, kmer_hash in kmer_hash_pairs})
    )


def test_copied_passage_anchors_match_at_constant_offset(spark):
    rng = random.Random(7)
    passage = generate_words(rng, 100)
    left = closed_syncmers(F.lit(" ".join(passage)))
    shifted_text = " ".join(
        generate_words(rng, 37) + passage + generate_words(rng, 20) + passage
    ).upper()
    anchors, matches = (
        corpus(spark, [shifted_text])
        .select(left, find_matching_positions(left, closed_syncmers("text")))
        .first()
    )
    assert matches == [(anchor.position, anchor.position + 37) for anchor in anchors]


def test_jaccard_similarity_decreases_as_words_are_replaced(spark):
    rng = random.Random(8)
    words = generate_words(rng, 900)
    texts = [
        " ".join(words[:num_shared] + generate_words(rng, 900 - num_shared))
        for num_shared in (900, 600, 0)
    ]
    original = closed_syncmers(F.lit(texts[0]))
    similarities = evaluate(
        spark,
        lambda text: jaccard_similarity(original, closed_syncmers(text)),
        [*texts, None],
    )
    assert similarities == [1, pytest.approx(0.5, abs=0.06), 0, 0]
    assert evaluate(
        spark,
        lambda text: jaccard_similarity(
            closed_syncmers(text), closed_syncmers(F.lit(""))
        ),
        [None],
    ) == [1]


def test_fingerprints_edge_cases_and_duplicates_without_shuffle_or_python_udf(spark):
    fingerprinted_df = fingerprint_documents(
        with_conflicting_columns(
            corpus(spark, EDGE_CASE_TEXTS * 2), "anchors", "fingerprint", "hash"
        )
    )
    fingerprints = [
        row.fingerprint for row in fingerprinted_df.orderBy("doc_id").collect()
    ]
    assert fingerprints[:10] == fingerprints[10:] and fingerprints[:3] == [""] * 3
    assert len(set(fingerprints[3:10])) == 7 and len(fingerprints[3]) == 8
    assert fingerprint_documents(corpus(spark, [])).isEmpty()
    plan = get_physical_plan(
        fingerprint_documents(spark.range(3).selectExpr("string(id) AS text"))
    )
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))
