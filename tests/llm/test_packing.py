import base64
import random
from collections import defaultdict

import pytest
import tiktoken

from cupel.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    pack_documents,
    packed_documents,
    plan_sequences,
    estimate_training_costs,
)
from cupel.llm.tokens import SPLIT_PATTERN, Tokenizer
from cupel.session import create_local_df
from cupel.sinks.scratch import Scratch
from tests.llm.support import EDGE_CASE_TEXTS, corpus, with_conflicting_columns
from tests.support import assert_same_rows, get_physical_plan


@pytest.fixture(scope="module")
def encoding():
    lines = map(bytes.split, Tokenizer.load().vocabulary.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def validate_sequences(plan, token_counts, costs):
    """Assert that all tokens are packed without gaps or overlaps, and return each sequence's length and token count."""
    doc_offsets = defaultdict(int)
    sequence_offsets = defaultdict(int)
    lengths = {}
    for chunk in sorted(plan, key=lambda chunk: chunk.token_start):
        assert (
            chunk.token_start == doc_offsets[chunk.doc_id]
            and chunk.token_start % max(costs) == 0
        )
        doc_offsets[chunk.doc_id] += chunk.n_tokens
    assert doc_offsets == token_counts
    for chunk in sorted(plan, key=lambda chunk: chunk.sequence_offset):
        assert chunk.sequence_offset == sequence_offsets[chunk.sequence_id]
        assert (
            lengths.setdefault(chunk.sequence_id, chunk.sequence_length)
            == chunk.sequence_length
        )
        sequence_offsets[chunk.sequence_id] += chunk.n_tokens
    assert all(
        lengths[sequence_id] == min(length for length in costs if length >= n_tokens)
        for sequence_id, n_tokens in sequence_offsets.items()
    )
    return [
        (lengths[sequence_id], n_tokens)
        for sequence_id, n_tokens in sequence_offsets.items()
    ]


def test_packs_entire_sample_corpus_with_minimal_padding(
    spark, sample_folder, sample_texts, encoding
):
    token_counts = {
        doc_id: len(encoding.encode_ordinary(text)) + 1 for doc_id, text in sample_texts
    }
    sequences = validate_sequences(
        packed_documents(spark, sample_folder).collect(),
        token_counts,
        estimate_training_costs(),
    )
    assert sum(token_counts.values()) / sum(length for length, _ in sequences) > 0.99
    assert len({length for length, _ in sequences}) >= 3


def test_best_fit_picks_least_remaining_capacity_and_shrinks_last_sequence():
    costs = {4: 5, 6: 7, 10: 10}
    assert pack_best_fit([7, 6, 6, 4, 3], costs) == [
        (0, 0, 10),
        (1, 0, 10),
        (2, 0, 6),
        (1, 6, 10),
        (0, 7, 10),
    ]


def test_costs_determine_new_sequence_length():
    assert pack_best_fit([4, 4], {4: 4, 8: 9}) == [(0, 0, 4), (1, 0, 4)]
    assert pack_best_fit([4, 4], {4: 4, 8: 7}) == [(0, 0, 8), (0, 4, 8)]


def test_multi_group_plan_is_independent_of_partitioning(spark):
    rng = random.Random(5)
    token_counts = {n: rng.choice([40, rng.randint(1, 700)]) for n in range(3000)}
    costs = estimate_training_costs([64, 128, 256])
    df = create_local_df(
        spark,
        [*token_counts.items(), (-1, None), (-2, 0)],
        "doc_id bigint, n_tokens int",
    )
    plan = plan_sequences(df, costs, group_pieces=500).collect()
    validate_sequences(plan, token_counts, costs)
    assert_same_rows(plan_sequences(df.repartition(5), costs, group_pieces=500), plan)


def test_assembled_sequences_decode_to_original_texts(spark, encoding):
    tokenizer = Tokenizer.load()
    documents_df = with_conflicting_columns(
        corpus(spark, EDGE_CASE_TEXTS), "n_tokens", "group", "sequence_id"
    )
    plan_df = pack_documents(documents_df, tokenizer)
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(documents_df, plan_df, tokenizer).collect()
    }
    tokens_by_doc = defaultdict(list)
    for chunk in sorted(plan_df.collect()):
        sequence = sequences[chunk.sequence_id]
        assert (
            len(sequence.token_ids) == chunk.sequence_length
            and chunk.sequence_offset in sequence.offsets
        )
        tokens_by_doc[chunk.doc_id] += sequence.token_ids[chunk.sequence_offset :][
            : chunk.n_tokens
        ]
    assert {token_ids[-1] for token_ids in tokens_by_doc.values()} == {
        tokenizer.end_mark
    }
    assert [
        encoding.decode(token_ids[:-1]) for token_ids in tokens_by_doc.values()
    ] == [text or "" for text in EDGE_CASE_TEXTS]


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    plan_df = pack_documents(
        corpus(spark, [(1, "a"), (1, "a"), (None, "a")]), Tokenizer.load()
    )
    assert_same_rows(
        plan_df, [(1, 0, 2, 0, 0, 512), (1, 0, 2, 0, 2, 512), (None, 0, 2, 0, 4, 512)]
    )
    assert pack_documents(corpus(spark, []), Tokenizer.load()).isEmpty()


def test_each_text_is_tokenized_once(spark, monkeypatch):
    plans, original_store = [], Scratch.store
    monkeypatch.setattr(
        Scratch,
        "store",
        lambda scratch, df: plans.append(get_physical_plan(df))
        or original_store(scratch, df),
    )
    pack_documents(corpus(spark, ["a b"]), Tokenizer.load())
    assert [plan.count("ArrowEvalPython") for plan in plans] == [1]
