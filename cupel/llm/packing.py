"""Pack documents into training sequences of several allowed lengths using best-fit decreasing bin packing.

Chunks are placed largest first, each in the open sequence where it leaves the least free space. If none
has capacity, a new sequence is opened at the length with the lowest cost per expected token. Finally,
each sequence is shrunk to the cheapest length that fits its contents.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence
from itertools import accumulate
from operator import neg

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.llm.tables import DOCUMENTS
from cupel.llm.tokens import Tokenizer
from cupel.sinks.scratch import Scratch

CHUNKS_PER_GROUP = 20_000

_PLAN_COLUMNS = [
    "doc_id",
    "token_start",
    "n_tokens",
    "sequence_id",
    "sequence_offset",
    "sequence_length",
]


def estimate_training_costs(
    lengths: Sequence[int] = (512, 1024, 2048, 4096, 8192)
) -> dict[int, float]:
    """Estimate each sequence length's cost in tokens: fixed overhead, a linear term and a quadratic attention term."""
    return {length: 64 + length + length**2 / 65_536 for length in lengths}


def pack_documents(
    documents: DataFrame,
    tokenizer: Tokenizer,
    costs: Mapping[int, float] | None = None,
    group_pieces: int = CHUNKS_PER_GROUP,
) -> DataFrame:
    """Run :func:`plan_sequences` on the token count of each full text, including an EOS token.

    A null or empty text consists of just the EOS token, so every row is in the plan. Other columns are not read.
    """
    return plan_sequences(
        documents.select("doc_id", tokenizer.count("text").alias("n_tokens")),
        costs,
        group_pieces,
    )


def plan_sequences(
    token_counts: DataFrame,
    costs: Mapping[int, float] | None = None,
    group_pieces: int = CHUNKS_PER_GROUP,
) -> DataFrame:
    """Build a packing plan from ``(doc_id, n_tokens)`` rows, with one output row per document chunk.

    Each row assigns ``n_tokens`` tokens starting at ``token_start`` to ``sequence_offset`` in ``sequence_id``,
    whose ``sequence_length`` is a key of ``costs``. Only documents exceeding the maximum length are split.

    Chunks are hash-partitioned into groups of about ``group_pieces``, and each group is packed independently;
    only numeric metadata is shuffled. Size ties are broken by ID, so the plan does not depend on input
    partitioning. Duplicate rows and rows with a null ID are packed normally, a null or non-positive token
    count produces no chunks, and an empty input produces an empty plan.
    """
    costs = dict(estimate_training_costs() if costs is None else costs)
    if not costs or min(costs) < 1:
        raise ValueError(
            "there must be at least one sequence length, and all must be positive"
        )
    max_length = max(costs)
    total_tokens = F.col("n_tokens").cast("bigint")
    # Avoid filtering on the token counts, which would make Spark compute them twice.
    starts = F.when(
        total_tokens > 0, F.sequence(F.lit(0), total_tokens - 1, F.lit(max_length))
    )
    chunks_df = (
        token_counts.select(
            "doc_id", "n_tokens", F.explode(starts).alias("token_start")
        )
        .withColumn(
            "n_tokens", F.least(total_tokens - F.col("token_start"), F.lit(max_length))
        )
        .select(F.col("doc_id").cast("bigint"), "token_start", "n_tokens")
    )
    chunks_df, metrics = Scratch(token_counts.sparkSession).store_measured(
        chunks_df, pieces=F.count("*")
    )
    n_groups = metrics["pieces"] // group_pieces + 1

    def pack_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        sort_keys = [
            ("n_tokens", "descending"),
            ("doc_id", "ascending"),
            ("token_start", "ascending"),
        ]
        group = group.drop_columns("group").sort_by(sort_keys)
        local_ids, offsets, lengths = zip(
            *pack_best_fit(group["n_tokens"].to_pylist(), costs), strict=True
        )
        global_ids = [local_id * n_groups + key[0].as_py() for local_id in local_ids]
        return pa.table([*group.columns, global_ids, offsets, lengths], _PLAN_COLUMNS)

    bucketed_df = chunks_df.withColumn(
        "group", F.pmod(F.xxhash64(*chunks_df.columns), F.lit(n_groups))
    )
    return bucketed_df.groupBy("group").applyInArrow(
        pack_group, ", ".join(f"{name} bigint" for name in _PLAN_COLUMNS)
    )


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> list[tuple[int, int, int]]:
    """Return ``(sequence_id, offset, sequence_length)`` for each chunk. ``sizes`` must be in descending order."""
    suffix_sums = [*accumulate(reversed(sizes), initial=0)][::-1]

    def choose_sequence_length(chunk_idx: int) -> int:
        def cost_per_token(length: int) -> float:
            free_space = length - sizes[chunk_idx]
            candidate_tokens = suffix_sums[
                bisect_left(sizes, -free_space, chunk_idx + 1, key=neg)
            ]
            return costs[length] / (
                sizes[chunk_idx] + min(free_space, candidate_tokens)
            )

        return min(
            (length for length in sorted(costs) if length >= sizes[chunk_idx]),
            key=cost_per_token,
        )

    open_sequences = []
    used_tokens = []
    placements = []
    for chunk_idx, size in enumerate(sizes):
        if (best_fit_idx := bisect_left(open_sequences, (size,))) < len(open_sequences):
            free_space, sequence_id = open_sequences.pop(best_fit_idx)
        else:
            free_space, sequence_id = choose_sequence_length(chunk_idx), len(
                used_tokens
            )
            used_tokens.append(0)
        placements.append((sequence_id, used_tokens[sequence_id]))
        used_tokens[sequence_id] += size
        if free_space > size:
            insort(open_sequences, (free_space - size, sequence_id))
    lengths = [
        min((cost, length) for length, cost in costs.items() if length >= tokens)[1]
        for tokens in used_tokens
    ]
    return [
        (sequence_id, offset, lengths[sequence_id])
        for sequence_id, offset in placements
    ]


def assemble_sequences(
    documents: DataFrame, plan: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Build each sequence's EOS-padded ``token_ids`` and chunk ``offsets`` from a packing plan.

    Documents are deduplicated by ``doc_id``, and rows with a null ID are dropped.
    """
    placement = F.struct(
        "token_start", "n_tokens", "sequence_id", "sequence_offset", "sequence_length"
    )
    placements_df = plan.groupBy("doc_id").agg(
        F.collect_list(placement).alias("places")
    )
    texts_df = (
        documents.select("doc_id", "text")
        .dropDuplicates(["doc_id"])
        .join(placements_df, "doc_id")
    )
    chunks_df = texts_df.select(tokenizer.encode("text").alias("ids"), "places").select(
        "ids", F.inline("places")
    )
    chunk = F.struct(
        "sequence_offset",
        F.slice("ids", F.col("token_start") + 1, F.col("n_tokens")).alias("ids"),
    )
    sorted_chunks = F.sort_array(F.collect_list(chunk)).alias("pieces")
    sequences_df = chunks_df.groupBy("sequence_id", "sequence_length").agg(
        sorted_chunks
    )
    token_ids = F.flatten("pieces.ids")
    padding = F.array_repeat(
        F.lit(tokenizer.end_mark),
        (F.col("sequence_length") - F.size(token_ids)).cast("int"),
    )
    offsets = F.col("pieces.sequence_offset").alias("offsets")
    return sequences_df.select(
        "sequence_id", F.concat(token_ids, padding).alias("token_ids"), offsets
    )


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the plan for packing all documents into sequences of 512 to 8,192 tokens."""
    return pack_documents(DOCUMENTS.read(spark, sf_dir), Tokenizer.load())
