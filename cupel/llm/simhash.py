"""Near-duplicate detection using SimHash with pigeonring filtering (Qin and Xiao, 2018).

Fingerprint bits are assigned round-robin to a ring of ``m`` segments. If two fingerprints are within
Hamming distance ``d``, there is a starting segment from which every chain of ``n`` consecutive segments
has at most ``n * d / m`` differing bits. The longest chain that allows no differences is the bucket key,
and the longer chains prune a bucket's candidate pairs before the full distance is computed.

Exact duplicates share a fingerprint, so they are never compared. Oversized buckets are not compared
directly either: their remaining bits form a new ring, which splits them without losing any match.
"""

import json
import operator
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.llm.tables import DOCUMENTS
from cupel.llm.words import parts, map_texts
from cupel.operators.components import connected_components
from cupel.operators.joins import join_groups
from cupel.sinks.scratch import Scratch

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
BUCKET_SIZE = 1024
_SEED = 42
_COMPARISON_BATCH_SIZE = 2**15


@dataclass(frozen=True)
class Chain:
    """Filters for one starting segment: a mask of bits that must match, then ``(mask, max distance)`` for longer chains."""

    key: int
    budgets: tuple[tuple[int, int], ...]


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the text's 64-bit SimHash: a bit is set if it is set in the XXH64 of more than half of the shingles.

    ASCII letters are lowercased first, and repeated shingles count every time. A text shorter than a
    shingle is treated as one shingle. Null or text without words has the fingerprint zero.
    """

    def hash_text(encoded: bytes) -> bytes:
        words = encoded.lower().split()
        shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
        shingles = map(b" ".join, zip(*shifted, strict=False))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).tobytes()

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(map(hash_text, texts.cast(pa.binary()).to_pylist())), np.int64
            )
        )

    return map_texts(text, lambda: hash_batch, "bigint")


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row; see :func:`group_fingerprints`.

    Null and empty texts have the fingerprint zero, so they share a group. Other columns are not read.
    """
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    return group_fingerprints(documents.select("doc_id", fingerprint), max_distance)


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Add ``component_id``, the minimum id in the connected component, to each ``(doc_id, fingerprint)`` row.

    Fingerprints are connected if they differ in at most ``max_distance`` bits. ``bucket_size`` limits the
    buckets compared pairwise and does not affect the result. Duplicate rows are preserved, null ids are
    ignored when choosing the component id, and empty input yields empty output.
    """
    _check_bounds(max_distance, bucket_size)
    scratch = Scratch(fingerprints.sparkSession)
    fingerprints = scratch.store(fingerprints.select("doc_id", "fingerprint"))
    distinct_df = fingerprints.groupBy("fingerprint").agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("first")
    )
    labelled = scratch.store(
        _with_components(scratch.store(distinct_df), max_distance, bucket_size)
    )
    components = labelled.groupBy("component").agg(
        F.count("*").alias("count"), F.min("first").alias("component_id")
    )
    component_ids = join_groups(labelled, components, ["component"], scratch)
    component_ids = component_ids.select(
        "fingerprint", F.col("copies").alias("count"), "component_id"
    )
    return join_groups(fingerprints, component_ids, ["fingerprint"], scratch).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate group, with all its columns.

    Rows that share an id are fingerprinted separately. Ties within a group keep a single row, the one with
    the smallest text hash. Rows with a null id can connect other rows but are always dropped.
    """
    _check_bounds(max_distance, BUCKET_SIZE)
    join_keys = ["doc_id", "content"]
    rows = documents.select(
        "doc_id", F.xxhash64("text").alias("content"), F.struct("*").alias("row")
    )
    fingerprints = rows.select(
        *join_keys, simhash("row.text", shingle_words).alias("fingerprint")
    )
    min_key = F.min(F.when(F.col("doc_id").isNotNull(), F.struct(*join_keys))).alias(
        "first"
    )
    distinct_df = Scratch(documents.sparkSession).store(
        fingerprints.groupBy("fingerprint").agg(min_key)
    )
    groups = _with_components(distinct_df, max_distance, BUCKET_SIZE).groupBy(
        "component"
    )
    representatives = groups.agg(F.min("first").alias("leader")).select("leader.*")
    return (
        rows.join(representatives, join_keys, "left_semi")
        .dropDuplicates(join_keys)
        .select("row.*")
    )


def build_ring_chains(matched_mask: int, max_distance: int) -> list[Chain]:
    """Build a ring from the bits outside ``matched_mask`` and return one chain per starting segment."""
    free_bits = [1 << bit for bit in range(64) if not matched_mask >> bit & 1]
    num_segments = min(2 * max_distance + 1, len(free_bits))
    ring = [sum(free_bits[i::num_segments]) for i in range(num_segments)]
    chains = []
    for start in range(num_segments):
        prefix_masks = accumulate(ring[start:] + ring[:start], operator.or_)
        budget_masks = {
            length * max_distance // num_segments: mask
            for length, mask in enumerate(prefix_masks, 1)
        }
        chains.append(
            Chain(
                matched_mask | budget_masks[0],
                tuple(
                    (budget_masks[budget], budget) for budget in range(1, max_distance)
                ),
            )
        )
    return chains


def _check_bounds(max_distance: int, bucket_size: int) -> None:
    if not 0 <= max_distance < bucket_size.bit_length():
        raise ValueError(
            "max_distance must not be negative, and bucket_size must be at least 2 ** max_distance"
        )


def _with_components(
    distinct_df: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Label each distinct ``fingerprint`` with its ``component``, identified by an arbitrary member fingerprint."""
    with Scratch(distinct_df.sparkSession) as scratch:
        labels = connected_components(
            _find_edges(
                distinct_df.select("fingerprint"), max_distance, bucket_size, scratch
            )
        )
    labelled = distinct_df.join(
        labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return labelled.withColumn("component", F.coalesce("component", "fingerprint"))


def _find_edges(
    fingerprints: DataFrame, max_distance: int, bucket_size: int, scratch: Scratch
) -> DataFrame:
    """Return edges ``(a, b)`` between distinct fingerprints that yield the same components as all matching pairs."""
    members, pending_masks = fingerprints.withColumn("parent", F.lit(0)), {0: 0}
    bucket_keys, edge_dfs = ["chain", "bucket"], []
    while pending_masks:
        chains, rings = [], [[] for _ in range(max(pending_masks) + 1)]
        for parent, matched_mask in pending_masks.items():
            for chain in build_ring_chains(matched_mask, max_distance):
                rings[parent].append(
                    {"chain": len(chains), "key": _to_signed_int64(chain.key)}
                )
                chains.append(chain)
        ring = F.from_json(
            F.lit(json.dumps(rings)), "array<array<struct<chain: int, key: bigint>>>"
        )[F.col("parent")]
        bucketed = members.select("fingerprint", F.inline(ring))
        bucketed = bucketed.selectExpr(
            "chain", "fingerprint & key AS bucket", "fingerprint"
        )
        is_oversized = F.col("count") > bucket_size
        candidates, metrics = scratch.store_measured(
            join_groups(
                bucketed,
                bucketed.groupBy(bucket_keys).count().filter("count > 1"),
                bucket_keys,
                scratch,
            ),
            crowded=F.collect_set(F.when(is_oversized, F.col("chain"))),
        )
        # Sort so that a task retried after executor loss emits identical edges.
        sorted_members = F.sort_array(F.collect_list("fingerprint")).alias("members")
        buckets = (
            candidates.filter(~is_oversized).groupBy(bucket_keys).agg(sorted_members)
        )
        edge_dfs.append(_link_buckets(buckets, chains, max_distance))
        members = candidates.filter(is_oversized).selectExpr(
            "fingerprint", "chain AS parent"
        )
        pending_masks = {
            chain_id: chains[chain_id].key for chain_id in sorted(metrics["crowded"])
        }
    return reduce(DataFrame.union, edge_dfs)


def _link_buckets(
    buckets: DataFrame, chains: list[Chain], max_distance: int
) -> DataFrame:
    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chain_ids = batch["chain"].to_numpy()
            for chain_id in np.unique(chain_ids):
                members = batch["members"].filter(chain_ids == chain_id)
                for chunk in parts(
                    members.value_lengths().to_numpy(), _COMPARISON_BATCH_SIZE
                ):
                    yield _find_spanning_edges(
                        members[chunk], chains[chain_id], max_distance
                    )

    return buckets.mapInArrow(generate_edges, "a bigint, b bigint")


def _find_spanning_edges(
    buckets: pa.ListArray, chain: Chain, max_distance: int
) -> pa.RecordBatch:
    """Return at most one edge per bucket member, pointing to the root of its component within that bucket."""
    members = buckets.flatten().to_numpy()
    sizes = buckets.value_lengths().to_numpy()
    bits = members.view(np.uint64)
    bucket_end = np.repeat(np.cumsum(sizes), sizes)
    root = np.arange(len(members))
    left = np.arange(len(members))
    for offset in count(1):
        left = left[left + offset < bucket_end[left]]
        if not len(left):
            break
        candidates = left
        diff_bits = bits[left] ^ bits[left + offset]
        for mask, budget in chain.budgets:
            within_budget = np.bitwise_count(diff_bits & np.uint64(mask)) <= budget
            candidates = candidates[within_budget]
            diff_bits = diff_bits[within_budget]
        candidates = candidates[np.bitwise_count(diff_bits) <= max_distance]
        _union_components(root, candidates, candidates + offset)
    is_non_root = members != members[root]
    return pa.record_batch({"a": members[is_non_root], "b": members[root][is_non_root]})


def _union_components(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root[:] = root[root]


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the minimum id in its near-duplicate group."""
    groups = group_near_duplicates(DOCUMENTS.read(spark, sf_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
