"""Detect benchmark items in documents using SimHash over item-sized sliding windows.

Item lengths are rounded down to a fixed series of window sizes at most 25% apart, so documents are
fingerprinted at every word for a few sizes rather than for every item length. Each item is indexed
by its first, middle and last window of that size.

The index uses multi-index hashing (Norouzi, Punjani and Fleet, 2012). Fingerprints that differ in at
most ``r`` bits differ in at most ``r // 4`` bits of one of their four blocks, so looking up each block
finds every indexed fingerprint within the radius. Candidates are then verified by word shingle overlap.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.llm.tables import BENCHMARK, DOCUMENTS
from cupel.llm.words import (
    Words,
    concat_ranges,
    hash_ngrams,
    text_or_empty,
    iter_text_batches,
)
from cupel.sinks.scratch import Scratch

RADIUS = 11
SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
INDEX_BYTES = 2**26

# Index memory used by one item's windows at the default radius, excluding its text.
_BYTES_PER_ITEM = 8192
_BLOCKS = 4
_BLOCK_VALUES = 2**16
_WINDOW_BATCH_SIZE = 2**13
_MATCHES_SCHEMA = (
    "doc_id bigint, item_id bigint, start bigint, stop bigint, similarity double"
)


class HammingIndex:
    """Index for finding all fingerprints within Hamming distance ``radius`` of a query."""

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self.fingerprints = fingerprints
        self.radius = radius
        xor_masks = np.flatnonzero(
            np.bitwise_count(np.arange(_BLOCK_VALUES)) <= radius // _BLOCKS
        ).astype(np.uint16)
        # Index each fingerprint under all neighboring block values, so a query needs only one lookup per block.
        self.tables = []
        for block in _split_fingerprints(fingerprints):
            keys = (block[:, None] ^ xor_masks).ravel()
            sizes = np.bincount(keys, minlength=_BLOCK_VALUES).astype(np.int32)
            entries = (np.argsort(keys, kind="stable") // len(xor_masks)).astype(
                np.int32
            )
            self.tables.append(
                (sizes > 0, np.cumsum(sizes, dtype=np.int32) - sizes, sizes, entries)
            )

    def search(self, queries: np.ndarray) -> set[tuple[int, int, int]]:
        """Return ``(distance, query_idx, entry_idx)`` for every query-fingerprint pair within the radius."""
        matches = set()
        for block, (occupied, starts, sizes, entries) in zip(
            _split_fingerprints(queries), self.tables, strict=True
        ):
            query_idx = np.flatnonzero(occupied.take(block))
            keys = block.take(query_idx)
            counts = sizes.take(keys)
            query_idx = np.repeat(query_idx, counts)
            entry_idx = entries.take(concat_ranges(starts.take(keys), counts))
            distance = np.bitwise_count(
                queries.take(query_idx) ^ self.fingerprints.take(entry_idx)
            )
            hits = np.flatnonzero(distance <= self.radius)
            matches.update(
                zip(
                    distance[hits].tolist(),
                    query_idx[hits].tolist(),
                    entry_idx[hits].tolist(),
                    strict=True,
                )
            )
        return matches


class WindowFingerprints:
    """Computes the SimHash of any window in a word sequence from prefix sums of its bigram hash bits."""

    def __init__(self, hashes: np.ndarray, max_size: int):
        self.hashes = hashes
        # Several counters are packed into each 64-bit sum. Overflow is safe because the difference of two sums fits.
        self.counter = np.min_scalar_type(max_size)
        bits = np.unpackbits(
            np.append(np.uint64(0), hash_ngrams(hashes, 2)).view(np.uint8)
        ).reshape(-1, 64)
        self.sums = bits.astype(self.counter, copy=False).view(np.uint64).cumsum(axis=0)

    def of_size(self, size: int) -> np.ndarray:
        """Return the fingerprint of every sliding window of ``size`` words."""
        if not (n_bigrams := size - 1):
            return self.hashes
        bit_counts = (self.sums[n_bigrams:] - self.sums[:-n_bigrams]).view(self.counter)
        return np.packbits(bit_counts > n_bigrams // 2).view(np.uint64)


class BenchmarkIndex:
    """Search index over one partition of benchmark items."""

    def __init__(self, texts: pa.Array, radius: int):
        self.words = Words.folded(texts)
        self.windows: dict[int, list[tuple[int, int]]] = defaultdict(list)
        fingerprints = defaultdict(list)
        hashes = self.words.hashes()
        for item_idx, item_hashes in enumerate(
            np.split(hashes, self.words.bounds[1:-1])
        ):
            if len(item_hashes):
                size = window_size(len(item_hashes))
                offsets = sorted(
                    {0, (len(item_hashes) - size) // 2, len(item_hashes) - size}
                )
                self.windows[size] += [(item_idx, offset) for offset in offsets]
                fingerprints[size].append(
                    WindowFingerprints(item_hashes, size).of_size(size)[offsets]
                )
        self.by_size = {
            size: HammingIndex(np.concatenate(arrays), radius)
            for size, arrays in fingerprints.items()
        }

    def candidates(self, words: Words) -> dict[tuple[int, int], list[tuple[int, int]]]:
        """Map ``(text_idx, item_idx)`` to each candidate window's Hamming distance and implied item start position."""
        candidates = defaultdict(list)
        hashes = words.hashes()
        max_size = max(self.by_size, default=1)
        for batch_start in range(0, len(hashes), _WINDOW_BATCH_SIZE):
            windows = WindowFingerprints(
                hashes[batch_start : batch_start + _WINDOW_BATCH_SIZE + max_size],
                max_size,
            )
            for size, index in self.by_size.items():
                for distance, pos, entry_idx in index.search(
                    windows.of_size(size)[:_WINDOW_BATCH_SIZE]
                ):
                    (item_idx, offset), text_idx = self.windows[size][entry_idx], int(
                        words.text_of(batch_start + pos)
                    )
                    if batch_start + pos + size <= words.bounds[text_idx + 1]:
                        candidates[text_idx, item_idx].append(
                            (distance, batch_start + pos - offset)
                        )
        return candidates

    def matches(
        self, words: Words, shingle_words: int
    ) -> Iterator[tuple[int, int, int, int, float]]:
        """Yield ``(text_idx, item_idx, start, stop, similarity)`` for the best candidate of each text-item pair."""
        for (text_idx, item_idx), candidates in self.candidates(words).items():
            item_words = self.words.between(*self.words.bounds[item_idx : item_idx + 2])
            size = min(shingle_words, len(item_words))
            shingles = weighted_shingles(item_words, size)
            (text_start, text_end), best = words.bounds[
                text_idx : text_idx + 2
            ].tolist(), (0, 0, 0.0)
            for pos in dict.fromkeys(pos for _, pos in sorted(candidates)):
                start = max(pos, text_start)
                stop = min(pos + len(item_words), text_end)
                similarity = (
                    shingles & weighted_shingles(words.between(start, stop), size)
                ).total() / shingles.total()
                if similarity > best[-1]:
                    best = (start - text_start, stop - text_start, similarity)
                if similarity == 1:
                    break
            yield text_idx, item_idx, *best


def window_size(n_words: int) -> int:
    """Round ``n_words`` down to a window size. Sizes above 1 are even, so the odd bigram count avoids SimHash ties."""
    size, next_size = 1, 2
    while next_size <= n_words:
        size = next_size
        next_size = next_size + 2 * max(next_size // 8, 1)
    return size


def weighted_shingles(words: list[bytes], size: int) -> Counter:
    """Weight each shingle by byte length times frequency, which down-weights runs of short common words."""
    shingles = Counter(
        map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    )
    return Counter(
        {shingle: count * len(shingle) for shingle, count in shingles.items()}
    )


def find_benchmark_items(
    documents: DataFrame,
    benchmark: DataFrame,
    radius: int = RADIUS,
    shingle_words: int = SHINGLE_WORDS,
    min_similarity: float = MIN_SIMILARITY,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``start``, ``stop`` and ``similarity`` for each item found in a document.

    Case, punctuation and whitespace are ignored. ``similarity`` is the fraction of the item's shingle weight
    contained in the document's word range ``[start, stop)``. Among multiple occurrences, the most similar is
    returned, with ties broken by Hamming distance, then position. An item shorter than a shingle is one shingle.

    Documents are not shuffled. The benchmark is split into partitions of at most ``index_bytes`` plus one item.
    Each is broadcast in turn and matched against all documents; the result does not depend on the partitioning.

    Null texts and texts without words never match, on either side. Duplicate rows produce duplicate matches,
    null IDs are passed through, other columns are not read, and an empty input produces an empty result.
    """
    texts = documents.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    items = benchmark.select(
        F.col("item_id").cast("bigint"), text_or_empty().alias("text")
    )
    scratch = Scratch(documents.sparkSession)

    def find_matches(partition_df: DataFrame) -> DataFrame:
        broadcast_items = documents.sparkSession.sparkContext.broadcast(
            partition_df.toArrow()
        )

        def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            item_ids, item_texts = (
                column.combine_chunks() for column in broadcast_items.value.columns
            )
            index = BenchmarkIndex(item_texts, radius)
            for rows in (
                batch[row_slice]
                for batch in batches
                for row_slice in iter_text_batches(batch["text"])
            ):
                matches = index.matches(Words.folded(rows["text"]), shingle_words)
                if verified := [
                    match for match in matches if match[-1] >= min_similarity
                ]:
                    text_idx, item_idx, *match_columns = map(
                        pa.array, zip(*verified, strict=True)
                    )
                    columns = [
                        rows["doc_id"].take(text_idx),
                        item_ids.take(item_idx),
                        *match_columns,
                    ]
                    yield pa.record_batch(
                        columns, ["doc_id", "item_id", "start", "stop", "similarity"]
                    )

        matches_df = scratch.store(texts.mapInArrow(scan_batches, _MATCHES_SCHEMA))
        broadcast_items.destroy()
        return matches_df

    return reduce(
        DataFrame.union,
        map(find_matches, _partition_items(items, index_bytes, scratch)),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **kwargs
) -> DataFrame:
    """Drop documents in which :func:`find_benchmark_items` finds a match, preserving all columns.

    Rows that share an ID are kept or dropped together. Rows with a null ID cannot be verified and are dropped.
    """
    contaminated_ids = find_benchmark_items(documents, benchmark, **kwargs).select(
        "doc_id"
    )
    return (
        documents.filter("doc_id IS NOT NULL")
        .join(contaminated_ids, "doc_id", "left_anti")
        .to(documents.schema)
    )


def _partition_items(
    items: DataFrame, index_bytes: int, scratch: Scratch
) -> list[DataFrame]:
    """Split items into partitions of verified size. Rows are hashed by row ID, so duplicates are spread out too."""
    size = F.octet_length("text") + _BYTES_PER_ITEM
    hashed_df = items.withColumn("lot", F.xxhash64(F.monotonically_increasing_id()))
    hashed_df, metrics = scratch.store_measured(hashed_df, size=F.sum(size))
    n_partitions = (metrics["size"] or 0) // index_bytes + 1
    while True:
        partition_id = F.pmod("lot", F.lit(n_partitions))
        sizes_df = hashed_df.groupBy(partition_id).agg(
            (F.sum(size) - F.max(size)).alias("size")
        )
        if (sizes_df.agg(F.max("size")).first()[0] or 0) <= index_bytes:
            return [
                hashed_df.filter(partition_id == i).drop("lot")
                for i in range(n_partitions)
            ]
        n_partitions += n_partitions // 8 + 1


def _split_fingerprints(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T.copy()


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched item count, highest similarity and match locations."""
    documents = DOCUMENTS.read(spark, sf_dir)
    match = F.struct("start", "stop", "item_id", "similarity")
    contaminated_df = (
        find_benchmark_items(documents, BENCHMARK.read(spark, sf_dir))
        .groupBy("doc_id")
        .agg(
            F.lit(True).alias("contaminated"),
            F.count("*").alias("n_items"),
            F.max("similarity").alias("similarity"),
            F.to_json(F.sort_array(F.collect_list(match))).alias("matches"),
        )
    )
    defaults = {"contaminated": False, "n_items": 0, "similarity": 0.0, "matches": "[]"}
    return (
        documents.select("doc_id")
        .join(contaminated_df, "doc_id", "left")
        .fillna(defaults)
    )
