"""Remove passages that appear in an earlier document, using sharded Aho-Corasick automata.

Duplicate passages are detected coarse to fine. Each word window has an anchor (minimizer), the minimum hash
of its n-grams, shared by about twenty neighbouring windows. A window whose anchor appears in no other
document cannot be a duplicate. The remaining windows are extracted as excerpts, and an excerpt duplicated
in full is a passage. Individual windows are counted only for the first copy of each excerpt, and duplicate
windows are also merged into passages. A passage's text comes from the first document that contains it.

Documents are then hash-partitioned into shards by id. Each shard builds automata from the passages its
documents may repeat and scans all of its documents with them. Work therefore scales with corpus size rather
than shard count times corpus size, and a passage found in a third of all documents is one pattern per shard.

The automata match the actual words, so a 64-bit hash collision never removes a word. At worst, the
colliding window goes undetected.
"""

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cupel.llm.tables import DOCUMENTS
from cupel.llm.words import (
    WORD_PATTERN,
    Words,
    parts,
    hash_ngrams,
    reduce_sliding_windows,
    text_or_empty,
    iter_text_batches,
)
from cupel.operators.joins import join_groups
from cupel.operators.ranking import first_per_key
from cupel.sinks.scratch import Scratch

WINDOW_WORDS = 50
# An automaton uses about 60 bytes of memory per byte of passage text.
SHARD_BYTES = 2**20

_EXCERPT_WINDOWS = 512
_ROW_BYTES = 64
_DEDUPLICATED_TEXT_SCHEMA = "text string, n_words bigint, n_removed bigint, removed array<struct<start: bigint, stop: bigint>>"


def remove_repeated_passages(
    documents: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove the words of every window that also appears in a document with a smaller id.

    A window is ``window_words`` consecutive words, matched exactly against the original input. ``text``
    keeps its original whitespace between the remaining words. Adds ``n_words``, ``n_removed`` and
    ``removed``, the ranges of removed word indices. ``shard_bytes`` limits memory use per task and does
    not affect the result.

    Each input row is returned exactly once. Null text stays null and has no words, and text shorter than
    a window is unchanged. Repeats within a document or between rows that share an id are not removed,
    and rows with a null id are unchanged.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    spark = documents.sparkSession
    texts = documents.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    with Scratch(spark) as scratch:
        corpus_metrics = Observation()
        observed_df = texts.observe(
            corpus_metrics, F.sum(F.octet_length("text") + _ROW_BYTES).alias("bytes")
        )
        anchors = scratch.store(
            _compute_anchors(observed_df.where("doc_id IS NOT NULL"), window_words)
        )
        num_shards = F.lit((corpus_metrics.get["bytes"] or 0) // shard_bytes + 1)
        excerpts = scratch.store(
            _extract_excerpts(
                texts, _find_candidate_windows(anchors, scratch), window_words
            )
        )
        scratch.release(anchors)
        unique_excerpts = scratch.store(
            first_per_key(excerpts, ["excerpt", "text"], ["doc_id"])
        )
        passage_refs = _find_duplicate_excerpts(excerpts, scratch).unionByName(
            _find_duplicate_runs(unique_excerpts, window_words, scratch)
        )
        passage_refs = (
            passage_refs.withColumn("shard", F.pmod(F.xxhash64("doc_id"), num_shards))
            .drop("doc_id")
            .distinct()
        )
        passages = Scratch(spark).store(
            _get_shard_passages(
                scratch.store(passage_refs), unique_excerpts, window_words, scratch
            )
        )

    shard = F.pmod(
        F.xxhash64(F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64("text"))),
        num_shards,
    )
    return _remove_passages_by_shard(documents, shard, passages, shard_bytes)


def _compute_anchors(texts: DataFrame, window_words: int) -> DataFrame:
    """Return one row per run of consecutive windows in a document that share an ``anchor``."""
    ngram_size = window_words // 3 + 1

    def find_anchor_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in iter_text_batches(batch["text"])
        ):
            words = Words.verbatim(rows["text"])
            starts = words.window_starts(window_words)
            ngram_hashes = hash_ngrams(words.hashes(), ngram_size).view(np.int64)
            anchors = reduce_sliding_windows(
                ngram_hashes, window_words - ngram_size + 1, np.minimum
            )[starts]
            row_indices = words.text_of(starts)
            run_starts = np.flatnonzero(
                (np.diff(anchors, prepend=0) != 0)
                | (np.diff(row_indices, prepend=-1) != 0)
            )
            yield pa.record_batch(
                {
                    "anchor": anchors[run_starts],
                    "doc_id": rows["doc_id"].take(row_indices[run_starts]),
                    "start": starts[run_starts] - words.bounds[row_indices[run_starts]],
                    "windows": np.diff(run_starts, append=len(starts)),
                }
            )

    return texts.mapInArrow(
        find_anchor_runs, "anchor bigint, doc_id bigint, start bigint, windows bigint"
    )


def _find_candidate_windows(anchors: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each document's ``runs`` of windows whose anchor is in another document, as alternating starts and stops."""
    is_shared = (F.min("doc_id") < F.max("doc_id")).alias("shared")
    shared_anchors = (
        anchors.groupBy("anchor")
        .agg(F.count("*").alias("count"), is_shared)
        .where("shared")
        .drop("shared")
    )
    runs = F.flatten(
        F.collect_list(F.array("start", F.col("start") + F.col("windows")))
    )
    return scratch.store(
        join_groups(anchors, shared_anchors, ["anchor"], scratch)
        .groupBy("doc_id")
        .agg(runs.alias("runs"))
    )


def _extract_excerpts(
    texts: DataFrame, candidates: DataFrame, window_words: int
) -> DataFrame:
    """Extract the text of the candidate windows as excerpts of bounded length.

    ``excerpt`` is a hash-based id, spaced so that adding a window offset identifies a window within it.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in iter_text_batches(batch["text"])
        ):
            records = set()
            for doc_id, text, runs in zip(*rows.to_pydict().values(), strict=True):
                words = text.encode().split()
                for start, stop in _merge_ranges(np.reshape(runs, (-1, 2))).tolist():
                    for offset in range(start, stop, _EXCERPT_WINDOWS):
                        excerpt = b" ".join(
                            words[
                                offset : min(offset + _EXCERPT_WINDOWS, stop)
                                + window_words
                                - 1
                            ]
                        )
                        excerpt_id = (
                            xxhash.xxh64_intdigest(excerpt) >> 12
                        ) * _EXCERPT_WINDOWS
                        records.add((doc_id, excerpt_id, excerpt.decode()))
            yield pa.record_batch(
                list(zip(*records, strict=True)), ["doc_id", "excerpt", "text"]
            )

    return texts.join(candidates, "doc_id").mapInArrow(
        extract, "doc_id bigint, excerpt bigint, text string"
    )


def _find_duplicate_excerpts(excerpts: DataFrame, scratch: Scratch) -> DataFrame:
    """Find excerpts duplicated in full by a later document. Returns the same columns as :func:`_find_duplicate_runs`."""
    join_keys = ["excerpt", "check"]
    excerpt_hashes = excerpts.select(
        "doc_id", "excerpt", F.xxhash64("text").alias("check")
    )
    groups = (
        excerpt_hashes.groupBy(join_keys)
        .agg(F.count("*").alias("count"), F.min("doc_id").alias("source"))
        .where("count > 1")
    )
    duplicates = join_groups(excerpt_hashes, groups, join_keys, scratch).where(
        "doc_id > source"
    )
    return duplicates.selectExpr(
        "doc_id", "source", "excerpt", "0 AS first", f"{_EXCERPT_WINDOWS - 1} AS last"
    )


def _find_duplicate_runs(
    excerpts: DataFrame, window_words: int, scratch: Scratch
) -> DataFrame:
    """Find runs of windows in an ``excerpt`` of document ``source`` that a later ``doc_id`` repeats consecutively."""

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in iter_text_batches(batch["text"])
        ):
            words = Words.verbatim(rows["text"])
            starts = words.window_starts(window_words)
            row_indices = words.text_of(starts)
            yield pa.record_batch(
                {
                    "window": hash_ngrams(words.hashes(), window_words).view(np.int64)[
                        starts
                    ],
                    "doc_id": rows["doc_id"].take(row_indices),
                    "place": rows["excerpt"].to_numpy()[row_indices]
                    + starts
                    - words.bounds[row_indices],
                }
            )

    windows = excerpts.mapInArrow(
        hash_windows, "window bigint, doc_id bigint, place bigint"
    )
    window_stats = windows.groupBy("window").agg(
        F.count("*").alias("count"),
        F.min("doc_id").alias("source"),
        F.min_by("place", "doc_id").alias("origin"),
        F.max("doc_id").alias("last"),
    )
    duplicates = join_groups(
        windows, window_stats.where("source < last").drop("last"), ["window"], scratch
    )
    offset = F.col("origin") % _EXCERPT_WINDOWS
    aligned = duplicates.where("doc_id > source").withColumns(
        {
            "offset": offset,
            "excerpt": F.col("origin") - offset,
            "shift": F.col("origin") - F.col("place"),
        }
    )
    alignment_keys = ["doc_id", "source", "excerpt", "shift"]
    run_id = F.col("offset") - F.dense_rank().over(
        Window.partitionBy(alignment_keys).orderBy("offset")
    )
    runs = aligned.withColumn("run", run_id).groupBy(*alignment_keys, "run")
    return runs.agg(F.min("offset").alias("first"), F.max("offset").alias("last")).drop(
        "shift", "run"
    )


def _get_shard_passages(
    passage_refs: DataFrame, excerpts: DataFrame, window_words: int, scratch: Scratch
) -> DataFrame:
    """Resolve each shard's passage references to text, returning ``(shard, source, passage)`` rows."""
    join_keys = ["source", "excerpt"]
    sources = (
        passage_refs.groupBy(join_keys)
        .count()
        .join(excerpts.withColumnRenamed("doc_id", "source"), join_keys)
    )
    words = F.slice(
        F.split("text", " "),
        F.col("first") + 1,
        F.col("last") - F.col("first") + window_words,
    )
    passage = F.array_join(words, " ").cast("binary").alias("passage")
    return join_groups(passage_refs, sources, join_keys, scratch).select(
        "shard", "source", passage
    )


def _remove_passages_by_shard(
    documents: DataFrame, shard: Column, passages: DataFrame, automaton_bytes: int
) -> DataFrame:
    result_schema = StructType.fromDDL(_DEDUPLICATED_TEXT_SCHEMA)
    arrow_schema = to_arrow_schema(result_schema)

    def deduplicate_shard(rows: pa.Table, shard_passages: pa.Table) -> pa.Table:
        texts = rows["text"].to_pylist()
        # Surround every word with spaces so that only whole words match.
        padded_texts = [b" ".join([b"", *(text or b"").split(), b""]) for text in texts]
        occurrences = _find_occurrences(
            shard_passages, rows["doc_id"].to_pylist(), padded_texts, automaton_bytes
        )
        results = [
            _remove_occurrences(*document)
            for document in zip(texts, padded_texts, occurrences, strict=True)
        ]
        return pa.Table.from_pylist(results, arrow_schema).append_column(
            "row", rows["row"]
        )

    text = F.make_valid_utf8("text").cast("binary").alias("text")
    passthrough = (
        F.struct("*").withField("text", F.lit(None).cast("string")).alias("row")
    )
    rows = documents.select(shard.alias("shard"), "doc_id", text, passthrough)
    schema = StructType([*result_schema, rows.schema["row"]])
    rows = (
        rows.groupBy("shard")
        .cogroup(passages.groupBy("shard"))
        .applyInArrow(deduplicate_shard, schema)
    )
    row = F.col("row")
    for name in result_schema.names:
        row = row.withField(name, F.col(name))
    return rows.select(row.alias("row")).select("row.*")


def _find_occurrences(
    shard_passages: pa.Table,
    doc_ids: list[int | None],
    padded_texts: list[bytes],
    automaton_bytes: int,
) -> list[list[tuple[int, int]]]:
    """Find passages from earlier documents in each text, returning the offsets of the spaces around each match."""
    # The automaton keeps the last value added for a duplicate passage, so add the earliest source last.
    passages = shard_passages.sort_by([("source", "descending")]).to_pylist()
    occurrences = [[] for _ in padded_texts]
    for chunk in parts([len(row["passage"]) for row in passages], automaton_bytes):
        automaton = ahocorasick.Automaton()
        for row in passages[chunk]:
            # Latin-1 maps each byte to one character.
            automaton.add_word(
                f" {row['passage'].decode('latin-1')} ",
                (row["source"], len(row["passage"]) + 1),
            )
        automaton.make_automaton()
        for doc_id, padded_text, spans in zip(
            doc_ids, padded_texts, occurrences, strict=True
        ):
            if doc_id is not None:
                matches = automaton.iter(padded_text.decode("latin-1"))
                spans.extend(
                    (end - length, end)
                    for end, (source, length) in matches
                    if source < doc_id
                )
    return occurrences


def _remove_occurrences(
    text: bytes | None, padded_text: bytes, occurrences: list[tuple[int, int]]
) -> dict:
    """Remove the matched passages from one document and return its ``_DEDUPLICATED_TEXT_SCHEMA`` fields."""
    n_words = padded_text.count(b" ") - 1
    if not occurrences:
        return {"text": text, "n_words": n_words, "n_removed": 0, "removed": []}
    removed = _merge_ranges(
        np.searchsorted(
            np.flatnonzero(np.frombuffer(padded_text, np.uint8) == ord(" ")),
            occurrences,
        )
    )
    starts = Words.verbatim(pa.array([text])).starts - 1
    boundaries = [0, *np.append(starts, len(text))[removed.ravel()].tolist(), len(text)]
    text = b"".join(
        text[start:stop]
        for start, stop in zip(boundaries[::2], boundaries[1::2], strict=True)
    )
    return {
        "text": text.rstrip() if removed[-1, 1] == n_words else text,
        "n_words": n_words,
        "n_removed": int(np.diff(removed).sum()),
        "removed": [{"start": start, "stop": stop} for start, stop in removed.tolist()],
    }


def _merge_ranges(ranges: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent ``(start, stop)`` ranges and return them sorted. Requires at least one range."""
    starts, stops = np.sort(ranges, axis=0).T
    has_gap = starts[1:] > stops[:-1]
    return np.column_stack(
        [starts[np.append(True, has_gap)], stops[np.append(has_gap, True)]]
    )


def repeated_passage_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word count, the number of duplicate words removed, and a SHA-256 of the rest."""
    remaining_text = F.array_join(
        F.regexp_extract_all(text_or_empty(), F.lit(WORD_PATTERN), 0), " "
    )
    deduplicated = remove_repeated_passages(DOCUMENTS.read(spark, sf_dir))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(remaining_text, 256).alias("kept_sha256"),
    )
