"""An exact edit-distance self-join that avoids comparing all pairs of texts.

Two texts at most ``k`` edits apart become equal after deleting at most ``k`` characters from each
(Bocek, Hunt and Stiller, 2007), and so do their substrings in any fixed window of positions. These
deletion variants serve as blocking keys: texts that share one are candidates, which are then verified
by their full edit distance. Variants are generated in tiers:

1. Every text generates a few dozen variants of its first window. Texts in a small block become
   candidates immediately.
2. Texts in an oversized block, such as the many starting with "Government of", move to the next window.
3. The remaining texts generate full-text variants. There are hundreds per text, but only texts that
   are actually similar share one.

A similar pair shares a variant in every tier. Either that block is within the size limit, or both texts
reach the next tier, and the last tier has no limit. No pair is missed, regardless of the input.
"""

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.session import get_shuffle_partitions
from cupel.sinks.scratch import Scratch

# A block is oversized if more than this many texts share its window variant.
MAX_BLOCK_SIZE = 32

# Up to this many texts, full-text variants cost less than the Spark jobs for another window.
SMALL_CORPUS_THRESHOLD = 5000

# The number of characters kept in a window variant, and the start position of each window.
_PARTIAL_KEY_LENGTH = 6
_WINDOW_STARTS = (1, 9, 17, 25)

# Maximum number of deletion positions in a full text; longer texts use wider segments.
_MAX_SPLIT_POINTS = 40


def find_similar_pairs(
    texts: DataFrame,
    group_col: str,
    text_col: str,
    max_edits: int,
    max_block_size: int = MAX_BLOCK_SIZE,
    small_corpus_threshold: int = SMALL_CORPUS_THRESHOLD,
) -> DataFrame:
    """Find pairs of distinct texts in the same group that are at most ``max_edits`` edits apart.

    Returns ``group_col``, ``text_a``, ``text_b`` and ``distance``, once per pair and in no particular
    order. ``texts`` must be unique on (group, text) and is scanned several times, so it should be
    materialized. Variants are shuffled as 64-bit hashes.
    """
    texts = texts.select(
        group_col, text_col, F.xxhash64(group_col, text_col).alias("id")
    )
    scratch = Scratch(texts.sparkSession)
    tiers = []
    remaining = texts
    for start in _WINDOW_STARTS:
        small_blocks, oversized_blocks = _find_shared_variants(
            _window_deletion_variants(
                _repartition_texts(remaining), group_col, text_col, start, max_edits
            ),
            max_block_size,
            scratch,
        )
        tiers.append(small_blocks)
        next_remaining, metrics = scratch.store_measured(
            remaining.join(oversized_blocks, "id", "left_semi"), texts=F.count("*")
        )
        if remaining is not texts:
            scratch.release(remaining)
        remaining = next_remaining
        if metrics["texts"] <= small_corpus_threshold:
            break
    variants = reduce(
        DataFrame.union,
        tiers,
        _full_text_deletion_variants(
            _repartition_texts(remaining), group_col, text_col, max_edits
        ),
    )

    # Force a sort-merge join: the optimizer cannot estimate the number of variants and must not broadcast them.
    candidates = (
        variants.toDF("form", "id_a")
        .hint("merge")
        .join(variants.toDF("form", "id_b"), "form")
        .filter("id_a < id_b")
        .select("id_a", "id_b")
        .distinct()
    )
    return (
        candidates.join(texts.toDF(group_col, "text_a", "id_a"), "id_a")
        .join(texts.toDF(group_col, "text_b", "id_b"), [group_col, "id_b"])
        .select(
            group_col,
            "text_a",
            "text_b",
            F.levenshtein("text_a", "text_b", max_edits).alias("distance"),
        )
        .filter("distance >= 0")
    )


def _repartition_texts(texts: DataFrame) -> DataFrame:
    """Repartition by ID, since Spark sizes tasks by input bytes, a poor proxy for the cost of generating variants."""
    return texts.repartition(get_shuffle_partitions(texts.sparkSession), "id")


def _find_shared_variants(
    variants: DataFrame, max_block_size: int, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return the rows whose variant is shared with another text, split into small and oversized blocks."""
    blocks = scratch.store(
        variants.groupBy("form")
        .agg(
            (F.min("id") < F.max("id")).alias("shared"),
            (F.count("*") > max_block_size).alias("crowded"),
        )
        .filter("shared")
    )
    shared_variants = scratch.store(variants.join(blocks, "form", "left_semi"))
    oversized_blocks = blocks.filter("crowded")
    return shared_variants.join(
        oversized_blocks, "form", "left_anti"
    ), shared_variants.join(oversized_blocks, "form", "left_semi")


def _window_deletion_variants(
    texts: DataFrame, group_col: str, text_col: str, start: int, max_edits: int
) -> DataFrame:
    """Generate variants of the window at ``start`` by deleting each combination of ``max_edits`` positions.

    Deleting a position past the end of the text is a no-op.
    """
    window_length = _PARTIAL_KEY_LENGTH + max_edits
    deletions_sql = ", ".join(
        f"array({', '.join(map(str, positions))})"
        for positions in combinations(range(window_length, 0, -1), max_edits)
    )
    variant = F.col("window")
    for i in range(max_edits):
        variant = F.overlay(variant, F.lit(""), F.col("cuts")[i], 1)
    return (
        texts.select(
            "id", group_col, F.substring(text_col, start, window_length).alias("window")
        )
        .withColumn("cuts", F.explode(F.expr(f"array({deletions_sql})")))
        .select(F.xxhash64(group_col, variant, F.lit(start)).alias("form"), "id")
    )


def _full_text_deletion_variants(
    texts: DataFrame, group_col: str, text_col: str, max_edits: int
) -> DataFrame:
    """Generate variants of the full text by deleting each combination of up to ``max_edits`` segments.

    Single-character deletions would produce too many variants for a long text. Instead, ``width`` or
    ``width - 1`` characters are deleted at every ``width``-th position: the deletion that covers an edit
    removes it, and the two lengths account for an insertion. The cost is then linear in the text length.
    """

    def get_segment_width(length: Column) -> Column:
        return (length / (_MAX_SPLIT_POINTS + 1)).cast("int") + 1

    # A pair matches at the segment width of its longer text, so generate every width a match could have.
    widths = F.explode(
        F.sequence(
            get_segment_width(F.length(text_col)),
            get_segment_width(F.length(text_col) + max_edits),
        )
    )
    variants = texts.select(
        "id",
        group_col,
        F.col(text_col).alias("form"),
        F.lit(0).alias("at"),
        widths.alias("width"),
    )
    variant = F.col("form")
    offset = F.col("at")
    width = F.col("width")
    size = F.col("size")
    for _ in range(max_edits):
        # Deletions are applied left to right; the last position is at or past the end and is a no-op.
        positions = F.sequence(
            offset, F.greatest(offset, F.length(variant) + width - 1), width
        )
        sizes = F.sequence(F.greatest(width - 1, F.lit(1)), width)
        variants = (
            variants.withColumn("at", F.explode(positions))
            .withColumn("size", F.explode(sizes))
            .withColumn("form", F.overlay(variant, F.lit(""), offset + 1, size))
        )
    return variants.select(F.xxhash64(group_col, "width", "form").alias("form"), "id")
