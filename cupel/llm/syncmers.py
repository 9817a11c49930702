"""Document fingerprints from closed syncmers (Edgar, 2021), as column expressions.

A k-mer is ``k`` consecutive tokens of a text. It is a closed syncmer if its first or last s-mer (``s``
consecutive tokens) has the minimum hash of all its s-mers. Selection depends only on the k-mer and not on
its context, so a passage has the same anchors wherever it appears. About two in every ``k - s + 1``
k-mers are selected, including at least one of any ``k - s`` consecutive k-mers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.binding import let

# Tokens are words, or single characters in scripts written without spaces between words (Thai, kana, Han).
_UNSPACED_SCRIPT_RANGES = r"\x{0E00}-\x{0E7F}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"
WORD_PATTERN = rf"[^\s{_UNSPACED_SCRIPT_RANGES}]+|[{_UNSPACED_SCRIPT_RANGES}]"
CHARACTER_PATTERN = r"(?s)."

_ANCHORS_SCHEMA = "array<struct<position: int, hash: bigint>>"


def closed_syncmers(
    text: Column | str, k: int = 8, s: int = 2, unit: str = WORD_PATTERN
) -> Column:
    """Return the text's anchors in order: the zero-based token ``position`` and ``hash`` of each closed syncmer.

    ``unit`` is a regular expression matching one token, and case is ignored. A text too short to contain a
    syncmer yields one anchor for the whole text. Null or text without tokens yields an empty array.
    """
    if not 0 < s < k:
        raise ValueError("s must be positive and less than k")
    last_offset = k - s

    def make_anchor(position: Column, *content: Column) -> Column:
        return F.struct(position.alias("position"), F.xxhash64(*content).alias("hash"))

    def select_syncmers(smer_hashes: Column) -> Column:
        def is_closed(i: Column) -> Column:
            return F.least(smer_hashes[i], smer_hashes[i + last_offset]) == F.array_min(
                F.slice(smer_hashes, i + 1, last_offset + 1)
            )

        positions = F.filter(
            F.sequence(F.lit(0), F.size(smer_hashes) - last_offset - 1), is_closed
        )
        return F.transform(
            positions,
            lambda i: make_anchor(
                i,
                *(smer_hashes[i + j] for j in [*range(0, last_offset, s), last_offset]),
            ),
        )

    def build_anchors(tokens: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(tokens) - s)
        smer_hashes = F.transform(
            starts, lambda i: F.xxhash64(*(tokens[i + j] for j in range(s)))
        )
        fallback = F.when(
            F.size(tokens) > 0, F.array(make_anchor(F.lit(0), tokens))
        ).otherwise(F.array().cast(_ANCHORS_SCHEMA))
        syncmers = F.when(F.size(tokens) >= k, let(smer_hashes, select_syncmers))
        return let(
            syncmers,
            lambda anchors: F.when(F.size(anchors) > 0, anchors).otherwise(fallback),
        )

    return let(
        F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(unit), 0),
        build_anchors,
    )


def fingerprint_documents(documents: DataFrame, **syncmer_kwargs) -> DataFrame:
    """Add ``anchors`` (see :func:`closed_syncmers`) and ``fingerprint`` columns to the documents.

    Both depend only on the full text, so there is no shuffle, each row is returned exactly once, and equal
    texts have equal fingerprints. Null or empty text has an empty fingerprint.
    """
    with_anchors = documents.withColumn(
        "anchors", closed_syncmers("text", **syncmer_kwargs)
    )
    return with_anchors.withColumn("fingerprint", fingerprint(F.col("anchors")))


def fingerprint(anchors: Column) -> Column:
    """Encode the anchors as a compact string: the first eight hexadecimal digits of each hash, in order."""
    digits = F.transform(
        anchors["hash"],
        lambda value: F.lpad(F.hex(F.shiftrightunsigned(value, 32)), 8, "0"),
    )
    return F.lower(F.array_join(digits, ""))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two texts' sets of anchor hashes, or 1 if both are empty."""
    intersection_size = F.size(F.array_intersect(left["hash"], right["hash"]))
    return F.coalesce(
        F.try_divide(
            intersection_size, F.size(F.array_union(left["hash"], right["hash"]))
        ),
        F.lit(1.0),
    )


def find_matching_positions(left: Column, right: Column) -> Column:
    """Return the first position of each shared anchor in the ``left`` and ``right`` texts.

    Matches are ordered by left position. All matches from one copied passage have the same left-to-right offset.
    """

    def tag_with_side(anchors: Column, side: int) -> Column:
        def tag_anchor(anchor: Column) -> Column:
            return F.struct(
                anchor["hash"].alias("hash"),
                F.lit(side).alias("side"),
                (side * anchor["position"]).alias("at"),
            )

        return F.transform(anchors, tag_anchor)

    # Left positions are negated so that a hash's first left occurrence sorts just before its first right occurrence.
    def collect_matches(sorted_anchors: Column) -> Column:
        def match_next(anchor: Column, i: Column) -> Column:
            next_anchor = F.get(sorted_anchors, i + 1)
            is_match = (anchor["hash"] == next_anchor["hash"]) & (
                anchor["side"] < next_anchor["side"]
            )
            return F.when(
                is_match,
                F.struct(
                    (-anchor["at"]).alias("left"), next_anchor["at"].alias("right")
                ),
            )

        return F.sort_array(F.array_compact(F.transform(sorted_anchors, match_next)))

    return let(
        F.sort_array(F.concat(tag_with_side(left, -1), tag_with_side(right, 1))),
        collect_matches,
    )
