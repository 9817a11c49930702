"""Tokenize and hash batches of text within a task, without allocating a Python object per word."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII whitespace, consistent with ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Process texts in batches of about this size so that their arrays fit in the CPU cache.
_BATCH_BYTES = 2**18
_MAX_VECTORIZED_HASH_BYTES = 32
_NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
_ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))
_PREFIX_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


def text_or_empty(text: Column | str = "text") -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def parts(sizes: Sequence[int], limit: int) -> Iterator[slice]:
    """Split items into contiguous slices, each with a total size below ``limit`` plus the size of its last item."""
    offsets = np.cumsum(sizes) - sizes
    starts = np.flatnonzero(np.diff(offsets // limit, prepend=-1))
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)]))


def iter_text_batches(texts: pa.Array) -> Iterator[slice]:
    """Yield slices that group whole texts into batches of about ``_BATCH_BYTES``."""
    return parts(pc.binary_length(texts).to_numpy() + 1, _BATCH_BYTES)


def map_texts(
    text: Column | str,
    mapper_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
) -> Column:
    """Map each text to a value with an Arrow UDF. ``mapper_factory`` builds the batch function once per task."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        mapper = mapper_factory()
        for texts in batches:
            yield pa.concat_arrays(
                [mapper(texts[batch_slice]) for batch_slice in iter_text_batches(texts)]
            )

    return F.arrow_udf(apply, return_type)(text_or_empty(text))


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts, with words stored as byte ranges in a shared buffer.

    The words of text ``n`` have indices from ``bounds[n]`` (inclusive) to ``bounds[n + 1]`` (exclusive).
    """

    data: bytes
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray

    @classmethod
    def verbatim(cls, texts: pa.Array) -> "Words":
        """Tokenize on ASCII whitespace, preserving case and punctuation."""
        return cls._find(
            texts, lambda data: np.frombuffer(data.translate(_NOT_SPACE), bool)
        )

    @classmethod
    def folded(cls, texts: pa.Array) -> "Words":
        """Lowercase the texts and tokenize on whitespace and punctuation."""
        return cls._find(pc.utf8_lower(texts), _non_punctuation_mask)

    @classmethod
    def _find(cls, texts: pa.Array, mask_fn: Callable[[bytes], np.ndarray]) -> "Words":
        encoded = texts.cast(pa.large_binary()).to_pylist()
        data = b" ".join([b"", *encoded, b" " * 8])
        word_mask = mask_fn(data)
        starts, stops = (
            (np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1)
            .reshape(-1, 2)
            .T.copy()
        )
        return cls(
            data,
            starts,
            stops,
            np.searchsorted(
                starts, np.cumsum([1, *(len(text) + 1 for text in encoded)])
            ),
        )

    def between(self, start_index: int, stop_index: int) -> list[bytes]:
        """Return the words from ``start_index`` (inclusive) to ``stop_index`` (exclusive)."""
        byte_ranges = zip(
            self.starts[start_index:stop_index].tolist(),
            self.stops[start_index:stop_index].tolist(),
            strict=True,
        )
        return [self.data[start:end] for start, end in byte_ranges]

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of every window of ``size`` words that fits within a single text."""
        return concat_ranges(
            self.bounds[:-1], np.maximum(np.diff(self.bounds) - size + 1, 0)
        )

    def hashes(self, first_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, optionally limited to a prefix of ``first_bytes`` bytes."""
        lengths = self.stops - self.starts
        if first_bytes:
            lengths = np.minimum(lengths, first_bytes)
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        hashes = mix64(lengths.astype(np.uint64))
        pending = slice(None)
        for offset in range(0, _MAX_VECTORIZED_HASH_BYTES, 8):
            blocks = (
                uint64_view[self.starts[pending] + offset]
                & _PREFIX_BYTE_MASKS[np.minimum(lengths[pending] - offset, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ blocks)
            pending = np.flatnonzero(lengths > offset + 8)
        for index in pending:
            hashes[index] = xxhash.xxh64_intdigest(
                self.data[self.starts[index] : self.starts[index] + lengths[index]]
            )
        return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to diffuse each input bit across all 64 output bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def reduce_sliding_windows(
    values: np.ndarray,
    size: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``size`` values by repeated doubling; the combined spans may overlap."""
    span = 1
    while span < size:
        step = min(span, size - span)
        values = combine(values[:-step], values[step:])
        span += step
    return values


def hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return an order-sensitive hash of every ``size`` consecutive word hashes."""
    return reduce_sliding_windows(
        hashes,
        size,
        lambda left, right: mix64(left * np.uint64(0x9E3779B97F4A7C15) + right),
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def _non_punctuation_mask(data: bytes) -> np.ndarray:
    word_mask = np.frombuffer(data.translate(_ALPHANUMERIC), bool).copy()
    byte_values = np.frombuffer(data, np.uint8)
    # In UTF-8, Latin-1 symbols start with C2, general punctuation with E2 80 and CJK punctuation with E3 80.
    symbol_starts = np.flatnonzero(byte_values == 0xC2)
    punct_candidates = np.flatnonzero((byte_values | 1) == 0xE3)
    word_mask[symbol_starts[:, None] + np.arange(2)] = False
    word_mask[
        punct_candidates[byte_values[punct_candidates + 1] == 0x80, None] + np.arange(3)
    ] = False
    return word_mask
