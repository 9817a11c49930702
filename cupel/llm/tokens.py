"""Token counting and encoding with a published byte-level BPE vocabulary."""

import base64
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column

from cupel.llm.words import map_texts

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern, applied before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# BPE merging is quadratic in the length of an unbroken run of characters, so text is encoded in chunks.
_CHUNK_CHARS = 8192
_LAST_WORD_END = regex.compile(r"(?r)\S(?=[ \n])")

# The space before a word always starts a new token, so tokens can be counted per word.
_SPACE_BEFORE_WORD = re.compile(r" (?=\S)")
_REMEMBERED_WORDS, _REMEMBERED_CHARS = 2**20, 32


@dataclass(frozen=True)
class Tokenizer:
    """A BPE tokenizer holding the raw vocabulary file, one token per line. The end-of-text id is the maximum id plus one."""

    vocabulary: bytes
    end_mark: int

    @classmethod
    def load(cls, path: str | None = None) -> "Tokenizer":
        """Load a tiktoken rank file, by default from ``TOKENIZER_DIR``. Executors do not need the file."""
        vocabulary = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        ).read_bytes()
        return cls(vocabulary, max(map(int, vocabulary.split()[1::2])) + 1)

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids followed by the end-of-text id. Null is treated as empty."""

        def make_batch_fn() -> Callable[[pa.Array], pa.Array]:
            encode = self._encoder()

            def encode_document(document: str) -> list[int]:
                return [
                    *chain.from_iterable(map(encode, _iter_text_chunks(document))),
                    self.end_mark,
                ]

            return lambda texts: pa.array(
                map(encode_document, texts.to_pylist()), pa.list_(pa.int32())
            )

        return map_texts(text, make_batch_fn, "array<int>")

    def count(self, text: Column | str) -> Column:
        """Count the token ids that :meth:`encode` would return. Each task caches token counts per word."""

        def make_batch_fn() -> Callable[[pa.Array], pa.Array]:
            cache = _TokenCountCache(self._encoder())

            def count_tokens(document: str) -> int:
                return sum(map(cache.total, _iter_text_chunks(document))) + 1

            return lambda texts: pa.array(
                map(count_tokens, texts.to_pylist()), pa.int64()
            )

        return map_texts(text, make_batch_fn, "bigint")

    def _encoder(self) -> Callable[[str], list[int]]:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self.vocabulary.splitlines())
        }
        return tiktoken.Encoding(
            "bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary


class _TokenCountCache(dict):
    """A bounded cache of the token count of each word, including its leading space."""

    def __init__(self, encode: Callable[[str], list[int]]):
        self.encode = encode

    def __missing__(self, word: str) -> int:
        count = len(self.encode(" " + word))
        if len(word) <= _REMEMBERED_CHARS and len(self) < _REMEMBERED_WORDS:
            self[word] = count
        return count

    def total(self, text: str) -> int:
        prefix, *words = _SPACE_BEFORE_WORD.split(text)
        return len(self.encode(prefix)) + sum(map(self.__getitem__, words))


def _iter_text_chunks(text: str) -> Iterator[str]:
    """Yield chunks split at word ends, which preserves tokenization. Only runs longer than a chunk are split mid-run."""
    start = 0
    while len(text) - start > _CHUNK_CHARS:
        word_end = _LAST_WORD_END.search(text, start, start + _CHUNK_CHARS)
        stop = word_end.end() if word_end else start + _CHUNK_CHARS
        yield text[start:stop]
        start = stop
    yield text[start:]
