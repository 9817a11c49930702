import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cupel.llm.words import (
    WORD_PATTERN,
    Words,
    parts,
    hash_ngrams,
    reduce_sliding_windows,
)


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab \t\n\x0b\x00\x1c é🙂", max_size=90), max_size=5))
def test_tokenization_matches_regex_and_hashes_identify_words(texts):
    words = Words.verbatim(pa.array(texts, pa.string()))
    actual = [words.between(*words.bounds[i : i + 2]) for i in range(len(texts))]
    assert actual == [
        [word.encode() for word in re.findall(WORD_PATTERN, text)] for text in texts
    ]
    tokens = sum(actual, [])
    hashes = words.hashes().tolist()
    assert (
        len(set(tokens))
        == len(set(hashes))
        == len(set(zip(tokens, hashes, strict=True)))
    )


def test_long_words_differing_only_in_last_byte_have_distinct_hashes():
    words = Words.verbatim(
        pa.array(
            [" ".join("a" * length + suffix for length in range(70) for suffix in "bc")]
        )
    )
    assert len(set(words.hashes().tolist())) == 140
    assert len(set(words.hashes(first_bytes=3).tolist())) == 7


def test_normalization_lowercases_and_strips_punctuation():
    words = Words.folded(pa.array(["“Élan,” she SAID—¿qué? x_1 中文。字"]))
    assert b" ".join(words.between(0, 99)).decode() == "élan she said qué x 1 中文 字"


def test_sliding_windows_of_any_size():
    values = np.random.default_rng(0).integers(3, size=300).astype(np.uint64)
    for size in (1, 2, 5, 13, 300, 301):
        windows = [tuple(values[i : i + size]) for i in range(len(values) - size + 1)]
        assert reduce_sliding_windows(values, size, np.minimum).tolist() == [
            min(window) for window in windows
        ]
        hashes = hash_ngrams(values, size).tolist()
        assert (
            len(set(windows))
            == len(set(hashes))
            == len(set(zip(windows, hashes, strict=True)))
        )


def test_parts_cover_every_item_once():
    assert list(parts([4, 4, 30, 1, 1], 10)) == [slice(0, 3), slice(3, 5)]
    assert list(parts([], 10)) == []
