"""Helpers for building synthetic test corpora."""

import random

from pyspark.sql import functions as F

from cupel.session import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Two WORDS",
    "ÀÉ İ ß no-break 🙂 中文字   x\x0by\x0cz\x1cw",
    "!!! ... 123",
    "x" * 50_000,
    " " * 20_000 + "padded",
    "again " * 30_000,
]


def generate_words(
    rng: random.Random, count: int, syllables: str = "ka lo mi nu re sa ti vo be du"
) -> list[str]:
    """Generate ``count`` random words from the given syllables."""
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def corpus(spark, rows):
    """Create a documents DataFrame from ``(doc_id, text)`` tuples or from texts, which use their index as the ID."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return create_local_df(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df, *column_names):
    """Add the named columns to test for name collisions, plus one whose name needs quoting."""
    return df.withColumns({name: F.lit("mine") for name in (*column_names, "odd.name")})
