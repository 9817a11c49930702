"""Predicates and normalization helpers for string and numeric values."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace commonly found around pasted values: space, tab, carriage return, line feed and no-break space.
_TRIM_CHARS = " \t\r\n\u00a0"


def is_non_empty(column: str) -> Column:
    """Check whether the string is neither null nor empty."""
    return F.col(column).isNotNull() & (F.col(column) != "")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only, so the string length never changes."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_text(column: str) -> Column:
    """Trim whitespace and lowercase ASCII letters so that variants of a value compare equal."""
    return ascii_lower(F.btrim(column, F.lit(_TRIM_CHARS)))


def words(text: Column | str) -> Column:
    """Tokenize text in any script into lowercase words, keeping combining marks within their word."""
    # Listing a-z first avoids a Unicode category lookup for most characters.
    return F.regexp_extract_all(F.lower(text), F.lit(r"[a-z\p{L}\p{M}\p{N}]+"), 0)


def is_finite(column: str) -> Column:
    """Check whether the number is neither infinite nor NaN. Spark orders NaN above infinity."""
    return (F.col(column) > float("-inf")) & (F.col(column) < float("inf"))


def is_positive(column: str) -> Column:
    """Check whether the number is finite and greater than zero."""
    return (F.col(column) > 0) & (F.col(column) < float("inf"))


def concat_matching_names(conditions: dict[str, Column]) -> Column:
    """Return a comma-separated string of the names whose condition is true, in the given order."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )
