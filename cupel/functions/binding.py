"""Helpers for reusing an expensive expression without re-evaluating it."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` for a projection so that downstream filters reuse it instead of recomputing it.

    Predicate pushdown inlines the projected expression into the filter, which doubles the cost
    of a JSON parse. Spark does not push the filter below a generator.
    """
    return F.explode(F.array(value))
