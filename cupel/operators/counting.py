"""Row counts and exact or approximate distinct counts per group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# 2**14 buckets give a sketch of at most 16 KB with a standard error of 0.8%.
SKETCH_BITS = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate the column's non-null values into a mergeable HyperLogLog sketch.

    Values are hashed first because the sketch would skip empty strings, which must be counted.
    """
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), SKETCH_BITS
    )


def count_by(
    df: DataFrame,
    keys: Sequence[Column | str],
    count_col: str,
    distinct_cols: Mapping[str, str],
    approximate: bool = False,
) -> DataFrame:
    """Count each group's rows as ``count_col``, and its distinct values for each ``alias: column`` entry.

    Null keys form a group, but nulls are excluded from distinct counts. Spark partitions an exact
    distinct count by (group, value) and partially aggregates before each shuffle, so neither large
    groups nor frequent values cause skew. ``approximate`` shuffles one sketch per group and task
    instead of the values.
    """
    distinct_counts = [
        (
            F.hll_sketch_estimate(distinct_sketch(column))
            if approximate
            else F.count_distinct(column)
        ).alias(name)
        for name, column in distinct_cols.items()
    ]
    return df.groupBy(*keys).agg(F.count("*").alias(count_col), *distinct_counts)


def find_frequent_values(df: DataFrame, column: str, min_support: float) -> DataFrame:
    """Return non-null values found in at least a ``min_support`` fraction of rows, with ``count`` and ``total``.

    The first pass keeps ``2 / min_support`` counters per task (Misra and Gries, 1982), so it has no false
    negatives. The second counts only those candidates. The long tail of values is never shuffled.
    """
    candidates = [
        value
        for value in df.freqItems([column], min_support / 2).collect()[0][0]
        if value is not None
    ]
    candidate = F.when(F.col(column).isin(candidates), F.col(column)).alias(column)
    # The unpartitioned window holds only the candidates and one row for all other values.
    counts = (
        df.groupBy(candidate)
        .count()
        .withColumn("total", F.sum("count").over(Window.partitionBy()))
    )
    return counts.filter(
        F.col(column).isNotNull() & (F.col("count") >= min_support * F.col("total"))
    )
