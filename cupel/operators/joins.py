"""Null-safe joins, and salted joins for skewed keys."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.session import get_shuffle_partitions
from cupel.sinks.scratch import Scratch

# A key is hot when its row count exceeds the average rows per task divided by this value.
_SALTS_PER_TASK = 4


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``left.join(right, keys, how)``, but with null-safe key equality."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        operator.and_,
        (
            F.col(key).eqNullSafe(F.col(right_key))
            for key, right_key in right_keys.items()
        ),
    )
    joined_df = left.join(right.withColumnsRenamed(right_keys), condition, how)
    if how in ("full", "right"):
        joined_df = joined_df.withColumns(
            {key: F.coalesce(key, right_key) for key, right_key in right_keys.items()}
        )
    return joined_df.drop(*right_keys.values())


def salt_count(spark: SparkSession, total_rows: int | None) -> Column:
    """Return the number of salt buckets for a key with ``count`` rows, which is 1 unless the key is hot."""
    rows_per_salt = (total_rows or 0) // (
        _SALTS_PER_TASK * get_shuffle_partitions(spark)
    ) + 1
    return F.greatest(F.ceil(F.col("count") / rows_per_salt), F.lit(1))


def select_hot_keys(
    key_counts: DataFrame, keys: Sequence[str], total_rows: int | None
) -> DataFrame:
    """Return the hot keys and their salt counts, given one ``count`` per key and the sum of those counts.

    By definition there are at most four hot keys per shuffle partition, so the result is safe to broadcast.
    """
    return key_counts.select(
        *keys, salt_count(key_counts.sparkSession, total_rows).alias("_salt")
    ).filter("_salt > 1")


def find_hot_keys(df: DataFrame, keys: Sequence[str], scratch: Scratch) -> DataFrame:
    """Count the rows per key, then apply :func:`select_hot_keys`."""
    key_counts, metrics = scratch.store_measured(
        df.groupBy(*keys).count(), rows=F.sum("count")
    )
    return select_hot_keys(key_counts, keys, metrics["rows"])


def join_salted(
    df: DataFrame, lookup_df: DataFrame, hot_keys: DataFrame, how: str = "inner"
) -> DataFrame:
    """Inner or left join on the key columns of ``hot_keys``, spreading each hot key's rows across tasks.

    Those rows are salted by a hash of their content, and matching ``lookup_df`` rows are replicated per salt.
    ``hot_keys`` comes from :func:`select_hot_keys`; which keys it contains does not affect the result.
    """
    if how not in ("inner", "left"):
        raise ValueError("a salted join is an inner or a left one")
    keys = hot_keys.columns[:-1]
    replicated_df = _replicate_per_salt(
        lookup_df.join(F.broadcast(hot_keys), keys, "left"),
        F.coalesce("_salt", F.lit(1)),
    )
    return (
        _add_salt(df, hot_keys).join(replicated_df, hot_keys.columns, how).drop("_salt")
    )


def join_groups(
    df: DataFrame, groups: DataFrame, keys: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Join each row to its group's columns, salting as in :func:`join_salted`.

    ``groups`` has one row per key, with that key's row count in ``count``, so hot keys are found
    without recounting. Rows with no matching group are dropped.
    """
    groups, metrics = scratch.store_measured(groups, rows=F.sum("count"))
    hot_keys = select_hot_keys(groups, keys, metrics["rows"])
    replicated_df = _replicate_per_salt(
        groups, salt_count(df.sparkSession, metrics["rows"])
    )
    return _add_salt(df, hot_keys).join(replicated_df, hot_keys.columns).drop("_salt")


def _add_salt(df: DataFrame, hot_keys: DataFrame) -> DataFrame:
    salt = F.coalesce(F.pmod(F.xxhash64(*df.columns), F.col("_salt")), F.lit(0))
    return df.join(F.broadcast(hot_keys), hot_keys.columns[:-1], "left").withColumn(
        "_salt", salt
    )


def _replicate_per_salt(df: DataFrame, num_salts: Column) -> DataFrame:
    return df.withColumn("_salt", F.explode(F.sequence(F.lit(0), num_salts - 1)))
