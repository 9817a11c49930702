"""Top-N row selection, per key or globally."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_by``, ranked from 1 in ``place``. Null keys group together.

    Spark applies the limit before and after the shuffle, so each task sends at most ``n`` rows per
    key. Even a key with a third of all rows does not skew its reducer.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row by ``order_by``, or an arbitrary row if ``order_by`` is empty."""
    if not order_by:
        return df.dropDuplicates(list(keys))
    return top_n_per_key(df, keys, order_by, 1).drop("place")


def top_n(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, ranked from 1 in ``place``, without a full sort."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )
