"""Row-level comparison of two tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

_NUM_BUCKETS = 4096
_HASH_COLUMNS = ("first_hash", "second_hash")


def differing_rows(left: DataFrame, right: DataFrame) -> int:
    """Count the unmatched rows on both sides, matching rows one to one with null-safe equality.

    Two hashes of each row are summed per bucket, with opposite signs for the two sides. Equal rows cancel out,
    while unequal rows would need a 126-bit collision to do so. Only buckets with a non-zero sum are rescanned
    and compared by value, so for equal tables each task shuffles at most one partial aggregate per bucket.
    """
    signed_dfs = [
        df.select(F.struct(*left.columns).alias("row"), F.lit(sign).alias("side"))
        for df, sign in ((left, 1), (right, -1))
    ]
    combined_df = _with_hash_buckets(DataFrame.union(*signed_dfs))
    if not (buckets := _find_mismatched_buckets(combined_df)):
        return 0
    diff_df = (
        combined_df.filter(F.col("bucket").isin(buckets))
        .groupBy("row")
        .agg(F.abs(F.sum("side")).alias("surplus"))
    )
    return diff_df.agg(F.sum("surplus")).first()[0] or 0


def _with_hash_buckets(df: DataFrame) -> DataFrame:
    """Add the row hashes and ``bucket``. Hashes are shifted right by one bit so that negation cannot overflow."""
    hash_inputs = _build_hash_inputs(F.col("row"), df.schema["row"].dataType)
    hashes = {
        name: F.shiftright(F.xxhash64(F.lit(name), *hash_inputs), 1)
        for name in _HASH_COLUMNS
    }
    return df.withColumns(hashes).withColumn(
        "bucket", F.pmod(_HASH_COLUMNS[0], F.lit(_NUM_BUCKETS))
    )


def _find_mismatched_buckets(df: DataFrame) -> list[int]:
    """Return the buckets where the two sides differ in row count or in either hash sum."""
    hash_mismatches = [
        F.sum((F.col("side") * F.col(name)).cast("decimal(28)")) != 0
        for name in _HASH_COLUMNS
    ]
    buckets = df.groupBy("bucket").agg(
        F.greatest(F.sum("side") != 0, *hash_mismatches).alias("uneven")
    )
    return [row.bucket for row in buckets.filter("uneven").collect()]


def _build_hash_inputs(value: Column, data_type: DataType) -> list[Column]:
    """Build hash inputs with explicit null flags and array sizes, since Spark's hashes ignore both and reject maps."""
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return _build_hash_inputs(F.map_entries(value), ArrayType(entry_type))
    if isinstance(data_type, StructType):
        return [
            value.isNull(),
            *(
                expr
                for field in data_type
                for expr in _build_hash_inputs(value[field.name], field.dataType)
            ),
        ]
    if isinstance(data_type, ArrayType):
        elements = F.transform(
            value,
            lambda element: F.struct(
                *_build_hash_inputs(element, data_type.elementType)
            ),
        )
        return [value.isNull(), F.array_size(value), elements]
    return [value.isNull(), value]
