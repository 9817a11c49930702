"""Column-level data profiling."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.plans.silver import read_applications
from cupel.session import create_local_df


def describe_schema(rows: DataFrame) -> DataFrame:
    """Return each column's name, 1-based position and data type."""
    columns = [
        (name, position, dtype.removesuffix("_ntz"))
        for position, (name, dtype) in enumerate(rows.dtypes, start=1)
    ]
    return create_local_df(
        rows.sparkSession,
        columns,
        "column_name string, column_no int, data_type string",
    )


def profile_columns(rows: DataFrame) -> DataFrame:
    """Compute row, null and distinct counts per column, plus empty count and maximum length for strings.

    The table is scanned once and unpivoted into (column, value) pairs, which are partially aggregated
    before the shuffle. A distinct count per column would instead replicate every full row once per column.
    """
    value, frequency = F.col("value"), F.col("count")
    column_stats = (
        rows.select(
            F.posexplode(
                F.array(*(rows[name].cast("string") for name in rows.columns))
            ).alias("at", "value")
        )
        .groupBy("at", "value")
        .count()
        .groupBy((F.col("at") + 1).alias("column_no"))
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(F.when(value.isNull(), frequency)).alias("null_count"),
            F.count(value).alias("distinct_count"),
            F.sum(F.when(value == "", frequency)).alias("empty_count"),
            F.max(F.length(value)).alias("max_length"),
        )
    )
    return (
        describe_schema(rows)
        .join(column_stats, "column_no", "left")
        .select(
            "column_name",
            "column_no",
            "data_type",
            *(
                F.zeroifnull(name).alias(name)
                for name in ("row_count", "null_count", "distinct_count")
            ),
            _if_string_column(F.zeroifnull("empty_count")).alias("empty_count"),
            _if_string_column(F.col("max_length")).alias("max_length"),
        )
    )


def silver_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the silver columns of the landed records."""
    return profile_columns(read_applications(spark, folder))


def _if_string_column(measure: Column) -> Column:
    return F.when(F.col("data_type") == "string", measure)
