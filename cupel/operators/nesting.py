"""Conversion of nested schemas to flat ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType


def nested_to_json(df: DataFrame) -> DataFrame:
    """Serialize struct, array and map columns to JSON strings, leaving other columns unchanged."""
    nested_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, StructType | ArrayType | MapType)
    ]
    return df.withColumns(
        {name: F.to_json(name, {"ignoreNullFields": "false"}) for name in nested_cols}
    )
