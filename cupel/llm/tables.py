"""Corpus table definitions and the train/test split."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.sources.landing import LandingTable

DOCUMENTS = LandingTable(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = LandingTable("labels", "doc_id bigint, quality int, toxic int")
BENCHMARK = LandingTable("benchmark", "item_id bigint, text string")
CONVERSATIONS = LandingTable(
    "conversations", "conv_id bigint, turn bigint, role string, text string"
)


def held_out() -> Column:
    """Return whether a row's ``doc_id`` is in the 20% holdout set excluded from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out")


def deduplicate_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one binary ``label`` per ``doc_id`` from ``label_col``. Nulls are ignored and conflicts resolve to 1."""
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col(label_col).isNotNull()
    )
    return valid_labels.groupBy("doc_id").agg(
        F.max((F.col(label_col).cast("int") > 0).cast("int")).alias("label")
    )
