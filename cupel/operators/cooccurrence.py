"""Item co-occurrence counts without a row-level self-join within each group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.operators.joins import join_groups
from cupel.session import get_shuffle_partitions
from cupel.sinks.scratch import Scratch

# Larger groups are split into chunks of roughly this many items.
ITEMS_PER_LIST = 200


def count_pairs(
    memberships: DataFrame,
    group_col: str,
    item_col: str,
    chunk_size: int = ITEMS_PER_LIST,
) -> DataFrame:
    """Return each pair ``item_a`` < ``item_b`` with the ``count`` of groups that contain both.

    ``memberships`` must be distinct and non-null.

    Each group is collected into a sorted array of items. Most groups share their array with many
    others, so arrays are counted first and only the distinct ones are exploded. Large groups are
    hashed into chunks, with one row per pair of chunks so that the work can be spread across tasks.
    """
    num_chunks = F.ceil(F.col("count") / chunk_size)
    chunks = (
        join_groups(
            memberships,
            memberships.groupBy(group_col).count(),
            [group_col],
            Scratch(memberships.sparkSession),
        )
        .groupBy(
            group_col,
            num_chunks.alias("parts"),
            F.pmod(F.xxhash64(item_col), num_chunks).alias("part"),
        )
        .agg(F.sort_array(F.collect_list(item_col)).alias("items"))
        .select(
            group_col,
            "part",
            F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("partner"),
            "items",
        )
    )
    partner_chunks = chunks.toDF(group_col, "partner", "part", "partner_items")
    return (
        chunks.hint("merge")
        .join(partner_chunks, [group_col, "part", "partner"])
        .groupBy("items", "partner_items")
        .count()
        .repartition(
            get_shuffle_partitions(memberships.sparkSession),
            F.xxhash64("items", "partner_items"),
        )
        .select(F.explode("items").alias("item_a"), "partner_items", "count")
        .select("item_a", F.explode("partner_items").alias("item_b"), "count")
        .filter("item_a < item_b")
        .groupBy("item_a", "item_b")
        .agg(F.sum("count").alias("count"))
    )
