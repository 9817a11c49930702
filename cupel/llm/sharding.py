"""Shard assignment with a Maglev consistent hashing lookup table (Eisenbud et al., 2016).

Each shard has its own permutation of the table's slots. In round-robin order, each claims the first free
slot in its permutation. Slot counts therefore differ by at most one between shards, and most slots keep
their assignment when a shard is added or removed.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from itertools import cycle, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.llm.tables import DOCUMENTS

NUM_SHARDS = 256
TABLE_SIZE = 65_537
MAX_TABLE_SIZE = 2**21


def build_lookup_table(shards: Iterable[int], size: int = TABLE_SIZE) -> list[int]:
    """Return the shard for each slot. ``size`` must be prime and should be about 100 times the shard count."""
    shards = sorted(set(shards))
    if not 2 <= size <= MAX_TABLE_SIZE or any(
        size % factor == 0 for factor in range(2, math.isqrt(size) + 1)
    ):
        raise ValueError(
            f"the table's size must be a prime of at most {MAX_TABLE_SIZE}"
        )
    if not 1 <= len(shards) <= size:
        raise ValueError("there must be at least one shard, and a slot for each")
    slot_to_shard: list[int | None] = [None] * size
    for shard, preferences in islice(
        cycle([(shard, _iter_slot_preferences(shard, size)) for shard in shards]), size
    ):
        slot_to_shard[
            next(slot for slot in preferences if slot_to_shard[slot] is None)
        ] = shard
    return slot_to_shard


def assign_shards(
    df: DataFrame,
    shards: Iterable[int] = range(NUM_SHARDS),
    key: str = "doc_id",
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add the ``slot`` that each row's key hashes to and the ``shard`` assigned to that slot.

    The lookup table has ``table_size`` rows and is broadcast to avoid a shuffle. Assignment depends only on
    the key: rows with equal keys, including null, share a shard, while duplicate texts and large sources
    cause no skew. Each input row is returned exactly once.
    """
    slot_to_shard = F.split(
        F.lit(",".join(map(str, build_lookup_table(shards, table_size)))), ","
    ).cast("array<int>")
    lookup_df = df.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(slot_to_shard).alias("slot", "shard")
    )
    hashed_df = df.drop("slot", "shard").withColumn(
        "slot", F.pmod(F.xxhash64(key), F.lit(table_size)).cast("int")
    )
    return hashed_df.join(
        F.broadcast(lookup_df), hashed_df["slot"] == lookup_df["slot"]
    ).drop(lookup_df["slot"])


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by ``shard`` to a new ``path``. Large shards are split across tasks."""
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def _iter_slot_preferences(shard: int, size: int) -> Iterator[int]:
    """Iterate over slots in the shard's preference order. Any stride covers every slot because ``size`` is prime."""
    stride, offset = divmod(
        int.from_bytes(hashlib.sha256(str(shard).encode()).digest()), size
    )
    stride = stride % (size - 1) + 1
    return ((offset + step * stride) % size for step in range(size))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every document with its slot and shard."""
    return assign_shards(DOCUMENTS.read(spark, sf_dir))
