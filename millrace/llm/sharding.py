"""Assign rows to shards with a consistent hashing lookup table (Maglev hashing; Eisenbud et al., 2016).

Each shard has its own permutation of the slots in a prime-sized table, and shards claim their next free
slot in round-robin order. Slot counts therefore differ by at most one, and adding or removing a shard
reassigns few slots other than its own. A row's key is hashed to a slot, which maps to its shard.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import cycle, islice

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_SIZE = 65_537

# Limits the size of the broadcast lookup table, which holds two integers per slot.
MAX_TABLE_SIZE = 5_000_000


def build_lookup_table(shards: Sequence[int], size: int = TABLE_SIZE) -> list[int]:
    """Return the shard for each slot, independent of the order of ``shards``. Allow at least 100 slots per shard."""
    if not 2 <= size <= MAX_TABLE_SIZE or any(
        size % divisor == 0 for divisor in range(2, math.isqrt(size) + 1)
    ):
        raise ValueError(
            f"the size of the table must be a prime up to {MAX_TABLE_SIZE}"
        )
    if not 0 < len(shards) <= size or len(set(shards)) < len(shards):
        raise ValueError("there must be distinct shards, and no more than slots")
    # In a table of prime size, any stride visits every slot.
    probe_slots = {
        shard: xxhash.xxh64_intdigest(b"%d" % shard, seed=0) % size for shard in shards
    }
    strides = {
        shard: xxhash.xxh64_intdigest(b"%d" % shard, seed=1) % (size - 1) + 1
        for shard in shards
    }
    table: list = [None] * size
    for shard in islice(cycle(sorted(shards)), size):
        slot = probe_slots[shard]
        while table[slot] is not None:
            slot = (slot + strides[shard]) % size
        table[slot], probe_slots[shard] = shard, slot
    return table


def assign_shards(
    df: DataFrame, shards: Sequence[int], key: str = "doc_id", size: int = TABLE_SIZE
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns without a shuffle.

    Both depend only on ``key``, so duplicate rows and rows with equal keys (including null) share a shard.
    """
    slots = {
        "slot": pa.array(range(size), pa.int32()),
        "shard": pa.array(build_lookup_table(shards, size), pa.int32()),
    }
    lookup = df.sparkSession.createDataFrame(pa.table(slots))
    with_slot = df.withColumn("slot", F.pmod(F.xxhash64(key), size).cast("int")).drop(
        "shard"
    )
    return with_slot.join(
        F.broadcast(lookup), with_slot["slot"] == lookup["slot"]
    ).drop(lookup["slot"])


def write_shards(
    df: DataFrame,
    path: str,
    shards: Sequence[int],
    key: str = "doc_id",
    size: int = TABLE_SIZE,
) -> DataFrame:
    """Write ``df`` to the new directory ``path`` as Parquet partitioned by ``shard``, and read it back.

    Spark writes a small shard as one file and splits a large one across as many tasks as needed.
    """
    sharded = assign_shards(df, shards, key, size)
    sharded.hint("rebalance", "shard").write.parquet(path, partitionBy="shard")
    return df.sparkSession.read.schema(sharded.schema).parquet(path)
