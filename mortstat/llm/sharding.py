"""Placing documents on shards by a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table of prime
size. The shards take turns, each claiming the first slot in its order that is
still free, until the table is full. All shards get the same number of slots
within one, and when a shard joins or leaves, few slots change hands. A
document's key picks a slot, and the slot names the shard.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Slots of the table, a prime. It bounds what is broadcast, whatever the corpus' size.
TABLE_SIZE = 65_537


def _preference(shard: str, size: int) -> tuple[int, int]:
    """First slot and step of a shard's order; with a prime size every step visits all slots."""
    digest = hashlib.sha256(shard.encode()).digest()
    return int.from_bytes(digest[:8], "big") % size, int.from_bytes(digest[8:16], "big") % (size - 1) + 1


def slot_owners(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """The index in ``shards`` of each slot's owner."""
    if size < 2 or any(size % d == 0 for d in range(2, int(size**0.5) + 1)):
        raise ValueError("the table's size must be a prime")
    if not shards or len(set(shards)) < len(shards) or len(shards) > size:
        raise ValueError("shards must be distinct names, at least one and at most one for each slot")
    owners = [-1] * size
    at, step = map(list, zip(*(_preference(s, size) for s in shards)))
    for turn in range(size):
        i = turn % len(shards)
        while owners[at[i]] >= 0:
            at[i] = (at[i] + step[i]) % size
        owners[at[i]] = i
    return owners


def slot_table(spark: SparkSession, shards: list[str], size: int = TABLE_SIZE) -> DataFrame:
    """The lookup table as a DataFrame of ``size`` rows: slot int, shard string."""
    owners = F.split(F.lit(",".join(map(str, slot_owners(shards, size)))), ",")
    names = F.array(*map(F.lit, shards))
    return (
        spark.range(1)
        .select(F.posexplode(owners).alias("slot", "owner"))
        .select("slot", F.get(names, F.col("owner").cast("int")).alias("shard"))
    )


def assign_shards(documents: DataFrame, shards: list[str], key: Column, size: int = TABLE_SIZE) -> DataFrame:
    """Add ``slot`` and ``shard`` to every row, chosen by a hash of ``key``.

    Equal keys share a shard, and a null key is a key like any other. The rows are
    not shuffled: each looks its slot up in the broadcast table. Columns of the
    same names are replaced; repeated rows stay.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(size)).cast("int")
    placed = documents.withColumn("slot", slot).drop("shard")
    return placed.join(F.broadcast(slot_table(documents.sparkSession, shards, size)), "slot")
