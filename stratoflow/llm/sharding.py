"""Even, stable placement of documents on shards through a filled lookup table.

Every shard has its own order of preference over the slots of a table of prime
size.  The shards take turns, each claiming the first slot in its order that is
still free, until the table is full.  All shards then hold the same number of
slots, give or take one, and few documents move when a shard comes or goes.
"""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_SIZE = 65_537  # a prime, so every stride visits all slots


def fill_slots(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """The shard (its place in ``shards``) that holds each slot; ``size`` is a prime above their number.

    Preferences follow from a shard's name alone, not from its place in the list.
    """
    turns = [
        (i, zlib.crc32(f"{name}/first".encode()) % size, zlib.crc32(f"{name}/stride".encode()) % (size - 1) + 1)
        for i, name in enumerate(shards)
    ]
    slots, free, wanted = [-1] * size, size, [first for _, first, _ in turns]
    while free:
        for i, _, stride in turns:
            slot = wanted[i]
            while slots[slot] >= 0:
                slot = (slot + stride) % size
            slots[slot], wanted[i] = i, (slot + stride) % size
            free -= 1
            if not free:
                break
    return slots


def slot_table(spark: SparkSession, shards: list[str], size: int = TABLE_SIZE) -> DataFrame:
    """The lookup table as rows ``slot, shard``: exactly ``size`` of them."""
    names = F.array(*map(F.lit, shards))
    slots = F.split(F.lit(",".join(map(str, fill_slots(shards, size)))), ",")
    return spark.range(1).select(F.posexplode(slots).alias("slot", "number")).select(
        "slot", F.element_at(names, F.col("number").cast("int") + 1).alias("shard")
    )


def assign_shards(docs: DataFrame, key: Column, shards: list[str], size: int = TABLE_SIZE) -> DataFrame:
    """``docs`` with the columns ``slot`` and ``shard``, which replace any of these names.

    ``key`` decides the slot: rows with equal keys share a shard, so it should be
    as fine as a document.  Names of shards are distinct.
    """
    kept = [c for c in docs.columns if c.lower() not in ("slot", "shard")]
    placed = docs.select(*[F.col(f"`{c}`") for c in kept], F.pmod(F.xxhash64(key), F.lit(size)).cast("int").alias("slot"))
    return placed.join(F.broadcast(slot_table(docs.sparkSession, shards, size)), "slot").select(
        *[placed[f"`{c}`"] for c in kept], "slot", "shard"
    )
