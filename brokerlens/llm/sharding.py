"""Placement of documents on shards by a lookup table that shards fill in turns.

Every shard walks its own permutation of the slots of a prime-sized table and
claims the next free one when its turn comes.  Shares differ by one slot at
most, and when a shard is added or removed few slots change owner.  Placing a
document is one lookup in the broadcast table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerlens.llm.native_text import read

SLOTS = 65_537


def slot_owners(shards: list[str], slots: int = SLOTS) -> list[int]:
    """For each slot the index of the shard that owns it.  ``slots`` must be prime."""
    if not shards or len(shards) > slots:
        raise ValueError("there must be between one shard and as many as slots")
    walks = []
    for name in shards:
        h = hashlib.sha256(name.encode()).digest()
        walks.append([int.from_bytes(h[:8], "big") % slots, int.from_bytes(h[8:16], "big") % (slots - 1) + 1])
    owners, free = [-1] * slots, slots
    while True:
        for shard, walk in enumerate(walks):
            while owners[walk[0]] >= 0:
                walk[0] = (walk[0] + walk[1]) % slots
            owners[walk[0]] = shard
            free -= 1
            if not free:
                return owners


def place(docs: DataFrame, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """``docs`` with the column ``shard``; a column of that name is replaced.

    The slot comes from the doc_id, so repeated ids go to one shard.  Rows
    without a doc_id are placed by their text, and rows with neither go to
    one slot.  An empty table stays empty.
    """
    owners = slot_owners(shards, slots)
    # The table has ``slots`` rows whatever the corpus, so it can always be broadcast.
    table = docs.sparkSession.createDataFrame(
        [(i, shards[o]) for i, o in enumerate(owners)], "_slot bigint, shard string")
    slot = F.pmod(F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.col("text"))), F.lit(slots))
    return docs.drop("shard").withColumn("_slot", slot).join(F.broadcast(table), "_slot").drop("_slot")


def shard_names(count: int = 64) -> list[str]:
    return [f"shard-{i:04d}" for i in range(count)]


def sharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard of every document."""
    return place(read(spark, base_dir, "documents").select("doc_id", "text"), shard_names()).select("doc_id", "shard")
