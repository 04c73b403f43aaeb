"""Spreads documents over named shards through a fixed lookup table.

Shards take turns claiming free slots of a table of prime size, each in the
order of its own permutation.  A document's key hashes to a slot, whose shard
holds the document.  Shards get equal shares to within one slot, and adding or
removing one moves few documents besides its own.

The table has ``SLOTS`` rows whatever the corpus holds, so it is broadcast.
A NULL key has a slot of its own like any value; equal keys share a shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A prime well over a hundred times the number of shards.
SLOTS = 65_537


def _order(shard: str, slots: int) -> tuple[int, int]:
    """Where a shard's permutation of the slots begins, and its step."""
    digest = hashlib.blake2b(shard.encode(), digest_size=16).digest()
    return int.from_bytes(digest[:8], "big") % slots, int.from_bytes(digest[8:], "big") % (slots - 1) + 1


def lookup_table(shards: Sequence[str], slots: int = SLOTS) -> list[str]:
    """The shard of every slot.  ``slots`` must be prime, and more than the shards."""
    if not shards or len(set(shards)) != len(shards) or len(shards) > slots:
        raise ValueError("shards must be distinct, at least one, and no more than the slots")
    if slots < 2 or any(slots % d == 0 for d in range(2, int(slots ** 0.5) + 1)):
        raise ValueError("the number of slots must be prime")
    orders = [_order(s, slots) for s in shards]
    steps, table, free = [0] * len(shards), [None] * slots, slots
    while free:
        for k, (first, step) in enumerate(orders):
            while table[slot := (first + steps[k] * step) % slots] is not None:
                steps[k] += 1
            table[slot] = shards[k]
            free -= 1
            if not free:
                break
    return table


def place(docs: DataFrame, shards: Sequence[str], key: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """``docs`` with the columns ``slot`` and ``shard``, which replace any of these names."""
    table = docs.sparkSession.createDataFrame(
        list(enumerate(lookup_table(shards, slots))), "slot int, shard string")
    kept = [docs[c] for c in docs.columns if c not in ("slot", "shard")]
    rows = docs.select(F.struct(*kept).alias("row"), F.pmod(F.xxhash64(docs[key]), F.lit(slots)).cast("int").alias("slot"))
    return rows.join(F.broadcast(table), "slot").select("row.*", "slot", "shard")
