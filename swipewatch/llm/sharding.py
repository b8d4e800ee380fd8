"""Consistent hashing that balances rows across shards and moves few rows when the shards change.

The lookup table follows Eisenbud et al., "Maglev: A Fast and Reliable Software Network Load
Balancer" (2016): each shard has its own permutation of the slots of a prime-sized table, and the
shards claim their next free slot in round-robin order.
"""

import json
import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import count, cycle, islice

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, from_json, lit, pmod, posexplode, xxhash64

MAX_SLOTS = 1 << 22


def _iter_slot_preferences(shard: int, slots: int) -> Iterator[int]:
    """Iterate over the slots in the shard's preference order.

    Every slot is visited, because any step is coprime with the prime table size.
    """
    start = xxhash.xxh64_intdigest(str(shard), 1) % slots
    step = xxhash.xxh64_intdigest(str(shard), 2) % (slots - 1) + 1
    return (position % slots for position in count(start, step))


def build_lookup_table(shards: Iterable[int], slots: int = 65_537) -> list[int]:
    """Build the slot-to-shard lookup table. Slot counts per shard differ by at most one.

    Keep `slots` fixed when shards are added or removed, and at least 100 times the shard count.
    """
    shard_ids = sorted(set(shards))
    if not 2 <= slots <= MAX_SLOTS or any(
        slots % n == 0 for n in range(2, math.isqrt(slots) + 1)
    ):
        raise ValueError(f"slots must be a prime of at most {MAX_SLOTS}")
    if not 1 <= len(shard_ids) <= slots:
        raise ValueError("there must be at least one shard, and a slot for each")
    table: dict[int, int] = {}
    for shard, preferences in islice(
        cycle([(s, _iter_slot_preferences(s, slots)) for s in shard_ids]), slots
    ):
        table[next(slot for slot in preferences if slot not in table)] = shard
    return [table[slot] for slot in range(slots)]


def assign_shards(
    df: DataFrame,
    shards: Iterable[int],
    keys: Sequence[str] = ("doc_id",),
    slots: int = 65_537,
) -> DataFrame:
    """Add `slot` and `shard` columns based on the hash of `keys`, without a shuffle.

    The broadcast lookup table has `slots` rows, at most `MAX_SLOTS`. Assignment depends on no
    columns other than `keys`, so rows with equal keys, including nulls, share a shard. Existing
    `slot` and `shard` columns are replaced.
    """
    shard_by_slot = from_json(
        lit(json.dumps(build_lookup_table(shards, slots))), "array<int>"
    )
    lookup_df = df.sparkSession.range(0, 1, 1, 1).select(
        posexplode(shard_by_slot).alias("slot", "shard")
    )
    hashed_df = df.withColumn("slot", pmod(xxhash64(*keys), lit(slots)).cast("int"))
    join_condition = hashed_df["slot"] == lookup_df["slot"]
    joined_df = hashed_df.drop("shard").join(
        broadcast(lookup_df), join_condition, "left"
    )
    return joined_df.drop(lookup_df["slot"])


def write_shards(df: DataFrame, path: str) -> DataFrame:
    """Write Parquet partitioned by `shard` to the new directory `path`, and read it back.

    A large shard is written by several tasks. Empty input produces no partition directories and
    an empty result.
    """
    df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
