"""Range-partition the rows of hot keys into consecutive blocks, each small enough for one task.

Boundaries are derived from a small sample, so they follow the data distribution and also split
bursts or millions of duplicates with the same timestamp. Sampling only determines the boundaries;
no rows are dropped.
"""

import json
import math
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bitwise_not,
    call_function,
    coalesce,
    col,
    explode,
    from_json,
    get,
    lit,
    shiftleft,
    when,
    xxhash64,
)

from swipewatch.schema import GREATEST_LONG

BLOCK = "_block"

MIN_BLOCK_ROWS = 5_000
# Caps the size of the sample and the boundary lists, regardless of input size.
MAX_BLOCKS = 16_384
_BLOCKS_PER_TASK = 16
_SAMPLES_PER_BLOCK = 8


def _typed_array_literal(df: DataFrame, column: str, values: Sequence[float]) -> Column:
    return from_json(lit(json.dumps(values)), f"array<{dict(df.dtypes)[column]}>")


def with_bucket_index(
    df: DataFrame, column: str, bounds: Sequence[float], name: str
) -> DataFrame:
    """Add a bucket index: the number of sorted `bounds` at or below a numeric column's value.

    This is a binary search with one column per step. It builds no structs and uses no checked
    arithmetic, which keeps the generated code quick to compile.
    """
    depth = len(bounds).bit_length()
    steps = [lit(0).alias("_half_0")]
    for level in range(depth):
        stride = 2 ** (depth - level)
        index = col(f"_half_{level}")
        midpoint = get(
            _typed_array_literal(df, column, bounds[stride // 2 - 1 :: stride]), index
        )
        next_bit = when(midpoint <= col(column), 1).otherwise(0)
        steps.append(
            shiftleft(index, 1).bitwiseOR(next_bit).alias(f"_half_{level + 1}")
        )
    # A generator ends the generated method before it grows too long for the JVM to compile. It also
    # blocks predicate pushdown, where Catalyst would inline every search step twice per level.
    bucket_index = explode(array(f"_half_{depth}"))
    return df.select("*", *steps).select(*df.columns, bucket_index.alias(name))


def _key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(lit(0), *keys)


def sample_positions(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    row_count: int | None = None,
) -> list[tuple]:
    """Sample the key hash and `order` columns of a few rows per block; empty if one block fits."""
    spark = df.sparkSession
    total = df.count() if row_count is None else row_count
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tasks = max(partitions, spark.sparkContext.defaultParallelism)
    block_rows = max(
        MIN_BLOCK_ROWS, math.ceil(total / min(tasks * _BLOCKS_PER_TASK, MAX_BLOCKS))
    )
    if total <= block_rows:
        return []
    positions_df = df.select(_key_hash(keys), *order)
    return positions_df.sample(_SAMPLES_PER_BLOCK / block_rows, seed=0).collect()


def _find_hot_values(sample: Iterable[float]) -> set[float]:
    """Return the sampled values that have too many rows for one block."""
    return {
        value
        for value, count in Counter(sample).items()
        if count > 2 * _SAMPLES_PER_BLOCK
    }


def _next_value(value: float) -> float:
    if isinstance(value, float):
        return math.nextafter(value, math.inf)
    return min(value + 1, GREATEST_LONG)


class _ColumnBoundaries(NamedTuple):
    """Range boundaries for one column. Hot values (`crowded`) are isolated and split further."""

    column: str
    cuts: list[float]
    crowded: set[float]


def _levels(
    sample: Sequence[tuple], order: Sequence[str]
) -> Iterator[_ColumnBoundaries]:
    hot_values, free_bits = (
        _find_hot_values(row[0] for row in sample),
        GREATEST_LONG.bit_length(),
    )
    for index, column in enumerate(order, 1):
        sample = [row for row in sample if row[index - 1] in hot_values]
        values = sorted(row[index] for row in sample)
        hot_values = _find_hot_values(values)
        quantiles = values[_SAMPLES_PER_BLOCK::_SAMPLES_PER_BLOCK]
        bounds = sorted({*quantiles, *hot_values, *map(_next_value, hot_values)})
        free_bits -= len(bounds).bit_length()
        if not bounds or free_bits < 0:
            return
        yield _ColumnBoundaries(column, bounds, hot_values)


def _group_keys_by_downsampling_level(
    sample: Sequence[tuple], bounds: Sequence[float]
) -> dict[int, list[int]]:
    """Group hot key hashes by how many times every second boundary can be dropped for them."""
    buckets_by_key = defaultdict(list)
    keys_by_level = defaultdict(list)
    for key, value, *_ in sample:
        buckets_by_key[key].append(bisect_right(bounds, value))
    for key in sorted(_find_hot_values(row[0] for row in sample)):
        level = 0
        while not _find_hot_values(
            bucket >> (level + 1) for bucket in buckets_by_key[key]
        ):
            level += 1
        keys_by_level[level].append(key)
    return keys_by_level


class BlockPartitioner:
    """Range partitioner for hot keys, built from `sample_positions` on numeric `order` columns.

    All keys share one boundary list per column, and each uses only as many boundaries as it needs.
    """

    def __init__(
        self, sample: Sequence[tuple], keys: Sequence[str], order: Sequence[str]
    ) -> None:
        self._levels = list(_levels(sample, order))
        self.any_cut = bool(self._levels)
        hot_keys = (
            _group_keys_by_downsampling_level(sample, self._levels[0].cuts)
            if self.any_cut
            else {}
        )
        cases = [
            when(_key_hash(keys).isin(hashes), level)
            for level, hashes in hot_keys.items()
        ]
        self._thinning = coalesce(*cases, lit(None).cast("int"))
        self.is_cut = self._thinning.isNotNull()

    def numbered(self, df: DataFrame) -> DataFrame:
        """Add a `BLOCK` ID that increases with the sort order; null for keys that are not split."""
        bucketed_df = df.withColumn("_thinning", self._thinning)
        downsampling = col("_thinning")
        block_id = lit(None)
        needs_split = downsampling == 0
        for depth, (column, bounds, hot_values) in enumerate(self._levels):
            bucketed_df = with_bucket_index(
                bucketed_df, column, bounds, f"_passed_{depth}"
            )
            bucket_index = col(f"_passed_{depth}").cast("long")
            if depth == 0:
                block_id = call_function("shiftright", bucket_index, downsampling)
            else:
                sub_block_id = when(needs_split, bucket_index).otherwise(0)
                block_id = shiftleft(block_id, len(bounds).bit_length()).bitwiseOR(
                    sub_block_id
                )
            needs_split &= col(column).isin(sorted(hot_values))
        return bucketed_df.select(*df.columns, block_id.cast("long").alias(BLOCK))

    def with_next_cut(self, df: DataFrame, name: str) -> DataFrame:
        """Add the key's next boundary in the first order column, or null if there is none."""
        if not self.any_cut:
            return df.withColumn(name, lit(None))
        column, bounds, _ = self._levels[0]
        mask = bitwise_not(call_function("shiftleft", lit(-1), self._thinning))
        next_bound = get(
            _typed_array_literal(df, column, bounds), col(name).bitwiseOR(mask)
        )
        # No boundary can follow the maximum long value, but later order columns may still split it.
        max_bound = when(self.is_cut & (col(column) == GREATEST_LONG), GREATEST_LONG)
        bucketed_df = with_bucket_index(df, column, bounds, name)
        return bucketed_df.withColumn(name, coalesce(next_bound, max_bound))
