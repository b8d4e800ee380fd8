"""Weighted SimHash fingerprints and near-duplicate search by Hamming distance.

Based on Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (2002), and Manku,
Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling" (2007). Implemented entirely with
DataFrame expressions, so no Python runs on the executors.
"""

import json
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    coalesce,
    col,
    count,
    explode,
    expr,
    forall,
    from_json,
    inline,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    struct,
    xxhash64,
)

from swipewatch.llm.frames import WORD_PATTERN, workspace
from swipewatch.operators.joins import skew_aware_join
from swipewatch.storage import Scratch, materialize

BITS = 64
MAX_TERM_WEIGHT = 12
MAX_RADIUS = 10


def fingerprint_texts(
    df: DataFrame, keys: Sequence[str] = ("doc_id",), text_col: Column | str = "text"
) -> DataFrame:
    """Return each row's `keys` and the SimHash `fingerprint` (a long) of its full text.

    Terms are the distinct lowercased words. Longer words tend to be rarer, so terms are weighted by
    length, capped at `MAX_TERM_WEIGHT`. No corpus statistics are used, so a text has the same
    fingerprint in any corpus. Each term adds its weight to the bits set in its hash and subtracts
    it from the others. Ties resolve to 0, so null or blank text has fingerprint 0.

    Keys may be null or duplicated, duplicate rows are preserved, and other columns are ignored.
    Weights are partially aggregated before the shuffle.
    """
    key_cols = [f"key_{index}" for index in range(len(keys))]
    texts_df = df.select(*keys, coalesce(text_col, lit(""))).toDF(*key_cols, "text")
    terms = array_distinct(regexp_extract_all(lower("text"), lit(WORD_PATTERN), 0))
    text_struct = struct(
        *key_cols, xxhash64("text").alias("check"), terms.alias("terms")
    )
    terms_df = (
        # Use a separate generator so that the keys are not recomputed for every term.
        texts_df.select(inline(array(text_struct)))
        .select(*key_cols, "check", posexplode_outer("terms").alias("place", "term"))
        .withColumn("hash", xxhash64("term"))
        .withColumn(
            "weight", expr(f"least(coalesce(length(term), 0), {MAX_TERM_WEIGHT}L)")
        )
    )
    bit_sums_df = terms_df.groupBy(*key_cols, "check").agg(
        expr("count_if(coalesce(place, 0) = 0) AS copies"),
        *(
            expr(
                f"sum(weight * ((shiftright(hash, {bit}) & 1) * 2 - 1)) AS votes_{bit}"
            )
            for bit in range(BITS)
        ),
    )
    simhash_sql = " | ".join(
        f"if(votes_{bit} > 0, shiftleft(1L, {bit}), 0L)" for bit in range(BITS)
    )
    simhash_df = bit_sums_df.select(
        *key_cols, "copies", expr(simhash_sql).alias("fingerprint")
    )
    exploded_df = simhash_df.withColumn("copies", explode(sequence(lit(1), "copies")))
    return exploded_df.drop("copies").toDF(*keys, "fingerprint")


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - bit_count(left.bitwiseXOR(right)) / BITS


class _Table(NamedTuple):
    """Fingerprints bucketed by the bits in `mask`, equivalent to permuting those bits first.

    Within a bucket, a table only emits pairs that differ in every `passed` block. Other pairs are
    covered by an earlier table, which prevents duplicates.
    """

    mask: int
    passed: tuple[int, ...]

    def split(self, radius: int) -> list["_Table"]:
        """Split unmasked bits into `radius` + 1 blocks; a close pair matches on at least one."""
        free_bits = [1 << bit for bit in range(BITS) if not self.mask >> bit & 1]
        bounds = [len(free_bits) * i // (radius + 1) for i in range(radius + 2)]
        blocks = [sum(free_bits[start:end]) for start, end in pairwise(bounds)]
        return [
            _Table(self.mask | block, (*self.passed, *blocks[:index]))
            for index, block in enumerate(blocks)
        ]


def _to_signed_long(bits: int) -> int:
    return bits - (bits >> BITS - 1 << BITS)


def _lookup_by_table(values: list, element_type: str) -> Column:
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")[col("table")]


def _split_buckets(
    entries_df: DataFrame, tables: list[_Table], parent_ids: list[int], radius: int
) -> DataFrame:
    """Append each parent's child tables to `tables` and rebucket its entries into every child."""
    child_ids: list[list[int]] = [[] for _ in tables]
    for parent_id in parent_ids:
        child_ids[parent_id] = list(range(len(tables), len(tables) + radius + 1))
        tables += tables[parent_id].split(radius)
    mask = _lookup_by_table([_to_signed_long(table.mask) for table in tables], "long")
    child_id = explode(_lookup_by_table(child_ids, "array<int>"))
    exploded_df = entries_df.select("fingerprint", child_id.alias("table"))
    return exploded_df.withColumn("bucket", col("fingerprint").bitwiseAND(mask))


def _find_close_pairs(
    distinct_df: DataFrame, radius: int, max_bucket_size: int, scratch: Scratch
) -> DataFrame:
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"radius must be from 0 to {MAX_RADIUS}")
    is_oversized = col("count") > max(max_bucket_size, 1 << radius)
    join_keys = ["table", "bucket"]
    tables, leaf_dfs = [_Table(0, ())], []
    entries_df = _split_buckets(
        distinct_df.withColumn("table", lit(0)), tables, [0], radius
    )
    parent_ids = list(range(1, len(tables)))
    while parent_ids:
        entries_df = _split_buckets(entries_df, tables, parent_ids, radius)
        bucket_sizes_df = scratch.store(
            entries_df.groupBy(join_keys).count().filter("count > 1")
        )
        entries_df = scratch.store(
            skew_aware_join(entries_df, bucket_sizes_df, join_keys, "count")
        )
        leaf_dfs.append(
            entries_df.filter(~is_oversized).select(*join_keys, "fingerprint")
        )
        entries_df = entries_df.filter(is_oversized)
        parent_ids = sorted(
            table for (table,) in entries_df.select("table").distinct().collect()
        )

    bucketed_df = reduce(DataFrame.unionByName, leaf_dfs)
    diff_bits = col("one").bitwiseXOR(col("other"))
    prior_blocks = _lookup_by_table(
        [list(map(_to_signed_long, table.passed)) for table in tables], "array<long>"
    )
    return (
        bucketed_df.toDF(*join_keys, "one")
        .join(bucketed_df.toDF(*join_keys, "other"), join_keys)
        .filter((col("one") < col("other")) & (bit_count(diff_bits) <= radius))
        .filter(forall(prior_blocks, lambda block: diff_bits.bitwiseAND(block) != 0))
        .select("one", "other", bit_count(diff_bits).alias("distance"))
    )


def find_fingerprint_pairs(
    df: DataFrame, radius: int = 3, max_bucket_size: int = 256
) -> DataFrame:
    """Return (one, other, distance) for each pair of distinct fingerprints within `radius` bits.

    Two levels of blocks produce (radius + 1)^2 tables. Buckets larger than `max_bucket_size` are
    split on further blocks until they are small enough, without losing any pairs. Null values of
    `fingerprint` are ignored.
    """
    with workspace(df.sparkSession) as scratch:
        distinct_df = scratch.store(df.select("fingerprint").dropna().distinct())
        return materialize(
            _find_close_pairs(distinct_df, radius, max_bucket_size, scratch)
        )


def count_neighbours(
    df: DataFrame, radius: int = 3, max_bucket_size: int = 256
) -> DataFrame:
    """Add `neighbours`, the number of other rows with a `fingerprint` within `radius` bits.

    `df` is scanned several times and should be materialized. Null fingerprints get a null count.
    """
    pairs_df = find_fingerprint_pairs(df, radius, max_bucket_size)
    counts_df = df.groupBy("fingerprint").agg(count("*").alias("copies"))
    symmetric_df = pairs_df.select("one", "other").union(
        pairs_df.select("other", "one")
    )
    neighbours_df = symmetric_df.join(
        counts_df.toDF("other", "copies"), "other"
    ).select("one", "copies")
    totals_df = (
        counts_df.union(neighbours_df).groupBy("fingerprint").agg(F.sum("copies") - 1)
    )
    lookup_df = materialize(totals_df.toDF("fingerprint", "neighbours"))
    return skew_aware_join(
        df.drop("neighbours"), lookup_df, ["fingerprint"], "neighbours", "left"
    )
