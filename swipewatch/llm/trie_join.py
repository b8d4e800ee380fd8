"""Hamming distance self-join of 64-bit keys using a binary trie.

The traversal descends pairs of nodes, accumulating the Hamming distance between their prefixes.
Pairs over the distance budget are pruned with all their descendants. Spark joins expand the top of
the trie until both nodes of a pair are small, going as deep as dense clusters require. The
remaining subtries are traversed locally within tasks.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    collect_list,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    shiftrightunsigned,
)

from swipewatch.storage import Scratch

KEY_BITS = 64
BITS_PER_PASS = 4
PAIRS_PER_STEP = 1 << 15


def find_close_pairs(
    left: np.ndarray, right: np.ndarray, budget: int, depth: int = 0
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index arrays (i, j) where left[i] < right[j] and they differ in at most `budget` bits.

    Each side is a subtrie: sorted distinct unsigned keys that share a `depth`-bit prefix. A node is
    a contiguous range of keys. The traversal is depth-first over chunks of pairs to bound memory.
    """
    keys = np.concatenate([left, right])
    remaining_bits = KEY_BITS - depth
    bit_prefix_sums = np.zeros((remaining_bits, len(keys) + 1), np.int32)
    for bit in range(remaining_bits):
        bit_prefix_sums[bit, 1:] = np.cumsum(keys >> np.uint64(bit) & np.uint64(1))

    distance = (int(left[0] ^ right[0]) >> remaining_bits).bit_count()
    stack = [
        (
            remaining_bits,
            np.array([[0], [len(left)], [len(left)], [len(keys)], [distance]]),
        )
    ]
    while stack:
        remaining_bits, pairs = stack.pop()
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        left_idx = pairs[0][is_leaf_pair]
        right_idx = pairs[2][is_leaf_pair]
        is_match = (np.bitwise_count(keys[left_idx] ^ keys[right_idx]) <= budget) & (
            keys[left_idx] < keys[right_idx]
        )
        if is_match.any():
            yield left_idx[is_match], right_idx[is_match] - len(left)
        if not is_leaf_pair.all():
            children = _expand_node_pairs(
                pairs.compress(~is_leaf_pair, axis=1),
                bit_prefix_sums[remaining_bits - 1],
                budget,
            )
            children = children.compress(
                keys[children[0]] < keys[children[3] - 1], axis=1
            )
            for start in range(0, children.shape[1], PAIRS_PER_STEP):
                stack.append(
                    (remaining_bits - 1, children[:, start : start + PAIRS_PER_STEP])
                )


def _expand_node_pairs(
    pairs: np.ndarray, bit_prefix_sums: np.ndarray, budget: int
) -> np.ndarray:
    """Return the pairs of non-empty child nodes within Hamming distance `budget`."""

    def split_nodes(low: np.ndarray, high: np.ndarray) -> Iterator[tuple[int, tuple]]:
        middle = high - (bit_prefix_sums[high] - bit_prefix_sums[low])
        return enumerate([(low, middle), (middle, high)])

    child_pairs = []
    right_children = list(split_nodes(pairs[2], pairs[3]))
    for left_bit, (left_low, left_high) in split_nodes(pairs[0], pairs[1]):
        for right_bit, (right_low, right_high) in right_children:
            distance = pairs[4] + (left_bit ^ right_bit)
            valid_idx = np.flatnonzero(
                (left_low < left_high) & (right_low < right_high) & (distance <= budget)
            )
            child_pairs.append(
                [
                    field[valid_idx]
                    for field in (left_low, left_high, right_low, right_high, distance)
                ]
            )
    return np.concatenate(child_pairs, axis=1)


def _union_sets(roots: np.ndarray, one: np.ndarray, other: np.ndarray) -> None:
    """Merge each pair's sets in place in a union-find forest with full path compression."""
    while (roots[one] != roots[other]).any():
        pair_roots = roots[one], roots[other]
        np.minimum.at(roots, np.maximum(*pair_roots), np.minimum(*pair_roots))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]


def _link_subtries(
    batches: Iterator[pa.RecordBatch], budget: int
) -> Iterator[pa.RecordBatch]:
    """Traverse each subtrie pair and reduce its matches to (key, component root) edges."""
    for batch in batches:
        for depth, *subtries in zip(
            batch["depth"].to_pylist(), batch["left"], batch["right"]
        ):
            left, right = (
                np.sort(subtrie.values.to_numpy().view(np.uint64))
                for subtrie in subtries
            )
            keys, inverse = np.unique(
                np.concatenate([left, right]), return_inverse=True
            )
            roots = np.arange(len(keys))
            for left_idx, right_idx in find_close_pairs(left, right, budget, depth):
                _union_sets(roots, inverse[left_idx], inverse[len(left) + right_idx])
            non_root_idx = np.flatnonzero(roots != np.arange(len(keys)))
            signed_keys = keys.view(np.int64)
            yield pa.record_batch(
                [signed_keys[non_root_idx], signed_keys[roots[non_root_idx]]],
                ["one", "other"],
            )


def _prefix(key: str, depth: int) -> Column:
    return shiftrightunsigned(key, KEY_BITS - depth)


def _find_child_pairs(
    parents: DataFrame, nodes: DataFrame, budget: int, leaf_size: int
) -> DataFrame:
    """Expand the pairs in `parents` to pairs of child `nodes` within Hamming distance `budget`."""
    children = nodes.select(shiftrightunsigned("node", BITS_PER_PASS), "node", "count")
    return (
        parents.toDF("one_parent", "other_parent")
        .join(children.toDF("one_parent", "one", "one_size"), "one_parent")
        .join(children.toDF("other_parent", "other", "other_size"), "other_parent")
        .filter(f"one <= other AND bit_count(one ^ other) <= {budget}")
        .select(
            "one",
            "other",
            (greatest("one_size", "other_size") <= leaf_size).alias("small"),
        )
    )


def _get_subtrie_keys(keys: DataFrame, pairs: DataFrame, depth: int) -> DataFrame:
    nodes = pairs.select(explode(array("one", "other")).alias("node")).distinct()
    # Salt the join to avoid skew: nodes near the root are few and very large.
    salted_nodes = nodes.select(
        "node", explode(sequence(lit(0), lit(255))).alias("salt")
    )
    salt = expr("hash(key) & 255 AS salt")
    salted_keys = keys.select("key", _prefix("key", depth).alias("node"), salt)
    return salted_keys.join(salted_nodes, ["node", "salt"], "left_semi").drop("salt")


def find_trie_links(
    keys: DataFrame, budget: int, leaf_size: int, scratch: Scratch
) -> DataFrame:
    """Return edges (one, other) with the same connected components as the full set of matches.

    Two keys match if they differ in at most `budget` bits. `keys` must be a materialized table with
    one column of distinct longs. No task holds a subtrie of more than `leaf_size` keys.
    """
    if leaf_size < 1 << BITS_PER_PASS:
        raise ValueError(f"leaf_size must be at least {1 << BITS_PER_PASS}")
    spark, keys = keys.sparkSession, keys.toDF("key")
    frontier = spark.range(0, 1, 1, 1).selectExpr("id AS one", "id AS other")
    task_dfs = []
    for depth in range(BITS_PER_PASS, KEY_BITS, BITS_PER_PASS):
        nodes = keys.groupBy(_prefix("key", depth).alias("node")).count()
        pairs = scratch.store(_find_child_pairs(frontier, nodes, budget, leaf_size))
        small_pairs = pairs.filter("small")
        frontier = pairs.filter("NOT small").drop("small")
        subtries = (
            _get_subtrie_keys(keys, small_pairs, depth)
            .groupBy("node")
            .agg(collect_list("key"))
        )
        task_dfs.append(
            small_pairs.join(subtries.toDF("one", "left"), "one")
            .join(subtries.toDF("other", "right"), "other")
            .select("one", "other", lit(depth).alias("depth"), "left", "right")
        )
        if frontier.isEmpty():
            break
        keys = scratch.store(_get_subtrie_keys(keys, frontier, depth).select("key"))
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    subtrie_pairs = reduce(DataFrame.unionByName, task_dfs).repartition(
        num_partitions, "one", "other"
    )
    return subtrie_pairs.mapInArrow(
        partial(_link_subtries, budget=budget), "one long, other long"
    )
