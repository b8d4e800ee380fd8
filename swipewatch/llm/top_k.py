"""Exact top-k inner product search over a bit-sliced index of quantised vectors.

The index is a table of blocks, built per partition without a shuffle. Each query block is scored
against each index block in a task of bounded size, which emits only its top `k` rows per query.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
)

from swipewatch.llm import bit_slices
from swipewatch.storage import materialize

INDEX_SCHEMA = (
    "ids array<long>, dimensions long, depth long, max_norm double, slices binary"
)


def quantise(
    df: DataFrame, scale: float = 64, vector_col: str = "embedding"
) -> DataFrame:
    """Return (vec_id, vector) with each component x quantised to floor(scale * x).

    Quantised values must fit in a long. Rows whose id, vector or any component is null or
    non-finite are dropped.
    """
    is_finite = forall(vector_col, lambda x: F.abs(x.cast("double")) < math.inf)
    quantised = transform(vector_col, lambda x: floor(x.cast("double") * scale))
    valid_df = df.filter(isnotnull("vec_id") & is_finite)
    return valid_df.select(col("vec_id").cast("long"), quantised.alias("vector"))


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _max_norm(matrix: np.ndarray) -> float:
    return float(np.sqrt(np.square(matrix, dtype=float).sum(axis=1).max()))


def _index_block(table: pa.Table) -> pa.RecordBatch:
    table = table.sort_by("vec_id")
    matrix = _to_matrix(table["vector"].combine_chunks())
    slices = bit_slices.slice_attributes(matrix)
    block = (
        table["vec_id"].to_numpy(),
        *slices.shape[:2],
        _max_norm(matrix),
        slices.tobytes(),
    )
    names = ["ids", "dimensions", "depth", "max_norm", "slices"]
    return pa.record_batch([[value] for value in block], names)


def _index_partition(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        aligned_end = table.num_rows - table.num_rows % size
        yield from (
            _index_block(table.slice(start, size))
            for start in range(0, aligned_end, size)
        )
        pending = [
            chunk for chunk in table.slice(aligned_end).to_batches() if chunk.num_rows
        ]
    if pending:
        yield _index_block(pa.Table.from_batches(pending))


def build_index(vectors: DataFrame, block_rows: int = 8192) -> DataFrame:
    """Build and materialize an index of `vectors` (from `quantise`), with one row per block."""
    return materialize(
        vectors.mapInArrow(partial(_index_partition, size=block_rows), INDEX_SCHEMA)
    )


def _search_tiles(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    for tile in (tile for batch in batches for tile in batch.to_struct_array()):
        ids = tile["ids"].values.to_numpy()
        query_block = tile["queries"].values
        query_ids = query_block.field("vec_id").to_numpy()
        queries = _to_matrix(query_block.field("vector"))
        shape = (
            tile["dimensions"].as_py(),
            tile["depth"].as_py(),
            math.ceil(len(ids) / 64),
        )
        attributes = np.frombuffer(tile["slices"].as_py(), "<u8").reshape(shape)
        # Scores are bounded by the product of the norms; the margin covers rounding error.
        score_bound = math.ceil(
            1.000001 * tile["max_norm"].as_py() * _max_norm(queries)
        )
        scores = bit_slices.inner_products(
            attributes, queries, score_bound.bit_length() + 1
        )
        query_idx, row_idx = bit_slices.select_top_k_rows(
            scores, bit_slices.pack_bitmaps(query_ids[:, None] != ids), k
        )
        columns = [
            query_ids[query_idx],
            ids[row_idx],
            bit_slices.read_scores(scores, query_idx, row_idx),
        ]
        yield pa.record_batch(columns, ["query_id", "vec_id", "score"])


def search_top_k(
    index: DataFrame, queries: DataFrame, k: int = 20, block_queries: int = 1024
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for the `k` highest inner products per query.

    `queries` must be the output of `quantise`. Each query excludes rows with its own id, and
    returns all other rows if there are fewer than `k`. Ties are broken by ascending `vec_id`.
    Shorter vectors are zero-padded. Duplicate index rows are separate candidates, but duplicate
    queries are deduplicated, and distinct queries with the same id share a ranking. The result is
    empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    num_partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    queries = materialize(queries.select("vec_id", "vector").distinct())
    num_groups = max(1, math.ceil(queries.count() / block_queries))
    num_buckets = max(1, min(num_partitions, 4 * index.count()))

    query_blocks = (
        queries.groupBy(pmod(F.hash("vec_id"), lit(num_groups)).alias("group"))
        .agg(collect_list(struct("vec_id", "vector")).alias("queries"))
        .withColumn("lane", explode(sequence(lit(0), lit(num_buckets - 1))))
    )
    index_blocks = index.withColumn(
        "lane", pmod(F.hash("ids"), lit(num_buckets))
    ).withColumn("group", explode(sequence(lit(0), lit(num_groups - 1))))
    # This stage is CPU-heavy for its input size, so pin the partition count to stop AQE coalescing.
    query_blocks, index_blocks = (
        df.repartition(num_partitions, "group", "lane")
        for df in (query_blocks, index_blocks)
    )
    candidates = index_blocks.join(
        query_blocks.hint("merge"), ["group", "lane"]
    ).mapInArrow(partial(_search_tiles, k=k), "query_id long, vec_id long, score long")
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
