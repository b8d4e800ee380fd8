"""Mix sources by target weight into shuffled shards. No Python runs on the executors.

Each source's documents are sorted in a seeded random order and repeated across epochs until the
source reaches its target. This sequence is split into blocks of equal word count, which determines
the source's block quota. A splitting tree allocates the quotas across shards, and each shard
receives its own range of the permuted blocks.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode_outer,
    expr,
    floor,
    greatest,
    least,
    lit,
    map_from_entries,
    pmod,
    posexplode,
    rank,
    regexp_count,
    row_number,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from swipewatch.llm.frames import (
    WORD_PATTERN,
    with_passthrough_columns,
    restore_passthrough_columns,
    row_key,
    workspace,
)
from swipewatch.llm.splitting_tree import split_quotas
from swipewatch.storage import materialize

SHARD_WORDS = 1 << 22
MIN_SHARDS = 16
# A prime larger than any quota, so multiplying by it modulo the quota permutes a source's blocks.
STRIDE = 4_611_686_018_427_387_847

ROW_KEY_COLUMNS = ["key", "check", "origin"]


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0
) -> Column:
    """Look up each source's weight by name. The key None matches the null source."""
    cases = (
        when(col("source").eqNullSafe(name), weight) for name, weight in weights.items()
    )
    return coalesce(*cases, lit(default_weight))


def cycling_weights(*weights: float) -> Column:
    """Assign `weights` round-robin to sources sorted by code point, nulls last."""
    source_idx = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return lit(list(map(float, weights)))[source_idx % len(weights)]


def compute_source_targets(
    sources_df: DataFrame, weight: Column, volume: float, max_epochs: int
) -> DataFrame:
    """Add a `target` column to a DataFrame of `source` and `source_size`.

    A budget of `volume` times the total size is allocated by weight. Each target is capped at
    `max_epochs` times the source's size, and the excess is redistributed to the other sources by
    weight. Null and negative weights are treated as 0.
    """
    source_weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    global_window = Window.partitionBy()
    saturation_window = Window.orderBy(
        try_divide(cap, source_weight).asc_nulls_last(), "source"
    )
    preceding_cap = F.sum(cap).over(
        saturation_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_weight = F.sum(source_weight).over(
        saturation_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    # Allocation per unit of weight for the remaining sources if only the preceding ones are capped.
    rate = try_divide(
        volume * F.sum("source_size").over(global_window)
        - coalesce(preceding_cap, lit(0)),
        F.sum(source_weight).over(global_window) - coalesce(preceding_weight, lit(0)),
    )
    effective_rate = coalesce(F.max("rate").over(global_window), lit(0))
    return (
        sources_df.withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
        .withColumn("rate", when(source_weight > 0, rate))
        .withColumn("target", least(cap, source_weight * effective_rate))
        .drop("rate")
    )


def _row_identity() -> list[Column]:
    source_key = coalesce(concat(lit("="), col("source").cast("string")), lit(""))
    return [*row_key(), source_key.alias("origin")]


def _assign_source_offsets(
    doc_sizes_df: DataFrame, sources_df: DataFrame, seed: int
) -> DataFrame:
    """Add source statistics, each document's midpoint word offset (`middle`) and a `copy` number.

    Documents are bucketed by the leading bits of the sort key, so that the cumulative sum over a
    large source is spread across many tasks. The number of buckets does not affect the result.
    """
    num_partitions = int(
        doc_sizes_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bucketed_df = doc_sizes_df.withColumn(
        "draw", xxhash64(lit(seed), "key", "check")
    ).withColumn("stretch", shiftright("draw", 62 - num_partitions.bit_length()))
    bucket_keys = ["origin", "stretch"]
    bucket_sizes_df = bucketed_df.groupBy(bucket_keys).agg(F.sum("size").alias("words"))
    bucket_offset = F.sum("words").over(
        Window.partitionBy("origin").orderBy("stretch")
    ) - col("words")
    bucket_window = Window.partitionBy(bucket_keys).orderBy("draw", "key", "check")
    cumulative_size = F.sum("size").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets_df = bucket_sizes_df.select(
        *bucket_keys, bucket_offset.alias("before")
    ).join(sources_df, "origin")
    return bucketed_df.join(offsets_df, bucket_keys).withColumns(
        {
            "middle": col("before") + cumulative_size - col("size") / 2,
            "copy": row_number().over(bucket_window) - rank().over(bucket_window) + 1,
        }
    )


def _assign_blocks_to_shards(
    doc_offsets_df: DataFrame, slots_df: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Sample each document once per epoch in which its midpoint falls below the source's target.

    Each occurrence is assigned to the shard of the block containing that midpoint.
    """
    epochs = expr("sequence(0, ceil((target - middle) / source_size) - 1)")
    is_sampled = (col("size") > 0) & (col("middle") < col("target"))
    block = floor((col("epoch") * col("source_size") + col("middle")) / block_words)
    permuted_block = block.cast("decimal(18)") * STRIDE + xxhash64(lit(seed), "origin")
    metadata_columns = ["doc_id", "source", "size", "source_size", "target"]
    return (
        doc_offsets_df.withColumn("epoch", explode_outer(when(is_sampled, epochs)))
        .withColumn(
            "slot", when(is_sampled, pmod(permuted_block, "blocks").cast("long"))
        )
        # Salt unsampled documents with pseudorandom negative slots to avoid join skew.
        .withColumn("slot", coalesce("slot", -1 - shiftrightunsigned("draw", 1)))
        .join(slots_df, ["number", "slot"], "left")
        .groupBy(*metadata_columns, *ROW_KEY_COLUMNS, "copy")
        .agg(sort_array(collect_list("shard")).alias("shards"))
        .withColumn("taken", col("size") * size("shards"))
        .select(*metadata_columns, "taken", "shards", *ROW_KEY_COLUMNS, "copy")
    )


def plan_mixture(
    docs: DataFrame,
    weight: Column,
    volume: float = 1.0,
    max_epochs: int = 1,
    shards: int | None = None,
    block_words: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Plan how many times each document is sampled, and into which shards. No text is shuffled.

    Returns one row per input row with `doc_id`, `source`, `size` (word count), `source_size`,
    `target` (see `compute_source_targets`), `taken` (sampled words, including repeats), `shards`
    (one entry per occurrence) and the join keys used by `apply_mixture`. Documents are never split,
    and each source is within half a document of its target. By default a shard holds about
    `SHARD_WORDS` words.

    Null or blank texts have size 0 and are never sampled; long texts are counted in full. A null
    `source` is treated as a separate source. Every row counts as a document, even if its `doc_id`
    is null or duplicated.
    """
    if volume < 0 or min(max_epochs, block_words, 1 if shards is None else shards) < 1:
        raise ValueError(
            "volume must not be negative, and the other sizes must be positive"
        )
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    with workspace(docs.sparkSession) as scratch:
        doc_sizes_df = scratch.store(
            docs.select(*_row_identity(), "doc_id", "source", word_count.alias("size"))
        )
        source_sizes_df = doc_sizes_df.groupBy("origin", "source").agg(
            F.sum("size").alias("source_size")
        )
        sources_df = scratch.store(
            compute_source_targets(source_sizes_df, weight, volume, max_epochs).select(
                "origin",
                "source_size",
                "target",
                row_number().over(Window.orderBy("origin")).alias("number"),
                ceil(col("target") / block_words).alias("blocks"),
            )
        )
        target_words = sources_df.agg(F.sum("target")).first()[0] or 0
        shards = shards or max(MIN_SHARDS, math.ceil(target_words / SHARD_WORDS))
        shard_quotas_df = split_quotas(sources_df, shards, seed)
        slots_df = scratch.store(shard_quotas_df).selectExpr(
            "shard", "number", "explode(sequence(slot, slot + blocks - 1)) AS slot"
        )
        return materialize(
            _assign_blocks_to_shards(
                _assign_source_offsets(doc_sizes_df, sources_df, seed),
                slots_df,
                block_words,
                seed,
            )
        )


def apply_mixture(
    docs: DataFrame,
    plan_df: DataFrame,
    shard_column: str | None = "shard",
    seed: int = 0,
) -> DataFrame:
    """Return the rows of `docs` with all columns, each repeated as often as `plan_df` samples it.

    Each shard is placed in a single partition, in a seeded random order. If `shard_column` is set,
    the shard number is written to it, replacing any existing column with that name.
    """
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    assignments_df = (
        plan_df.filter("taken > 0")
        .groupBy(ROW_KEY_COLUMNS)
        .agg(map_from_entries(collect_list(struct("copy", "shards"))).alias("shards"))
    )
    joined_df = with_passthrough_columns(docs, *_row_identity()).join(
        assignments_df, ROW_KEY_COLUMNS
    )
    mixed_df = (
        joined_df.withColumn(
            "copy",
            row_number().over(Window.partitionBy(ROW_KEY_COLUMNS).orderBy("key")),
        )
        .select(
            "*", posexplode(try_element_at("shards", "copy")).alias("time", "shard")
        )
        .withColumn("draw", xxhash64(lit(seed), "time", "copy", *ROW_KEY_COLUMNS))
        .repartitionById(num_partitions, "shard")
        .sortWithinPartitions("shard", "draw")
    )
    return restore_passthrough_columns(
        mixed_df, docs.columns, **({shard_column: col("shard")} if shard_column else {})
    )
