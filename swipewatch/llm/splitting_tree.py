"""Random allocation of blocks from several sources to equal-sized shards, using only counts.

The shard range is bisected recursively. Each half gets its exact share of the parent's blocks, with
per-source counts sampled from a multivariate hypergeometric distribution. This gives the same
distribution as shuffling all blocks, without enumerating them. Sampling is hash-based, so results
are deterministic.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    collect_list,
    concat,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

LEVELS_PER_STAGE = 6
# Outcomes beyond this many standard deviations are too rare to be sampled at 53-bit precision.
DEVIATIONS = 10


def _sample_hypergeometric(
    population: Column,
    successes: Column,
    draws: Column,
    seed: Column,
    finish: Callable[[Column], Column],
) -> Column:
    """Sample a hypergeometric count and apply `finish` to it.

    The count is the number of successes in `draws` draws without replacement from `population`
    items. Uses the Gumbel-max trick: accumulate log probabilities from the ratios of consecutive
    outcomes, add Gumbel noise, and take the argmax.
    """
    mean = draws * (successes / population)
    margin = DEVIATIONS * (sqrt(mean) + 3)
    min_k = greatest(lit(0), draws + successes - population, floor(mean - margin))
    max_k = least(successes, draws, ceil(mean + margin))

    def update_argmax(state: Column, k: Column) -> Column:
        ratio = (
            (successes - k + 1)
            / k
            * (draws - k + 1)
            / (population - successes - draws + k)
        )
        log_prob = when(k > min_k, state["log_chance"] + log(ratio)).otherwise(0.0)
        uniform = (shiftrightunsigned(xxhash64(seed, k), 12) + 0.5) / float(1 << 52)
        candidate = struct(
            (log_prob - log(-log(uniform))).alias("mark"), k.alias("hits")
        )
        best = greatest(state["best"], candidate)
        return struct(log_prob.alias("log_chance"), best.alias("best"))

    null_candidate = lit(None).cast("struct<mark: double, hits: long>")
    initial_state = struct(lit(0.0).alias("log_chance"), null_candidate.alias("best"))
    outcomes = sequence(min_k, max_k)
    return aggregate(
        outcomes,
        initial_state,
        update_argmax,
        lambda state: finish(state["best"]["hits"]),
    )


def _split_counts(
    quotas: Column, population: Column, draws: Column, seed: Column
) -> Column:
    """Sample how many of `draws` blocks come from each source, conditioning on earlier sources."""

    def sample_source(state: Column, quota: Column) -> Column:
        return _sample_hypergeometric(
            state["pool"],
            quota["blocks"],
            state["draws"],
            xxhash64(seed, quota["number"]),
            lambda num_sampled: struct(
                (state["pool"] - quota["blocks"]).alias("pool"),
                (state["draws"] - num_sampled).alias("draws"),
                concat(state["counts"], array(num_sampled)).alias("counts"),
            ),
        )

    empty_counts = array().cast("array<long>")
    initial_state = struct(
        population.alias("pool"), draws.alias("draws"), empty_counts.alias("counts")
    )
    return aggregate(
        quotas, initial_state, sample_source, lambda state: state["counts"]
    )


def _bisect_nodes(nodes: DataFrame, seed: int) -> DataFrame:
    """Split each node in two. A node holds shards [`low`, `high`) and a slot range per source."""
    low, high, quotas, population, draws = map(
        col, ("low", "high", "quotas", "pool", "draws")
    )
    return (
        nodes.withColumn("middle", shiftright(low + high, 1))
        .withColumn(
            "pool",
            expr("aggregate(quotas, 0L, (total, quota) -> total + quota.blocks)"),
        )
        .withColumn("draws", expr("pool * (middle - low) div (high - low)"))
        .withColumn("seed", xxhash64(lit(seed), low, high))
        .withColumn("counts", _split_counts(quotas, population, draws, col("seed")))
        .selectExpr("""stack(2,
                low, middle, zip_with(quotas, counts, (q, n) ->
                    struct(q.number AS number, q.slot AS slot, n AS blocks)),
                middle, high, zip_with(quotas, counts, (q, n) ->
                    struct(q.number AS number, q.slot + n AS slot, q.blocks - n AS blocks))
            ) AS (low, high, quotas)""")
        .withColumn("quotas", F.filter(quotas, lambda quota: quota["blocks"] > 0))
        .filter(size(quotas) > 0)
    )


def split_quotas(quotas: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Allocate the `blocks` of each source `number` to shards as (shard, number, slot, blocks).

    Each source's slots, from 0 to its quota, are split into disjoint ranges of length `blocks`
    starting at `slot`. Shard sizes differ by at most one block. A tree node stores three numbers
    for each source that contributes to it.
    """
    quota = struct("number", lit(0).cast("long").alias("slot"), "blocks")
    nodes = quotas.filter("blocks > 0").agg(
        lit(0).alias("low"),
        lit(num_shards).alias("high"),
        sort_array(collect_list(quota)).alias("quotas"),
    )
    num_partitions = int(quotas.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for level in range((num_shards - 1).bit_length()):
        if level and level % LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(num_partitions, "low")
        nodes = _bisect_nodes(nodes, seed)
    return nodes.select(col("low").alias("shard"), inline("quotas"))
