import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import array, col, expr

from swipewatch.llm import jobs, mixing, splitting_tree
from swipewatch.llm.mixing import (
    apply_mixture,
    cycling_weights,
    named_weights,
    plan_mixture,
)
from tests.llm.corpora import (
    corpus,
    build_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def words(text: str | None) -> int:
    return len((text or "").encode().split())


def reference_target_sizes(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Allocate 150% of the total size by weights 3, 1, 2, redistributing any excess over 2 epochs."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sources)}, {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        rate = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            uncapped.values()
        )
        newly_capped = {
            s: 2 * sizes[s]
            for s, weight in uncapped.items()
            if weight * rate > 2 * sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: weight * rate for source, weight in uncapped.items()
            }
        capped |= newly_capped


def assert_valid_plan(plan: list) -> None:
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    for source, target in reference_target_sizes(sizes).items():
        rows = by_source[source]
        assert {row.source_size for row in rows} == {sizes[source]}
        assert all(row.target == pytest.approx(target) for row in rows)
        assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
        assert (
            abs(sum(r.taken for r in rows) - target)
            <= max(r.size for r in rows) / 2 + 1e-6
        )


def test_stride_is_prime():
    assert all(
        pow(base, mixing.STRIDE - 1, mixing.STRIDE) == 1 for base in (2, 3, 5, 7, 11)
    )


def test_split_counts_are_multivariate_hypergeometric(spark):
    blocks, draws, trials = (5, 3, 2), 4, 20_000
    quotas = array(
        [expr(f"struct({i} number, {n}L blocks)") for i, n in enumerate(blocks)]
    )
    counts = splitting_tree._split_counts(
        quotas, expr("10L"), expr(f"{draws}L"), col("id")
    )
    frequencies = spark.range(trials).groupBy(counts).count().collect()
    assert len(frequencies) == 11
    for outcome, observed in frequencies:
        expected = (
            trials * math.prod(map(math.comb, blocks, outcome)) / math.comb(10, draws)
        )
        assert abs(observed - expected) < 4 * math.sqrt(expected)


@pytest.mark.parametrize("shards", [1, 5, 70])
def test_quotas_split_exactly_into_balanced_disjoint_shards(spark, shards):
    quotas = {1: 100_000, 2: 37, 3: 0, 4: 1}
    quotas_df = spark.createDataFrame(quotas.items(), "number int, blocks long")
    assigned_blocks = Counter()
    shard_sizes = Counter()
    ranges = splitting_tree.split_quotas(quotas_df, shards, 0).collect()
    for row in sorted(ranges, key=lambda row: row.slot):
        assert row.slot == assigned_blocks[row.number]
        assigned_blocks[row.number] += row.blocks
        shard_sizes[row.shard] += row.blocks
    assert assigned_blocks == Counter(quotas) and sorted(shard_sizes) == list(
        range(shards)
    )
    assert max(shard_sizes.values()) - min(shard_sizes.values()) <= 1


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        *build_edge_case_rows(),
        (20, None, "en", "empty"),
        (21, "a b", "en", ""),
        (22, "c", "en", "é"),
    ]
    docs = with_conflicting_columns(corpus(spark, rows))
    plan = jobs.plan_default_mixture(docs)
    plan_rows = plan.collect()
    expected_sizes = Counter((doc_id, words(text)) for doc_id, text, *_ in rows)
    assert Counter((row.doc_id, row.size) for row in plan_rows) == expected_sizes
    assert_valid_plan(plan_rows)

    mixed_df = apply_mixture(docs, plan)
    assert mixed_df.columns == docs.columns
    assert Counter(
        (row.doc_id, words(row.text), row.shard) for row in mixed_df.collect()
    ) == Counter(
        (row.doc_id, row.size, shard) for row in plan_rows for shard in row.shards
    )


def test_mixture_is_balanced_shuffled_and_independent_of_partitioning(spark, configure):
    docs = corpus(
        spark, [(n, generate_text(n, 10), "en", "aaabbc"[n % 6]) for n in range(1200)]
    )
    weight = named_weights({"a": 1, "b": 3})

    def collect_mixed_shards(df) -> dict[int, list]:
        shards = defaultdict(list)
        plan = plan_mixture(df, weight, max_epochs=3, shards=4, block_words=20)
        for row in apply_mixture(df, plan).collect():
            shards[row.shard].append((row.source, row.doc_id))
        return shards

    shards = collect_mixed_shards(docs)
    for rows in shards.values():
        sources = [source for source, _ in rows]
        assert len(rows) == 300 and "c" not in sources
        assert 40 < sources.count("a") < 110 and set(sources[:40]) == {"a", "b"}
    configure({"spark.sql.shuffle.partitions": "17"})
    assert collect_mixed_shards(docs.repartition(5)) == shards


def test_handles_empty_corpus(spark):
    docs = corpus(spark, [])
    assert apply_mixture(docs, plan_mixture(docs, cycling_weights(1))).collect() == []


def test_job_meets_target_sizes(spark, data_dir):
    docs = jobs.read_corpus(spark, data_dir)
    plan = jobs.source_mixture(spark, data_dir).join(docs, "doc_id").collect()
    assert len(plan) == docs.count() and all(
        row.size == words(row.text) for row in plan
    )
    assert_valid_plan(plan)
