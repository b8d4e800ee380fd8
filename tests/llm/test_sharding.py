from collections import Counter

import pytest
import xxhash

from swipewatch.llm import jobs
from swipewatch.llm.sharding import assign_shards, build_lookup_table, write_shards
from tests.llm.corpora import corpus, build_edge_case_rows, with_conflicting_columns


@pytest.mark.parametrize("shards, slots", [(1, 2), (7, 7), (10, 1009), (64, 65_537)])
def test_slots_are_balanced_across_shards(shards, slots):
    slot_counts = Counter(build_lookup_table(range(shards), slots))
    assert (
        len(slot_counts) == shards
        and max(slot_counts.values()) - min(slot_counts.values()) <= 1
    )


@pytest.mark.parametrize("changed", [range(65), range(1, 64)])
def test_adding_or_removing_shard_reassigns_few_slots(changed):
    before = build_lookup_table(range(64))
    after = build_lookup_table(reversed(changed))
    assert sum(old != new for old, new in zip(before, after)) < 1.5 / 64 * len(before)


@pytest.mark.parametrize("shards, slots", [(0, 7), (8, 7), (2, 9), (2, 2**31 - 1)])
def test_rejects_invalid_shard_or_slot_counts(shards, slots):
    with pytest.raises(ValueError):
        build_lookup_table(range(shards), slots)


def test_round_trip_preserves_edge_case_rows_and_conflicting_columns(spark, tmp_path):
    sharded_df = assign_shards(
        with_conflicting_columns(corpus(spark, build_edge_case_rows())),
        range(3),
        slots=307,
    )
    written_rows = write_shards(sharded_df, str(tmp_path / "out")).collect()
    lookup_table = build_lookup_table(range(3), 307)
    assert Counter(
        (r.doc_id, r.text, r.lang, r.source) for r in written_rows
    ) == Counter(build_edge_case_rows())
    assert all(
        row.shard == lookup_table[row.slot] and row.key == "key" for row in written_rows
    )
    assert len({(row.doc_id, row.shard) for row in written_rows}) == len(
        {row.doc_id for row in written_rows}
    )


def test_handles_empty_corpus(spark, tmp_path):
    assert write_shards(
        assign_shards(corpus(spark, []), [0]), str(tmp_path / "out")
    ).isEmpty()


def test_job_shard_assignments_match_lookup_table(spark, data_dir):
    written_rows = jobs.document_shards(spark, data_dir).collect()
    lookup_table = build_lookup_table(range(64))
    assert (
        len({row.doc_id for row in written_rows})
        == jobs.read_corpus(spark, data_dir).count()
    )
    for row in written_rows:
        digest = xxhash.xxh64_digest(row.doc_id.to_bytes(8, "little"), 42)
        assert (
            row.shard
            == lookup_table[int.from_bytes(digest, signed=True) % len(lookup_table)]
        )
