import re
import string

import numpy as np
import pytest
import xxhash

from swipewatch.llm import jobs, trie_join
from swipewatch.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from swipewatch.storage import Scratch
from tests.llm.corpora import (
    generate_clustered_keys,
    corpus,
    build_edge_case_rows,
    generate_text,
    to_signed_int64,
    with_conflicting_columns,
)

TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_simhash(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(TO_LOWER))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def find_connected_components(nodes, edges) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return set(components.values())


def find_pairs_within_hamming_distance(keys, budget: int) -> set[tuple[int, int]]:
    return {
        (a, b) for a in keys for b in keys if a < b and (a ^ b).bit_count() <= budget
    }


@pytest.mark.parametrize("budget", [0, 1, 2, 4])
def test_trie_traversal_finds_each_close_pair_once(budget, monkeypatch):
    monkeypatch.setattr(trie_join, "PAIRS_PER_STEP", 500)
    keys = generate_clustered_keys(budget)
    key_array = np.array(keys, np.uint64)
    batches = trie_join.find_close_pairs(key_array, key_array, budget)
    actual = [
        (keys[a], keys[b])
        for left_indices, right_indices in batches
        for a, b in zip(left_indices, right_indices)
    ]
    assert sorted(actual) == sorted(find_pairs_within_hamming_distance(keys, budget))


@pytest.mark.parametrize("leaf_size", [16, 1000])
def test_connected_components_match_brute_force_at_any_leaf_size(spark, leaf_size):
    keys = generate_clustered_keys(7)
    keys_df = spark.createDataFrame(
        [(to_signed_int64(key),) for key in keys], "key long"
    )
    with Scratch() as scratch:
        edges = trie_join.find_trie_links(
            scratch.store(keys_df), 2, leaf_size, scratch
        ).collect()
    unsigned_edges = [(src % 2**64, dst % 2**64) for src, dst in edges]
    assert find_connected_components(keys, unsigned_edges) == find_connected_components(
        keys, find_pairs_within_hamming_distance(keys, 2)
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs = with_conflicting_columns(corpus(spark, build_edge_case_rows()))
    groups = near_duplicate_groups(docs).collect()
    actual = [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in groups]
    fingerprints = [
        (doc_id, reference_simhash(text)) for doc_id, text, *_ in build_edge_case_rows()
    ]
    expected = [
        (doc_id, value, doc_id if value else 0) for doc_id, value in fingerprints
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)

    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    retained_ids = sorted((row.doc_id for row in deduped_df.collect()), key=str)
    assert retained_ids == [-(2**63), 0, 3, 4, 5, 6, 6, 2**63 - 1, None]


def test_keeps_lowest_doc_id_in_large_duplicate_group(spark):
    text = generate_text(1, 3000)
    rows = [(doc_id, text if doc_id % 2 else text.upper()) for doc_id in range(10, 400)]
    docs = corpus(spark, [*rows, (7, f"{text} again"), (8, generate_text(2, 300))])
    assert sorted(row.doc_id for row in drop_near_duplicates(docs).collect()) == [7, 8]


def test_handles_empty_corpus(spark):
    assert near_duplicate_groups(corpus(spark, [])).collect() == []


def test_job_matches_brute_force(spark, data_dir):
    fingerprints = {
        d.doc_id: reference_simhash(d.text)
        for d in jobs.read_corpus(spark, data_dir).collect()
    }
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", min(component))
        for component in find_connected_components(fingerprints, edges)
        for doc_id in component
    ]
    assert sorted(map(tuple, jobs.simhash_groups(spark, data_dir).collect())) == sorted(
        expected
    )
