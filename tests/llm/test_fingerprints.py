import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from swipewatch.llm.fingerprints import (
    count_neighbours,
    find_fingerprint_pairs,
    fingerprint_texts,
)
from tests.llm.corpora import (
    generate_clustered_keys,
    corpus,
    build_edge_case_rows,
    generate_text,
    to_signed_int64,
    with_conflicting_columns,
)


def reference_fingerprint(text: str | None) -> int:
    bit_weights = np.zeros(64, int)
    for term in set(re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())):
        bits = np.unpackbits(
            np.frombuffer(xxhash.xxh64_digest(term.encode(), 42), np.uint8)
        )
        bit_weights += np.where(bits, 1, -1) * min(len(term), 12)
    return int.from_bytes(np.packbits(bit_weights > 0).tobytes(), signed=True)


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    actual = fingerprint_texts(
        with_conflicting_columns(corpus(spark, build_edge_case_rows()))
    ).collect()
    expected = [
        (doc_id, reference_fingerprint(text))
        for doc_id, text, *_ in build_edge_case_rows()
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_hamming_distance_increases_with_edit_size(spark):
    words = generate_text(0, 800).split()
    rows = [
        (n, " ".join(words[n:] + generate_text(1, n).split())) for n in (0, 4, 200, 800)
    ]
    fingerprints = dict(fingerprint_texts(corpus(spark, rows)).collect())
    small_edit, quarter_edit, full_edit = (
        distance(fingerprints[0], fingerprints[n]) for n in (4, 200, 800)
    )
    assert small_edit <= 6 < quarter_edit < 24 <= full_edit


@pytest.mark.parametrize("radius, max_bucket", [(0, 256), (3, 256), (2, 20), (1, 2)])
def test_finds_each_pair_within_radius_once(spark, radius, max_bucket):
    keys = [to_signed_int64(key) for key in generate_clustered_keys(radius)]
    df = spark.createDataFrame(
        [(key,) for key in [*keys, keys[0], None]], "fingerprint long"
    )
    actual = find_fingerprint_pairs(df, radius, max_bucket).collect()
    all_pairs = [(a, b, distance(a, b)) for a in keys for b in keys if a < b]
    assert sorted(map(tuple, actual)) == sorted(
        pair for pair in all_pairs if pair[2] <= radius
    )


def test_neighbour_counts_include_exact_duplicates(spark):
    values = [0] * 300 + [0b111, 0b1111, -1, None]
    schema = "fingerprint long, neighbours string"
    df = spark.createDataFrame([(value, "old") for value in values], schema)
    row_counts = Counter(map(tuple, count_neighbours(df, radius=3).collect()))
    assert row_counts == {
        (0, 300): 300,
        (0b111, 301): 1,
        (0b1111, 1): 1,
        (-1, 0): 1,
        (None, None): 1,
    }


def test_handles_empty_corpus(spark):
    assert count_neighbours(fingerprint_texts(corpus(spark, []))).collect() == []
