import hashlib
import os
import random
import re
from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from swipewatch.llm import jobs
from swipewatch.llm.induced_sorting import compute_permuted_lcp, suffix_array
from swipewatch.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.corpora import (
    corpus,
    build_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def brute_force_dedup(
    texts: list[str | None], window: int
) -> list[tuple[tuple, bytes]]:
    """Return the removed spans and remaining bytes of each text by counting every window."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(t[pos : pos + window])
        for t in encoded
        for pos in range(len(t) - window + 1)
    )
    results = []
    for data in encoded:
        duplicate_mask = np.zeros(len(data), bool)
        for pos in range(len(data) - window + 1):
            if window_counts[hash(data[pos : pos + window])] > 1:
                duplicate_mask[pos : pos + window] = True
        runs = (
            list(run)
            for is_duplicate, run in groupby(
                range(len(data)), duplicate_mask.__getitem__
            )
            if is_duplicate
        )
        remaining_bytes = np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes()
        results.append((tuple((run[0], run[-1] + 1) for run in runs), remaining_bytes))
    return results


def assert_matches_brute_force(docs, window: int, **options: int) -> list:
    rows = remove_duplicate_substrings(docs, window, **options).collect()
    assert Counter((r.doc_id, r.text) for r in rows) == Counter(
        map(tuple, docs.select("doc_id", "text").collect())
    )
    actual = [(tuple(map(tuple, row.spans)), bytes(row.kept)) for row in rows]
    assert actual == brute_force_dedup([row.text for row in rows], window)
    return rows


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from([0, 97, 97, 98, 98, 255]), max_size=50), st.integers(1, 4)
)
def test_induced_sorting_matches_naive_sort(symbols, repeats):
    text = bytes(symbols) * repeats
    data = np.frombuffer(text, np.uint8)
    expected = sorted(range(len(text)), key=lambda pos: text[pos:])
    suffix_order = suffix_array(data)
    assert suffix_order.tolist() == expected
    adjacent_pairs = pairwise([len(text), *expected])
    expected_lcp = [
        len(os.path.commonprefix([text[left:], text[right:]]))
        for left, right in adjacent_pairs
    ]
    assert (
        compute_permuted_lcp(data, suffix_order)[suffix_order].tolist() == expected_lcp
    )


def test_induced_sorting_handles_lms_names_exceeding_16_bits():
    text = random.Random(1).randbytes(120_000) + random.Random(1).randbytes(500)
    expected = sorted(range(len(text)), key=lambda pos: text[pos : pos + 600])
    assert suffix_array(np.frombuffer(text, np.uint8)).tolist() == expected


def test_duplicate_requires_full_window_within_one_document(spark):
    passage, short, split, repeated = (
        generate_text(seed, 100)[:400] for seed in range(4)
    )
    texts = [
        f"1{passage}2",
        f"3{passage}4",
        f"5{short[:399]}6",
        f"7{short[:399]}8",
        split,
        split[:200],
        split[200:],
        f"{repeated}#{repeated}",
        "a" * 400,
        "b" * 401,
        "xyz" * 700,
    ]
    rows = assert_matches_brute_force(corpus(spark, enumerate(texts)).coalesce(1), 400)
    deduped_texts = {row.doc_id: bytes(row.kept).decode() for row in rows}
    assert [deduped_texts[index] for index in (0, 1, 7, 9, 10)] == [
        "12",
        "34",
        "#",
        "",
        "",
    ]
    assert all(deduped_texts[index] == texts[index] for index in (2, 3, 4, 5, 6, 8))


@pytest.mark.parametrize("window", [3, 24])
def test_dedup_is_exact_with_small_shards_and_skewed_anchors(spark, window):
    rng = random.Random(window)
    passages = [
        generate_text(seed, 12)[:size]
        for seed, size in enumerate((10, 22, 23, 24, 40, 70))
    ]
    texts = [
        "".join(
            rng.choices(
                [*passages, generate_text(rng.random(), 3, "abé"), "ab" * 30], k=4
            )
        )
        for _ in range(150)
    ]
    docs = corpus(spark, enumerate([*texts, *[texts[0]] * 300, generate_text(9, 500)]))
    assert_matches_brute_force(docs, window, shard_bytes=2000, max_anchor_segments=3)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = assert_matches_brute_force(
        with_conflicting_columns(corpus(spark, build_edge_case_rows())), 400
    )
    assert [bytes(row.kept) for row in rows if row.doc_id == 5] == [b"", b""]
    assert {(row.key, row.row, row["a.b"]) for row in rows} == {("key", "row", 1)}
    assert all(row.n_bytes == len((row.text or "").encode()) for row in rows)


def test_whole_characters_option_produces_valid_utf8(spark):
    docs = corpus(spark, [(1, "<é shared words é>"), (2, "[© shared words è]")])
    rows = (
        remove_duplicate_substrings(docs, 10, whole_characters=True)
        .orderBy("doc_id")
        .collect()
    )
    assert [bytes(row.kept).decode() for row in rows] == ["<>", "[]"]


def test_handles_empty_corpus(spark):
    assert remove_duplicate_substrings(corpus(spark, [])).collect() == []


def test_job_matches_brute_force(spark, data_dir):
    docs = jobs.read_corpus(spark, data_dir).collect()
    expected = {}
    for doc, (spans, remaining_bytes) in zip(
        docs, brute_force_dedup([doc.text for doc in docs], 400)
    ):
        size = len((doc.text or "").encode())
        expected[doc.doc_id] = (
            size,
            size - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
    for doc, passages in zip(
        docs, find_repeated_word_spans([doc.text for doc in docs], 51)
    ):
        expected[doc.doc_id] += len(passages), sum(
            end - start for start, end in passages
        )
    actual = jobs.repeated_passages(spark, data_dir).collect()
    assert {row[0]: row[1:] for row in actual} == expected


def find_repeated_word_spans(
    texts: list[str | None], words: int
) -> list[list[tuple[int, int]]]:
    """Find each text's maximal spans of repeated word n-grams (n = `words`) by brute force."""
    ngrams_by_text = []
    for data in ((text or "").encode() for text in texts):
        word_spans = [word.span() for word in re.finditer(rb"\S+", data)]
        ngrams_by_text.append(
            [
                (lo, hi, data[lo:hi])
                for (lo, _), (_, hi) in zip(word_spans, word_spans[words - 1 :])
            ]
        )
    ngram_counts = Counter(ngram for ngrams in ngrams_by_text for *_, ngram in ngrams)
    results = []
    for ngrams in ngrams_by_text:
        spans = []
        for start, end, ngram in ngrams:
            if ngram_counts[ngram] > 1:
                spans.append(
                    (spans.pop()[0] if spans and start <= spans[-1][1] else start, end)
                )
        results.append(spans)
    return results


def assert_repeated_spans_marked(docs, window: int, words: int, **options: int) -> None:
    rows = assert_matches_brute_force(docs, window, mark_words=words, **options)
    actual = [list(map(tuple, row.passages)) for row in rows]
    assert actual == find_repeated_word_spans([row.text for row in rows], words)


def test_job_reports_passages_over_fifty_words_below_removal_threshold(spark, tmp_path):
    over_limit = generate_text(1, 51)
    at_limit = generate_text(2, 50)
    long = generate_text(3, 90)
    split = generate_text(4, 51).split()
    assert len(over_limit) < 400 < len(long)
    texts = [
        f"1 {over_limit} 2",
        f"é\t{over_limit}\n3 {over_limit}",
        f"4 {at_limit} 5",
        f"6 {at_limit} 7",
        long,
        long,
        *(" ".join(part) for part in (split, split[:25], split[25:])),
        None,
    ]
    corpus(spark, enumerate(texts)).coalesce(1).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = jobs.repeated_passages(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [(row.n_removed, row.n_passages, row.n_passage_bytes) for row in rows] == [
        (0, 1, len(over_limit)),
        (0, 2, 2 * len(over_limit)),
        *[(0, 0, 0)] * 2,
        *[(len(long), 1, len(long))] * 2,
        *[(0, 0, 0)] * 4,
    ]


def test_marked_passages_are_exact_with_small_shards_and_skewed_anchors(spark):
    rng = random.Random(7)
    parts = [
        *(generate_text(words, words) for words in (5, 13, 14, 15, 30)),
        "é " * 20,
        "a b\t" * 12,
    ]
    texts = [
        rng.choice([" ", "  ", "\n", ""]).join(
            rng.choices([*parts, generate_text(rng.random(), 3, "abé")], k=3)
        )
        for _ in range(150)
    ]
    docs = corpus(
        spark, [*enumerate([*texts, *[texts[0]] * 300], 10), *build_edge_case_rows()]
    )
    assert_repeated_spans_marked(
        with_conflicting_columns(docs), 400, 14, shard_bytes=2000, max_anchor_segments=3
    )
