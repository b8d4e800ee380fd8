import os
import random
from collections import Counter

import pytest

import corpus_pipeline
from swipewatch.storage import materialize, get_shared_folder
from tests.llm.corpora import (
    corpus,
    build_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

SHARED_PASSAGE = generate_text(100, 90)
ORIGINAL_TEXT = generate_text(101, 3000)
# Synthetic text in a script that no labelled document uses.
CJK_TEXT = "".join(map(chr, random.Random(0).choices(range(0x4E00, 0x9FFF), k=200)))
INJECTED_DOCS = [
    (40, ORIGINAL_TEXT),
    (41, ORIGINAL_TEXT),
    (42, f"{ORIGINAL_TEXT} again"),
    (43, f"{generate_text(43, 200)}é{SHARED_PASSAGE}1"),
    (44, f"{generate_text(44, 200)}©{SHARED_PASSAGE}2"),
    (45, f"{SHARED_PASSAGE}\n"),
    (46, CJK_TEXT, None),
    *((doc_id, generate_text(doc_id, 150)) for doc_id in range(50, 58)),
]


@pytest.fixture(scope="module")
def results(spark) -> dict[str, list]:
    input_df = docs = with_conflicting_columns(
        corpus(spark, [*build_edge_case_rows(), *INJECTED_DOCS])
    )
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = materialize(stage(spark, docs, ""))
        rows_by_stage[name] = docs.collect()
    return rows_by_stage


def ids(rows: list) -> Counter:
    return Counter(row[0] for row in rows)


def test_drops_texts_without_letters_or_in_unknown_scripts(results):
    dropped_ids = ids([*build_edge_case_rows(), *INJECTED_DOCS]) - ids(
        results["language_id"]
    )
    assert dropped_ids == Counter([0, 1, 2, 3, None, 2**63 - 1, 46])


def test_keeps_one_document_per_duplicate_group(results):
    assert ids(results["language_id"]) - ids(results["simhash_near_dedup"]) == Counter(
        [5, 41, 42]
    )


def test_removes_duplicate_passages_and_preserves_clean_documents(results):
    before = results["simhash_near_dedup"]
    after = results["suffix_array_dedup"]
    assert ids(before) - ids(after) == Counter([45])
    changed = {row.doc_id: row.text for row in after if row not in before}
    assert changed == {
        43: f"{generate_text(43, 200)}1",
        44: f"{generate_text(44, 200)}2",
    }
    assert all(row.n_chars == len(row.text) for row in after)


def test_mixture_upsamples_small_source(results):
    before = results["suffix_array_dedup"]
    after = results["source_mixing"]
    assert all(row in before for row in after)
    assert {after.count(row) for row in before if row.source == "web"} == {2}


def test_every_mixed_row_is_packed(results):
    pieces = results["packing"]
    first_pieces = [piece for piece in pieces if piece.start == 0]
    assert ids(first_pieces) == ids(results["source_mixing"])
    assert sum(piece.length for piece in pieces) == sum(
        piece.doc_tokens for piece in first_pieces
    )


def test_keeps_unlabelled_documents_with_letters(spark):
    docs = corpus(spark, [(1, "words", None), (2, "123", None)])
    assert ids(
        corpus_pipeline.filter_by_language(spark, docs, "").collect()
    ) == Counter([1])


def test_drops_unknown_language_in_known_script(spark):
    # Synthetic languages that share an alphabet but have different vocabularies.
    def generate_language_text(language_seed: int, seed: int, num_words: int) -> str:
        vocabulary = generate_text(language_seed, 200, "aeilnost").split()
        return " ".join(random.Random(seed).choices(vocabulary, k=num_words))

    labelled = [
        (n, generate_language_text(n % 2, n, 150), f"l{n % 2}") for n in range(60)
    ]
    known = [
        (100 + n, generate_language_text(n % 2, 100 + n, n), None)
        for n in (1, 2, 3, 8, 41, 500)
    ]
    known.append(
        (
            999,
            f"{generate_language_text(0, 1, 80)} {generate_language_text(1, 2, 70)}",
            None,
        )
    )
    unknown = [
        (1000 + n, generate_language_text(7, n, n), None) for n in (20, 100, 500)
    ]
    filtered_df = corpus_pipeline.filter_by_language(
        spark, corpus(spark, labelled + known + unknown), ""
    )
    assert ids(filtered_df.collect()) == ids(labelled + known)


def test_keeps_known_language_with_small_training_set(spark):
    rows = [
        *((n, generate_text(n, 150)) for n in range(5)),
        (9, generate_text(9, 300), None),
    ]
    filtered_df = corpus_pipeline.filter_by_language(spark, corpus(spark, rows), "")
    assert ids(filtered_df.collect()) == ids(rows)


def test_removes_duplicate_passages_over_fifty_short_words_and_keeps_shorter_ones(
    spark,
):
    def generate_single_letter_words(seed: int, count: int) -> str:
        return " ".join(random.Random(seed).choices("abcdefghé", k=count))

    removed = [
        generate_single_letter_words(1, 51),
        generate_single_letter_words(2, 90),
        " ".join("z" * 51),
        CJK_TEXT,
    ]
    retained = [
        generate_single_letter_words(3, 50),
        generate_single_letter_words(4, 25),
        generate_text(5, 30),
    ]
    rows, expected = [], {}
    for n, passage in enumerate((removed + retained) * 2):
        rows.append((n, f"<{n} {passage} {n}>"))
        remaining_text = (
            f" {passage} "
            if passage in retained
            else "" if passage == CJK_TEXT else "  "
        )
        expected[n] = f"<{n}{remaining_text}{n}>"
    # Neither a passage that occurs once nor one that spans two documents counts as a duplicate.
    unique_passage = generate_single_letter_words(6, 60).split()
    for n, words in enumerate(
        [unique_passage, unique_passage[:30], unique_passage[30:]], 100
    ):
        rows.append((n, " ".join(words)))
        expected[n] = " ".join(words)
    deduped_df = corpus_pipeline.remove_repeated_passages(
        spark, corpus(spark, rows).coalesce(1), ""
    )
    assert {row.doc_id: row.text for row in deduped_df.collect()} == expected


def test_empty_corpus_persists_only_an_empty_result(spark, tmp_path):
    corpus(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    before = set(os.listdir(get_shared_folder(spark)))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
    assert len(set(os.listdir(get_shared_folder(spark))) - before) == 1
