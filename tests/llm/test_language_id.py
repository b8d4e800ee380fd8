import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from swipewatch.llm import jobs, language_id
from swipewatch.llm.language_id import identify_language, train_language_model
from swipewatch.storage import Scratch
from tests.llm.corpora import (
    corpus,
    build_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

TRAINING_TEXTS = {
    "aa": [generate_text(seed, 40, "abcdeé") for seed in range(5)] + ["a", "ab"],
    "bb": [generate_text(seed, 40, "cdefgß") for seed in range(5)],
}


def reference_code_length(training_texts: list[str], text: str, order: int) -> float:
    """Compute the code length in bits, byte by byte, using PPM method C with exclusion."""
    context_counts = defaultdict(Counter)
    for training_text in training_texts:
        data = b"\xff" * order + training_text.encode()
        for pos in range(order, len(data)):
            for length in range(order + 1):
                context_counts[data[pos - length : pos]][data[pos]] += 1
    data, bits = b"\xff" * order + text.encode(), 0.0
    for pos in range(order, len(data)):
        excluded = set()
        for length in range(order, -1, -1):
            if counts := context_counts.get(data[pos - length : pos]):
                total = len(counts) + sum(
                    n for byte, n in counts.items() if byte not in excluded
                )
                bits -= math.log2(counts.get(data[pos], len(counts)) / total)
                if data[pos] in counts:
                    break
                excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (None, text, lang) for lang, texts in TRAINING_TEXTS.items() for text in texts
    ]
    return train_language_model(
        corpus(spark, [*rows, (1, "zzz", None), (2, None, "cc")]), order=3
    )


@pytest.mark.parametrize("step", [7, 1 << 20])
def test_code_lengths_match_reference(model, step, monkeypatch):
    monkeypatch.setattr(language_id, "STEP_BYTES", step)
    texts = [
        "",
        "a",
        "",
        "ab",
        generate_text(9, 50, "abcdefgéß"),
        "unseen 漢字",
        TRAINING_TEXTS["bb"][0],
        "",
    ]
    expected = [
        [reference_code_length(samples, text, 3) for samples in TRAINING_TEXTS.values()]
        for text in texts
    ]
    assert model.code_lengths(pa.array(texts)) == pytest.approx(
        np.array(expected), abs=1e-4
    )


@pytest.mark.parametrize("context", [b"abc", b"\xff\xff\xff", b"zza", b"zzz"])
def test_next_byte_probabilities_sum_to_one(model, context):
    ngrams = np.arange(256, dtype=np.uint64) | np.uint64(int.from_bytes(context) << 8)
    assert np.exp2(-model.trees["aa"].code_lengths(ngrams)).sum() == pytest.approx(1)


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    rows = identify_language(
        with_conflicting_columns(corpus(spark, build_edge_case_rows())), model
    ).collect()
    assert len(rows) == len(build_edge_case_rows())
    for row in rows:
        assert row.verdict == "verdict"
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in TRAINING_TEXTS and 0.5 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.bits_per_byte) == ("und", 0, None)


def test_prediction_accounts_for_end_of_long_text(spark, model):
    text = generate_text(1, 5000, "abcdeé") + generate_text(2, 15_000, "cdefgß")
    assert (
        identify_language(corpus(spark, [(1, text)]), model).first().lang_pred == "bb"
    )


def test_breaks_ties_alphabetically(spark):
    docs = corpus(spark, [(1, "same words", "yy"), (2, "same words", "xx")])
    predictions = identify_language(docs, train_language_model(docs)).select(
        "lang_pred", "score"
    )
    assert set(predictions.collect()) == {("xx", 0.5)}


def test_handles_untrained_model_and_empty_corpus(spark, model):
    untrained = train_language_model(corpus(spark, []))
    assert (
        identify_language(corpus(spark, [(1, "words")]), untrained).first().lang_pred
        == "und"
    )
    assert identify_language(corpus(spark, []), model).collect() == []


def test_sample_is_bounded_and_keeps_rare_languages(spark):
    rows = [("big", generate_text(seed, 10).encode()) for seed in range(2000)] + [
        ("rare", b"x" * 9000)
    ]
    with Scratch() as scratch:
        labelled_df = spark.createDataFrame(rows, "lang string, data binary")
        sample_df = language_id._sample_per_language(labelled_df, 10_000, scratch)
        sizes = dict(sample_df.groupBy("lang").agg(F.sum(F.length("data"))).collect())
    assert 4000 < sizes["big"] <= 5000 and sizes["rare"] == 9000


def test_held_out_accuracy(spark, data_dir):
    labels = jobs.read_corpus(spark, data_dir).dropna(subset=["text", "lang"])
    held_out = (
        jobs.document_languages(spark, data_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    is_correct = [
        row.lang == row.lang_pred
        for row in held_out.select("lang", "lang_pred").collect()
    ]
    assert len(is_correct) > 20 and sum(is_correct) >= 0.98 * len(is_correct)
