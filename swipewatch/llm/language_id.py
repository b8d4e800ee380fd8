"""Language identification using prediction by partial matching (PPM).

Each language has a context tree built from the byte contexts in its training texts, for every
length up to `order`. A byte is encoded in its longest known context. If it was never observed in
that context, the model emits an escape and backs off to the next shorter one, excluding the bytes
already ruled out (method C with exclusion: Moffat, "Implementing the PPM Data Compression Scheme",
1990). Counts are frozen after training, and a text is assigned to the language that encodes it in
the fewest bits.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    create_map,
    desc,
    floor,
    greatest,
    length,
    lit,
    log2,
    octet_length,
    percentile,
    shiftrightunsigned,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from swipewatch.llm.batches import (
    flatten_bytes,
    find_range_indices,
    expand_ranges,
    split_batches,
)
from swipewatch.llm.frames import (
    with_passthrough_columns,
    restore_passthrough_columns,
    broadcast_with_code,
    encode_utf8,
    workspace,
)
from swipewatch.storage import Scratch

UNDETERMINED = "und"
LETTER = r"\p{L}"
MAX_MODEL_GRAMS = 1 << 24
STEP_BYTES = 1 << 22
# Code lengths are summed as fixed-point integers so that a text's total is independent of batching.
UNITS_PER_BIT = 1 << 24
# Tolerance above the language's limit, so that one unusual word does not get a short text rejected.
SPARE_BITS = 64
STRETCH_BYTES = 64


def _low_bytes_mask(count: int) -> np.uint64:
    return np.uint64((1 << 8 * count) - 1)


def _iter_ngrams(
    data: np.ndarray, offsets: np.ndarray, order: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (start offset, n-grams) for each chunk of `data`.

    Each n-gram packs a byte and the `order` preceding bytes into an integer. Texts are left-padded
    with 0xFF, which never occurs in UTF-8.
    """
    padded = np.append(np.full(7, 0xFF, np.uint8), data)
    byte_windows = np.ndarray(len(data), ">u8", padded, strides=1)
    for chunk_start in range(0, len(data), STEP_BYTES):
        ngrams = byte_windows[chunk_start : chunk_start + STEP_BYTES].astype(np.uint64)
        for context_len in range(order):
            idx = offsets[:-1] + context_len - chunk_start
            ngrams[idx[(idx >= 0) & (idx < len(ngrams))]] |= ~_low_bytes_mask(
                context_len + 1
            )
        ngrams &= _low_bytes_mask(order + 1)
        yield chunk_start, ngrams


def _search_sorted(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    idx = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return idx, keys[idx] == queries


class _ContextLevel(NamedTuple):
    """Statistics for the contexts of one length and the n-grams that extend them by one byte."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    followers: np.ndarray
    counts_in_parent: np.ndarray


class ContextTree:
    """Frozen PPM statistics for one language, built from its highest-order n-gram counts."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int) -> None:
        sort_idx = ngrams.argsort()
        ngrams, counts = ngrams[sort_idx], counts[sort_idx].astype(float)
        self._levels = []
        for context_len in range(order, -1, -1):
            suffixes, parent_idx = np.unique(
                ngrams & _low_bytes_mask(context_len), return_inverse=True
            )
            suffix_counts = np.bincount(parent_idx, counts)
            contexts, context_idx = np.unique(
                ngrams >> np.uint64(8), return_inverse=True
            )
            sums = (
                np.bincount(context_idx, weights)
                for weights in (counts, None, suffix_counts[parent_idx])
            )
            self._levels.append(_ContextLevel(ngrams, counts, contexts, *sums))
            ngrams, counts = suffixes, suffix_counts

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given its context."""
        probs = np.ones(len(ngrams))
        excluded_count, excluded_bytes = np.zeros((2, len(ngrams)))
        pending = np.arange(len(ngrams))
        for context_len, level in zip(
            range(len(self._levels) - 1, -1, -1), self._levels
        ):
            queries = ngrams[pending] & _low_bytes_mask(context_len + 1)
            context_idx, context_found = _search_sorted(
                level.contexts, queries >> np.uint64(8)
            )
            ngram_idx, ngram_found = _search_sorted(level.grams, queries)
            escapes = level.followers[context_idx]
            symbol_count = np.where(ngram_found, level.counts[ngram_idx], escapes)
            total_count = level.totals[context_idx] - excluded_count[pending] + escapes
            probs[pending] *= np.where(context_found, symbol_count / total_count, 1)
            excluded_count[pending] = (
                context_found * level.counts_in_parent[context_idx]
            )
            excluded_bytes[pending] = context_found * escapes
            pending = pending[~ngram_found]
        probs[pending] /= 256 - excluded_bytes[pending]
        return -np.log2(probs)

    def optimism(self) -> float:
        """Estimate the extra bits per byte of unseen over training text, using a 10% holdout."""
        ngrams, counts, *_ = self._levels[0]
        holdout_counts = np.diff(counts.cumsum() // 10, prepend=0)
        if not holdout_counts.any():
            return np.inf
        train_counts = counts - holdout_counts
        train_tree = ContextTree(
            ngrams[train_counts > 0],
            train_counts[train_counts > 0],
            len(self._levels) - 1,
        )
        extra_bits = train_tree.code_lengths(ngrams) - self.code_lengths(ngrams)
        return max(0.0, float(np.average(extra_bits, weights=holdout_counts)))


@dataclass(frozen=True)
class LanguageModel:
    """A PPM model with one context tree per language, sorted by language name."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the total code length in bits of each text (rows) in each language (columns)."""
        data, offsets = flatten_bytes(texts)
        return self._bits_between(data, offsets, offsets)

    def excess_bits(self, texts: pa.Array, limits: np.ndarray) -> np.ndarray:
        """Return each text's bits in excess of the per-byte `limits`.

        Texts are split into segments, and each segment is scored in its own best language.
        """
        data, offsets = flatten_bytes(texts)
        segment_counts = -(-np.diff(offsets) // STRETCH_BYTES)
        text_idx = np.repeat(np.arange(len(texts)), segment_counts)
        segment_offsets = np.append(
            offsets[text_idx] + expand_ranges(0, segment_counts) * STRETCH_BYTES,
            len(data),
        )
        bits = self._bits_between(data, offsets, segment_offsets)
        excess = bits.min(axis=1) - limits[bits.argmin(axis=1)] * np.diff(
            segment_offsets
        )
        return np.bincount(text_idx, excess, len(texts)).astype(float)

    def _bits_between(
        self, data: np.ndarray, text_offsets: np.ndarray, segment_offsets: np.ndarray
    ) -> np.ndarray:
        scaled_bits = np.zeros((len(segment_offsets) - 1, len(self.trees)), np.int64)
        for chunk_start, ngrams in _iter_ngrams(data, text_offsets, self.order):
            encoded = pa.array(ngrams).dictionary_encode()
            unique_ngrams = encoded.dictionary.to_numpy()
            inverse_idx = encoded.indices.to_numpy()
            sort_idx = unique_ngrams.argsort()
            costs = np.empty(len(unique_ngrams), np.int64)
            starts = np.union1d(
                chunk_start,
                segment_offsets[
                    (segment_offsets > chunk_start)
                    & (segment_offsets < chunk_start + len(ngrams))
                ],
            )
            for lang_idx, tree in enumerate(self.trees.values()):
                costs[sort_idx] = np.rint(
                    tree.code_lengths(unique_ngrams[sort_idx]) * UNITS_PER_BIT
                )
                totals = np.add.reduceat(costs[inverse_idx], starts - chunk_start)
                scaled_bits[
                    find_range_indices(segment_offsets, starts), lang_idx
                ] += totals
        return scaled_bits / UNITS_PER_BIT

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return each text's best language, its posterior (uniform prior) and its code length."""
        batches = split_batches(
            [pa.record_batch([texts], ["text"])], "text", STEP_BYTES // 2
        )
        bits = np.concatenate([self.code_lengths(batch["text"]) for batch in batches])
        min_bits = bits.min(axis=1)
        posterior = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
        langs = pa.array(list(self.trees), pa.string()).take(bits.argmin(axis=1))
        return pa.StructArray.from_arrays(
            [langs, posterior, min_bits], ["lang", "score", "bits"]
        )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "data", STEP_BYTES):
        for lang in batch["lang"].unique():
            texts = batch["data"].filter(pc.equal(batch["lang"], lang))
            for _, ngrams in _iter_ngrams(*flatten_bytes(texts), order):
                unique_ngrams, counts = np.unique(ngrams, return_counts=True)
                columns = [
                    pa.repeat(lang, len(counts)),
                    unique_ngrams.view(np.int64),
                    counts,
                ]
                yield pa.record_batch(columns, ["lang", "gram", "count"])


def _sample_per_language(
    labelled_df: DataFrame, sample_bytes: int, scratch: Scratch
) -> DataFrame:
    """Sample whole texts, splitting the `sample_bytes` budget equally across languages.

    Texts are hashed into strata, each about 2% smaller than the previous one. Strata are selected
    rarest first while they fit the language's budget. The rarest is always included, so every
    language is represented.
    """
    uniform = (shiftrightunsigned(xxhash64("data"), 11) + 1) / float(1 << 53)
    stratified_df = labelled_df.withColumn("stratum", floor(-32 * log2(uniform)))
    strata_df = scratch.store(
        stratified_df.groupBy("lang", "stratum").agg(F.sum(length("data")).alias("n"))
    )
    bytes_per_lang = sample_bytes // max(1, strata_df.select("lang").distinct().count())
    lang_window = Window.partitionBy("lang").orderBy(desc("stratum"))
    cutoffs_df = (
        strata_df.withColumn("so_far", F.sum("n").over(lang_window))
        .filter(col("so_far") <= greatest("n", lit(bytes_per_lang)))
        .groupBy("lang")
        .agg(F.min("stratum").alias("cutoff"))
    )
    return stratified_df.join(scratch.store(cutoffs_df), "lang").filter(
        "stratum >= cutoff"
    )


def train_language_model(
    labelled_df: DataFrame, order: int = 4, sample_bytes: int = 1 << 24
) -> LanguageModel:
    """Train a language identification model on the `text` and `lang` columns of `labelled_df`.

    Rows with a null `lang` or an empty or null `text` are ignored, and rows are not deduplicated.
    The sample is capped at `sample_bytes`, plus about one text per language. Raises `ValueError`
    if the model exceeds `MAX_MODEL_GRAMS` n-grams, which bounds the data collected and broadcast.
    """
    if not 0 <= order <= 6:
        raise ValueError("order must be from 0 to 6")
    valid_df = labelled_df.select(
        col("lang").cast("string"), encode_utf8("text").alias("data")
    ).filter("lang IS NOT NULL AND length(data) > 0")
    with workspace(labelled_df.sparkSession) as scratch:
        sample_df = _sample_per_language(valid_df, sample_bytes, scratch).select(
            "lang", "data"
        )
        partial_counts_df = sample_df.mapInArrow(
            partial(_count_ngrams, order=order), "lang string, gram long, count long"
        )
        counts_df = scratch.store(
            partial_counts_df.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
        )
        if counts_df.count() > MAX_MODEL_GRAMS:
            raise ValueError(
                "the model is too large to broadcast; lower order or sample_bytes"
            )
        table = counts_df.toArrow()
    trees = {}
    for lang in sorted(table["lang"].unique().to_pylist()):
        lang_table = table.filter(pc.equal(table["lang"], lang))
        ngrams = lang_table["gram"].to_numpy().astype(np.uint64)
        trees[lang] = ContextTree(ngrams, lang_table["count"].to_numpy(), order)
    return LanguageModel(order, trees)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, `score` (its posterior, 0 to 1) and `bits_per_byte` to every row.

    Reads only `text`, without truncation, and requires no shuffle. Ties are broken by language
    name. Texts that are null or contain no letters get `und`, score 0 and null bits, as do all
    texts if the model has no languages. Existing columns with these names are replaced.
    """
    prediction = lit(None).cast("struct<lang: string, score: double, bits: double>")
    if model.trees:
        broadcast_model = broadcast_with_code(docs.sparkSession, model)
        predict_udf = arrow_udf(
            lambda texts: broadcast_model.value.predict(texts),
            "lang string, score double, bits double",
        )
        prediction = when(col("text").rlike(LETTER), predict_udf(encode_utf8("text")))
    return restore_passthrough_columns(
        with_passthrough_columns(
            docs, prediction.alias("verdict"), octet_length("text").alias("bytes")
        ),
        docs.columns,
        lang_pred=coalesce("verdict.lang", lit(UNDETERMINED)),
        score=coalesce("verdict.score", lit(0.0)),
        bits_per_byte=try_divide("verdict.bits", "bytes"),
    )


def compute_code_length_limits(
    labelled_df: DataFrame,
    model: LanguageModel,
    quantile: float = 0.9,
    margin: float = 1.5,
) -> dict[str, float]:
    """Compute each language's rejection threshold in bits per byte.

    Every text that contains a letter and has a `lang` known to the model is scored in that
    language. The limit is `margin` times the `quantile` of their bits per byte, corrected for the
    optimistic bias of scoring training data. Only a per-language histogram is shuffled.
    """
    broadcast_model = broadcast_with_code(labelled_df.sparkSession, model)

    def compute_bits_for_label(texts: pa.Array, langs: pa.Array) -> pa.Array:
        bits = np.zeros(len(texts))
        for lang in langs.unique().to_pylist():
            row_idx = np.flatnonzero(pc.equal(langs, lang))
            single_lang_model = LanguageModel(
                broadcast_model.value.order, {lang: broadcast_model.value.trees[lang]}
            )
            bits[row_idx] = single_lang_model.predict(texts.take(row_idx)).field("bits")
        return pa.array(bits)

    valid_df = labelled_df.select(col("lang").cast("string"), "text").filter(
        col("lang").isin(list(model.trees)) & col("text").rlike(LETTER)
    )
    bits_per_byte = arrow_udf(compute_bits_for_label, "double")(
        encode_utf8("text"), "lang"
    ) / octet_length("text")
    histogram_df = (
        valid_df.select("lang", F.round(bits_per_byte, 2).alias("rate"))
        .groupBy("lang", "rate")
        .count()
    )
    lang_quantiles = (
        histogram_df.groupBy("lang")
        .agg(percentile("rate", quantile, col("count")))
        .collect()
    )
    return {
        lang: margin * (bits + model.trees[lang].optimism())
        for lang, bits in lang_quantiles
    }


def keep_known_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    max_bits_per_byte: float = 8,
    limits: Mapping[str, float] | None = None,
) -> DataFrame:
    """Return the rows whose text is in one of the model's languages, with columns unchanged.

    A text is dropped if it is null or contains no letters, if no language reaches `min_score`, or
    if its best language needs more than `max_bits_per_byte` (8 means no compression at all).

    These checks still accept unknown languages that use the same script. To reject those, pass
    `limits` from `compute_code_length_limits`: a text may then exceed its best language's limit by
    at most `SPARE_BITS`. Texts above that are rescored segment by segment, since they may mix known
    languages. If the model has no languages, only null texts and texts without letters are dropped.
    """
    if not model.trees:
        return docs.filter(col("text").rlike(LETTER))
    scored_df = identify_language(with_passthrough_columns(docs, "text"), model)
    is_known = (col("score") >= min_score) & (col("bits_per_byte") <= max_bits_per_byte)
    if limits:
        limit_by_lang = create_map(
            *(lit(item) for pair in limits.items() for item in pair)
        )
        tolerance = try_divide(lit(SPARE_BITS), octet_length("text"))
        threshold = try_element_at(limit_by_lang, col("lang_pred")) + tolerance
        text_to_rescore = when(col("bits_per_byte") > threshold, encode_utf8("text"))
        broadcast_model = broadcast_with_code(docs.sparkSession, model)
        capped_limits = np.minimum(
            [limits.get(lang, np.inf) for lang in model.trees], max_bits_per_byte
        )
        excess_bits_udf = arrow_udf(
            lambda data: pa.array(
                broadcast_model.value.excess_bits(data, capped_limits)
            ),
            "double",
        )
        is_known &= excess_bits_udf(text_to_rescore) <= SPARE_BITS
    return restore_passthrough_columns(scored_df.filter(is_known), docs.columns)
