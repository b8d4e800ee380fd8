"""Exact substring deduplication across a corpus, using sharded suffix arrays.

A *window* is a substring of `window` bytes. Its *anchor* is its minimizer: the minimum hash of the
shorter n-grams it contains. Identical windows have the same anchor, so partitioning by anchor
misses no duplicates. The steps are:

1. Split the texts into *segments* (runs of windows with the same anchor) and count the anchors.
   Only positions are shuffled, and segments whose anchor occurs once are discarded.
2. Deduplicate and count the segments, fetch their bytes and partition them into shards.
3. Build each shard's suffix array and find duplicate windows from the longest common prefixes.
4. Join the matched spans back to every occurrence of the segment.

A frequent passage creates a hot anchor with more segments than a shard should hold. Those segments
are processed recursively with longer n-grams to separate them, up to the full window length.

If a word-count threshold is also set, the few word n-grams that are shorter than a window are
counted by digest. Longer ones consist of windows, so the window search already finds them. To
locate all duplicate word n-grams, however many there are, the four steps run over words instead of
bytes. Induced sorting is slow on such a large alphabet, so those shards compare windows by 64-bit
hash.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    flatten,
    inline,
    isnotnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from swipewatch.llm.batches import (
    HASH_BASE,
    RollingHash,
    flatten_bytes,
    find_range_indices,
    expand_ranges,
    sliding_minimum,
    split_batches,
)
from swipewatch.llm.frames import (
    WORD_PATTERN,
    get_passthrough_column,
    with_passthrough_columns,
    restore_passthrough_columns,
    row_key,
    encode_utf8,
    workspace,
)
from swipewatch.llm.induced_sorting import compute_permuted_lcp, suffix_array
from swipewatch.operators.joins import skew_aware_join
from swipewatch.storage import Scratch, materialize

HASH_STEP = 1 << 15
BATCH_BYTES = 1 << 21
MIN_TASK_BYTES = 1 << 16

PIECE_KEYS = ["key", "check"]
SEGMENT_KEYS = ["anchor", "digest"]
SPANS_TYPE = "array<struct<start: long, end: long>>"
ARROW_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
CUT_SCHEMA = "key long, check long, start long, length long, anchor long, digest long, echoes boolean"
SEGMENT_SCHEMA = (
    "anchor long, digest long, copies long, crowded boolean, length long, data binary"
)
RUN_SCHEMA = "key long, check long, start long, length long, digest long"
MATCH_SCHEMA = f"anchor long, digest long, copies long, spans {SPANS_TYPE}"


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = 400,
    whole_characters: bool = False,
    shard_bytes: int = 1 << 21,
    max_anchor_segments: int = 512,
    words: int | None = None,
    mark_words: int | None = None,
) -> DataFrame:
    """Remove all bytes of `text` covered by a `window`-byte substring that occurs more than once.

    Returns every row of `docs` with `n_bytes`, `spans` (the merged removed ranges, as UTF-8 offsets
    with exclusive ends) and `kept` (the remaining bytes), replacing existing columns of those
    names. All occurrences are removed, including within a document, and matches never cross
    document boundaries. `whole_characters` widens the spans so that `kept` is valid UTF-8. If
    `words` is set, duplicate runs of that many whole words are also removed, regardless of byte
    length. `shard_bytes` and `max_anchor_segments` control task size and do not affect the result.

    If `mark_words` is set, an extra `passages` column holds the merged input spans covered by
    duplicate runs of that many whole words, compared byte for byte. Marking removes nothing.

    Null texts are treated as empty, and texts are never truncated. Every row is a separate
    document, even with a null or duplicate `doc_id`, so duplicate rows match each other.
    """
    if window < 3:
        raise ValueError("window must be at least 3 bytes")
    if words is not None and words < 1:
        raise ValueError("words must be at least 1")
    if mark_words is not None and mark_words < 4:
        raise ValueError("mark_words must be at least 4")
    with workspace(docs.sparkSession) as scratch:
        finder = _DuplicateFinder(
            window, shard_bytes, max_anchor_segments, scratch, _ByteSymbols
        )
        texts = docs.select(*row_key(), encode_utf8("text").alias("data"))
        matches = finder.spans(texts, _get_ngram_sizes(window))
        if words:
            all_matches = matches.unionByName(finder.short_runs(texts, words))
            matches = all_matches.groupBy(PIECE_KEYS).agg(
                flatten(collect_set("spans")).alias("spans")
            )
        extra_columns = {}
        if mark_words:
            num_bigrams = mark_words - 1
            finder = _DuplicateFinder(
                num_bigrams,
                shard_bytes,
                max_anchor_segments,
                scratch,
                _WordBigramSymbols,
            )
            passages = arrow_udf(_merge_span_lists, SPANS_TYPE)("spans").alias(
                "passages"
            )
            passage_matches = finder.spans(texts, _get_ngram_sizes(num_bigrams)).select(
                *PIECE_KEYS, passages
            )
            matches = matches.join(passage_matches, PIECE_KEYS, "full")
            extra_columns["passages"] = coalesce("passages", array().cast(SPANS_TYPE))
        matches = materialize(matches)

    # Marked nondeterministic only to stop the optimizer from duplicating the UDF in a later filter.
    remove_spans_udf = arrow_udf(
        lambda texts, spans: _remove_spans(texts, spans, whole_characters),
        f"spans {SPANS_TYPE}, kept binary",
    ).asNondeterministic()
    data = encode_utf8(get_passthrough_column(docs, "text"))
    joined = with_passthrough_columns(docs, *row_key()).join(
        matches, PIECE_KEYS, "left"
    )
    return restore_passthrough_columns(
        joined.withColumn(
            "cut", remove_spans_udf(when(isnotnull("spans"), data), "spans")
        ),
        docs.columns,
        n_bytes=F.length(data).cast("long"),
        spans=col("cut.spans"),
        kept=coalesce("cut.kept", data),
        **extra_columns,
    )


def drop_repeated_passages(
    docs: DataFrame, window: int = 400, words: int | None = None
) -> DataFrame:
    """Deduplicate `text` with `remove_duplicate_substrings`, respecting character boundaries.

    `n_chars` is updated if present. Documents reduced to nothing but whitespace are dropped.
    Documents with nothing removed are returned unchanged, even if empty or null.
    """
    input_docs = with_passthrough_columns(docs, "doc_id", "text").drop(
        get_passthrough_column(docs, "text")
    )
    is_unchanged = F.size("spans") == 0
    cleaned_text = col("kept").cast("string")
    updates = {"text": when(is_unchanged, col("text")).otherwise(cleaned_text)}
    if "n_chars" in docs.columns:
        n_chars = F.length(cleaned_text).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = when(
            is_unchanged, get_passthrough_column(docs, "n_chars")
        ).otherwise(n_chars)
    cleaned_docs = remove_duplicate_substrings(
        input_docs, window, whole_characters=True, words=words
    )
    return restore_passthrough_columns(
        cleaned_docs.filter(is_unchanged | cleaned_text.rlike(WORD_PATTERN)),
        docs.columns,
        **updates,
    )


class _ByteSymbols:
    """Concatenated texts as byte-level `symbols`, with the text boundaries in `bounds`."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray) -> None:
        self.symbols, self.bounds = data, bounds

    def windows(self, window: int) -> tuple[np.ndarray, np.ndarray]:
        """Return window start offsets and group ids. Only identical windows share a group id."""
        order = suffix_array(self.symbols)
        return order, np.cumsum(
            (compute_permuted_lcp(self.symbols, order) < window)[order]
        )

    def offsets(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert symbol ranges to start and end byte offsets."""
        return starts, ends


class _WordBigramSymbols:
    """Like `_ByteSymbols`, but each symbol hashes two adjacent words and the whitespace between.

    A run of n words is therefore n - 1 symbols, which depend on exactly the bytes of that run.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray) -> None:
        starts, ends = _words(data, bounds)
        has_previous = np.ones(len(starts) + 1, bool)
        has_previous[np.searchsorted(starts, bounds)] = False
        second_word_idx = np.flatnonzero(has_previous)
        self._starts = starts[second_word_idx - 1]
        self._ends = ends[second_word_idx]
        self.symbols = _hash_ranges(data, self._starts, self._ends)
        self.bounds = np.searchsorted(self._starts, bounds)

    def windows(self, window: int) -> tuple[np.ndarray, np.ndarray]:
        hashes = RollingHash(window, len(self.symbols))(self.symbols)
        return (
            np.arange(len(hashes)),
            pa.array(hashes).dictionary_encode().indices.to_numpy(),
        )

    def offsets(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return self._starts[starts], self._ends[ends - 1]


_SymbolType = type[_ByteSymbols] | type[_WordBigramSymbols]


def _words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return word start and end offsets. Words never cross a text boundary in `bounds`."""
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[bounds] = False
    return (
        np.flatnonzero(in_word & ~continues_word[:-1]),
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
    )


def _hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each range to 64 bits by summing its 8-byte blocks, each mixed with its position."""
    uint64_view = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    hashes = np.empty(len(starts), np.uint64)
    for chunk_start in range(0, len(starts), HASH_STEP):
        chunk = slice(chunk_start, chunk_start + HASH_STEP)
        block_counts = (ends[chunk] - starts[chunk] + 7) >> 3
        offsets = np.repeat(starts[chunk], block_counts) + 8 * expand_ranges(
            0, block_counts
        )
        remaining = (np.repeat(ends[chunk], block_counts) - offsets).view(np.uint64)
        blocks = (
            uint64_view[offsets] << 8 * (8 - np.minimum(remaining, 8))
        ) ^ remaining * HASH_BASE
        for _ in range(2):
            blocks ^= blocks >> 32
            blocks *= HASH_BASE
        hashes[chunk] = np.add.reduceat(
            blocks ^ blocks >> 32, block_counts.cumsum() - block_counts
        )
    return hashes


def _get_ngram_sizes(window: int) -> list[int]:
    return sorted({window // 3, window - window // 12, window})


class _DuplicateFinder:
    def __init__(
        self,
        window: int,
        shard_bytes: int,
        max_segments: int,
        scratch: Scratch,
        unit: _SymbolType,
    ) -> None:
        self._window = window
        self._shard_bytes = shard_bytes
        self._max_segments = max_segments
        self._scratch = scratch
        self._unit = unit

    def spans(self, pieces: DataFrame, ngram_sizes: Sequence[int]) -> DataFrame:
        """Return (key, check, spans) for each (key, check, data) piece that contains duplicates.

        Spans may overlap.
        """
        gram, *larger_sizes = ngram_sizes
        candidates = self._candidates(pieces, gram)
        segments = self._distinct_segments(
            pieces, candidates, can_refine=bool(larger_sizes)
        )
        bytes_by_hot_flag = dict(segments.groupBy("crowded").sum("length").collect())

        matches = self._search_shards(
            segments.filter("NOT crowded"), bytes_by_hot_flag.get(False, 0)
        )
        if True in bytes_by_hot_flag:
            matches = matches.unionByName(
                self._refine(segments.filter("crowded"), larger_sizes)
            )
        matches = self._scratch.store(matches)
        self._scratch.release(segments)

        occurrences = skew_aware_join(
            candidates, matches, SEGMENT_KEYS, "copies"
        ).select(*PIECE_KEYS, col("start").alias("shift"), inline("spans"))
        span = expr("struct(shift + start AS start, shift + end AS end)")
        return occurrences.groupBy(PIECE_KEYS).agg(collect_set(span).alias("spans"))

    def short_runs(self, pieces: DataFrame, words: int) -> DataFrame:
        """Return (key, check, spans) per duplicate run of `words` words shorter than a window."""
        store = self._scratch.store
        join_keys = ["digest", "length"]
        find_runs = partial(_find_short_word_runs, window=self._window, words=words)
        runs = store(pieces.mapInArrow(find_runs, RUN_SCHEMA))
        duplicates = store(
            runs.groupBy(join_keys)
            .agg(F.count("*").alias("copies"))
            .filter("copies > 1")
        )
        spans = expr("array(struct(start, start + length AS end))")
        return skew_aware_join(runs, duplicates, join_keys, "copies").select(
            *PIECE_KEYS, spans.alias("spans")
        )

    def _candidates(self, pieces: DataFrame, gram: int) -> DataFrame:
        """Locate segments whose anchor occurs more than once, within the segment or elsewhere."""
        store = self._scratch.store
        split_pieces = partial(
            _split_into_segments, window=self._window, gram=gram, unit=self._unit
        )
        segments = store(pieces.mapInArrow(split_pieces, CUT_SCHEMA))
        anchor_count = F.sum(col("echoes").cast("int") + 1).alias("uses")
        duplicate_anchors = store(
            segments.groupBy("anchor").agg(anchor_count).filter("uses > 1")
        )
        candidates = store(
            skew_aware_join(
                segments.drop("echoes"), duplicate_anchors, ["anchor"], "uses"
            )
        )
        self._scratch.release(segments, duplicate_anchors)
        return candidates

    def _distinct_segments(
        self, pieces: DataFrame, candidates: DataFrame, can_refine: bool
    ) -> DataFrame:
        """Deduplicate the candidate segments and return the bytes and occurrence count of each."""
        is_hot = (F.max("uses") > self._max_segments) & lit(can_refine)
        distinct = candidates.groupBy(*SEGMENT_KEYS, "length").agg(
            F.count("*").alias("copies"),
            is_hot.alias("crowded"),
            F.min(struct(*PIECE_KEYS, "start")).alias("place"),
        )
        request = struct(*SEGMENT_KEYS, "copies", "crowded", "length", "place.start")
        requests = distinct.groupBy("place.key", "place.check").agg(
            collect_list(request).alias("requests")
        )
        return self._scratch.store(
            pieces.join(requests, PIECE_KEYS).mapInArrow(
                _extract_segments, SEGMENT_SCHEMA
            )
        )

    def _search_shards(self, segments: DataFrame, size: int) -> DataFrame:
        """Shard the segments by anchor and search each shard for duplicate windows.

        Sorting is expensive per byte, so every task gets the same number of equal-sized shards.
        """
        num_partitions = int(
            segments.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_tasks = max(1, min(num_partitions, size // MIN_TASK_BYTES))
        num_shards = num_tasks * (1 + size // (num_tasks * self._shard_bytes))
        window, unit = self._window, self._unit
        shard = pmod(xxhash64("anchor"), lit(num_shards)).cast("int")
        return (
            segments.withColumn("shard", shard)
            .repartitionById(num_tasks, "shard")
            .groupBy("shard")
            .applyInArrow(
                lambda table: _search_shard(table, window, unit), MATCH_SCHEMA
            )
        )

    def _refine(self, hot_segments: DataFrame, ngram_sizes: Sequence[int]) -> DataFrame:
        """Find matches in hot-anchor segments by searching them recursively as separate texts."""
        pieces = hot_segments.select(*SEGMENT_KEYS, "data").toDF(*PIECE_KEYS, "data")
        matches = self.spans(pieces, ngram_sizes).toDF(*SEGMENT_KEYS, "spans")
        full_span = expr("array(struct(0L AS start, length AS end))")
        spans = when(col("copies") > 1, full_span).otherwise(col("spans"))
        joined = hot_segments.join(matches, SEGMENT_KEYS, "left")
        return joined.select(*SEGMENT_KEYS, "copies", spans.alias("spans")).filter(
            "spans IS NOT NULL"
        )


def _find_anchor_changes(
    data: np.ndarray, window: int, gram: int, hasher: RollingHash
) -> list[np.ndarray]:
    """Return window offsets of anchor changes, the new anchors, and offsets where one recurs."""
    ngrams_per_window = window - gram + 1
    changes = [np.zeros(1, np.intp)]
    anchors = []
    recurrences = []
    for chunk_start in range(0, len(data) - window + 1, HASH_STEP):
        hashes = hasher(data[chunk_start : chunk_start + HASH_STEP + window])
        min_hashes = sliding_minimum(hashes, ngrams_per_window)
        change_idx = np.flatnonzero(min_hashes[1:] != min_hashes[:-1]) + 1
        changes.append(chunk_start + change_idx)
        anchors.append(
            min_hashes[change_idx if chunk_start else np.append(0, change_idx)]
        )
        recurrences.append(
            chunk_start
            + 1
            + np.flatnonzero(hashes[ngrams_per_window:] == min_hashes[:-1])
        )
    return [np.concatenate(chunks) for chunks in (changes, anchors, recurrences)]


def _split_into_segments(
    batches: Iterator[pa.RecordBatch], window: int, gram: int, unit: _SymbolType
) -> Iterator[pa.RecordBatch]:
    """Split each piece into segments so that every window belongs to exactly one segment."""
    hasher = RollingHash(gram, HASH_STEP + window)
    ngrams_per_window = window - gram + 1
    for batch in split_batches(batches, "data", BATCH_BYTES):
        data, bounds = flatten_bytes(batch["data"])
        texts = unit(data, bounds)
        if len(texts.symbols) < window:
            continue
        changes, anchors, recurrences = _find_anchor_changes(
            texts.symbols, window, gram, hasher
        )
        run_bounds = np.union1d(changes, texts.bounds)
        piece_idx = find_range_indices(texts.bounds, run_bounds[:-1])
        run_ends = np.minimum(run_bounds[1:], texts.bounds[piece_idx + 1] - window + 1)

        # Split long runs too. Only periodic text has runs of more than `ngrams_per_window` windows.
        max_windows = max(ngrams_per_window, window // 2)
        segment_counts = -(-np.maximum(run_ends - run_bounds[:-1], 0) // max_windows)
        run_idx = np.repeat(np.arange(len(segment_counts)), segment_counts)
        starts = run_bounds[run_idx] + expand_ranges(0, segment_counts) * max_windows
        stops = np.minimum(starts + max_windows, run_ends[run_idx])
        byte_starts, byte_ends = texts.offsets(starts, stops + window - 1)
        view, piece_idx = memoryview(data), piece_idx[run_idx]
        slices = map(slice, byte_starts.tolist(), byte_ends.tolist())
        digests = np.fromiter(
            (xxhash.xxh3_64_intdigest(view[span]) for span in slices), np.uint64
        )
        yield pa.record_batch(
            {
                **{name: batch[name].take(piece_idx) for name in PIECE_KEYS},
                "start": byte_starts - bounds[piece_idx],
                "length": byte_ends - byte_starts,
                "anchor": anchors[find_range_indices(changes, starts)].view(np.int64),
                "digest": digests.view(np.int64),
                "echoes": np.searchsorted(recurrences, stops)
                > np.searchsorted(recurrences, starts, "right"),
            }
        )


def _find_short_word_runs(
    batches: Iterator[pa.RecordBatch], window: int, words: int
) -> Iterator[pa.RecordBatch]:
    """Yield every run of `words` whole words within a piece that is shorter than `window` bytes."""
    for batch in split_batches(batches, "data", BATCH_BYTES):
        data, bounds = flatten_bytes(batch["data"])
        starts, ends = _words(data, bounds)
        ends = ends[words - 1 :]
        starts = starts[: len(ends)]
        short_idx = np.flatnonzero(ends - starts < window)
        short_idx = short_idx[
            find_range_indices(bounds, starts[short_idx])
            == find_range_indices(bounds, ends[short_idx] - 1)
        ]
        starts, ends, view = starts[short_idx], ends[short_idx], memoryview(data)
        piece_idx, slices = find_range_indices(bounds, starts), map(
            slice, starts.tolist(), ends.tolist()
        )
        digests = np.fromiter(
            (xxhash.xxh3_64_intdigest(view[span]) for span in slices), np.uint64
        )
        yield pa.record_batch(
            {
                **{name: batch[name].take(piece_idx) for name in PIECE_KEYS},
                "start": starts - bounds[piece_idx],
                "length": ends - starts,
                "digest": digests.view(np.int64),
            }
        )


def _extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice the requested segments out of the pieces, processing each piece key only once."""
    seen_keys = set()
    for batch in split_batches(batches, "data", BATCH_BYTES):
        is_new = []
        for key in zip(*(batch[name].to_pylist() for name in PIECE_KEYS)):
            is_new.append(key not in seen_keys)
            seen_keys.add(key)
        batch = batch.filter(pa.array(is_new))
        texts, requests = batch["data"].to_pylist(), batch["requests"].flatten()
        piece_idx = np.repeat(
            np.arange(len(texts)), batch["requests"].value_lengths()
        ).tolist()
        locations = zip(
            piece_idx,
            *(requests.field(name).to_pylist() for name in ("start", "length")),
        )
        data = [
            texts[index][start : start + length] for index, start, length in locations
        ]
        metadata = pa.RecordBatch.from_struct_array(requests).drop_columns("start")
        yield metadata.append_column("data", pa.array(data, pa.binary()))


def _search_shard(shard: pa.Table, window: int, unit: _SymbolType) -> pa.Table:
    """Return the spans of each segment that are covered by duplicate windows.

    Suffixes that start with the same window are adjacent in the suffix array. Each is weighted by
    its segment's occurrence count, or by zero if the window would extend past the segment's end.
    """
    data, bounds = flatten_bytes(shard["data"].combine_chunks())
    texts = unit(data, bounds)
    order, group_ids = texts.windows(window)

    lengths = np.diff(texts.bounds)
    weights = np.repeat(
        np.minimum(shard["copies"].to_numpy(), 2).astype(np.int8), lengths
    )
    weights[
        expand_ranges(texts.bounds[1:] - window + 1, np.full_like(lengths, window - 1))
    ] = 0
    weights = weights[order]
    is_duplicate = np.zeros(len(texts.symbols), bool)
    is_duplicate[
        order[(np.bincount(group_ids, weights)[group_ids] > 1) & (weights > 0)]
    ] = True

    starts, stops = (
        np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
    )
    segment_idx = find_range_indices(texts.bounds, starts)
    endpoints = [
        offsets - bounds[segment_idx]
        for offsets in texts.offsets(starts, stops + window - 1)
    ]
    spans = pa.StructArray.from_arrays(endpoints, ["start", "end"])
    matched_idx, list_offsets = np.unique(segment_idx, return_index=True)
    span_lists = pa.ListArray.from_arrays(
        np.append(list_offsets, len(segment_idx)).astype(np.int32), spans
    )
    return (
        shard.select([*SEGMENT_KEYS, "copies"])
        .take(matched_idx)
        .append_column("spans", span_lists)
    )


def _merge_text_spans(
    text: bytes, spans: list[tuple[int, int]], whole_characters: bool
) -> list[int]:
    """Merge overlapping or adjacent `spans` into a flat list of alternating starts and ends."""
    endpoints: list[int] = []
    for start, end in sorted(spans):
        while whole_characters and start > 0 and text[start] & 0xC0 == 0x80:
            start -= 1
        while whole_characters and end < len(text) and text[end] & 0xC0 == 0x80:
            end += 1
        if endpoints and start <= endpoints[-1]:
            endpoints[-1] = max(endpoints[-1], end)
        else:
            endpoints += start, end
    return endpoints


def _remove_spans(texts: pa.Array, spans: pa.Array, whole_characters: bool) -> pa.Array:
    flat_spans = spans.flatten()
    span_pairs = list(
        zip(*(flat_spans.field(name).to_numpy().tolist() for name in ("start", "end")))
    )
    merged_spans, cleaned_texts, offset = [], [], 0
    for text, count in zip(
        texts.to_pylist(), spans.value_lengths().fill_null(0).to_pylist()
    ):
        endpoints = _merge_text_spans(
            text, span_pairs[offset : offset + count], whole_characters
        )
        offset += count
        merged_spans.append(list(zip(endpoints[::2], endpoints[1::2])))
        retained_ranges = zip([0, *endpoints[1::2]], [*endpoints[::2], None])
        cleaned_texts.append(
            text and b"".join(text[start:end] for start, end in retained_ranges)
        )
    columns = [
        pa.array(merged_spans, ARROW_SPANS_TYPE),
        pa.array(cleaned_texts, pa.binary()),
    ]
    return pa.StructArray.from_arrays(columns, ["spans", "kept"])


def _merge_span_lists(spans: pa.Array) -> pa.Array:
    """Merge the overlapping or adjacent spans in each list."""
    return _remove_spans(pa.nulls(len(spans)), spans, whole_characters=False).field(
        "spans"
    )
