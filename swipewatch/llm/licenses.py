"""Detect license notices in text, ignoring case, punctuation and line breaks.

Templates are reduced to winnowed fingerprints (Schleimer, Wilkerson and Aiken, "Winnowing: Local
Algorithms for Document Fingerprinting", 2003) and stored in an inverted index. Any location with
enough of a template's fingerprints at roughly the expected offsets becomes a candidate. Each
candidate is verified by a banded word-level alignment, so every occurrence of a notice is found.
"""

import re
import string
from bisect import bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from swipewatch.llm.batches import (
    RollingHash,
    flatten_bytes,
    find_range_indices,
    expand_ranges,
    sliding_minimum,
)
from swipewatch.llm.frames import broadcast_with_code, encode_utf8
from swipewatch.llm.license_templates import COMMON_TEMPLATES

# A shared run of GRAM + WINDOW - 1 letters guarantees that text and template share a fingerprint.
GRAM, WINDOW = 8, 4
MIN_FINGERPRINT_SHARE = 0.25
MAX_DRIFT_LETTERS = 200
BAND_WORDS = 32
STEP_BYTES = 1 << 16
FILTER_BITS = 20
MAX_TEMPLATE_BYTES = 1 << 24

TOKEN = re.compile(rb"[a-z0-9]+")
FOLDED = np.zeros(256, np.uint8)
ALPHANUMERIC = (string.ascii_letters + string.digits).encode()
FOLDED[list(ALPHANUMERIC)] = list(ALPHANUMERIC.lower())

MATCHES = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "coverage": pa.float64(),
            "matched_words": pa.int32(),
            "start": pa.int64(),
            "end": pa.int64(),
        }
    )
)


class Alignment(NamedTuple):
    score: int = 0
    matched: int = 0
    first: int = 0
    last: int = 0


class Match(NamedTuple):
    license: str
    coverage: float
    matched_words: int
    start: int
    end: int


def align(template: Sequence, words: Sequence, diagonal: int, band: int) -> Alignment:
    """Return the best local alignment of `template` and `words` (banded Smith-Waterman).

    Template word i can only align within `band` positions of word i + `diagonal`. A match scores
    2, and a substitution, deletion or insertion scores -1.
    """
    empty = best = Alignment()
    prev_row: dict[int, Alignment] = {}
    for i, template_word in enumerate(template):
        curr_row: dict[int, Alignment] = {}
        for j in range(
            max(0, i + diagonal - band), min(len(words), i + diagonal + band + 1)
        ):
            diag_cell = prev_row.get(j - 1, empty)
            if words[j] == template_word:
                first = diag_cell.first if diag_cell.score else j
                curr_row[j] = Alignment(
                    diag_cell.score + 2, diag_cell.matched + 1, first, j
                )
                best = max(best, curr_row[j])
                continue
            score, *rest = max(
                diag_cell, prev_row.get(j, empty), curr_row.get(j - 1, empty)
            )
            if score > 1:
                curr_row[j] = Alignment(score - 1, *rest)
        prev_row = curr_row
    return best


def _winnow(data: np.ndarray, hasher: RollingHash) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield fingerprints of the letters and digits in `data`, with character and byte offsets.

    Character offsets count only letters and digits. An n-gram is selected if its hash is the
    minimum of some window. Chunks overlap, so some fingerprints are emitted twice.
    """
    byte_offsets = np.zeros(0, np.intp)
    chars_consumed = 0
    for chunk_start in range(0, len(data), STEP_BYTES):
        overlap = byte_offsets[-(GRAM + WINDOW - 2) :]
        chars_consumed += len(byte_offsets) - len(overlap)
        byte_offsets = np.append(
            overlap,
            chunk_start + np.flatnonzero(FOLDED[data[chunk_start:][:STEP_BYTES]] != 0),
        )
        if len(byte_offsets) >= GRAM + WINDOW - 1:
            hashes = hasher(FOLDED[data[byte_offsets]])
            minima = sliding_minimum(hashes, WINDOW)
            is_selected = np.zeros(len(hashes), bool)
            for shift in range(WINDOW):
                is_selected[shift:][: len(minima)] |= (
                    hashes[shift:][: len(minima)] == minima
                )
            idx = np.flatnonzero(is_selected)
            yield hashes[idx], chars_consumed + idx, byte_offsets[idx]


def _filter_slot(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) >> 24 & (1 << FILTER_BITS) - 1


class TemplateIndex:
    """Tokenized templates and an inverted index of their fingerprint positions, sorted by hash."""

    def __init__(self, templates: Iterable[tuple[str, str]]) -> None:
        encoded = [(name, text.encode().lower()) for name, text in templates]
        if not 0 < sum(len(text) for _, text in encoded) <= MAX_TEMPLATE_BYTES:
            raise ValueError(
                f"the templates must have from 1 to {MAX_TEMPLATE_BYTES} bytes"
            )
        self._templates = [
            (name, TOKEN.findall(text), len(text)) for name, text in encoded
        ]
        hasher = RollingHash(GRAM, STEP_BYTES + GRAM + WINDOW)
        postings = set()
        for template_idx, (name, text) in enumerate(encoded):
            word_starts = [word.start() for word in TOKEN.finditer(text)]
            chunks = list(_winnow(np.frombuffer(text, np.uint8), hasher))
            if not chunks:
                raise ValueError(
                    f"a template of {name} needs {GRAM + WINDOW - 1} ASCII letters"
                )
            for hashes, char_offsets, byte_offsets in chunks:
                word_idx = find_range_indices(word_starts, byte_offsets)
                postings.update(
                    (*entry, template_idx)
                    for entry in zip(hashes, char_offsets, word_idx)
                )
        columns = map(np.array, zip(*sorted(postings)))
        self._hashes, self._letters, self._words, self._owners = columns
        self._needed = MIN_FINGERPRINT_SHARE * np.bincount(self._owners)
        char_offsets = np.array(
            [sum(map(len, words)) for _, words, _ in self._templates]
        )
        self._drift = np.minimum(char_offsets // 2, MAX_DRIFT_LETTERS)
        self._may_hold = np.zeros(1 << FILTER_BITS, bool)
        self._may_hold[_filter_slot(self._hashes)] = True

    def _hits(self, data: np.ndarray) -> np.ndarray:
        """Return a 3 x N array of posting index, character offset and byte offset for each hit."""
        hits = [np.zeros((3, 0), np.intp)]
        for hashes, char_offsets, byte_offsets in _winnow(
            data, RollingHash(GRAM, STEP_BYTES + GRAM + WINDOW)
        ):
            candidate_idx = np.flatnonzero(self._may_hold[_filter_slot(hashes)])
            starts = np.searchsorted(self._hashes, hashes[candidate_idx])
            counts = (
                np.searchsorted(self._hashes, hashes[candidate_idx], "right") - starts
            )
            hit_idx = np.repeat(candidate_idx, counts)
            hits.append(
                [
                    expand_ranges(starts, counts),
                    char_offsets[hit_idx],
                    byte_offsets[hit_idx],
                ]
            )
        return np.concatenate(hits, axis=1)

    def _candidates(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, ...]]:
        """Return alignment seeds as (text index, template index, word index, byte offset).

        Each diagonal with enough hits on or near it contributes its middle hit. A cluster can
        contain any number of notices, since a phrase that recurs in the template links adjacent
        ones. Diagonals are ordered by descending hit count.
        """
        posting_idx, char_offsets, byte_offsets = self._hits(data)
        diagonal = char_offsets - self._letters[posting_idx]
        sort_keys = np.array(
            [
                diagonal,
                self._owners[posting_idx],
                find_range_indices(offsets, byte_offsets),
            ]
        )
        sort_idx = np.lexsort(sort_keys)
        diagonal, template_idx, text_idx = sort_keys[:, sort_idx]
        is_cluster_start = np.diff(diagonal, prepend=0) > self._drift[template_idx]
        is_cluster_start |= (np.diff(template_idx, prepend=-1) != 0) | (
            np.diff(text_idx, prepend=-1) != 0
        )
        # Map all diagonals onto one axis, with clusters spaced more than the search radius apart.
        radius = 2 * MAX_DRIFT_LETTERS
        coords = np.where(
            is_cluster_start, radius + 1, np.diff(diagonal, prepend=0)
        ).cumsum()
        nearby_counts = np.searchsorted(
            coords, coords + radius, "right"
        ) - np.searchsorted(coords, coords - radius)
        _, starts, counts = np.unique(coords, return_index=True, return_counts=True)
        midpoints = (starts + counts // 2)[np.argsort(-counts, kind="stable")]
        seeds = midpoints[
            nearby_counts[midpoints] >= self._needed[template_idx[midpoints]]
        ]
        hit_idx = sort_idx[seeds]
        candidates = (
            text_idx[seeds],
            template_idx[seeds],
            self._words[posting_idx[hit_idx]],
            byte_offsets[hit_idx],
        )
        return zip(*(column.tolist() for column in candidates))

    def _verify(
        self,
        text: np.ndarray,
        template_idx: int,
        word_idx: int,
        byte_offset: int,
        min_coverage: float,
    ) -> tuple[int, Match] | None:
        """Align a template with `text`, anchoring template word `word_idx` near `byte_offset`.

        Returns (score, match), or None if coverage is below `min_coverage`.
        """
        name, template_words, template_size = self._templates[template_idx]
        window_start = max(0, byte_offset - 4 * template_size - 128)
        tokens = list(
            TOKEN.finditer(
                text[window_start : byte_offset + 4 * template_size + 128]
                .tobytes()
                .lower()
            )
        )
        diagonal = (
            bisect_right(tokens, byte_offset - window_start, key=re.Match.start)
            - 1
            - word_idx
        )
        band = min(BAND_WORDS, len(template_words) // 2)
        words = [token[0] for token in tokens]
        # Word overlap within the band is an upper bound on matches, and much cheaper than aligning.
        band_words = words[
            max(0, diagonal - band) : diagonal + band + len(template_words)
        ]
        if (Counter(template_words) & Counter(band_words)).total() / len(
            template_words
        ) < min_coverage:
            return None
        best = align(template_words, words, diagonal, band)
        if best.matched / len(template_words) < min_coverage:
            return None
        span = (
            window_start + tokens[best.first].start(),
            window_start + tokens[best.last].end(),
        )
        score = best.score - (len(template_words) - best.matched)
        return score, Match(
            name, best.matched / len(template_words), best.matched, *span
        )

    def scan(self, texts: pa.Array, min_coverage: float) -> list[list[Match]]:
        data, offsets = flatten_bytes(texts)
        scored_matches: list[list[tuple[int, Match]]] = [[] for _ in texts]
        seen_matches: dict[tuple[int, int], list[Match]] = defaultdict(list)
        for text_idx, template_idx, word_idx, byte_offset in self._candidates(
            data, offsets
        ):
            start, end = offsets[text_idx : text_idx + 2].tolist()
            prior_matches = seen_matches[text_idx, template_idx]
            idx = bisect_right(prior_matches, byte_offset - start, key=lambda m: m.end)
            if (
                idx < len(prior_matches)
                and prior_matches[idx].start <= byte_offset - start
            ):
                continue
            if verified := self._verify(
                data[start:end],
                template_idx,
                word_idx,
                byte_offset - start,
                min_coverage,
            ):
                score, match = verified
                insort(prior_matches, match, key=lambda m: m.end)
                scored_matches[text_idx].append((-score, match))
        return [
            _remove_overlaps(match for _, match in sorted(text_matches))
            for text_matches in scored_matches
        ]


def _remove_overlaps(ranked_matches: Iterable[Match]) -> list[Match]:
    selected: list[Match] = []
    for match in ranked_matches:
        idx = bisect_right(selected, match.start, key=lambda m: m.end)
        if idx == len(selected) or match.end <= selected[idx].start:
            selected.insert(idx, match)
    return selected


def scan_licenses(
    docs: DataFrame,
    templates: Iterable[tuple[str, str]] = COMMON_TEMPLATES,
    min_coverage: float = 0.85,
) -> DataFrame:
    """Add a `matches` column listing the license notices in each row's full `text`, in order.

    `templates` are (license, text) pairs, compared on ASCII letters and digits only. They are
    broadcast and may total at most `MAX_TEMPLATE_BYTES`. Each match has `license`, `coverage` (the
    fraction of template words aligned), `matched_words`, and `start` and `end` as UTF-8 byte
    offsets. When matches overlap, the highest-scoring one is kept, with ties broken by license
    name. A full license text therefore takes precedence over its opening, which is also a template.
    If only the opening reaches `min_coverage`, the coverage and span refer to the opening.

    Null or empty texts have no matches. Rows are processed independently with no shuffle, so
    duplicates and other columns have no effect. An existing `matches` column is replaced.
    """
    broadcast_index = broadcast_with_code(docs.sparkSession, TemplateIndex(templates))

    def scan(texts: pa.Array) -> pa.Array:
        batches = (texts[start : start + 256] for start in range(0, len(texts), 256))
        matches = [
            text_matches
            for batch in batches
            for text_matches in broadcast_index.value.scan(batch, min_coverage)
        ]
        return pa.array(matches, MATCHES)

    return docs.withColumn(
        "matches", arrow_udf(scan, from_arrow_type(MATCHES))(encode_utf8("text"))
    )
