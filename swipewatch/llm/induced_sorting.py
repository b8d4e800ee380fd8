"""Suffix array (SA-IS) and permuted longest-common-prefix (PLCP) construction for one shard.

Based on Nong, Zhang and Chan, "Two Efficient Algorithms for Linear Time Suffix Array Construction"
(2011), and Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array" (2009). A suffix
is *S-type* if it sorts before the next suffix, and *L-type* otherwise. An S-type suffix that
follows an L-type suffix is *leftmost S-type* (LMS).
"""

import numpy as np

from swipewatch.llm.batches import expand_ranges

EMPTY = -1


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offset of every suffix of a byte array, in lexicographic order."""
    return _sort_suffixes(np.append(data.astype(np.int16) + 1, np.int16(0)))[1:]


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of `text`, which must end with a unique zero sentinel."""
    if len(text) == 1:
        return np.zeros(1, np.intp)
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    is_s_run = text[run_ends] < text[run_ends + 1]
    is_s_type = np.append(np.repeat(is_s_run, np.diff(run_ends, prepend=-1)), True)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)

    initial_order = _induced_sort(text, is_s_type, lms_positions)
    sorted_lms = initial_order[is_lms[initial_order]]
    ranks = _rank_lms_substrings(
        text, lms_positions, (np.cumsum(is_lms, dtype=np.int32) - 1)[sorted_lms]
    )
    if ranks.max() < len(ranks) - 1:
        sorted_lms = lms_positions[_sort_suffixes(ranks)]
    return _induced_sort(text, is_s_type, sorted_lms)


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Assign dense ranks to the LMS substrings, given their sort `order`."""
    starts = lms_positions[order]
    lengths = np.diff(lms_positions, append=lms_positions[-1])[order] + 1
    is_new_rank = np.append(False, lengths[1:] != lengths[:-1])
    same_length = np.flatnonzero(~is_new_rank)[1:]
    positions = expand_ranges(starts[same_length], lengths[same_length])
    substring_ids = np.repeat(same_length, lengths[same_length])
    is_new_rank[
        substring_ids[
            text[positions] != text[positions - np.diff(starts)[substring_ids - 1]]
        ]
    ] = True
    ranks = np.empty(len(order), np.int16 if is_new_rank.sum() < 2**15 else np.int32)
    ranks[order] = np.cumsum(is_new_rank)
    return ranks


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """Induce L-type suffixes left to right from the LMS suffixes, then S-type right to left."""
    bucket_sizes = np.bincount(
        2 * text.astype(np.intp) + is_s_type, minlength=2 * int(text.max()) + 2
    )
    bounds = np.append(0, bucket_sizes.cumsum()[1::2])
    is_s_slot = np.repeat(np.arange(len(bucket_sizes)) % 2 == 1, bucket_sizes)

    # Unseeded S-type slots hold suffix 0, which has no predecessor and so induces nothing.
    order = np.where(is_s_slot, 0, EMPTY)
    _append_to_buckets(
        order[::-1],
        len(text) - bounds[1:],
        text[lms_positions[::-1]],
        lms_positions[::-1],
    )
    _run_induction_pass(
        order, bounds[:-1].copy(), np.roll(np.where(is_s_type, EMPTY, text), 1)
    )

    is_s_slot[0] = False
    reversed_order = np.where(is_s_slot, EMPTY, order)[::-1].copy()
    predecessor_buckets = np.roll(np.where(is_s_type, text, EMPTY), 1)
    predecessor_buckets[0] = EMPTY
    _run_induction_pass(reversed_order, len(text) - bounds[1:], predecessor_buckets)
    return reversed_order[::-1]


def _run_induction_pass(
    order: np.ndarray, heads: np.ndarray, predecessor_buckets: np.ndarray
) -> None:
    """Scan `order` once from left to right, appending each suffix's predecessor to its bucket.

    Entries before the next empty slot are already final and are processed in one vectorised step.
    """
    offset, lookahead = 0, 0
    while offset < len(order):
        chunk = order[offset : offset + lookahead + 2048]
        if chunk[first_empty := chunk.argmin()] == EMPTY:
            chunk = chunk[:first_empty]
        offset = offset + len(chunk)
        lookahead = 2 * len(chunk)
        buckets = predecessor_buckets[chunk]
        valid_indices = (buckets != EMPTY).nonzero()[0]
        _append_to_buckets(
            order, heads, buckets[valid_indices], chunk[valid_indices] - 1
        )


def _append_to_buckets(
    order: np.ndarray, heads: np.ndarray, buckets: np.ndarray, suffixes: np.ndarray
) -> None:
    """Write `suffixes` to the next free slots of their buckets, preserving input order."""
    sort_indices = buckets.argsort(kind="stable")
    sorted_buckets = buckets[sort_indices].astype(np.intp)
    indices = np.arange(len(sorted_buckets))
    group_starts = indices.copy()
    group_starts[1:] *= sorted_buckets[1:] != sorted_buckets[:-1]
    slots = heads[sorted_buckets] + indices - np.maximum.accumulate(group_starts)
    order[slots] = suffixes[sort_indices]
    heads[sorted_buckets] = slots + 1


def compute_permuted_lcp(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with its lexicographic predecessor, in text order.

    Most values are reducible, i.e. equal to the previous value minus one. Only the irreducible
    values need a direct comparison, which is done eight bytes at a time.
    """
    size = len(data)
    padded = np.append(data, np.zeros(8, np.uint8))
    uint64_view = np.ndarray(size + 1, "<u8", padded, strides=1)
    predecessors = np.full(size, size)
    predecessors[order[1:]] = order[:-1]
    is_reducible = np.zeros(size, bool)
    is_reducible[1:] = (np.diff(predecessors) == 1) & (
        data[:-1] == padded[predecessors[:-1]]
    )

    match_ends = np.zeros(size, np.intp)
    pending = np.flatnonzero(~is_reducible)
    left, right = pending, predecessors[pending]
    while len(pending):
        diff_bits = uint64_view[left] ^ uint64_view[right]
        matched_bytes = np.bitwise_count((diff_bits - np.uint64(1)) & ~diff_bits) >> 3
        matched_bytes = np.minimum(matched_bytes, size - np.maximum(left, right))
        match_ends[pending] = left + matched_bytes
        active = np.flatnonzero(matched_bytes == 8)
        pending = pending[active]
        left = left[active] + 8
        right = right[active] + 8
    return np.maximum.accumulate(match_ends) - np.arange(size)
