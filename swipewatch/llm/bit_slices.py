"""Bit-sliced integer arithmetic and top-k selection for one block of rows.

An integer column is stored as *slices*: one bitmap over the rows per bit position, least
significant first, in two's complement. The last two array axes are (slice, 64-bit word). Based on
Rinfret, O'Neil and O'Neil, "Bit-Sliced Index Arithmetic" (2001).
"""

import numpy as np

# Batch size chosen so that the accumulators fit in the CPU cache.
QUERIES_PER_STEP = 16


def pack_bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis into bitmaps of 64-bit words."""
    padding = [(0, 0)] * (flags.ndim - 1) + [(0, -flags.shape[-1] % 64)]
    packed = np.packbits(np.pad(flags, padding), axis=-1, bitorder="little")
    return np.ascontiguousarray(packed).view("<u8")


def unpack_bitmaps(bitmaps: np.ndarray) -> np.ndarray:
    return np.unpackbits(bitmaps.view(np.uint8), axis=-1, bitorder="little").view(bool)


def slice_attributes(vectors: np.ndarray) -> np.ndarray:
    """Bit-slice each column of an int64 matrix into an (attribute, slice, word) array."""
    bit_width = int(np.maximum(vectors, ~vectors).max(initial=0)).bit_length() + 1
    return np.stack(
        [pack_bitmaps(vectors.T >> bit & 1 == 1) for bit in range(bit_width)], axis=1
    )


def _carry_save_add(total: np.ndarray, carry: np.ndarray, addend: np.ndarray) -> None:
    """Add in place with one full adder per slice, saving carries instead of propagating them."""
    half_sum = total ^ addend
    addend &= total
    np.bitwise_xor(half_sum, carry, out=total)
    half_sum &= carry
    np.bitwise_or(addend[..., :-1, :], half_sum[..., :-1, :], out=carry[..., 1:, :])


def _propagate_carries(total: np.ndarray, carry: np.ndarray) -> np.ndarray:
    """Add the saved carries, starting from the least significant slice."""
    ripple_carry = np.zeros_like(total[:, 0])
    for bit in range(total.shape[1]):
        propagate = total[:, bit] ^ carry[:, bit]
        generate = total[:, bit] & carry[:, bit]
        total[:, bit], ripple_carry = (
            propagate ^ ripple_carry,
            generate | propagate & ripple_carry,
        )
    return total


def _multiply_slices(slices: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Multiply a bit-sliced column by each factor using shift-and-add."""
    negated = slices.copy()
    negated[1:] ^= np.bitwise_or.accumulate(slices[:-1])
    total, carry = np.zeros((2, len(factors), *slices.shape), np.uint64)
    magnitudes = np.abs(factors).astype(np.uint64)
    for shift in range(min(int(magnitudes.max()).bit_length(), len(slices))):
        partial_products = np.zeros((3, *slices.shape), np.uint64)
        partial_products[1:, shift:] = (
            slices[: -shift or None],
            negated[: -shift or None],
        )
        is_set = magnitudes >> np.uint64(shift) & np.uint64(1) == 1
        _carry_save_add(total, carry, partial_products[np.sign(factors) * is_set])
    return _propagate_carries(total, carry)


def inner_products(
    attributes: np.ndarray, queries: np.ndarray, bit_width: int
) -> np.ndarray:
    """Return each query's bit-sliced scores. Partial sums may overflow if the final sum fits."""
    sign_extended = np.minimum(np.arange(bit_width), attributes.shape[1] - 1)
    total, carry = np.zeros(
        (2, len(queries), bit_width, attributes.shape[2]), np.uint64
    )
    for slices, weights in zip(attributes, queries.T):
        factors, factor_indices = np.unique(weights, return_inverse=True)
        products = _multiply_slices(slices[sign_extended], factors)
        for start in range(0, len(queries), QUERIES_PER_STEP):
            batch = slice(start, start + QUERIES_PER_STEP)
            _carry_save_add(total[batch], carry[batch], products[factor_indices[batch]])
    return _propagate_carries(total, carry)


def select_top_k_rows(
    scores: np.ndarray, eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, row) indices of each query's top `k` eligible rows.

    Slices are scanned from the sign bit down. At each bit, the higher-scoring candidates are all
    selected if they fit within `k`; otherwise they become the only candidates. Any candidates left
    at the end are tied at the cutoff, and ties are broken by lowest row index.
    """
    selected = np.zeros_like(eligible)
    candidates = eligible
    for bit in reversed(range(scores.shape[1])):
        is_sign_bit = bit == scores.shape[1] - 1
        higher = candidates & (~scores[:, bit] if is_sign_bit else scores[:, bit])
        within_k = np.bitwise_count(selected | higher).sum(axis=1, keepdims=True) <= k
        selected = np.where(within_k, selected | higher, selected)
        candidates = np.where(within_k, candidates ^ higher, higher)
    remaining = k - np.bitwise_count(selected).sum(
        axis=1, keepdims=True, dtype=np.int32
    )
    tied = unpack_bitmaps(candidates)
    return np.nonzero(
        unpack_bitmaps(selected)
        | tied & (tied.cumsum(axis=1, dtype=np.int32) <= remaining)
    )


def read_scores(
    scores: np.ndarray, query_indices: np.ndarray, row_indices: np.ndarray
) -> np.ndarray:
    bits = (
        scores[query_indices, :, row_indices // 64].view(np.int64)
        >> (row_indices % 64)[:, None]
        & 1
    )
    if (bits[:, 63:] != bits[:, -1:]).any():
        raise OverflowError("a score does not fit 64 bits; use a smaller scale")
    sign_bit = min(bits.shape[1], 64) - 1
    return (bits[:, :sign_bit] << np.arange(sign_bit)).sum(axis=1) + (
        -bits[:, sign_bit] << sign_bit
    )
