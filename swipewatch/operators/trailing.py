"""Trailing sums over a time window that ends at each row.

Spark recomputes a sliding range frame for every row, which is quadratic for a hot key. Here a
trailing sum is the difference of two cumulative sums: all values so far minus the expired values.

Skewed keys are split into blocks. A row that expires after its block ends is carried forward into
later blocks, and a negated copy cancels it in the block where it expires.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from operator import add, and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    inline,
    isnotnull,
    least,
    lit,
    when,
    zeroifnull,
)

from swipewatch.functions.money import (
    LARGE_AMOUNT_THRESHOLD,
    money_to_double,
    cents,
    mean_amount,
    build_money,
    vast,
)
from swipewatch.operators.blocks import BLOCK, BlockPartitioner, sample_positions
from swipewatch.operators.running import sum_before, with_carry_forward_rows
from swipewatch.schema import GREATEST_LONG, LEAST_LONG
from swipewatch.settings import WindowRule

# Event order at equal timestamps: a row exactly one horizon old has already expired.
_LEAVE, _ENTER, _READ, _NEVER = 0, 1, 2, 3


class TrailingSum(NamedTuple):
    """The sum of `value` over the rows less than `horizon` old, in the unit of the time column."""

    value: Column
    horizon: int


def _iter_event_specs(
    cross_block_horizons: Sequence[int], include_ties: bool
) -> Iterator[tuple[int, int, bool]]:
    """Yield (phase, delay, reads) per event of a row, given its horizons that end in later blocks.

    Ties can also fall in later blocks, so such a row reads its sums only after all ties are added.
    """
    defer_read = include_ties and bool(cross_block_horizons)
    yield _ENTER, 0, not defer_read
    if defer_read:
        yield _READ, 0, True
    for horizon in cross_block_horizons:
        yield _LEAVE, horizon, False


def _plan_event_blocks(
    timed_df: DataFrame,
    keys: Sequence[str],
    row_id: Sequence[str],
    horizons: Sequence[int],
    include_ties: bool,
    row_count: int,
) -> BlockPartitioner:
    """Build a partitioner whose blocks stay small even if every row emits all possible events."""
    sample = [
        (key, min(timestamp + delay, GREATEST_LONG), phase, *id_values)
        for key, timestamp, *id_values in sample_positions(
            timed_df, keys, ["_at", *row_id], row_count
        )
        for phase, delay, _ in _iter_event_specs(horizons, include_ties)
    ]
    return BlockPartitioner(sample, keys, ["_at", "_phase", *row_id])


def _explode_events(
    timed_df: DataFrame,
    partitioner: BlockPartitioner,
    horizons: Sequence[int],
    include_ties: bool,
) -> DataFrame:
    """Explode each row into its events and assign each event to a block.

    `_outlives_from` is the shortest horizon that ends beyond the row's own block, if any. An expiry
    past the maximum representable time is clamped to that time and gets a null delay.
    """

    def build_event_array(cross_block_horizons: Sequence[int]) -> Column:
        min_horizon_sql = (
            f"bigint({min(cross_block_horizons, default='NULL')}) _outlives_from"
        )
        structs = (
            f"struct({phase} _phase, {delay}L _delay, {reads} _reads, {min_horizon_sql})"
            for phase, delay, reads in _iter_event_specs(
                cross_block_horizons, include_ties
            )
        )
        return expr(f"array({', '.join(structs)})")

    def add_delay(delay: Column) -> Column:
        return least("_at", GREATEST_LONG - delay) + delay

    fits_in_long = col("_at") <= GREATEST_LONG - col("_delay")
    timing_columns = {
        "_at": add_delay(col("_delay")),
        "_phase": when(fits_in_long, col("_phase")).otherwise(_NEVER),
        "_delay": when(fits_in_long, col("_delay")),
    }
    event_cases = [
        when(
            col("_next_cut") <= add_delay(lit(horizon)),
            build_event_array(horizons[index:]),
        )
        for index, horizon in enumerate(horizons)
    ]
    return partitioner.numbered(
        partitioner.with_next_cut(timed_df, "_next_cut")
        .select("*", inline(coalesce(*event_cases, build_event_array([]))))
        .withColumns(timing_columns)
    )


def _to_deltas(
    events_df: DataFrame,
    partitioner: BlockPartitioner,
    keys: Sequence[str],
    horizon_by_column: Mapping[str, int],
) -> DataFrame:
    """Convert events to signed deltas and seed each block with the sums carried forward to it."""
    is_enter = col("_phase") == _ENTER
    delay = col("_delay")
    deltas_df = events_df.withColumns(
        {
            name: when(is_enter, col(name)).when(delay == horizon, -col(name))
            for name, horizon in horizon_by_column.items()
        }
    )
    if not partitioner.any_cut:
        return deltas_df
    min_cross_block_horizon = col("_outlives_from")
    carry_forward_sums = {
        name: sum_before(when(min_cross_block_horizon <= horizon, col(name)))
        for name, horizon in horizon_by_column.items()
    }
    return with_carry_forward_rows(
        deltas_df, keys, min_cross_block_horizon.isNotNull(), carry_forward_sums
    )


def with_trailing_sums(
    df: DataFrame,
    keys: Sequence[str],
    sums: Mapping[str, TrailingSum],
    *,
    time: str = "timestamp",
    row_id: Sequence[str] = ("record_id",),
    include_ties: bool = False,
) -> DataFrame:
    """Add trailing sums over the preceding rows with the same `keys`.

    Rows are ordered by `time`, then by the numeric `row_id`. With `include_ties`, the sums also
    include the current row and all rows with the same time. Rows with a null key or time get 0 and
    are excluded from all sums.
    """
    horizon_by_column = {name: spec.horizon for name, spec in sums.items()}
    horizons = sorted(set(horizon_by_column.values()))
    has_key_and_time = reduce(and_, [isnotnull(name) for name in (*keys, time)])
    values = {name: when(has_key_and_time, spec.value) for name, spec in sums.items()}
    timed_df = df.withColumns({"_at": zeroifnull(time).cast("long"), **values})
    row_count, min_time = timed_df.agg(count("*"), F.min("_at")).first()

    partitioner = _plan_event_blocks(
        timed_df, keys, row_id, horizons, include_ties, row_count
    )
    events_df = _explode_events(timed_df, partitioner, horizons, include_ties)

    by_block = Window.partitionBy(*keys, BLOCK)
    start = Window.unboundedPreceding
    # Subtracting a horizon from a time near the minimum long would overflow.
    needs_decimal = row_count and min_time - horizons[-1] < LEAST_LONG
    by_time = by_block.orderBy(
        col("_at").cast("decimal(20,0)") if needs_decimal else "_at"
    )
    cumulative_frame = (
        by_time.rangeBetween(start, 0)
        if include_ties
        else by_block.orderBy("_at", "_phase", *row_id).rowsBetween(start, -1)
    )

    def subtract_expired(name: str) -> Column:
        added_value = when(col("_phase") == _ENTER, col(name))
        expired_sum = F.sum(added_value).over(
            by_time.rangeBetween(start, -horizon_by_column[name])
        )
        return zeroifnull(
            when(has_key_and_time, col(f"_so_far_{name}") - zeroifnull(expired_sum))
        )

    return (
        _to_deltas(events_df, partitioner, keys, horizon_by_column)
        .withColumns(
            {f"_so_far_{name}": F.sum(name).over(cumulative_frame) for name in sums}
        )
        .withColumns({name: subtract_expired(name) for name in sums})
        .filter("_reads")
        .select(*df.columns, *sums)
    )


def with_previous_count(
    transactions: DataFrame,
    horizon_ms: int,
    output_column: str = "previous_count",
    keys: Sequence[str] = ("customer_id",),
) -> DataFrame:
    """Add the count of the customer's preceding transactions less than `horizon_ms` old."""
    return with_trailing_sums(
        transactions, keys, {output_column: TrailingSum(lit(1), horizon_ms)}
    )


def _split_large_amounts(transactions: DataFrame) -> dict[int, Column]:
    """Split very large amounts into signed 32-bit limbs, keyed by bit offset in descending order.

    The result is usually empty. Integer limbs keep a difference of sums exact, whereas with doubles
    a large expired amount would cause precision loss in the remaining ones.
    """
    is_large = (col("amount") >= LARGE_AMOUNT_THRESHOLD) | (
        col("amount") <= -LARGE_AMOUNT_THRESHOLD
    )
    (max_abs_amount,) = transactions.filter(is_large).agg(F.max(F.abs(vast()))).first()
    bit_offsets = reversed(range(0, math.frexp(max_abs_amount or 0)[1], 32))
    return {
        offset: (vast() / 2.0**offset % 2.0**32).try_cast("long")
        for offset in bit_offsets
    }


def with_trailing_features(
    transactions: DataFrame,
    horizon_ms: int = WindowRule.length_ms,
    keys: Sequence[str] = ("card_last_4",),
) -> DataFrame:
    """Add the card's trailing transaction count, total and mean, inclusive of each row's time.

    All three are null for a row with a null card or timestamp.
    """
    limbs = _split_large_amounts(transactions)
    sums = {
        "_rows": TrailingSum(lit(1), horizon_ms),
        "_amounts": TrailingSum(col("amount").isNotNull().cast("int"), horizon_ms),
        "_cents": TrailingSum(cents(), horizon_ms),
        **{
            f"_vast_{offset}": TrailingSum(limb, horizon_ms)
            for offset, limb in limbs.items()
        },
    }
    large_total = reduce(
        add, (col(f"_vast_{offset}") * 2.0**offset for offset in limbs), lit(0.0)
    )
    row_count = col("_rows")
    amount_count = col("_amounts")
    total = build_money(col("_cents"), large_total)
    features = {
        "window_transaction_count": when(row_count > 0, row_count),
        "window_total_amount": when(amount_count > 0, money_to_double(total)),
        "window_avg_amount": mean_amount(total, amount_count),
    }
    sums_df = with_trailing_sums(transactions, keys, sums, include_ties=True)
    return sums_df.withColumns(features).drop(*sums)
