"""Running aggregates that scale to skewed keys.

A plain window function sorts all rows of a key in one task. Here a large key is split into blocks,
each its own window partition, and a carry-forward row at the start of each block holds the
aggregate of the preceding blocks.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from swipewatch.operators.blocks import BLOCK, BlockPartitioner, sample_positions


class RunningAggregate(NamedTuple):
    """An aggregate of `value` whose function can also merge its own partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    if_none: int | None = None


def sum_before(value: Column) -> RunningAggregate:
    """Sum `value` over the preceding rows, defaulting to 0 if there are none."""
    return RunningAggregate(value, F.sum, if_none=0)


def count_before(condition: Column | None = None) -> RunningAggregate:
    """Count the preceding rows, or only those that match `condition` if it is given."""
    return sum_before(lit(1) if condition is None else condition.cast("int"))


def min_before(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.min)


def max_before(value: Column) -> RunningAggregate:
    """Take the maximum of `value` over the preceding rows.

    For a struct that starts with the order columns, this gives the previous row, like `lag`.
    """
    return RunningAggregate(value, F.max)


def _apply_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Replace each column named in `aggregates` with its aggregate over the preceding rows."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumns(
        {
            name: coalesce(
                spec.aggregate(col(name)).over(preceding_window), lit(spec.if_none)
            )
            for name, spec in aggregates.items()
        }
    )


def with_carry_forward_rows(
    df: DataFrame,
    keys: Sequence[str],
    condition: Column,
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add a carry-forward row to each block that has rows matching `condition`.

    The row aggregates the matching rows of the preceding blocks. Its other columns are null, so it
    sorts first in its block.
    """
    agg_exprs = [
        spec.aggregate(spec.value).alias(name) for name, spec in aggregates.items()
    ]
    block_totals = df.filter(condition).groupBy(*keys, BLOCK).agg(*agg_exprs)
    carry_forward_rows = _apply_running_aggregates(
        block_totals, keys, [BLOCK], aggregates
    )
    return df.unionByName(carry_forward_rows, allowMissingColumns=True)


def with_running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate
) -> DataFrame:
    """Add running aggregates over the preceding rows per key, or globally if `keys` is empty.

    The `order` columns must be numeric, non-null and jointly unique within a key. The input is
    shuffled once but scanned several times, so materialize it first if it is expensive to compute.
    """
    partitioner = BlockPartitioner(sample_positions(df, keys, order), keys, order)
    value_cols = {name: spec.value for name, spec in aggregates.items()}
    with_values = partitioner.numbered(df).withColumns(value_cols)
    if partitioner.any_cut:
        column_aggregates = {
            name: spec._replace(value=col(name)) for name, spec in aggregates.items()
        }
        with_values = with_carry_forward_rows(
            with_values, keys, partitioner.is_cut, column_aggregates
        )
    aggregated = _apply_running_aggregates(
        with_values, [*keys, BLOCK], order, aggregates
    )
    return aggregated.filter(isnotnull(order[0])).drop(BLOCK)


def with_position(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number per key. The input requirements of `with_running` apply."""
    with_counts = with_running(df, keys, order, **{output_col: count_before()})
    return with_counts.withColumn(output_col, col(output_col) + 1)
