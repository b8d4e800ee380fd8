"""Amounts are stored as doubles and summed as integer cents, so totals are order-independent.

A money value is a struct with two fields. `cents` is exact and covers amounts of up to 26
digits. Larger amounts overflow the decimal type and are summed separately, as doubles, in `vast`.
"""

from decimal import Decimal

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, struct, try_divide, when

# Leaves headroom in a 38-digit sum for ten billion maximum-size amounts.
_CENTS_TYPE = "decimal(28,0)"
LARGE_AMOUNT_THRESHOLD = 1e26
# Every large amount is a multiple of this unit, and scaling keeps partial sums from overflowing.
LARGE_AMOUNT_UNIT = 2.0**34


def cents() -> Column:
    """Return `amount` in cents, rounded half away from zero, or null for large amounts."""
    amount = col("amount")
    rounded_cents = rint(amount * 100)
    # Fast path: typical amounts skip the double-to-decimal cast, which goes through a string.
    has_two_decimals = (F.abs(amount) < 1e13) & (rounded_cents / 100 == amount)
    return when(has_two_decimals, rounded_cents.cast("long").cast(_CENTS_TYPE)).when(
        F.abs(amount) < LARGE_AMOUNT_THRESHOLD,
        (amount.cast("decimal(28,2)") * 100).cast(_CENTS_TYPE),
    )


def vast() -> Column:
    """Return a large `amount` in units of `LARGE_AMOUNT_UNIT`, or null for other amounts."""
    return when(
        F.abs("amount") >= LARGE_AMOUNT_THRESHOLD, col("amount") / LARGE_AMOUNT_UNIT
    )


def build_money(
    cents_col: Column | None = None, units_col: Column | None = None
) -> Column:
    """Build a money struct from its two fields, defaulting to the row's `amount`."""
    fields = (cents(), vast()) if cents_col is None else (cents_col, units_col)
    return struct(fields[0].alias("cents"), fields[1].alias("vast"))


def add_up(sums: Column, over: WindowSpec | None = None) -> Column:
    """Sum money structs as an aggregate, or as a window function if `over` is given."""
    totals = (F.sum(sums[field]) for field in ("cents", "vast"))
    return build_money(
        *(total if over is None else total.over(over) for total in totals)
    )


def money_to_double(total: Column) -> Column:
    """Convert a money struct to a double, or null if it holds no amount."""
    regular_total = total["cents"].cast("double") / 100
    combined_total = total["vast"] * LARGE_AMOUNT_UNIT + coalesce(
        regular_total, lit(0.0)
    )
    return when(total["vast"].isNull(), regular_total).otherwise(combined_total)


def total_amount(only_if: Column | None = None) -> Column:
    """Aggregate the amounts into a double total, or null if there are none."""
    return money_to_double(
        add_up(build_money() if only_if is None else when(only_if, build_money()))
    )


def mean_amount(total: Column, amount_count: Column) -> Column:
    """Divide a money total by its amount count, returning null if the count is zero."""
    return try_divide(money_to_double(total), amount_count)


def exceeds(total: Column, threshold: float) -> Column:
    """Return whether a money total is strictly greater than `threshold`. Never null."""
    cents_exceeded = total["cents"] > lit(Decimal(str(threshold)) * 100)
    exceeded = when(total["vast"] != 0, money_to_double(total) > threshold).otherwise(
        cents_exceeded
    )
    return coalesce(exceeded, lit(False))
