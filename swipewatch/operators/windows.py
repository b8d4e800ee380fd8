"""Sliding event-time windows and the amount and velocity rules evaluated on them.

Rows are pre-aggregated by key and pane (one slide interval), and windows are built from panes.
Regardless of a card's volume, the first aggregation outputs one row per pane: at most 1,440 a
day with the default slide. Windows are then computed over the sorted panes, so a task buffers
panes rather than windows, which are several times more numerous.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    bool_or,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    expr,
    first,
    getbit,
    inline,
    isnotnull,
    lag,
    last,
    lead,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    try_multiply,
    when,
)

from swipewatch.functions.clock import floor_div, millis_to_timestamp, is_on_time
from swipewatch.functions.money import (
    add_up,
    money_to_double,
    exceeds,
    mean_amount,
    build_money,
)
from swipewatch.functions.verdicts import (
    REASON_SEPARATOR,
    WINDOW_AMOUNT,
    WINDOW_VELOCITY,
)
from swipewatch.settings import ALLOWED_LATENESS_MS, WindowRule

CARD = ("card_last_4",)
# The salts present in a pane are stored as a bitmask in a single long.
_SALTS = 64
# Each key's timeline is partitioned into blocks of this many window lengths, sorted independently.
_BLOCK_WINDOWS = 256


def amount_exceeded(total: Column, rule: WindowRule) -> Column:
    return exceeds(total, rule.amount_threshold)


def velocity_exceeded(row_count: Column, rule: WindowRule) -> Column:
    return row_count >= rule.min_count


def _violates_rule(row_count: Column, total: Column, rule: WindowRule) -> Column:
    return velocity_exceeded(row_count, rule) | amount_exceeded(total, rule)


def filter_flagged_windows(windows: Column | str, rule: WindowRule) -> Column:
    """Filter a `windows` array to the entries that violate the amount or velocity rule."""
    return F.filter(
        windows, lambda window: _violates_rule(window["rows"], window["total"], rule)
    )


def pane_start(pane: Column, rule: WindowRule) -> Column:
    return millis_to_timestamp(try_multiply(pane, lit(rule.slide_ms)))


def _pane_index(keys: Sequence[str], rule: WindowRule) -> Column:
    """Return the row's pane index since the epoch, or null if a key or the timestamp is null."""
    has_key = reduce(and_, [col(key).isNotNull() for key in keys])
    return when(has_key, floor_div(col("timestamp"), rule.slide_ms)).alias("pane")


def _drop_null_key_or_time(transactions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null key or timestamp, which belong to no window."""
    return transactions.filter(
        reduce(and_, [col(c).isNotNull() for c in (*keys, "timestamp")])
    )


def aggregate_panes(
    transactions: DataFrame,
    rule: WindowRule,
    keys: Sequence[str] = CARD,
    split_by: Sequence[str] = (),
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Compute `rows`, `total` and the `extra` aggregates per key, `pane` and `split_by`."""
    aggregates = [
        count("*").alias("rows"),
        add_up(build_money()).alias("total"),
        *extra,
    ]
    return transactions.groupBy(*keys, _pane_index(keys, rule), *split_by).agg(
        *aggregates
    )


def _sums_over_frame(
    frame: WindowSpec, rows: str = "rows", total: str = "total"
) -> list[Column]:
    return [F.sum(rows).over(frame).alias(rows), add_up(col(total), frame).alias(total)]


def _aggregate_windows(
    transactions: DataFrame,
    rule: WindowRule,
    keys: Sequence[str],
    extra: Sequence[Column] = (),
    merge_extra: Callable[[WindowSpec], Sequence[Column]] = lambda frame: (),
) -> DataFrame:
    """Return one row per key and non-empty window, with its `first_pane`, `rows` and `total`.

    `extra` lists additional per-pane aggregates, which `merge_extra` merges over a frame of panes.

    A sliding window changes only when a pane enters or exits it, so each pane starts at most two
    runs of windows with identical aggregates. A run ends when its first pane exits or another
    enters. A window is assigned to the block it starts in, and a pane to the blocks of its windows.
    """
    pane = col("pane")
    max_offset = rule.panes - 1
    panes_per_block = _BLOCK_WINDOWS * rule.panes
    blocks = sequence(
        floor_div(pane - max_offset, panes_per_block), floor_div(pane, panes_per_block)
    )
    window_spec = Window.partitionBy(*keys, "_block").orderBy("pane")

    def build_run(start: int, end: int) -> Column:
        frame = window_spec.rangeBetween(start, end)
        run_end = least(
            first(pane).over(frame), last("_next_pane").over(frame) - rule.panes
        )
        bounds = (pane + start).alias("_first"), run_end.alias("_last")
        return struct(*bounds, *_sums_over_frame(frame), *merge_extra(frame))

    entry_runs = [build_run(-max_offset, 0)]
    exit_runs = [build_run(1, max_offset)] if max_offset else []
    return (
        aggregate_panes(
            _drop_null_key_or_time(transactions, keys), rule, keys, extra=extra
        )
        .withColumn("_block", explode(blocks))
        .withColumn("_next_pane", lead(pane).over(window_spec))
        .withColumn("_runs", array(*entry_runs, *exit_runs))
        .select(*keys, "_block", inline("_runs"))
        .filter(col("_first") <= col("_last"))
        .withColumn("first_pane", explode(sequence("_first", "_last")))
        .filter(floor_div(col("first_pane"), panes_per_block) == col("_block"))
        .drop("_block", "_first", "_last")
    )


def sliding_windows(
    transactions: DataFrame, rule: WindowRule = WindowRule(), keys: Sequence[str] = CARD
) -> DataFrame:
    """Compute the count, total, mean, maximum and rule flags for every non-empty window."""
    first_pane = col("first_pane")
    row_count = col("rows")
    total = col("total")
    extra = [count("amount").alias("amounts"), F.max("amount").alias("peak")]

    def merge_extra(frame: WindowSpec) -> list[Column]:
        amount_count = F.sum("amounts").over(frame)
        max_amount = F.max("peak").over(frame)
        return [amount_count.alias("amounts"), max_amount.alias("peak")]

    return _aggregate_windows(transactions, rule, keys, extra, merge_extra).select(
        *keys,
        pane_start(first_pane, rule).alias("window_start"),
        pane_start(first_pane + rule.panes, rule).alias("window_end"),
        row_count.alias("window_transaction_count"),
        money_to_double(total).alias("window_total_amount"),
        mean_amount(total, col("amounts")).alias("window_avg_amount"),
        col("peak").alias("window_max_amount"),
        amount_exceeded(total, rule).alias("amount_exceeded"),
        velocity_exceeded(row_count, rule).alias("velocity_exceeded"),
    )


def _window_alerts(windows: DataFrame, flag_col: str, reason: str) -> DataFrame:
    return (
        windows.filter(flag_col)
        .drop(
            "window_avg_amount",
            "window_max_amount",
            "amount_exceeded",
            "velocity_exceeded",
        )
        .withColumn("fraud_reason", lit(reason))
    )


def amount_alerts(windows: DataFrame) -> DataFrame:
    """Return alerts for the `sliding_windows` rows whose total exceeds the threshold."""
    return _window_alerts(windows, "amount_exceeded", WINDOW_AMOUNT)


def velocity_alerts(windows: DataFrame) -> DataFrame:
    """Return alerts for the `sliding_windows` rows whose count reaches the velocity threshold."""
    return _window_alerts(windows, "velocity_exceeded", WINDOW_VELOCITY)


def with_windows(
    panes: DataFrame, rule: WindowRule, keys: Sequence[str] = CARD
) -> DataFrame:
    """Add the `windows` that contain each pane, earliest first, as (first_pane, rows, total).

    The array is null for rows with a null key or timestamp.
    """
    window_spec = Window.partitionBy(*keys).orderBy("pane")

    def build_window(offset: int) -> Column:
        frame = window_spec.rangeBetween(-offset, rule.panes - 1 - offset)
        return struct(
            (col("pane") - offset).alias("first_pane"),
            F.sum("rows").over(frame).alias("rows"),
            add_up(col("total"), frame).alias("total"),
        )

    windows = array(*[build_window(offset) for offset in reversed(range(rule.panes))])
    return panes.withColumn("windows", when(isnotnull("pane"), windows))


def flagged_panes(
    transactions: DataFrame,
    rule: WindowRule,
    keys: Sequence[str] = CARD,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Return the panes in flagged `windows`, each with its key's non-empty `previous_pane`."""
    panes = aggregate_panes(
        _drop_null_key_or_time(transactions, keys), rule, keys, extra=extra
    )
    return (
        with_windows(panes, rule, keys)
        .withColumn(
            "previous_pane", lag("pane").over(Window.partitionBy(*keys).orderBy("pane"))
        )
        .withColumn("windows", filter_flagged_windows("windows", rule))
        .filter(size("windows") > 0)
    )


def count_new_windows(windows: Column | str) -> Column:
    """Count a pane's `windows` that contain no earlier pane, so each counts once across panes."""
    seen_before = F.filter(
        windows, lambda window: window["first_pane"] <= col("previous_pane")
    )
    return size(windows) - size(seen_before)


def _join_flagged_windows(
    transactions: DataFrame,
    rule: WindowRule,
    keys: Sequence[str],
    row_id: Sequence[str],
    how: str,
) -> DataFrame:
    """Add a `windows` array of the flagged windows that contain each row.

    The join is salted to handle skew, since a single pane may contain very many rows. Each pane is
    replicated only for the salts its rows use, so low-volume panes add no overhead.
    """
    salted = transactions.withColumn("_salt", pmod(F.hash(*row_id), lit(_SALTS)))
    salt_bitmask = expr("bit_or(shiftleft(1L, _salt))").alias("_salts")
    used_salts = F.filter(
        sequence(lit(0), lit(_SALTS - 1)), lambda s: getbit("_salts", s) == 1
    )
    flagged = flagged_panes(salted, rule, keys, extra=[salt_bitmask]).select(
        *keys, "pane", explode(used_salts).alias("_salt"), "windows"
    )
    joined = salted.select("*", _pane_index(keys, rule)).join(
        flagged, [*keys, "pane", "_salt"], how
    )
    return joined.select(*transactions.columns, "windows")


def _window_metric_columns(window: Column) -> dict[str, Column]:
    return {
        "window_total_amount": money_to_double(window["total"]),
        "window_transaction_count": window["rows"],
    }


def match_flagged_windows(
    transactions: DataFrame,
    rule: WindowRule = WindowRule(),
    keys: Sequence[str] = CARD,
    row_id: Sequence[str] = ("record_id",),
    keep_unmatched: bool = False,
) -> DataFrame:
    """Return one row per transaction and flagged window containing it, with the window's metrics.

    With `keep_unmatched`, a transaction in no flagged window appears once with null metrics.
    """
    how, explode_fn = ("left", explode_outer) if keep_unmatched else ("inner", explode)
    window = col("_window")
    violates_amount = amount_exceeded(window["total"], rule)
    violates_velocity = velocity_exceeded(window["rows"], rule)
    reason = (
        when(
            violates_amount & violates_velocity,
            WINDOW_AMOUNT + REASON_SEPARATOR + WINDOW_VELOCITY,
        )
        .when(violates_amount, WINDOW_AMOUNT)
        .when(violates_velocity, WINDOW_VELOCITY)
    )
    start = pane_start(window["first_pane"], rule)
    return (
        _join_flagged_windows(transactions, rule, keys, row_id, how)
        .withColumn("_window", explode_fn("windows"))
        .withColumns(
            {
                "window_start": start,
                **_window_metric_columns(window),
                "window_reason": reason,
            }
        )
        .drop("windows", "_window")
    )


def with_worst_window(
    transactions: DataFrame,
    rule: WindowRule = WindowRule(),
    keys: Sequence[str] = CARD,
    row_id: Sequence[str] = ("record_id",),
) -> DataFrame:
    """Add the metrics and `window_reason` of the row's flagged window with the highest total.

    Ties go to the earliest window. The columns are null for a row in no flagged window.
    """

    def with_sort_key(window: Column) -> Column:
        total = window["total"]
        negated_start = -window["first_pane"]
        sort_key = struct(money_to_double(total), total["cents"], negated_start)
        return struct(sort_key, total.alias("total"), window["rows"].alias("rows"))

    worst_window = col("_window")
    reason = when(amount_exceeded(worst_window["total"], rule), WINDOW_AMOUNT).when(
        worst_window.isNotNull(), WINDOW_VELOCITY
    )
    return (
        _join_flagged_windows(transactions, rule, keys, row_id, "left")
        .withColumn("_window", array_max(transform("windows", with_sort_key)))
        .withColumns({**_window_metric_columns(worst_window), "window_reason": reason})
        .drop("windows", "_window")
    )


def merge_alert_episodes(
    transactions: DataFrame, rule: WindowRule = WindowRule()
) -> DataFrame:
    """Merge each card's overlapping or adjacent flagged windows into alert episodes.

    An episode covers exactly the panes in its flagged windows, so no row is double-counted.
    """
    flagged = flagged_panes(transactions, rule).withColumns(
        {
            "opens": array_min("windows.first_pane"),
            "closes": array_max("windows.first_pane") + rule.panes,
            "new_windows": count_new_windows("windows"),
        }
    )
    window_spec = Window.partitionBy(*CARD).orderBy("pane")
    continues_episode = col("opens") <= lag("closes").over(window_spec)
    return (
        flagged.withColumn(
            "opens", when(continues_episode, None).otherwise(col("opens"))
        )
        .withColumn("opens", F.max("opens").over(window_spec))
        .groupBy(*CARD, "opens")
        .agg(
            pane_start(col("opens"), rule).alias("episode_start"),
            pane_start(F.max("closes"), rule).alias("episode_end"),
            F.sum("new_windows").alias("flagged_windows"),
            F.sum("rows").alias("transaction_count"),
            money_to_double(add_up(col("total"))).alias("total_amount"),
        )
        .drop("opens")
    )


def find_suffix_collisions(
    transactions: DataFrame, rule: WindowRule = WindowRule()
) -> DataFrame:
    """Find flagged card windows shared by multiple customers.

    A window is `spurious` if no single customer violates a rule. Windows are evaluated per card
    first, and the flagged ones are then split by customer.
    """
    row_count = col("rows")
    total = col("total")
    keys = [*CARD, "customer_id"]
    valid_transactions = _drop_null_key_or_time(transactions, keys)
    window_panes = sequence("first_pane", col("first_pane") + (rule.panes - 1))
    flagged = (
        _aggregate_windows(valid_transactions, rule, CARD)
        .filter(_violates_rule(row_count, total, rule))
        .select(*CARD, "first_pane", explode(window_panes).alias("pane"))
    )
    # Use a sort-merge join: Spark's size estimates ignore exploded rows, risking a huge broadcast.
    return (
        aggregate_panes(valid_transactions, rule, keys)
        .join(flagged.hint("merge"), [*CARD, "pane"])
        .groupBy(*keys, "first_pane")
        .agg(F.sum(row_count).alias("rows"), add_up(total).alias("total"))
        .groupBy(*CARD, "first_pane")
        .agg(
            count("*").alias("customers"),
            bool_or(_violates_rule(row_count, total, rule)).alias("tripped_alone"),
            F.sum(row_count).alias("rows"),
            add_up(total).alias("total"),
        )
        .filter(col("customers") > 1)
        .select(
            *CARD,
            pane_start(col("first_pane"), rule).alias("window_start"),
            "customers",
            row_count.alias("window_transaction_count"),
            money_to_double(total).alias("window_total_amount"),
            (~col("tripped_alone")).alias("spurious"),
        )
    )


def find_late_corrections(
    deliveries: DataFrame,
    rule: WindowRule = WindowRule(),
    allowed_lateness_ms: int = ALLOWED_LATENESS_MS,
) -> DataFrame:
    """Find card windows that the stream misclassified because it processed only on-time rows.

    The `correction` is `missed` if the window is flagged only when all rows are included, and
    `withdrawn` if it is flagged only when limited to on-time rows, e.g. after a late refund.
    """
    row_count = col("rows")
    total = col("total")
    on_time = is_on_time(allowed_lateness_ms)
    on_time_count = col("seen_rows")
    on_time_total = col("seen_total")
    on_time_aggs = [
        count_if(on_time).alias("seen_rows"),
        add_up(when(on_time, build_money())).alias("seen_total"),
    ]
    is_flagged = _violates_rule(row_count, total, rule)
    return (
        _aggregate_windows(
            deliveries,
            rule,
            CARD,
            on_time_aggs,
            lambda frame: _sums_over_frame(frame, "seen_rows", "seen_total"),
        )
        .filter(is_flagged != _violates_rule(on_time_count, on_time_total, rule))
        .select(
            *CARD,
            pane_start(col("first_pane"), rule).alias("window_start"),
            on_time_count.alias("on_time_count"),
            money_to_double(on_time_total).alias("on_time_amount"),
            row_count.alias("window_transaction_count"),
            money_to_double(total).alias("window_total_amount"),
            when(is_flagged, "missed").otherwise("withdrawn").alias("correction"),
        )
    )
