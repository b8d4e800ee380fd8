"""Test per-card sliding windows, their alert rules, and downstream operators."""

import random
from collections import defaultdict

import pytest

from swipewatch.operators import backtests, windows
from swipewatch.settings import WindowRule
from tests.building import (
    HOUR,
    MINUTE,
    T0,
    at,
    deliveries,
    collect_sorted_rows,
    collect_ordered_values,
)

WINDOW_START_MINUTES_EXPR = f"(unix_millis(window_start) - {T0}) div {MINUTE}"


def payments(spark, *minutes_and_amounts: tuple[float, float | None]):
    rows = (
        {"timestamp": T0 + int(m * MINUTE), "amount": a} for m, a in minutes_and_amounts
    )
    return deliveries(spark, *rows)


def test_split_payments_flag_only_the_window_containing_all_of_them(spark):
    windows_df = windows.sliding_windows(
        payments(spark, (0, 2000.0), (2, 2500.0), (4, 1500.0))
    )
    alerts = windows.amount_alerts(windows_df)
    assert collect_sorted_rows(
        alerts, WINDOW_START_MINUTES_EXPR, "window_total_amount", "fraud_reason"
    ) == [(0, 6000.0, "window_amount_exceeded")]
    assert windows_df.count() == 9


def test_total_equal_to_threshold_is_not_flagged(spark):
    amounts = (4999.1, 0.1, 0.1, 0.7)
    windows_df = windows.sliding_windows(
        payments(spark, *((0, amount) for amount in amounts))
    )
    assert set(
        collect_sorted_rows(windows_df, "window_total_amount", "amount_exceeded")
    ) == {(5000.0, False)}


def test_window_end_is_exclusive_and_null_amounts_are_counted(spark):
    df = payments(spark, *[(0, None)] * 4, (5, None), (-4, None))
    alerts = windows.velocity_alerts(windows.sliding_windows(df))
    assert collect_sorted_rows(
        alerts,
        WINDOW_START_MINUTES_EXPR,
        "window_transaction_count",
        "window_total_amount",
    ) == [(-4, 5, None)]


def test_pre_epoch_row_is_assigned_to_five_windows(spark):
    windows_df = windows.sliding_windows(
        deliveries(spark, {"timestamp": -1}, {"timestamp": None})
    )
    assert collect_sorted_rows(windows_df, "unix_millis(window_start)") == [
        (n * MINUTE,) for n in range(-5, 0)
    ]


def test_worst_window_is_selected_by_highest_total_then_earliest_start(spark):
    df = payments(spark, (0, 6000.0), (-4, 0.0), (20, 6000.0), (24, 1.0), (40, 1.0))
    result = windows.with_worst_window(df)
    assert collect_ordered_values(
        result, "struct(window_total_amount, window_transaction_count)"
    ) == [
        *[(6000.0, 2)] * 2,
        *[(6001.0, 2)] * 2,
        (None, None),
    ]


def test_adjacent_flagged_windows_merge_into_one_episode(spark):
    episodes = windows.merge_alert_episodes(
        payments(spark, (0, 6000.0), (9, 6000.0), (19, 6000.0))
    )
    minute_exprs = [
        WINDOW_START_MINUTES_EXPR.replace("window_start", name)
        for name in ("episode_start", "episode_end")
    ]
    assert collect_sorted_rows(
        episodes, *minute_exprs, "flagged_windows", "transaction_count"
    ) == [
        (-4, 14, 10, 2),
        (15, 24, 5, 1),
    ]


@pytest.mark.parametrize(("amount", "spurious"), [(3000.0, True), (6000.0, False)])
def test_collision_is_spurious_unless_single_customer_triggers_rule(
    spark, amount, spurious
):
    df = deliveries(
        spark, {"amount": amount}, {"amount": 3000.0, "customer_id": "other"}
    )
    assert set(
        collect_sorted_rows(windows.find_suffix_collisions(df), "customers", "spurious")
    ) == {(2, spurious)}


@pytest.mark.parametrize(
    ("first", "late", "correction"),
    [(3000.0, 3000.0, "missed"), (6000.0, -2000.0, "withdrawn")],
)
def test_late_rows_can_raise_or_withdraw_an_alert(spark, first, late, correction):
    df = deliveries(
        spark, {"amount": first}, {"amount": late, "received_at": at(T0 + HOUR)}
    )
    corrections = collect_sorted_rows(
        windows.find_late_corrections(df), "on_time_amount", "correction"
    )
    assert corrections == [(first, correction)] * 5


@pytest.mark.parametrize("panes", [1, 2, 5, 60])
def test_windows_and_corrections_match_brute_force_across_time_blocks(
    spark, monkeypatch, panes
):
    monkeypatch.setattr(windows, "_BLOCK_WINDOWS", 2)
    rng = random.Random(panes)
    rule = WindowRule(panes * MINUTE, MINUTE, 1000, 4)
    events, events_by_window = [], defaultdict(list)
    for _ in range(200):
        card = rng.choice("ab")
        minute = rng.randrange(-25 * panes, 25 * panes)
        amount, delay = rng.choice([None, 600.0, 1200.0, -900.0]), rng.choice(
            [1, 1, HOUR, -1]
        )
        timestamp = minute * MINUTE + 1
        row = {"card_last_4": card, "timestamp": timestamp, "amount": amount}
        events.append(row | {"received_at": at(timestamp + delay)})
        for pane_offset in range(panes):
            events_by_window[card, (minute - pane_offset) * MINUTE].append(
                (amount, delay == 1)
            )

    def evaluate_window(amounts: list[float | None]) -> tuple:
        values = [amount for amount in amounts if amount is not None]
        return (
            len(amounts),
            sum(values) if values else None,
            len(amounts) >= 4 or sum(values) > 1000,
        )

    expected_windows, expected_corrections = [], []
    for window, entries in sorted(events_by_window.items()):
        *totals, flagged = evaluate_window([amount for amount, _ in entries])
        *on_time_totals, on_time_flagged = evaluate_window(
            [amount for amount, on_time in entries if on_time]
        )
        expected_windows.append((*window, *totals))
        if flagged != on_time_flagged:
            expected_corrections.append(
                (
                    *window,
                    *totals,
                    *on_time_totals,
                    "missed" if flagged else "withdrawn",
                )
            )
    assert {row[-1] for row in expected_corrections} == {"missed", "withdrawn"}

    df = deliveries(spark, *events)
    columns = ["card_last_4", "unix_millis(window_start)"]
    columns += "window_transaction_count", "window_total_amount"
    assert (
        collect_sorted_rows(windows.sliding_windows(df, rule), *columns)
        == expected_windows
    )
    columns += "on_time_count", "on_time_amount", "correction"
    assert (
        collect_sorted_rows(windows.find_late_corrections(df, rule), *columns)
        == expected_corrections
    )


def test_custom_window_rules_match_brute_force(spark):
    rng = random.Random(2)
    events = [
        (rng.uniform(0, 200), rng.choice([None, 100.0, 900.0, -500.0]))
        for _ in range(120)
    ]
    rules = [
        WindowRule(6 * MINUTE, 2 * MINUTE, 1000, 6),
        WindowRule(MINUTE, MINUTE, 1000, 2),
    ]
    df, expected_counts = payments(spark, *events), []
    for rule in rules:
        ids_by_window, slide = defaultdict(list), rule.slide_ms // MINUTE
        for record_id, (minute, _) in enumerate(events):
            for pane_offset in range(rule.panes):
                ids_by_window[(minute // slide - pane_offset) * slide].append(record_id)
        expected_pairs = sorted(
            (record_id, start)
            for start, record_ids in ids_by_window.items()
            if len(record_ids) >= rule.min_count
            or sum(events[i][1] or 0 for i in record_ids) > 1000
            for record_id in record_ids
        )
        assert (
            collect_sorted_rows(
                windows.match_flagged_windows(df, rule),
                "record_id",
                WINDOW_START_MINUTES_EXPR,
            )
            == expected_pairs
        )
        expected_counts.append(
            tuple(len(set(column)) for column in zip(*expected_pairs))
        )
    backtest_df = backtests.compare_window_settings(df, ["card_last_4"], rules, [1000])
    assert collect_sorted_rows(
        backtest_df, "flagged_rows", "flagged_windows"
    ) == sorted(expected_counts)


def test_huge_amounts_with_positive_net_total_raise_an_alert(spark):
    df = deliveries(spark, {"amount": 3e30}, {"amount": -1e30})
    alerts = windows.amount_alerts(windows.sliding_windows(df))
    assert (
        collect_sorted_rows(alerts, "window_total_amount")
        == [(pytest.approx(2e30, rel=1e-15),)] * 5
    )
