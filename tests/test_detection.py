"""Tests for the streaming detection rules, their alerts and the producer labelling rules."""

import json

import pytest

from swipewatch.operators import backtests, rules, statistics
from swipewatch.operators.alerts import (
    alert_documents,
    alert_messages,
    find_stale_alerts,
)
from swipewatch.operators.detection import detect, detect_records
from swipewatch.schema import ALERT_DOCUMENT, STORED_ALERT
from tests.building import (
    MINUTE,
    T0,
    at,
    deliveries,
    create_dataframe,
    message,
    records,
    collect_sorted_rows,
    collect_ordered_values,
)

# (is_fraud, amount, fraud_reason, expected flag, expected reason)
DETECTION_CASES = [
    (None, 5000.0, None, None, "none"),
    (None, 5000.01, None, True, "Spark: High Amount"),
    (True, 5000.0, "r", True, "Producer: r | "),
    (True, 5000.01, "r", True, "Producer: r | Spark: High Amount"),
    (True, 5000.01, None, True, None),
    (True, None, "r", True, "Producer: r | "),
    (False, 5000.0, "r", False, "none"),
    (False, 5000.01, "r", True, "Spark: High Amount"),
    (False, None, "none", None, "none"),
    (None, None, None, None, "none"),
]
DETECTION_RESULT_EXPR = "struct(is_fraud_detected, fraud_detection_reason)"


@pytest.fixture
def every_case(spark):
    input_columns = ("is_fraud", "amount", "fraud_reason")
    return deliveries(
        spark, *(dict(zip(input_columns, case)) for case in DETECTION_CASES)
    )


def test_detect_returns_expected_flag_and_reason(every_case):
    assert collect_ordered_values(detect(every_case), DETECTION_RESULT_EXPR) == [
        case[3:] for case in DETECTION_CASES
    ]


def test_strict_mode_fills_null_labels_before_detection(every_case):
    results = collect_ordered_values(
        detect(every_case, strict=True), DETECTION_RESULT_EXPR
    )
    assert results[0] == (False, "none")
    assert results[4] == (True, "Producer: none | Spark: High Amount")


def test_threshold_is_configurable(every_case):
    assert (
        collect_ordered_values(detect(every_case, threshold=4999), "is_fraud_detected")[
            6
        ]
        is True
    )


def test_v1_consumer_ignores_producer_label(spark):
    topic_df = records(spark, message(is_fraud=True), message(amount=6000.0))
    detected_df = detect_records(topic_df, schema_version="V1")
    assert "is_fraud" not in detected_df.columns
    assert collect_ordered_values(
        detected_df, "is_fraud_detected", by="record_offset"
    ) == [None, True]


def test_alert_documents_are_flat_and_include_only_flagged_records(spark):
    topic_df = records(
        spark, message(), message(is_fraud=None), message(amount=6000.0), "{"
    )
    documents_df = alert_documents(detect_records(topic_df))
    assert documents_df.schema.simpleString() == ALERT_DOCUMENT.simpleString()
    assert collect_sorted_rows(
        documents_df, "unix_millis(transaction_time)", "city", "is_fraud"
    ) == [(T0, "Lyon", True)]


def test_alert_messages_use_utc_and_omit_null_fields(spark):
    input_message = message(
        timestamp=T0 + 120, is_fraud=True, fraud_reason="r", risk_score=None
    )
    ((alert_json,),) = alert_messages(
        detect_records(records(spark, input_message))
    ).collect()
    assert json.loads(alert_json, object_pairs_hook=list) == [
        ("transaction_id", "t"),
        ("transaction_time", "2026-02-10T10:00:00.120Z"),
        ("customer_id", "c"),
        ("amount", 10.0),
        ("merchant_category", "RETAIL"),
        ("country", "FR"),
        ("is_fraud", True),
        ("fraud_reason", "Producer: r | "),
    ]


def test_velocity_check_first_fails_on_sixth_transaction_in_window(spark):
    timestamps = [*[T0] * 6, T0 + MINUTE - 1, T0 + MINUTE]
    velocity_df = rules.with_velocity(
        deliveries(spark, *({"timestamp": ms} for ms in timestamps))
    )
    assert collect_ordered_values(velocity_df, "previous_count") == [
        0,
        1,
        2,
        3,
        4,
        5,
        6,
        1,
    ]
    assert collect_sorted_rows(velocity_df.filter("velocity_failed"), "record_id") == [
        (5,),
        (6,),
    ]


def test_velocity_rule_overrides_reason_but_keeps_higher_risk_range(spark):
    burst_df = deliveries(
        spark, {"amount": 6000.0}, {}, {}, {}, {}, {}, {"amount": 6000.0}
    )
    labels = collect_ordered_values(
        rules.score(burst_df), "struct(fraud_reason, risk_low, risk_high)"
    )
    assert labels[:2] == [("unusual_amount", 0.85, 0.99), ("none", 0.0, 0.3)]
    assert labels[5] == ("velocity_check_failed", 0.8, 0.95)
    assert labels[6] == ("velocity_check_failed", 0.85, 0.99)


def test_fraud_rate_excludes_unlabelled_v1_messages(spark):
    labels = [None] * 20 + [True] * 7 + [False] * 23
    rate_df = statistics.overall_fraud_rate(
        deliveries(spark, *({"is_fraud": label} for label in labels))
    )
    assert rate_df.first() == (50, 30, 7, pytest.approx(23.3, abs=0.05))


def test_retracts_only_row_level_alerts_confirmed_as_non_fraud(spark):
    cases = [
        (None, {"amount": 10.0}, "retract"),
        (None, {"amount": 7000.0}, "amend"),
        (None, {"amount": 6000.0}, None),
        (None, {"amount": None}, "review"),
        (None, {"is_fraud": None}, "review"),
        (5, {"amount": 10.0}, "recompute"),
        (5, {"amount": 6000.0}, None),
    ]
    stored_alerts, messages = [], []
    for i, (window_count, overrides, _) in enumerate(cases):
        key_fields = {"transaction_id": str(i)}
        stored_alerts.append(
            key_fields | {"amount": 6000.0, "window_transaction_count": window_count}
        )
        messages.append(message(**key_fields, **overrides))
    stale_df = find_stale_alerts(
        create_dataframe(spark, stored_alerts, STORED_ALERT), records(spark, *messages)
    )
    expected = [(str(i), action) for i, (*_, action) in enumerate(cases) if action]
    assert collect_sorted_rows(stale_df, "transaction_id", "action") == expected


def test_labelling_rules_apply_in_priority_order(spark):
    sydney = {"location": {"latitude": -33.9, "longitude": 151.2}}
    cases = [
        *[(0, {}, "none")] * 5,
        (0, {"amount": 5001.0}, "velocity_check_failed"),
        (2, {"amount": 5001.0} | sydney, "unusual_amount"),
        *[(minute, {"customer_id": "other"}, "none") for minute in range(5)],
        (6, {"customer_id": "other", "amount": 101.0} | sydney, "suspicious_location"),
        (7, {"customer_id": "other", "amount": 252.0} | sydney, "anomaly_detected"),
        (8, {"customer_id": "other", "amount": 575.0} | sydney, "none"),
    ]
    rows = (
        overrides | {"timestamp": T0 + minute * MINUTE}
        for minute, overrides, _ in cases
    )
    labelled_df = rules.label_by_all_rules(deliveries(spark, *rows))
    assert collect_ordered_values(labelled_df, "fraud_reason") == [
        reason for *_, reason in cases
    ]


def test_delay_at_or_above_allowed_lateness_counts_as_late(spark):
    is_fraud_by_delay = {
        -1: True,
        0: False,
        MINUTE - 1: True,
        MINUTE: True,
        10 * MINUTE: False,
    }
    rows = (
        {"received_at": at(T0 + delay), "is_fraud": is_fraud_by_delay[delay]}
        for delay in is_fraud_by_delay
    )
    comparison_df = backtests.compare_allowances(
        deliveries(spark, *rows, {"timestamp": None}), [1, 10]
    )
    columns = "allowed_minutes", "on_time", "late", "late_alerts", "late_share"
    assert collect_sorted_rows(comparison_df, *columns) == [
        (1, 2, 2, 1, 0.5),
        (10, 3, 1, 0, 0.25),
    ]
