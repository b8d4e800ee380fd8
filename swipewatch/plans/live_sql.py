"""DuckDB reference queries for the sink output of the jobs in `live`."""

from swipewatch.plans.common_sql import (
    DAY_PARTITION_COLUMNS,
    DETECTED_MESSAGES,
    IS_ALERT,
    MESSAGES,
    RECEIVED_AT,
)

STREAM_DETECT_AND_ROUTE = f"""
SELECT unnest(if(is_fraud_detected, ['lake', 'documents', 'messages'], ['lake'])) AS sink,
    transaction_id, transaction_time, customer_id, amount,
    is_fraud_detected, fraud_detection_reason
FROM {DETECTED_MESSAGES}
"""

INSPECT_LIVE_ALERTS = f"""
WITH alerts AS (
    SELECT transaction_id, transaction_time, customer_id, amount,
        fraud_detection_reason AS fraud_reason
    FROM {DETECTED_MESSAGES} WHERE is_fraud_detected
)
SELECT 'count' AS section, count(*) AS documents FROM alerts
UNION ALL BY NAME (
    SELECT 'sample' AS section, * FROM alerts
    ORDER BY transaction_time, transaction_id, customer_id, amount, fraud_reason LIMIT 5
)
UNION ALL BY NAME
SELECT 'replay' AS section, * FROM alerts
"""

STREAM_LAKE_INGEST = f"""
SELECT transaction_id, customer_id, amount, country, transaction_time, {DAY_PARTITION_COLUMNS},
    is_fraud_detected, fraud_detection_reason
FROM {DETECTED_MESSAGES}
"""

STREAM_ALERT_DOCUMENTS = f"""
SELECT transaction_id, transaction_time, customer_id, card_last_4, amount, merchant_id,
    merchant_category, country, city, true AS is_fraud, fraud_detection_reason AS fraud_reason,
    risk_score
FROM {DETECTED_MESSAGES} WHERE is_fraud_detected
"""

# The decoded fields of `stream_alert_messages`. The exact JSON formatting is unspecified.
ALERT_MESSAGE_FIELDS = f"""
SELECT transaction_id, strftime(transaction_time, '%Y-%m-%dT%H:%M:%S.%gZ') AS transaction_time,
    customer_id, amount, merchant_category, country, true AS is_fraud,
    fraud_detection_reason AS fraud_reason, risk_score
FROM {DETECTED_MESSAGES} WHERE is_fraud_detected
"""

STREAM_DEBUG_VIEW = f"""
SELECT transaction_id, customer_id, amount, is_fraud_detected, fraud_detection_reason
FROM {DETECTED_MESSAGES}
"""

STREAM_RESTART_RECOVERY = f"""
SELECT partition_id, record_offset, transaction_id, CAST(1 AS BIGINT) AS lake_copies,
    {IS_ALERT} AS alerted
FROM {MESSAGES}
"""

STREAM_START_AT_LATEST = f"""
SELECT partition_id, record_offset, transaction_id, is_fraud_detected
FROM {DETECTED_MESSAGES}
QUALIFY coalesce(
    record_offset > max(if({RECEIVED_AT} < TIMESTAMP '2026-01-30', record_offset, NULL))
        OVER (PARTITION BY partition_id),
    true)
"""

STREAM_SCHEMA_UPGRADE = f"""
SELECT partition_id, record_offset, transaction_id, amount,
    if(upgraded, 'V2', 'V1') AS consumer_version,
    coalesce(if(upgraded, is_fraud, NULL), false) AS is_fraud,
    coalesce(if(upgraded, fraud_reason, NULL), 'none') AS fraud_reason
FROM (SELECT *, {RECEIVED_AT} >= TIMESTAMP '2026-02-01' AS upgraded FROM {MESSAGES})
"""

# The row counts of `stream_progress_metrics`. Batch counts and throughput vary between runs.
ROWS_PER_SINK = f"""
SELECT unnest(['lake', 'documents', 'messages']) AS sink, input_rows,
    unnest([input_rows, alerts, alerts]) AS output_rows
FROM (SELECT count(*) AS input_rows, count(*) FILTER (WHERE {IS_ALERT}) AS alerts FROM {MESSAGES})
"""
