"""DuckDB reference queries for the final output of the jobs in `stateful`."""

from swipewatch.plans.common_sql import (
    DETECTED_MESSAGES,
    IS_ALERT,
    IS_ON_TIME,
    MESSAGES,
    ON_TIME_DELIVERIES,
    RECEIVED_DATE,
    TOTAL_AMOUNT,
    TRANSACTION_TIME,
    card_windows_sql,
    count_if,
    previous_count_sql,
    join_flagged_windows_sql,
    with_trailing_features_sql,
)

_ARRIVAL = "epoch_us(received_at)"
_POSITION = "partition_id, record_offset"
_MINUTE, _DAY = 60_000_000, 86_400_000_000

STREAM_SLIDING_WINDOWS = f"""
SELECT card_last_4, window_start, window_transaction_count, window_total_amount,
    window_avg_amount, amount_exceeded, velocity_exceeded
FROM {card_windows_sql(ON_TIME_DELIVERIES)}
"""

STREAM_WINDOW_JOIN = f"""
SELECT record_id, window_start, own.card_last_4, own.amount, window_total_amount,
    window_transaction_count
FROM {ON_TIME_DELIVERIES} AS own
LEFT JOIN {join_flagged_windows_sql(ON_TIME_DELIVERIES)} USING (record_id)
"""

STREAM_VELOCITY = f"""
SELECT record_id, transaction_id, customer_id, "timestamp",
    {previous_count_sql(60_000)} AS previous_count, 'velocity_check_failed' AS fraud_reason
FROM {ON_TIME_DELIVERIES} QUALIFY previous_count >= 5
"""

STREAM_TRAILING_FEATURES = f"""
SELECT record_id, card_last_4, window_transaction_count, window_total_amount, window_avg_amount
FROM {with_trailing_features_sql(ON_TIME_DELIVERIES)} WHERE card_last_4 IS NOT NULL
"""

STREAM_DEDUP = f"""
SELECT record_id, transaction_id, "timestamp", customer_id, amount, {IS_ALERT} AS alerted
FROM {ON_TIME_DELIVERIES}
QUALIFY transaction_id IS NULL OR 1 = row_number()
    OVER (PARTITION BY transaction_id, "timestamp" ORDER BY received_at, record_id)
"""

STREAM_WINDOWED_DETECTION = f"""
WITH messages AS {MESSAGES},
worst AS (
    SELECT partition_id, record_offset, window_total_amount, window_transaction_count,
        if(amount_exceeded, 'window_amount_exceeded', 'window_velocity_exceeded') AS window_reason
    FROM {join_flagged_windows_sql(f"(SELECT * FROM messages WHERE {IS_ON_TIME})")}
    QUALIFY 1 = row_number() OVER (
        PARTITION BY partition_id, record_offset
        ORDER BY exact_total DESC NULLS LAST, start_ms)
)
SELECT partition_id, record_offset, transaction_id, {TRANSACTION_TIME} AS transaction_time,
    customer_id, card_last_4, amount, merchant_id, merchant_category, country, city,
    true AS is_fraud, coalesce(window_reason, fraud_reason) AS fraud_reason, risk_score,
    window_total_amount, window_transaction_count
FROM messages LEFT JOIN worst USING (partition_id, record_offset)
WHERE window_reason IS NOT NULL OR messages.is_fraud
"""

STREAM_RULE_LABELLING = f"""
SELECT record_id, customer_id, count_60s, count_24h,
    count_60s >= 5 OR coalesce(amount > 5000, false) AS is_fraud,
    CASE WHEN count_60s >= 5 THEN 'velocity_check_failed'
         WHEN amount > 5000 THEN 'unusual_amount' ELSE 'none' END AS fraud_reason
FROM (
    SELECT record_id, customer_id, amount, {previous_count_sql(_MINUTE, _ARRIVAL)} AS count_60s,
        {previous_count_sql(_DAY, _ARRIVAL)} AS count_24h
    FROM card_transactions
)
"""

STREAM_LABEL_AND_PUBLISH = f"""
SELECT partition_id, record_offset, transaction_id, customer_id AS message_key,
    CAST(count_24h AS INTEGER) AS transaction_count_24h, reason <> 'none' AS is_fraud,
    reason AS fraud_reason, count(*) OVER so_far AS message_count,
    {count_if("reason <> 'none'")} OVER so_far AS fraud_count
FROM (
    SELECT *, {previous_count_sql(_DAY, _ARRIVAL, _POSITION)} AS count_24h,
        CASE WHEN {previous_count_sql(_MINUTE, _ARRIVAL, _POSITION)} >= 5 THEN 'velocity_check_failed'
             WHEN amount > 5000 THEN 'unusual_amount' ELSE 'none' END AS reason
    FROM {MESSAGES} WHERE body IS NOT NULL
)
WINDOW so_far AS (ORDER BY received_at, {_POSITION})
"""

STREAM_ACTIVITY_WARM_START = f"""
SELECT partition_id, record_offset, customer_id, from_archive,
    from_archive + {previous_count_sql(_DAY, _ARRIVAL, _POSITION)} AS count_24h
FROM (
    SELECT *, count(record_id) OVER (
        PARTITION BY customer_id ORDER BY {_ARRIVAL}
        RANGE BETWEEN {_DAY - 1} PRECEDING AND CURRENT ROW) AS from_archive
    FROM (
        SELECT partition_id, record_offset, customer_id, received_at FROM {MESSAGES}
        UNION ALL BY NAME
        SELECT record_id, customer_id, received_at FROM card_transactions
    )
)
WHERE record_id IS NULL AND customer_id IS NOT NULL
"""

STREAM_CUSTOMER_PROFILES = f"""
SELECT customer_id, count(*) AS transaction_count, {TOTAL_AMOUNT} AS total_amount,
    {TOTAL_AMOUNT} / nullif(count(amount), 0) AS average_transaction_amount,
    min({TRANSACTION_TIME}) AS first_seen, max({TRANSACTION_TIME}) AS last_seen,
    {count_if(IS_ALERT)} AS alerts
FROM (
    SELECT customer_id, "timestamp", amount, is_fraud FROM card_transactions
    UNION ALL
    SELECT customer_id, "timestamp", amount, is_fraud FROM {MESSAGES}
)
WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

STREAM_FRAUD_STATS = f"""
SELECT {RECEIVED_DATE} AS received_date, count(*) AS messages, count(is_fraud) AS v2_messages,
    {count_if("is_fraud")} AS frauds, {count_if(IS_ALERT)} AS alerts,
    100 * frauds / greatest(v2_messages, 1) AS fraud_rate_percent
FROM {MESSAGES} GROUP BY received_date
"""

ALERT_STORE_UPSERT = f"""
WITH stored AS (
    SELECT * FROM alert_store WHERE transaction_id IS NOT NULL
    QUALIFY 1 = row_number()
        OVER (PARTITION BY transaction_id ORDER BY processed_at DESC, document_id DESC)
),
streamed AS (
    SELECT * FROM {DETECTED_MESSAGES} WHERE transaction_id IS NOT NULL AND is_fraud_detected
    QUALIFY 1 = row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY received_at DESC, partition_id DESC, record_offset DESC)
)
SELECT transaction_id, make_timestamp(epoch_us(transaction_time)) AS transaction_time,
    customer_id, amount, fraud_reason, 'kept' AS merge_action
FROM stored ANTI JOIN streamed USING (transaction_id)
UNION ALL
SELECT transaction_id, transaction_time, customer_id, amount, fraud_detection_reason,
    if(transaction_id IN (SELECT transaction_id FROM stored), 'updated', 'inserted')
FROM streamed
"""
