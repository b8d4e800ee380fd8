"""DuckDB reference queries for the jobs in `alerts`."""

from swipewatch.plans.common_sql import (
    DETECTED_MESSAGES,
    decode_topic_sql,
    with_detection_sql,
    with_trailing_features_sql,
)

_DOCUMENT_COLUMNS = """transaction_id, transaction_time, customer_id, card_last_4, amount, merchant_id,
    merchant_category, country, city, true AS is_fraud, fraud_detection_reason AS fraud_reason,
    risk_score"""
_DECODED_ALERT_FEED = decode_topic_sql(
    "alert_feed",
    {
        "transaction_id": "VARCHAR",
        "transaction_time": "VARCHAR",
        "customer_id": "VARCHAR",
        "amount": "DOUBLE",
        "merchant_category": "VARCHAR",
        "country": "VARCHAR",
        "is_fraud": "BOOLEAN",
        "fraud_reason": "VARCHAR",
        "risk_score": "DOUBLE",
    },
)

TOPIC_ALERTS = f"""
SELECT partition_id, record_offset, {_DOCUMENT_COLUMNS} FROM {DETECTED_MESSAGES} WHERE is_fraud_detected
"""

ALERT_DOCUMENTS_ENRICHED = f"""
SELECT record_id, {_DOCUMENT_COLUMNS}, window_total_amount, window_transaction_count
FROM {with_detection_sql(with_trailing_features_sql("(SELECT *, location.* FROM card_transactions)"))}
WHERE is_fraud_detected
"""

ALERT_COUNT = """
SELECT count(*) AS documents, count(DISTINCT transaction_id) AS alerted_transactions,
    count(*) - count(transaction_id) AS without_id,
    count(transaction_id) - count(DISTINCT transaction_id) AS repeats
FROM alert_store
"""

ALERT_SAMPLE = """
SELECT document_id,
    CAST(row_number() OVER (ORDER BY stored.processed_at, document_id) AS INTEGER) AS sample_rank,
    transaction_id, make_timestamp(epoch_us(transaction_time)) AS transaction_time, customer_id,
    card_last_4, amount, merchant_id, merchant_category, country, city, is_fraud, fraud_reason,
    risk_score, make_timestamp(epoch_us(processed_at)) AS processed_at
FROM alert_store AS stored QUALIFY sample_rank <= 5
"""

ALERT_REPLAY = f"""
SELECT partition_id, record_offset,
    row_number() OVER (PARTITION BY partition_id ORDER BY record_offset) AS replay_position,
    transaction_id, TRY_CAST(transaction_time AS TIMESTAMP) AS transaction_time, customer_id,
    amount, merchant_category, country, is_fraud, fraud_reason, risk_score
FROM {_DECODED_ALERT_FEED}
"""

ALERT_SINK_RECONCILIATION = f"""
WITH stored AS (
    SELECT transaction_id, count(*) AS copies,
        last(amount ORDER BY processed_at, document_id) AS amount
    FROM alert_store WHERE transaction_id IS NOT NULL GROUP BY transaction_id
),
fed AS (
    SELECT transaction_id, count(*) AS copies,
        last(amount ORDER BY received_at, partition_id, record_offset) AS amount
    FROM {_DECODED_ALERT_FEED} WHERE transaction_id IS NOT NULL GROUP BY transaction_id
)
SELECT transaction_id, coalesce(stored.copies, 0) AS store_copies,
    coalesce(fed.copies, 0) AS feed_copies, stored.amount AS store_amount,
    fed.amount AS feed_amount,
    CASE WHEN fed.copies IS NULL THEN 'store_only'
         WHEN stored.copies IS NULL THEN 'feed_only'
         WHEN stored.amount IS DISTINCT FROM fed.amount THEN 'amount_differs'
         WHEN stored.copies > 1 OR fed.copies > 1 THEN 'repeated'
         ELSE 'matched' END AS status
FROM stored FULL JOIN fed USING (transaction_id)
"""

STALE_ALERTS = f"""
SELECT transaction_id, stored_amount, current_amount,
    CASE WHEN by_window THEN 'recompute' WHEN flagged THEN 'amend'
         WHEN NOT flagged THEN 'retract' ELSE 'review' END AS action
FROM (
    SELECT transaction_id, last(amount ORDER BY processed_at, document_id) AS stored_amount,
        last(window_total_amount IS NOT NULL OR window_transaction_count IS NOT NULL
             ORDER BY processed_at, document_id) AS by_window
    FROM alert_store GROUP BY transaction_id
)
JOIN (
    SELECT transaction_id, amount AS current_amount, is_fraud_detected AS flagged
    FROM {DETECTED_MESSAGES}
    QUALIFY 1 = row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY received_at DESC, partition_id DESC, record_offset DESC)
) USING (transaction_id)
WHERE (flagged IS NOT true AND NOT by_window) OR stored_amount IS DISTINCT FROM current_amount
"""
