"""DuckDB reference queries for the jobs in `lake`."""

from swipewatch.plans.common_sql import (
    DAY_PARTITION_COLUMNS,
    EVENT_DATE,
    MESSAGES,
    TOTAL_AMOUNT,
    TRANSACTION_TIME,
    with_detection_sql,
)

LAKE_DAY_SCAN = f"""
SELECT record_id, transaction_id, transaction_time, customer_id, amount, is_fraud_detected,
    {DAY_PARTITION_COLUMNS}
FROM {with_detection_sql("card_transactions")}
WHERE {EVENT_DATE} BETWEEN DATE '2025-12-30' AND DATE '2026-01-02'
"""

# The columns of `lake_inventory` and `lake_compaction` that do not depend on the file layout.
DAY_SPANS = f"""
SELECT {DAY_PARTITION_COLUMNS}, count(*) AS row_count, min({TRANSACTION_TIME}) AS first_time,
    max({TRANSACTION_TIME}) AS last_time
FROM card_transactions GROUP BY ALL
"""
DAY_TOTALS = f"""
SELECT {DAY_PARTITION_COLUMNS}, count(*) AS row_count, count(DISTINCT record_id) AS distinct_records,
    {TOTAL_AMOUNT} AS total_amount
FROM card_transactions GROUP BY ALL
"""

LAKE_MERGE_TOPIC = f"""
WITH deliveries AS (
    SELECT false AS is_change, received_at, 0 AS partition_id, record_id AS number,
        transaction_id, "timestamp", customer_id, amount, is_fraud
    FROM card_transactions
    UNION ALL
    SELECT true, received_at, partition_id, record_offset,
        transaction_id, "timestamp", customer_id, amount, is_fraud
    FROM {MESSAGES}
)
SELECT transaction_id, "timestamp", {EVENT_DATE} AS event_date, customer_id, amount, is_fraud,
    CASE WHEN NOT is_change THEN 'kept'
         WHEN bool_and(is_change) OVER (PARTITION BY transaction_id) THEN 'inserted'
         ELSE 'updated' END AS merge_action
FROM deliveries WHERE transaction_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY is_change DESC, received_at DESC, partition_id DESC, number DESC)
"""

REPROCESS_TOPIC = f"""
SELECT partition_id, record_offset, transaction_id, {EVENT_DATE} AS event_date, amount,
    is_fraud_detected, fraud_detection_reason,
    CAST(if(is_fraud_detected, 1, 0) AS BIGINT) AS alert_copies
FROM {with_detection_sql(MESSAGES, 10000)}
"""
