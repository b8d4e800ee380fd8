"""DuckDB reference queries for the jobs in `reports`."""

from swipewatch.plans.common_sql import (
    DECIMAL_AMOUNT,
    EVENT_DATE,
    IS_ALERT,
    MESSAGES,
    RECEIVED_AT,
    TOTAL_AMOUNT,
    count_if,
)

DEDUP_TRANSACTIONS = """
SELECT record_id, transaction_id, "timestamp", customer_id, amount,
    count(*) OVER copies AS deliveries, count(DISTINCT amount) OVER copies > 1 AS amount_conflict
FROM card_transactions
WINDOW copies AS (PARTITION BY transaction_id, if(transaction_id IS NULL, record_id, NULL))
QUALIFY row_number() OVER (copies ORDER BY received_at, record_id) = 1
"""

FRAUD_STATS = f"""
SELECT count(*) AS total_messages, count(is_fraud) AS v2_messages, {count_if("is_fraud")} AS frauds,
    100 * frauds / greatest(v2_messages, 1) AS fraud_rate_percent
FROM card_transactions
"""

RUNNING_STATS = f"""
SELECT row_number() OVER so_far AS message_count, record_id, {RECEIVED_AT} AS received_at,
    CAST(sum(if(is_fraud, 1, 0)) OVER so_far AS BIGINT) AS fraud_count
FROM card_transactions AS archived
WINDOW so_far AS (ORDER BY archived.received_at, record_id ROWS UNBOUNDED PRECEDING)
QUALIFY message_count % 10 = 0
"""

FRAUD_BY_REASON = f"""
SELECT fraud_reason, count(*) AS frauds, count(DISTINCT customer_id) AS customers,
    {TOTAL_AMOUNT} AS total_amount, count(*) / sum(count(*)) OVER () AS share
FROM card_transactions WHERE is_fraud GROUP BY fraud_reason
"""

DAILY_FRAUD_REPORT = f"""
WITH deliveries AS (
    SELECT 0 AS source, received_at, 0 AS partition_id, record_id AS number,
        transaction_id, "timestamp", merchant_category, amount, is_fraud
    FROM card_transactions
    UNION ALL
    SELECT 1, received_at, partition_id, record_offset,
        transaction_id, "timestamp", merchant_category, amount, is_fraud
    FROM {MESSAGES}
),
kept AS (
    SELECT * FROM deliveries WHERE transaction_id IS NOT NULL
    QUALIFY 1 = row_number()
        OVER (PARTITION BY transaction_id ORDER BY source, received_at, partition_id, number)
)
SELECT {EVENT_DATE} AS event_date, merchant_category, count(*) AS transaction_count,
    {count_if(IS_ALERT)} AS alerts, coalesce({TOTAL_AMOUNT}, 0) AS total_amount,
    CAST(coalesce(sum({DECIMAL_AMOUNT}) FILTER (WHERE {IS_ALERT}), 0) AS DOUBLE) AS alerted_amount,
    alerts / transaction_count AS alert_rate
FROM kept GROUP BY event_date, merchant_category
"""

TOP_ALERTED_MERCHANTS = f"""
SELECT merchant_category,
    CAST(row_number() OVER (PARTITION BY merchant_category ORDER BY alerts DESC, merchant_id)
         AS INTEGER) AS merchant_rank,
    merchant_id, transaction_count, alerts, alerted_customers
FROM (
    SELECT merchant_category, merchant_id, count(*) AS transaction_count,
        {count_if(IS_ALERT)} AS alerts,
        count(DISTINCT customer_id) FILTER (WHERE {IS_ALERT}) AS alerted_customers
    FROM card_transactions WHERE merchant_category IS NOT NULL AND merchant_id IS NOT NULL
    GROUP BY merchant_category, merchant_id
)
WHERE alerts > 0 QUALIFY merchant_rank <= 10
"""
