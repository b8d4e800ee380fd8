"""DuckDB reference queries for the jobs in `operations`."""

from swipewatch.plans.common_sql import (
    DELAY_MS,
    IS_ALERT,
    RECEIVED_AT,
    RECEIVED_DATE,
    count_if,
)

LATE_ARRIVAL_REPORT = f"""
SELECT {RECEIVED_DATE} AS received_date, count(*) AS deliveries,
    {count_if("delay IS NULL")} AS without_time, {count_if("delay < 0")} AS future_dated,
    {count_if("delay BETWEEN 0 AND 599999")} AS on_time, {count_if("delay >= 600000")} AS late,
    {count_if(f"delay >= 600000 AND {IS_ALERT}")} AS late_alerts, max(delay) AS max_delay_ms
FROM (SELECT *, {DELAY_MS} AS delay FROM card_transactions) GROUP BY received_date
"""

LATENESS_BACKTEST = " UNION ALL ".join(f"""
SELECT {minutes} AS allowed_minutes, {count_if(f"delay < {minutes} * 60000")} AS on_time,
    count(*) - on_time AS late,
    {count_if(f"delay >= {minutes} * 60000 AND {IS_ALERT}")} AS late_alerts,
    late / nullif(count(*), 0) AS late_share
FROM (SELECT *, {DELAY_MS} AS delay FROM card_transactions) WHERE delay >= 0
""" for minutes in (1, 5, 10, 30, 60, 1440))

TOPIC_OFFSET_GAPS = f"""
SELECT partition_id, lag(record_offset) OVER in_order + 1 AS first_missing,
    record_offset - 1 AS last_missing, record_offset - first_missing AS missing_records,
    lag({RECEIVED_AT}) OVER in_order AS received_before, {RECEIVED_AT} AS received_after
FROM topic_records
WINDOW in_order AS (PARTITION BY partition_id ORDER BY record_offset)
QUALIFY missing_records > 0
"""

TOPIC_THROUGHPUT = f"""
SELECT partition_id, hour_start, count(*) AS record_count,
    CAST(coalesce(sum(octet_length(record_value)), 0) AS BIGINT) AS value_bytes,
    max(in_second) AS peak_per_second, max(of_key) AS top_key_records
FROM (
    SELECT *,
        count(*) OVER (PARTITION BY partition_id, date_trunc('second', {RECEIVED_AT})) AS in_second,
        count(record_key) OVER (PARTITION BY partition_id, hour_start, record_key) AS of_key
    FROM (SELECT *, date_trunc('hour', {RECEIVED_AT}) AS hour_start FROM topic_records)
)
GROUP BY partition_id, hour_start
"""

ALERT_LATENCY = f"""
SELECT processed_date, count(*) AS alerts, {count_if("latency < 5000")} AS within_target,
    list(latency ORDER BY latency)[(count(*) * 50 + 99) // 100] AS p50_ms,
    list(latency ORDER BY latency)[(count(*) * 95 + 99) // 100] AS p95_ms,
    list(latency ORDER BY latency)[(count(*) * 99 + 99) // 100] AS p99_ms,
    max(latency) AS max_ms
FROM (
    SELECT CAST(make_timestamp(epoch_us(processed_at)) AS DATE) AS processed_date,
        epoch_ms(date_trunc('millisecond', processed_at))
            - epoch_ms(date_trunc('millisecond', transaction_time)) AS latency
    FROM alert_store
)
WHERE latency >= 0 GROUP BY processed_date
"""

# The exact counts that `approx_active_keys` and `heavy_hitter_keys` estimate.
ACTIVE_KEYS = f"""
WITH dated AS (SELECT *, {RECEIVED_DATE} AS received_date FROM card_transactions)
SELECT received_date, count(*) AS deliveries, count(DISTINCT customer_id) AS customers,
    count(DISTINCT card_last_4) AS cards, count(DISTINCT device_id) AS devices, (
        SELECT count(DISTINCT customer_id) FROM dated AS earlier
        WHERE today.received_date - earlier.received_date BETWEEN 0 AND 6
    ) AS customers_7d
FROM dated AS today GROUP BY received_date
"""
KEY_FREQUENCIES = """
SELECT field_name, key_value, count(*) AS row_count
FROM card_transactions
UNPIVOT (key_value FOR field_name IN (customer_id, card_last_4, merchant_id, device_id, ip_address))
GROUP BY field_name, key_value
"""
