"""DuckDB reference queries for the jobs in `customers`."""

from swipewatch.plans.common_sql import DECIMAL_AMOUNT, previous_count_sql

_HAS_KEY_AND_TIME = 'customer_id IS NOT NULL AND "timestamp" IS NOT NULL'
_CUSTOMER_WINDOW = 'PARTITION BY customer_id ORDER BY "timestamp", record_id'
_PRECEDING_ROWS_WINDOW = (
    f"{_CUSTOMER_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)

VELOCITY_CHECK = f"""
SELECT record_id, customer_id, "timestamp", {previous_count_sql(60_000)} AS previous_count,
    previous_count >= 5 AS velocity_failed
FROM card_transactions
"""

ACTIVITY_COUNT_24H = f"""
SELECT record_id, customer_id, "timestamp", {previous_count_sql(86_400_000)} AS count_24h,
    customer_profile.transaction_count_24h AS declared_count
FROM card_transactions
"""

CUSTOMER_PROFILE_FEATURES = f"""
SELECT record_id, customer_id, "timestamp", count(*) OVER earlier AS previous_transactions,
    CAST(sum({DECIMAL_AMOUNT}) OVER earlier AS DOUBLE) / nullif(count(amount) OVER earlier, 0)
        AS average_transaction_amount,
    ("timestamp" - min("timestamp") OVER (PARTITION BY customer_id)) // 86400000 AS account_age_days
FROM card_transactions WHERE {_HAS_KEY_AND_TIME}
WINDOW earlier AS ({_PRECEDING_ROWS_WINDOW})
"""

AMOUNT_ANOMALIES = f"""
SELECT record_id, customer_id, CAST(cents AS DOUBLE) AS amount, history_count,
    CAST(history_total AS DOUBLE) / history_count AS history_average,
    CAST(cents AS DOUBLE) / history_average AS ratio
FROM (
    SELECT record_id, customer_id, {DECIMAL_AMOUNT} AS cents, count(*) OVER earlier AS history_count,
        sum({DECIMAL_AMOUNT}) OVER earlier AS history_total
    FROM card_transactions WHERE {_HAS_KEY_AND_TIME} AND amount >= 0.01
    WINDOW earlier AS ({_PRECEDING_ROWS_WINDOW})
)
WHERE history_count >= 5 AND cents * history_count > 10 * history_total
"""

SUSPICIOUS_LOCATION_JUMPS = f"""
WITH legs AS (
    SELECT record_id, lag(record_id) OVER in_order AS previous_record_id, customer_id,
        "timestamp" - lag("timestamp") OVER in_order AS elapsed_ms,
        radians(location.latitude) AS here, radians(lag(location.latitude) OVER in_order) AS there,
        radians(location.longitude - lag(location.longitude) OVER in_order) AS across
    FROM card_transactions
    WHERE {_HAS_KEY_AND_TIME} AND NOT is_online
        AND abs(location.latitude) <= 90 AND abs(location.longitude) <= 180
    WINDOW in_order AS ({_CUSTOMER_WINDOW})
)
SELECT record_id, previous_record_id, customer_id,
    6371 * atan2(
        sqrt(pow(cos(here) * sin(across), 2)
             + pow(cos(there) * sin(here) - sin(there) * cos(here) * cos(across), 2)),
        sin(there) * sin(here) + cos(there) * cos(here) * cos(across)) AS distance_km,
    elapsed_ms
FROM legs WHERE distance_km > 500 AND distance_km > elapsed_ms / 3600
"""
