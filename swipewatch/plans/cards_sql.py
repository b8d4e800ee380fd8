"""DuckDB reference queries for the jobs in `cards`."""

from swipewatch.plans.common_sql import (
    DECIMAL_AMOUNT,
    IS_ON_TIME,
    TOTAL_AMOUNT,
    card_windows_sql,
    join_flagged_windows_sql,
    explode_windows_sql,
    with_trailing_features_sql,
)

_WINDOWS = card_windows_sql("card_transactions")

SLIDING_CARD_WINDOWS = f"""
SELECT card_last_4, window_start, window_end, window_transaction_count, window_total_amount,
    window_avg_amount, window_max_amount
FROM {_WINDOWS}
"""

WINDOW_AMOUNT_ALERTS = f"""
SELECT card_last_4, window_start, window_end, window_transaction_count, window_total_amount,
    'window_amount_exceeded' AS fraud_reason
FROM {_WINDOWS} WHERE amount_exceeded
"""

WINDOW_VELOCITY_ALERTS = f"""
SELECT card_last_4, window_start, window_end, window_transaction_count, window_total_amount,
    'window_velocity_exceeded' AS fraud_reason
FROM {_WINDOWS} WHERE velocity_exceeded
"""

TRANSACTIONS_IN_FLAGGED_WINDOWS = f"""
SELECT record_id, window_start, transaction_id, card_last_4, amount, window_total_amount,
    window_transaction_count,
    concat_ws(' | ', if(amount_exceeded, 'window_amount_exceeded', NULL),
                     if(velocity_exceeded, 'window_velocity_exceeded', NULL)) AS fraud_reason
FROM {join_flagged_windows_sql("card_transactions")}
"""

TRAILING_CARD_FEATURES = f"""
SELECT record_id, card_last_4, "timestamp", window_transaction_count, window_total_amount,
    window_avg_amount
FROM {with_trailing_features_sql("card_transactions")}
"""

ALERT_EPISODES = f"""
WITH flagged AS (
    SELECT card_last_4, start_ms,
        start_ms - lag(start_ms) OVER (PARTITION BY card_last_4 ORDER BY start_ms) AS step_ms
    FROM {_WINDOWS} WHERE amount_exceeded OR velocity_exceeded
),
numbered AS (
    SELECT *, count(*) FILTER (WHERE step_ms > 300000)
        OVER (PARTITION BY card_last_4 ORDER BY start_ms) AS episode
    FROM flagged
),
episodes AS (
    SELECT card_last_4 AS card, min(start_ms) AS first_ms, max(start_ms) + 300000 AS end_ms,
        count(*) AS flagged_windows
    FROM numbered GROUP BY card_last_4, episode
)
SELECT card_last_4, make_timestamp(first_ms * 1000) AS episode_start,
    make_timestamp(end_ms * 1000) AS episode_end, flagged_windows, count(*) AS transaction_count,
    {TOTAL_AMOUNT} AS total_amount
FROM episodes JOIN card_transactions
    ON card_last_4 = card AND "timestamp" >= first_ms AND "timestamp" < end_ms
GROUP BY ALL
"""

CARD_SUFFIX_COLLISIONS = f"""
SELECT card_last_4, make_timestamp(start_ms * 1000) AS window_start, count(*) AS customers,
    CAST(sum(payments) AS BIGINT) AS window_transaction_count,
    CAST(sum(spent) AS DOUBLE) AS window_total_amount,
    NOT bool_or(payments >= 5 OR coalesce(spent > 5000, false)) AS spurious
FROM (
    SELECT card_last_4, start_ms, count(*) AS payments, sum({DECIMAL_AMOUNT}) AS spent
    FROM {explode_windows_sql("card_transactions")} WHERE customer_id IS NOT NULL
    GROUP BY card_last_4, start_ms, customer_id
)
GROUP BY card_last_4, start_ms
HAVING count(*) >= 2 AND (sum(payments) >= 5 OR sum(spent) > 5000)
"""


def _build_corrections_query(relation: str) -> str:
    on_time_relation = f"(SELECT * FROM {relation} WHERE {IS_ON_TIME})"
    return f"""
SELECT card_last_4, window_start, coalesce(seen.window_transaction_count, 0) AS on_time_count,
    seen.window_total_amount AS on_time_amount, whole.window_transaction_count,
    whole.window_total_amount,
    if(whole.amount_exceeded OR whole.velocity_exceeded, 'missed', 'withdrawn') AS correction
FROM {card_windows_sql(relation)} AS whole
LEFT JOIN {card_windows_sql(on_time_relation)} AS seen USING (card_last_4, window_start)
WHERE (whole.amount_exceeded OR whole.velocity_exceeded)
    <> coalesce(seen.amount_exceeded OR seen.velocity_exceeded, false)
"""


LATE_WINDOW_CORRECTIONS = _build_corrections_query("card_transactions")
DELAYED_WINDOW_CORRECTIONS = _build_corrections_query(
    "(FROM card_transactions UNION ALL FROM delayed_transactions)"
)
