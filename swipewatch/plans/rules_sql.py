"""DuckDB reference queries for the jobs in `rules`."""

from swipewatch.plans.common_sql import (
    DECIMAL_AMOUNT,
    TOTAL_AMOUNT,
    count_if,
    with_detection_sql,
    previous_count_sql,
    join_flagged_windows_sql,
    explode_windows_sql,
)
from swipewatch.plans.customers_sql import AMOUNT_ANOMALIES, SUSPICIOUS_LOCATION_JUMPS

_WITH_DEFAULTS = """(
    SELECT * REPLACE (
        coalesce(is_fraud, false) AS is_fraud, coalesce(fraud_reason, 'none') AS fraud_reason)
    FROM card_transactions)"""
_WITH_RULE_REASON = f"""(
    SELECT *, CASE WHEN by_velocity THEN 'velocity_check_failed'
                   WHEN by_amount THEN 'unusual_amount' ELSE 'none' END AS rule_reason
    FROM (
        SELECT *, coalesce(amount > 5000, false) AS by_amount,
            {previous_count_sql(60_000)} >= 5 AS by_velocity
        FROM card_transactions
    ))"""

DETECT_ARCHIVE = f"""
SELECT record_id, plain.transaction_id, plain.amount > 5000 AS high_amount,
    plain.is_fraud_detected, plain.fraud_detection_reason,
    filled.is_fraud_detected AS strict_detected, filled.fraud_detection_reason AS strict_reason
FROM {with_detection_sql("card_transactions")} AS plain
JOIN {with_detection_sql(_WITH_DEFAULTS)} AS filled USING (record_id)
"""

# The parts of `rule_scoring` and `sampled_rule_flags` that do not depend on random sampling.
RULE_LABELS = f"""
SELECT record_id, rule_reason <> 'none' AS is_fraud, rule_reason AS fraud_reason,
    CAST(CASE WHEN by_amount THEN 0.85 WHEN by_velocity THEN 0.80 ELSE 0 END AS DOUBLE) AS risk_low,
    CAST(CASE WHEN by_amount THEN 0.99 WHEN by_velocity THEN 0.95 ELSE 0.30 END AS DOUBLE)
        AS risk_high
FROM {_WITH_RULE_REASON}
"""
SAMPLING_ELIGIBILITY = (
    f"SELECT record_id, rule_reason = 'none' AS eligible FROM {_WITH_RULE_REASON}"
)

FOUR_RULE_LABELS = f"""
SELECT record_id, sender_fraud, reason <> 'none' AS is_fraud, reason AS fraud_reason
FROM (
    SELECT record_id, is_fraud AS sender_fraud,
        CASE WHEN rule_reason <> 'none' THEN rule_reason
             WHEN record_id IN (SELECT record_id FROM ({SUSPICIOUS_LOCATION_JUMPS}))
                THEN 'suspicious_location'
             WHEN record_id IN (SELECT record_id FROM ({AMOUNT_ANOMALIES})) THEN 'anomaly_detected'
             ELSE 'none' END AS reason
    FROM {_WITH_RULE_REASON}
)
"""

SENDER_LABEL_AUDIT = f"""
SELECT is_fraud AS sender_fraud, fraud_reason AS sender_reason, rule_reason, count(*) AS row_count,
    count(DISTINCT customer_id) AS customers, is_fraud = (rule_reason <> 'none') AS verdicts_agree
FROM {_WITH_RULE_REASON} WHERE is_fraud IS NOT NULL GROUP BY ALL
"""

RULE_OVERLAP = f"""
SELECT coalesce(is_fraud, false) AS by_sender, by_amount, by_velocity,
    coalesce(over_total, false) AS by_window_amount, coalesce(over_count, false) AS by_window_count,
    count(*) AS row_count, {TOTAL_AMOUNT} AS total_amount
FROM {_WITH_RULE_REASON} LEFT JOIN (
    SELECT record_id, bool_or(amount_exceeded) AS over_total,
        bool_or(velocity_exceeded) AS over_count
    FROM {join_flagged_windows_sql("card_transactions")} GROUP BY record_id
) USING (record_id)
GROUP BY ALL
"""

THRESHOLD_BACKTEST = " UNION ALL ".join(f"""
SELECT {threshold} AS threshold, {count_if(f"amount > {threshold}")} AS over_threshold,
    {count_if(f"amount > {threshold} OR is_fraud")} AS alerts,
    {count_if(f"amount > {threshold} AND is_fraud")} AS true_positives,
    {count_if(f"amount > {threshold} AND NOT is_fraud")} AS false_positives,
    true_positives / nullif(true_positives + false_positives, 0) AS rule_precision,
    true_positives / nullif({count_if("is_fraud")}, 0) AS rule_recall
FROM card_transactions
""" for threshold in (1000, 2000, 5000, 10000))

WINDOW_SETTING_BACKTEST = " UNION ALL ".join(
    f"""
SELECT '{key}' AS key_field, {minutes} AS window_minutes, {threshold} AS threshold,
    count(DISTINCT ({key}, start_ms)) AS flagged_windows, count(DISTINCT {key}) AS flagged_keys,
    count(DISTINCT record_id) AS flagged_rows,
    count(DISTINCT record_id) FILTER (WHERE is_fraud) AS flagged_frauds
FROM (
    SELECT * FROM {explode_windows_sql("card_transactions", key, slide_ms)}
    WINDOW own AS (PARTITION BY {key}, start_ms)
    QUALIFY count(*) OVER own >= 5 OR sum({DECIMAL_AMOUNT}) OVER own > {threshold}
)
"""
    for key in ("card_last_4", "customer_id")
    for minutes, slide_ms in ((5, 60_000), (10, 120_000))
    for threshold in (5000, 10000)
)

RISK_SCORE_ROC = f"""
SELECT cutoff, CAST(sum(frauds) OVER above AS BIGINT) AS true_positives,
    CAST(sum(clean) OVER above AS BIGINT) AS false_positives,
    true_positives / nullif(sum(frauds) OVER (), 0) AS true_positive_rate,
    false_positives / nullif(sum(clean) OVER (), 0) AS false_positive_rate,
    true_positives / (true_positives + false_positives) AS cutoff_precision
FROM (
    SELECT risk_score AS cutoff, {count_if("is_fraud")} AS frauds,
        {count_if("NOT is_fraud")} AS clean
    FROM card_transactions WHERE is_fraud IS NOT NULL AND risk_score BETWEEN 0 AND 1
    GROUP BY risk_score
)
WINDOW above AS (ORDER BY cutoff DESC)
"""
