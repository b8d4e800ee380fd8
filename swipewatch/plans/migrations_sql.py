"""DuckDB reference queries for the jobs in `migrations`."""

from swipewatch.plans.common_sql import MESSAGE_FIELDS, METADATA_TEXT

MIGRATE_V1_TO_V2 = f"""
SELECT origin, transaction_id, "timestamp", customer_id, amount, location.country AS country,
    risk_score, coalesce(is_fraud, false) AS is_fraud,
    coalesce(fraud_reason, 'none') AS fraud_reason
FROM (
    SELECT 'archive' AS origin, * FROM card_transactions
    UNION ALL BY NAME
    SELECT 'legacy' AS origin, *
    FROM legacy_transactions ANTI JOIN card_transactions USING (transaction_id)
) AS taken
WHERE {" OR ".join(f"taken.{path} IS NOT NULL" for path in MESSAGE_FIELDS if "." not in path)}
"""

ROLLBACK_V2_TO_V1 = f"""
SELECT transaction_id, "timestamp", amount, currency, merchant_id, merchant_category, customer_id,
    card_type, card_last_4, location.*, transaction_type, is_online, device_id, ip_address,
    risk_score, customer_profile.*, {METADATA_TEXT} AS metadata_text
FROM card_transactions
"""
