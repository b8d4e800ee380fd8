"""DuckDB reference queries for the jobs in `messages`."""

from swipewatch.plans.common_sql import (
    MESSAGE_FIELDS,
    MESSAGES,
    METADATA_TEXT,
    RECEIVED_AT,
    RECEIVED_DATE,
    count_if,
    json_field,
)

# Allowed symbols for the three enum fields.
_ENUM_SYMBOLS = {
    "merchant_category": "'RETAIL', 'RESTAURANT', 'TRAVEL', 'ENTERTAINMENT', 'GROCERIES', "
    "'HEALTH', 'UTILITIES', 'ONLINE', 'OTHER'",
    "card_type": "'CREDIT', 'DEBIT', 'PREPAID'",
    "transaction_type": "'PURCHASE', 'WITHDRAWAL', 'TRANSFER', 'REFUND', 'PAYMENT'",
}
_REQUIRED_FIELDS = (
    "transaction_id timestamp amount merchant_id merchant_category customer_id card_type "
    "card_last_4 location location.country location.city transaction_type customer_profile "
    "customer_profile.account_age_days customer_profile.average_transaction_amount"
).split()
_FIELDS_WITH_DEFAULTS = [
    "currency",
    "is_online",
    "customer_profile.transaction_count_24h",
    "metadata",
]

PARSE_MESSAGES = f"""
SELECT partition_id, record_offset, transaction_id, "timestamp", amount, currency, merchant_id,
    merchant_category, customer_id, card_type, card_last_4, country, city, latitude, longitude,
    transaction_type, is_online, device_id, ip_address, risk_score, age, account_age_days,
    average_transaction_amount, transaction_count_24h, {METADATA_TEXT} AS metadata_text,
    is_fraud, fraud_reason
FROM {MESSAGES}
"""

_HAS_TYPE_MISMATCH = " OR ".join(
    f"(json_type(body, '$.{path}') <> 'NULL' AND {json_field(path, sql_type)} IS NULL)"
    for path, sql_type in MESSAGE_FIELDS.items()
    if sql_type != "VARCHAR"
)
_HAS_MISSING_FIELD = " OR ".join(
    f"coalesce(json_type(body, '$.{path}'), 'NULL') = 'NULL'"
    for path in _REQUIRED_FIELDS
)
_HAS_UNKNOWN_SYMBOL = " OR ".join(
    f"coalesce({field} NOT IN ({symbols}), true)"
    for field, symbols in _ENUM_SYMBOLS.items()
)

QUARANTINE_MESSAGES = f"""
SELECT partition_id, record_offset, coalesce(octet_length(record_value), 0) AS value_bytes,
    CASE WHEN value_bytes = 0 THEN 'empty'
         WHEN body IS NULL THEN 'malformed'
         WHEN {_HAS_TYPE_MISMATCH} THEN 'wrong_type'
         WHEN {_HAS_MISSING_FIELD} THEN 'missing_required'
         WHEN {_HAS_UNKNOWN_SYMBOL} THEN 'unknown_symbol'
         ELSE 'valid' END AS status
FROM {MESSAGES}
"""

FILL_DECLARED_DEFAULTS = f"""
SELECT partition_id, record_offset, transaction_id, coalesce(currency, 'USD') AS currency,
    coalesce(is_online, false) AS is_online,
    if(customer_profile IS NULL, NULL, coalesce(transaction_count_24h, 0)) AS transaction_count_24h,
    CAST(coalesce(cardinality(metadata), 0) AS INTEGER) AS metadata_entries,
    coalesce(is_fraud, false) AS is_fraud, coalesce(fraud_reason, 'none') AS fraud_reason,
    CAST(len(list_filter([
        message.currency IS NULL,
        message.is_online IS NULL,
        customer_profile IS NOT NULL AND message.transaction_count_24h IS NULL,
        metadata IS NULL,
        message.is_fraud IS NULL,
        message.fraud_reason IS NULL
    ], lambda filled: filled)) AS INTEGER) AS defaults_used
FROM {MESSAGES} AS message WHERE body IS NOT NULL
"""

SCHEMA_VERSION_COUNTS = f"""
SELECT *, messages / sum(messages) OVER (PARTITION BY received_date) AS share
FROM (
    SELECT {RECEIVED_DATE} AS received_date,
        CASE WHEN body IS NULL THEN 'unreadable'
             WHEN json_type(body, '$.is_fraud') <> 'NULL' THEN 'V2'
             ELSE 'V1' END AS schema_version,
        count(*) AS messages
    FROM {MESSAGES} GROUP BY ALL
)
"""

SCHEMA_DRIFT_REPORT = f"""
SELECT key AS field_name,
    CASE WHEN type = 'VARCHAR' THEN 'string'
         WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
         ELSE lower(type) END AS json_type,
    count(*) AS messages, min({RECEIVED_AT}) AS first_received, max({RECEIVED_AT}) AS last_received,
    key IN ({", ".join(f"'{path}'" for path in MESSAGE_FIELDS if "." not in path)}) AS declared
FROM (
    SELECT received_at, key, arg_max(type, place) AS type
    FROM (
        SELECT partition_id, record_offset, received_at, unnest(json_keys(body)) AS key,
            unnest(json_type(body, '$.*')) AS type, generate_subscripts(json_keys(body), 1) AS place
        FROM {MESSAGES}
    )
    GROUP BY partition_id, record_offset, received_at, key
)
GROUP BY ALL
"""

ENUM_CONFORMANCE = " UNION ALL ".join(f"""
SELECT '{field}' AS field_name, {field} AS bad_value, count(*) AS violations,
    min({RECEIVED_AT}) AS first_received, max({RECEIVED_AT}) AS last_received
FROM card_transactions WHERE {field} NOT IN ({symbols}) GROUP BY {field}
""" for field, symbols in _ENUM_SYMBOLS.items())

REQUIRED_FIELD_REPORT = " UNION ALL ".join(f"""
SELECT '{path}' AS field_name, {count_if(f"archived.{path} IS NULL")} AS null_rows,
    count(*) AS total_rows, null_rows / greatest(total_rows, 1) AS null_share
FROM card_transactions AS archived
""" for path in _REQUIRED_FIELDS + _FIELDS_WITH_DEFAULTS)

# Expected output of `publish_transactions`, excluding JSON formatting and partition assignment.
PUBLISHED_KEYS = """
SELECT record_id, customer_id AS message_key, if(is_fraud IS NULL, 'V1', 'V2') AS schema_version,
    row_number() OVER (PARTITION BY customer_id ORDER BY received_at, record_id) AS key_position
FROM card_transactions WHERE customer_id IS NOT NULL
"""
