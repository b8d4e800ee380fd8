"""DuckDB SQL fragments shared by the `_sql` modules.

The SQL is an independent reference implementation: it imports nothing from the Spark code and
favors readability over performance.
"""

DECIMAL_AMOUNT = "CAST(CAST(amount AS VARCHAR) AS DECIMAL(28, 2))"
TOTAL_AMOUNT = f"CAST(sum({DECIMAL_AMOUNT}) AS DOUBLE)"

TRANSACTION_TIME = 'make_timestamp("timestamp" * 1000)'
EVENT_DATE = f"CAST({TRANSACTION_TIME} AS DATE)"
RECEIVED_AT = "make_timestamp(epoch_us(received_at))"
RECEIVED_DATE = f"CAST({RECEIVED_AT} AS DATE)"
DAY_PARTITION_COLUMNS = ", ".join(
    f'CAST({part}({TRANSACTION_TIME}) AS INTEGER) AS "{part}"'
    for part in ("year", "month", "day")
)

DELAY_MS = '(epoch_us(received_at) // 1000 - "timestamp")'
IS_ON_TIME = f"{DELAY_MS} BETWEEN 0 AND 599999"
ON_TIME_DELIVERIES = f"(SELECT * FROM card_transactions WHERE {IS_ON_TIME})"
IS_ALERT = "coalesce(is_fraud OR amount > 5000, false)"

_NUMBERS = "'BIGINT', 'UBIGINT', 'DOUBLE'"
# The JSON types accepted for each SQL type.
ACCEPTED_JSON_TYPES = {
    "VARCHAR": f"'VARCHAR', {_NUMBERS}",
    "DOUBLE": _NUMBERS,
    "BIGINT": "'BIGINT', 'UBIGINT'",
    "INTEGER": "'BIGINT', 'UBIGINT'",
    "BOOLEAN": "'BOOLEAN'",
    "MAP(VARCHAR, VARCHAR)": "'OBJECT'",
    "JSON": "'OBJECT'",
}
MESSAGE_FIELDS = {
    "transaction_id": "VARCHAR",
    "timestamp": "BIGINT",
    "amount": "DOUBLE",
    "currency": "VARCHAR",
    "merchant_id": "VARCHAR",
    "merchant_category": "VARCHAR",
    "customer_id": "VARCHAR",
    "card_type": "VARCHAR",
    "card_last_4": "VARCHAR",
    "location": "JSON",
    "location.country": "VARCHAR",
    "location.city": "VARCHAR",
    "location.latitude": "DOUBLE",
    "location.longitude": "DOUBLE",
    "transaction_type": "VARCHAR",
    "is_online": "BOOLEAN",
    "device_id": "VARCHAR",
    "ip_address": "VARCHAR",
    "risk_score": "DOUBLE",
    "customer_profile": "JSON",
    "customer_profile.age": "INTEGER",
    "customer_profile.account_age_days": "INTEGER",
    "customer_profile.average_transaction_amount": "DOUBLE",
    "customer_profile.transaction_count_24h": "INTEGER",
    "metadata": "MAP(VARCHAR, VARCHAR)",
    "is_fraud": "BOOLEAN",
    "fraud_reason": "VARCHAR",
}
METADATA_TEXT = """CASE WHEN metadata IS NOT NULL THEN coalesce(array_to_string(
    [entry.key || '=' || coalesce(entry.value, '') FOR entry IN list_sort(map_entries(metadata))],
    ';'), '') END"""


def json_field(path: str, sql_type: str) -> str:
    """Build SQL that extracts a field from the JSON object `body`, or null on a type mismatch."""
    return (
        f"CASE WHEN json_type(body, '$.{path}') IN ({ACCEPTED_JSON_TYPES[sql_type]})"
        + (
            f" THEN json_extract_string(body, '$.{path}') END"
            if sql_type == "VARCHAR"
            else f" THEN TRY_CAST(json_extract(body, '$.{path}') AS {sql_type}) END"
        )
    )


def decode_topic_sql(table: str, fields: dict[str, str]) -> str:
    """Build SQL that parses topic records into a JSON `body` and adds each field by its leaf name."""
    columns = ", ".join(
        f'{json_field(path, sql_type)} AS "{path.rpartition(".")[2]}"'
        for path, sql_type in fields.items()
    )
    return f"""(
    SELECT *, {columns}
    FROM (
        SELECT *, CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS body
        FROM (SELECT *, TRY_CAST(try(decode(record_value)) AS JSON) AS parsed FROM {table})
    ))"""


def with_detection_sql(relation: str, threshold: int = 5000) -> str:
    """Build SQL that adds `transaction_time` and the result of the live fraud detection rules."""
    return f"""(
    SELECT *, {TRANSACTION_TIME} AS transaction_time,
        is_fraud OR amount > {threshold} AS is_fraud_detected,
        CASE WHEN is_fraud AND amount > {threshold}
                THEN 'Producer: ' || fraud_reason || ' | Spark: High Amount'
             WHEN is_fraud THEN 'Producer: ' || fraud_reason || ' | '
             WHEN amount > {threshold} THEN 'Spark: High Amount'
             ELSE 'none' END AS fraud_detection_reason
    FROM {relation})"""


def explode_windows_sql(
    relation: str, key: str = "card_last_4", slide_ms: int = 60_000
) -> str:
    """Build SQL that explodes each row into its five windows, each starting at `start_ms`."""
    pane_start_ms = (
        f'"timestamp" - (("timestamp" % {slide_ms}) + {slide_ms}) % {slide_ms}'
    )
    return f"""(
    SELECT *, {pane_start_ms} - {slide_ms} * unnest(range(5)) AS start_ms
    FROM {relation} WHERE {key} IS NOT NULL AND "timestamp" IS NOT NULL)"""


def card_windows_sql(relation: str) -> str:
    """Build SQL that computes the metrics and rule flags of each card's five-minute windows."""
    return f"""(
    SELECT card_last_4, start_ms,
        make_timestamp(start_ms * 1000) AS window_start,
        make_timestamp((start_ms + 300000) * 1000) AS window_end,
        count(*) AS window_transaction_count,
        sum({DECIMAL_AMOUNT}) AS exact_total,
        {TOTAL_AMOUNT} AS window_total_amount,
        {TOTAL_AMOUNT} / nullif(count(amount), 0) AS window_avg_amount,
        max(amount) AS window_max_amount,
        coalesce(exact_total > 5000, false) AS amount_exceeded,
        count(*) >= 5 AS velocity_exceeded
    FROM {explode_windows_sql(relation)} GROUP BY card_last_4, start_ms)"""


def join_flagged_windows_sql(relation: str) -> str:
    """Build SQL that joins each row to the metrics of every flagged window containing it."""
    return f"""(
    SELECT * FROM {explode_windows_sql(relation)} JOIN {card_windows_sql(relation)} USING (card_last_4, start_ms)
    WHERE amount_exceeded OR velocity_exceeded)"""


def previous_count_sql(
    horizon: int, time_expr: str = '"timestamp"', tiebreaker: str = "record_id"
) -> str:
    """Build SQL that counts the customer's preceding rows less than `horizon` older than each row."""
    return f"""CASE WHEN customer_id IS NULL OR {time_expr} IS NULL THEN 0 ELSE
        count(*) OVER (PARTITION BY customer_id ORDER BY {time_expr}
                       RANGE BETWEEN {horizon - 1} PRECEDING AND 1 PRECEDING)
        + row_number() OVER (PARTITION BY customer_id, {time_expr} ORDER BY {tiebreaker}) - 1 END"""


def with_trailing_features_sql(relation: str) -> str:
    """Build SQL that adds the card's trailing five-minute count, total and mean to each row."""
    has_key_and_time = 'card_last_4 IS NOT NULL AND "timestamp" IS NOT NULL'
    return f"""(
    SELECT *,
        if({has_key_and_time}, count(*) OVER recent, NULL) AS window_transaction_count,
        if({has_key_and_time}, CAST(sum({DECIMAL_AMOUNT}) OVER recent AS DOUBLE), NULL) AS window_total_amount,
        window_total_amount / nullif(count(amount) OVER recent, 0) AS window_avg_amount
    FROM {relation}
    WINDOW recent AS (PARTITION BY card_last_4 ORDER BY "timestamp"
                      RANGE BETWEEN 299999 PRECEDING AND CURRENT ROW))"""


def count_if(condition: str) -> str:
    return f"count(*) FILTER (WHERE {condition})"


MESSAGES = decode_topic_sql("topic_records", MESSAGE_FIELDS)
DETECTED_MESSAGES = with_detection_sql(MESSAGES)
