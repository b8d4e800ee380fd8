"""Real-time fraud detection as stateless projections that work on both batch and streaming data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, lit

from swipewatch.functions.clock import transaction_time, to_utc_date
from swipewatch.functions.verdicts import flag_reason, fraud_flag, is_high_amount
from swipewatch.operators.evolution import as_v2, with_defaults
from swipewatch.operators.json_decoding import decode_json
from swipewatch.schema import ALERT_INPUT_FIELDS, MESSAGE_VERSIONS, VERDICT_FIELDS
from swipewatch.settings import AMOUNT_THRESHOLD

DETECTION_COLUMNS = ("is_fraud_detected", "fraud_detection_reason")
DEBUG_COLUMNS = ("transaction_id", "customer_id", "amount", *DETECTION_COLUMNS)


def with_times(transactions: DataFrame) -> DataFrame:
    """Add the processing time and date, and the event time as a timestamp."""
    now = current_timestamp()
    return transactions.withColumns(
        {
            "processed_at": now,
            "processing_date": to_utc_date(now),
            "transaction_time": transaction_time(),
        }
    )


def detect(
    transactions: DataFrame, threshold: float = AMOUNT_THRESHOLD, strict: bool = False
) -> DataFrame:
    """Add `is_fraud_detected` and `fraud_detection_reason`.

    A V1 message has no fraud label, so its flag is null unless the amount is high. `strict` first
    fills nulls in `VERDICT_FIELDS` with their schema defaults.
    """
    missing_fields = [
        name for name in VERDICT_FIELDS if name not in transactions.columns
    ]
    v2_df = with_defaults(
        as_v2(transactions, missing_fields), VERDICT_FIELDS if strict else ()
    )
    detection_cols = dict(
        zip(DETECTION_COLUMNS, (fraud_flag(threshold), flag_reason(threshold)))
    )
    return v2_df.withColumns(detection_cols).drop(*missing_fields)


def detect_records(
    records: DataFrame,
    threshold: float = AMOUNT_THRESHOLD,
    schema_version: str = "V2",
    strict: bool = False,
    alerts_only: bool = False,
) -> DataFrame:
    """Decode raw JSON records into data lake rows with timestamps and fraud flags.

    `alerts_only` decodes only the fields needed to build alerts.
    """
    if schema_version not in MESSAGE_VERSIONS:
        raise ValueError(
            f"the schema version must be one of {', '.join(MESSAGE_VERSIONS)}"
        )
    schema = MESSAGE_VERSIONS[schema_version]
    fields = [
        name for name in schema.names if name in ALERT_INPUT_FIELDS or not alerts_only
    ]
    detected = detect(
        with_times(decode_json(records, schema, fields)), threshold, strict
    )
    return detected.withColumn("consumer_version", lit(schema_version))


def compare_with_strict(
    transactions: DataFrame, threshold: float = AMOUNT_THRESHOLD
) -> DataFrame:
    """Add the results of `detect` in both default and strict mode for comparison."""
    return with_defaults(detect(transactions, threshold), VERDICT_FIELDS).withColumns(
        {
            "high_amount": is_high_amount(threshold),
            "strict_detected": fraud_flag(threshold),
            "strict_reason": flag_reason(threshold),
        }
    )


def debug_view(detected: DataFrame) -> DataFrame:
    """Select a compact view of each transaction's detection result for console output."""
    return detected.select(*DEBUG_COLUMNS)
