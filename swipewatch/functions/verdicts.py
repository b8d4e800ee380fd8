"""Real-time fraud rules: trust the producer's fraud label and flag high amounts."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, greatest, lit, when

from swipewatch.settings import AMOUNT_THRESHOLD

# Downstream consumers of the data lake and the alerts match on these reason strings.
NO_REASON = "none"
UNUSUAL_AMOUNT = "unusual_amount"
VELOCITY_FAILED = "velocity_check_failed"
SUSPICIOUS_LOCATION = "suspicious_location"
ANOMALY_DETECTED = "anomaly_detected"
WINDOW_AMOUNT = "window_amount_exceeded"
WINDOW_VELOCITY = "window_velocity_exceeded"
SENDER_PREFIX = "Producer: "
HIGH_AMOUNT = "Spark: High Amount"
REASON_SEPARATOR = " | "


def holds(condition: Column) -> Column:
    """Evaluate a nullable condition, treating null as false."""
    return condition.eqNullSafe(True)


def is_high_amount(threshold: float = AMOUNT_THRESHOLD) -> Column:
    return col("amount") > threshold


def fraud_flag(threshold: float = AMOUNT_THRESHOLD) -> Column:
    """Return true if either rule fires; null if neither does and the label or amount is null."""
    return col("is_fraud") | is_high_amount(threshold)


def is_alert(threshold: float = AMOUNT_THRESHOLD) -> Column:
    return holds(fraud_flag(threshold))


def flag_reason(threshold: float = AMOUNT_THRESHOLD) -> Column:
    """Describe which rules fired, or return null if the producer flags fraud without a reason."""
    producer_flag = col("is_fraud")
    amount_flag = is_high_amount(threshold)
    producer_reason = concat(lit(SENDER_PREFIX), "fraud_reason", lit(REASON_SEPARATOR))
    return (
        when(producer_flag & amount_flag, concat(producer_reason, lit(HIGH_AMOUNT)))
        .when(producer_flag, producer_reason)
        .when(amount_flag, HIGH_AMOUNT)
        .otherwise(NO_REASON)
    )


def rule_reason(
    velocity_exceeded: Column, threshold: float = AMOUNT_THRESHOLD
) -> Column:
    """Return the reason code from the amount and velocity rules; velocity takes precedence."""
    return (
        when(velocity_exceeded, VELOCITY_FAILED)
        .when(is_high_amount(threshold), UNUSUAL_AMOUNT)
        .otherwise(NO_REASON)
    )


def fraud_rate_percent(fraud_count: Column, v2_message_count: Column) -> Column:
    """Return frauds as a percentage of messages that can carry a label, or 0 if there are none."""
    return fraud_count * 100.0 / greatest(v2_message_count, lit(1))
