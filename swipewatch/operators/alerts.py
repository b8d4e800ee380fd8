"""Build alert documents and JSON messages, and audit stored alerts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    equal_null,
    greatest,
    isnotnull,
    isnull,
    row_number,
    struct,
    to_json,
    when,
)

from swipewatch.functions.clock import parse_iso_timestamp
from swipewatch.functions.verdicts import fraud_flag, is_alert
from swipewatch.operators.dedup import drop_null_transaction_ids
from swipewatch.operators.detection import detect, with_times
from swipewatch.operators.json_decoding import decode_json
from swipewatch.operators.running import with_position
from swipewatch.operators.trailing import with_trailing_features
from swipewatch.schema import ALERT_DOCUMENT, ALERT_MESSAGE, TOPIC_ORDER, WINDOW_METRICS
from swipewatch.settings import AMOUNT_THRESHOLD, WindowRule

# Write order of the documents in the alert store.
STORE_ORDER = ("processed_at", "document_id")

# Alert fields whose source column in the transaction has a different name.
_ALERT_SOURCE_COLUMNS = {
    "country": "location.country",
    "city": "location.city",
    "is_fraud": "is_fraud_detected",
    "fraud_reason": "fraud_detection_reason",
}
_MESSAGE_FORMAT = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
    "timeZone": "UTC",
    "ignoreNullFields": "true",
}


def _alert_fields(names: Sequence[str]) -> list[Column]:
    return [col(_ALERT_SOURCE_COLUMNS.get(name, name)).alias(name) for name in names]


def alert_documents(detected: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return a flat 13-field document per flagged transaction, plus the columns in `keep`."""
    return detected.filter("is_fraud_detected").select(
        *_alert_fields(ALERT_DOCUMENT.names), *keep
    )


def alert_messages(detected: DataFrame) -> DataFrame:
    """Serialize each flagged transaction to a 9-field JSON `value`, omitting null fields."""
    message = to_json(struct(*_alert_fields(ALERT_MESSAGE.names)), _MESSAGE_FORMAT)
    return detected.filter("is_fraud_detected").select(message.alias("value"))


def build_enriched_documents(
    transactions: DataFrame,
    threshold: float = AMOUNT_THRESHOLD,
    lookback_ms: int = WindowRule.length_ms,
) -> DataFrame:
    """Build alert documents enriched with the card's trailing-window total and count."""
    window_input = transactions.select(
        "record_id", "card_last_4", "timestamp", "amount", "is_fraud"
    )
    window_metrics = with_trailing_features(window_input, lookback_ms).filter(
        is_alert(threshold)
    )
    alerts = transactions.filter(fraud_flag(threshold)).join(
        window_metrics.select("record_id", *WINDOW_METRICS.names), "record_id"
    )
    return alert_documents(
        detect(with_times(alerts), threshold), keep=[*WINDOW_METRICS.names, "record_id"]
    )


def decode_alert_messages(records: DataFrame) -> DataFrame:
    """Deserialize alert topic records into typed alerts."""
    decoded = decode_json(records, ALERT_MESSAGE)
    return decoded.withColumn(
        "transaction_time", parse_iso_timestamp(col("transaction_time"))
    )


def replay(feed_df: DataFrame) -> DataFrame:
    """Decode the whole alert topic, numbering the alerts in each partition by `replay_position`."""
    numbered_df = with_position(
        feed_df, ["partition_id"], ["record_offset"], "replay_position"
    )
    return decode_alert_messages(numbered_df)


def count_documents(store_df: DataFrame) -> DataFrame:
    """Return one row counting documents, distinct transactions, null ids and duplicates."""
    counts = store_df.agg(
        count("*").alias("documents"),
        count_distinct("transaction_id").alias("alerted_transactions"),
        count_if(isnull("transaction_id")).alias("without_id"),
    )
    duplicate_count = col("documents") - col("alerted_transactions") - col("without_id")
    return counts.withColumn("repeats", duplicate_count)


def get_earliest_documents(store_df: DataFrame, limit: int = 5) -> DataFrame:
    """Return the first `limit` documents in write order, with their `sample_rank`."""
    earliest = store_df.orderBy(*STORE_ORDER).limit(limit)
    return earliest.withColumn(
        "sample_rank", row_number().over(Window.orderBy(*STORE_ORDER))
    )


def get_earliest_transaction_alerts(documents: DataFrame, limit: int = 5) -> DataFrame:
    """Return the alert documents for the earliest transactions. `document_id` is not required."""
    sort_cols = (
        "transaction_time",
        "transaction_id",
        "customer_id",
        "amount",
        "fraud_reason",
    )
    return documents.orderBy(*map(asc_nulls_last, sort_cols)).limit(limit)


def reconcile(store_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Compare each transaction's record count and latest amount across the two alert sinks.

    Both sinks go through one aggregation, so there is a single shuffle and no join.
    """
    messages = decode_json(feed_df, ALERT_MESSAGE, ["transaction_id", "amount"])
    store_alerts = store_df.select(
        "transaction_id", struct(*STORE_ORDER, "amount").alias("stored")
    )
    feed_alerts = messages.select(
        "transaction_id", struct(*TOPIC_ORDER, "amount").alias("fed")
    )
    store_count = col("store_copies")
    feed_count = col("feed_copies")
    status = (
        when(feed_count == 0, "store_only")
        .when(store_count == 0, "feed_only")
        .when(~equal_null("store_amount", "feed_amount"), "amount_differs")
        .when(greatest(store_count, feed_count) > 1, "repeated")
        .otherwise("matched")
    )
    return (
        drop_null_transaction_ids(
            store_alerts.unionByName(feed_alerts, allowMissingColumns=True)
        )
        .groupBy("transaction_id")
        .agg(
            count("stored").alias("store_copies"),
            count("fed").alias("feed_copies"),
            F.max("stored")["amount"].alias("store_amount"),
            F.max("fed")["amount"].alias("feed_amount"),
        )
        .withColumn("status", status)
    )


def find_stale_alerts(
    store_df: DataFrame, records: DataFrame, threshold: float = AMOUNT_THRESHOLD
) -> DataFrame:
    """Return stored alerts that no longer agree with their transaction's latest JSON record.

    For row-level alerts, `action` is `retract` if that record is not flagged, `review` if a missing
    fraud label or amount makes it inconclusive, and `amend` if it is flagged with a different
    amount. Window alerts do not depend on the row's flag, so their `action` is `recompute` if the
    amount changed.
    """
    decoded = decode_json(records, fields=["transaction_id", "amount", "is_fraud"])
    is_window_alert = isnotnull(coalesce(*WINDOW_METRICS.names)).alias("by_window")
    latest_alert = F.max(struct(*STORE_ORDER, "amount", is_window_alert))
    latest_record = F.max(
        struct(*TOPIC_ORDER, "amount", fraud_flag(threshold).alias("flag"))
    )
    store_alerts = (
        drop_null_transaction_ids(store_df)
        .groupBy("transaction_id")
        .agg(latest_alert.alias("stored"))
    )
    current_records = (
        drop_null_transaction_ids(decoded)
        .groupBy("transaction_id")
        .agg(latest_record.alias("current"))
    )
    amount_changed = ~equal_null("stored.amount", "current.amount")
    action = (
        when(col("stored.by_window"), when(amount_changed, "recompute"))
        .when(isnull("current.flag"), "review")
        .when(~col("current.flag"), "retract")
        .when(amount_changed, "amend")
    )
    return (
        store_alerts.join(current_records, "transaction_id")
        .select(
            "transaction_id",
            col("stored.amount").alias("stored_amount"),
            col("current.amount").alias("current_amount"),
            action.alias("action"),
        )
        .filter(isnotnull("action"))
    )
