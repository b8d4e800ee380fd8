"""Jobs that build alerts from the archive and inspect the alert store and the alert topic."""

from pyspark.sql import DataFrame, SparkSession

from swipewatch.operators import alerts
from swipewatch.operators.detection import detect_records
from swipewatch.plans.common import resolve_output_dir
from swipewatch.schema import (
    ALERT_DOCUMENT,
    ALERT_MESSAGE,
    POSITION_COLUMNS,
    WINDOW_METRICS,
)
from swipewatch.settings import AMOUNT_THRESHOLD
from swipewatch.sinks.swap import replace_table
from swipewatch.sources.tables import read_archive, read_table, read_topic


def topic_alerts(
    spark: SparkSession, data_dir: str, threshold: float = AMOUNT_THRESHOLD
) -> DataFrame:
    """Return the alert documents the live job would produce from the topic, without writing them."""
    detected_df = detect_records(
        read_topic(spark, data_dir), threshold, alerts_only=True
    )
    documents_df = alerts.alert_documents(detected_df, keep=POSITION_COLUMNS)
    return documents_df.select(*POSITION_COLUMNS, *ALERT_DOCUMENT.names).drop(
        "processed_at"
    )


def alert_documents_enriched(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the archive's alerts, enriched with each card's trailing five-minute total and count."""
    documents_df = alerts.build_enriched_documents(read_archive(spark, data_dir))
    stored_df = replace_table(
        documents_df, f"{resolve_output_dir(spark, output_dir)}/documents"
    )
    output_columns = ("record_id", *ALERT_DOCUMENT.names, *WINDOW_METRICS.names)
    return stored_df.select(*output_columns).drop("processed_at")


def alert_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored alert documents and how many of them are duplicates."""
    return alerts.count_documents(read_table(spark, data_dir, "alert_store"))


def alert_sample(spark: SparkSession, data_dir: str, how_many: int = 5) -> DataFrame:
    """Return the earliest documents written to the alert store."""
    earliest_df = alerts.get_earliest_documents(
        read_table(spark, data_dir, "alert_store"), how_many
    )
    return earliest_df.select("document_id", "sample_rank", *ALERT_DOCUMENT.names)


def alert_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the alert topic from the start as typed alerts, in offset order per partition."""
    replayed_df = alerts.replay(read_table(spark, data_dir, "alert_feed"))
    return replayed_df.select(
        *POSITION_COLUMNS, "replay_position", *ALERT_MESSAGE.names
    )


def alert_sink_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the alert store and topic to find missing alerts, duplicates and amount mismatches."""
    store_df, feed_df = (
        read_table(spark, data_dir, name) for name in ("alert_store", "alert_feed")
    )
    return alerts.reconcile(store_df, feed_df)


def stale_alerts(
    spark: SparkSession, data_dir: str, threshold: float = AMOUNT_THRESHOLD
) -> DataFrame:
    """Find stored alerts to retract, amend, review or recompute after the topic's corrections."""
    store_df = read_table(spark, data_dir, "alert_store")
    return alerts.find_stale_alerts(store_df, read_topic(spark, data_dir), threshold)
