"""Batch commands that operate on an existing lake, topic or alert output."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from swipewatch import storage
from swipewatch.cli.addresses import resolve_document_sink, read_messages, resolve_topic
from swipewatch.operators.alerts import (
    count_documents,
    decode_alert_messages,
    get_earliest_transaction_alerts,
)
from swipewatch.operators.publishing import to_topic_records
from swipewatch.schema import ALERT_DOCUMENT, DELIVERY, LONG, build_schema
from swipewatch.settings import AMOUNT_THRESHOLD
from swipewatch.sinks.corrections import merge_records, reprocess_records
from swipewatch.sinks.lake import DAY_PARTITION_SCHEMA, TARGET_FILE_BYTES, Lake
from swipewatch.sinks.outlets import FolderSink


def inventory(spark: SparkSession, lake: str) -> DataFrame:
    """List a lake's daily partitions with their row counts, file counts and sizes in bytes."""
    return Lake(spark, lake).inventory()


def scan(spark: SparkSession, lake: str, first_day: date, last_day: date) -> DataFrame:
    """Read a range of event dates from a lake."""
    return Lake(spark, lake).read_days(first_day, last_day)


def compact(
    spark: SparkSession,
    lake: str,
    target_file_bytes: int = TARGET_FILE_BYTES,
    before: date | None = None,
) -> DataFrame:
    """Compact a lake's small files and list the rewritten daily partitions."""
    compacted_partitions = Lake(spark, lake).compact(target_file_bytes, before)
    return storage.create_literal_df(spark, compacted_partitions, DAY_PARTITION_SCHEMA)


def compact_folder(
    spark: SparkSession, folder: str, file_format: str = "parquet"
) -> DataFrame:
    """Compact a streaming job's output directory and report the number of batches merged.

    Use the `text` format for alert messages. Do not compact a directory that another stream reads
    as its topic.
    """
    batches_merged = FolderSink(folder, file_format).compact(spark)
    return storage.create_literal_df(
        spark, [(batches_merged,)], build_schema(batches_merged=LONG)
    )


def reprocess(
    spark: SparkSession,
    topic: str,
    lake: str,
    alerts: str,
    threshold: float = AMOUNT_THRESHOLD,
) -> DataFrame:
    """Reprocess an entire topic, replace its lake rows, and rebuild alerts for affected dates."""
    return reprocess_records(
        Lake(spark, lake), resolve_topic(topic).read(spark), alerts, threshold
    )


def merge(spark: SparkSession, topic: str, lake: str, without_id: str) -> None:
    """Upsert a topic into a lake that holds one row per transaction."""
    merge_records(Lake(spark, lake), resolve_topic(topic).read(spark), without_id)


def publish(spark: SparkSession, archive: str, topic: str, partitions: int = 3) -> None:
    """Publish archived transactions to a topic as JSON keyed by customer."""
    deliveries_df = spark.read.schema(DELIVERY).parquet(archive)
    resolve_topic(topic).publish(to_topic_records(deliveries_df, partitions))


def count_alerts(spark: SparkSession, documents: str) -> DataFrame:
    """Count the total and duplicate alert documents written by a streaming job."""
    return count_documents(resolve_document_sink(documents).read(spark, ALERT_DOCUMENT))


def sample_alerts(spark: SparkSession, documents: str, how_many: int = 5) -> DataFrame:
    """Show a streaming job's alert documents for the earliest transactions."""
    return get_earliest_transaction_alerts(
        resolve_document_sink(documents).read(spark, ALERT_DOCUMENT), how_many
    )


def replay_alerts(spark: SparkSession, messages: str) -> DataFrame:
    """Read a streaming job's alert topic from the beginning and decode it into typed alerts."""
    return decode_alert_messages(read_messages(spark, messages))
