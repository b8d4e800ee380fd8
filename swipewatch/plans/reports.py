"""Fraud statistics for analysts."""

from pyspark.sql import DataFrame, SparkSession

from swipewatch.operators import statistics
from swipewatch.operators.dedup import deduplicate_deliveries
from swipewatch.plans.common import resolve_output_dir
from swipewatch.sinks.swap import replace_table
from swipewatch.sources.tables import read_archive, read_topic


def dedup_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate deliveries by transaction ID and flag duplicates with conflicting amounts."""
    output_columns = (
        "record_id",
        "transaction_id",
        "timestamp",
        "customer_id",
        "amount",
    )
    deliveries = read_archive(spark, data_dir).select(*output_columns, "received_at")
    return deduplicate_deliveries(deliveries).drop("received_at")


def fraud_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute message and fraud counts, and the fraud rate among V2 messages."""
    return statistics.overall_fraud_rate(read_archive(spark, data_dir))


def running_stats(spark: SparkSession, data_dir: str, every: int = 10) -> DataFrame:
    """Return cumulative message and fraud counts at intervals of `every` deliveries."""
    return statistics.cumulative_counts(read_archive(spark, data_dir), every)


def fraud_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sender-labelled fraud by reason."""
    return statistics.reason_breakdown(read_archive(spark, data_dir))


def daily_fraud_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a fraud report by day and merchant category from the combined archive and topic."""
    report = statistics.daily_report(
        read_archive(spark, data_dir), read_topic(spark, data_dir)
    )
    return replace_table(
        report, f"{resolve_output_dir(spark, output_dir)}/daily_report"
    )


def top_alerted_merchants(
    spark: SparkSession, data_dir: str, how_many: int = 10
) -> DataFrame:
    """Return the top merchants by alert count in each merchant category."""
    return statistics.most_alerted_merchants(read_archive(spark, data_dir), how_many)
