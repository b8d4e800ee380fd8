"""Jobs that compute five-minute windows over each card's archived transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from swipewatch.operators import windows
from swipewatch.operators.trailing import with_trailing_features
from swipewatch.schema import WINDOW_METRICS
from swipewatch.settings import WindowRule
from swipewatch.sources.tables import read_archive, read_table


def sliding_card_windows(
    spark: SparkSession, data_dir: str, window: WindowRule = WindowRule()
) -> DataFrame:
    """Compute each card's count and total, mean and max amount in windows with a one-minute slide."""
    metrics_df = windows.sliding_windows(read_archive(spark, data_dir), window)
    return metrics_df.drop("amount_exceeded", "velocity_exceeded")


def window_amount_alerts(
    spark: SparkSession, data_dir: str, window: WindowRule = WindowRule()
) -> DataFrame:
    """Find cards whose window total exceeds the threshold, even if each transaction is small."""
    return windows.amount_alerts(
        windows.sliding_windows(read_archive(spark, data_dir), window)
    )


def window_velocity_alerts(
    spark: SparkSession, data_dir: str, window: WindowRule = WindowRule()
) -> DataFrame:
    """Find cards with five or more transactions within a window."""
    return windows.velocity_alerts(
        windows.sliding_windows(read_archive(spark, data_dir), window)
    )


def transactions_in_flagged_windows(
    spark: SparkSession, data_dir: str, window: WindowRule = WindowRule()
) -> DataFrame:
    """List the transactions in each flagged window as evidence for its alert."""
    return windows.match_flagged_windows(read_archive(spark, data_dir), window).select(
        "record_id",
        "window_start",
        "transaction_id",
        "card_last_4",
        "amount",
        *WINDOW_METRICS.names,
        col("window_reason").alias("fraud_reason"),
    )


def trailing_card_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the card's trailing five-minute count, total and mean for each transaction."""
    required_columns = ("record_id", "card_last_4", "timestamp", "amount")
    return with_trailing_features(
        read_archive(spark, data_dir).select(*required_columns)
    ).drop("amount")


def alert_episodes(
    spark: SparkSession, data_dir: str, window: WindowRule = WindowRule()
) -> DataFrame:
    """Merge a card's overlapping flagged windows, so that a burst is investigated once."""
    return windows.merge_alert_episodes(read_archive(spark, data_dir), window)


def card_suffix_collisions(
    spark: SparkSession, data_dir: str, window: WindowRule = WindowRule()
) -> DataFrame:
    """Find window alerts that combine different customers whose cards share the last four digits."""
    return windows.find_suffix_collisions(read_archive(spark, data_dir), window)


def late_window_corrections(
    spark: SparkSession, data_dir: str, window: WindowRule = WindowRule()
) -> DataFrame:
    """Find window alerts that the stream missed or raised incorrectly due to late-arriving data."""
    return windows.find_late_corrections(read_archive(spark, data_dir), window)


def delayed_window_corrections(
    spark: SparkSession, data_dir: str, window: WindowRule = WindowRule()
) -> DataFrame:
    """Find corrections to the stream's window alerts, accounting for offline uploads and reversals."""
    delayed_df = read_table(spark, data_dir, "delayed_transactions")
    return windows.find_late_corrections(
        read_archive(spark, data_dir).unionByName(delayed_df), window
    )
