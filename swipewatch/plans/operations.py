"""Operational metrics for monitoring and capacity planning."""

from pyspark.sql import DataFrame, SparkSession

from swipewatch.operators import backtests, monitoring, sketches
from swipewatch.sources.tables import read_archive, read_table


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time and late records per day, given an allowed lateness of ten minutes."""
    return monitoring.summarize_daily_lateness(read_archive(spark, data_dir))


def lateness_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the records and alerts dropped at lateness thresholds from one minute to one day."""
    return backtests.compare_allowances(read_archive(spark, data_dir))


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing offset ranges that the streaming job silently skips."""
    return monitoring.find_offset_gaps(read_table(spark, data_dir, "topic_records"))


def topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure throughput and key skew per topic partition and hour."""
    return monitoring.summarize_hourly_load(
        read_table(spark, data_dir, "topic_records")
    )


def alert_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure latency from transaction to stored alert against the five-second target."""
    return monitoring.summarize_daily_latency(
        read_table(spark, data_dir, "alert_store")
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles per merchant category for comparison with the alert threshold."""
    return sketches.amount_quantiles(read_archive(spark, data_dir))


def approx_active_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers, cards and devices per day to size the detection state."""
    return sketches.estimate_active_keys(read_archive(spark, data_dir))


def heavy_hitter_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the keys that account for 1% or more of the traffic."""
    return sketches.heavy_hitters(read_archive(spark, data_dir))
