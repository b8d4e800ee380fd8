"""Spark session configuration for this library's jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# These settings only affect performance and resource usage, never results.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    **ROCKSDB_STATE_SETTINGS,
}


def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def by_default(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session."""
    applied_keys = _apply_default_settings(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def build_session(
    app_name: str = "swipewatch", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `settings` and cluster config override the recommended settings.

    The Spark UI exposes query plans and paths to anyone who can reach it, so it is disabled unless
    enabled in `settings`.
    """
    config = {"spark.ui.enabled": "false", **(settings or {})}
    spark = SparkSession.builder.appName(app_name).config(map=config).getOrCreate()
    _apply_default_settings(spark, RECOMMENDED_SETTINGS)
    return spark
