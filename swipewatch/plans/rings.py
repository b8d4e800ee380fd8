"""Jobs that detect potential fraud rings from shared devices."""

from pyspark.sql import DataFrame, SparkSession

from swipewatch.operators import rings
from swipewatch.sources.tables import read_archive


def device_sharing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of customers linked by shared devices, with their alert counts."""
    return rings.find_device_sharing_groups(read_archive(spark, data_dir))


def fraud_link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shared-device hops from each customer to the nearest one flagged by both live rules."""
    return rings.distance_to_fraud(read_archive(spark, data_dir))
