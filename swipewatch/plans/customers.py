"""Features and checks that compare each archived transaction with its customer's history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from swipewatch.operators import behaviour
from swipewatch.operators.rules import with_velocity
from swipewatch.operators.trailing import with_previous_count
from swipewatch.settings import DAY_MS, VelocityRule
from swipewatch.sources.tables import read_archive

_WHO_AND_WHEN = ("record_id", "customer_id", "timestamp")


def velocity_check(
    spark: SparkSession, data_dir: str, velocity: VelocityRule = VelocityRule()
) -> DataFrame:
    """Flag transactions preceded by five or more from the same customer within a minute."""
    return with_velocity(read_archive(spark, data_dir).select(*_WHO_AND_WHEN), velocity)


def activity_count_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer's computed and producer-declared 24-hour transaction counts."""
    declared_count = col("customer_profile.transaction_count_24h").alias(
        "declared_count"
    )
    activity_df = read_archive(spark, data_dir).select(*_WHO_AND_WHEN, declared_count)
    counts_df = with_previous_count(activity_df, DAY_MS, "count_24h")
    return counts_df.select(*_WHO_AND_WHEN, "count_24h", "declared_count")


def customer_profile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the customer's average amount and account age as of each transaction."""
    return behaviour.profile_features(read_archive(spark, data_dir))


def amount_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amounts of more than ten times the customer's historical average."""
    return behaviour.find_amount_outliers(read_archive(spark, data_dir))


def suspicious_location_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect impossible travel between a customer's consecutive in-person payments."""
    return behaviour.find_impossible_travel(read_archive(spark, data_dir))
