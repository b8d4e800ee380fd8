"""Jobs that migrate transactions between schema versions or serialization formats."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower

from swipewatch.operators.evolution import as_v1, migrate
from swipewatch.operators.json_decoding import flatten
from swipewatch.plans.common import create_catch_up_service, resolve_output_dir
from swipewatch.schema import POSITION_COLUMNS, TOPIC_RECORD
from swipewatch.sinks.outlets import FolderSink
from swipewatch.sinks.swap import replace_table
from swipewatch.sources.tables import read_archive, read_table, get_folder_topic
from swipewatch.streaming.migration import start_avro_migration


def migrate_v1_to_v2(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the legacy V1 files and the archive into one V2 table. Reruns overwrite it."""
    legacy_df = read_table(spark, data_dir, "legacy_transactions")
    migrated_df = migrate(legacy_df, read_archive(spark, data_dir))
    return replace_table(
        migrated_df, f"{resolve_output_dir(spark, output_dir)}/transactions_v2"
    ).select(
        "origin",
        "transaction_id",
        "timestamp",
        "customer_id",
        "amount",
        "location.country",
        "risk_score",
        "is_fraud",
        "fraud_reason",
    )


def rollback_v2_to_v1(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite the archive with the V1 schema for consumers that have been rolled back."""
    path = f"{resolve_output_dir(spark, output_dir)}/transactions_v1"
    return flatten(replace_table(as_v1(read_archive(spark, data_dir)), path))


def migrate_topic_to_avro(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schema_id: int = 12,
) -> DataFrame:
    """Republish valid topic messages as framed V2 Avro and route the rest to the rejected sink."""
    base_dir = resolve_output_dir(spark, output_dir)
    sinks = {name: FolderSink(f"{base_dir}/{name}") for name in ("target", "rejected")}
    records_df = get_folder_topic(data_dir).stream(spark)
    create_catch_up_service(spark, base_dir).run(
        start_avro_migration, records_df, schema_id=schema_id, **sinks
    )
    target_df, rejected_df = (sink.read(spark, TOPIC_RECORD) for sink in sinks.values())
    published_df = target_df.select(
        *POSITION_COLUMNS,
        lit(True).alias("published"),
        col("record_key").cast("string").alias("message_key"),
        lower(F.hex("record_value")).alias("message_hex"),
    )
    unpublished_df = rejected_df.select(
        *POSITION_COLUMNS, lit(False).alias("published")
    )
    return published_df.unionByName(unpublished_df, allowMissingColumns=True)
