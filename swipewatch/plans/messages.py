"""Jobs that decode, validate and publish transaction messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, size

from swipewatch.operators import conformance
from swipewatch.operators.avro_decoding import decode_avro, split_header
from swipewatch.operators.evolution import count_needed_defaults, with_defaults
from swipewatch.operators.json_decoding import decode_json, flatten, with_message
from swipewatch.operators.publishing import to_topic_records, with_key_position
from swipewatch.operators.registry import schema_usage
from swipewatch.plans.common import resolve_output_dir
from swipewatch.schema import (
    FIELD_DEFAULTS,
    MESSAGE_V2,
    POSITION_COLUMNS,
    select_fields,
)
from swipewatch.sinks.quarantine import Quarantine
from swipewatch.sinks.swap import replace_folder
from swipewatch.sources.tables import (
    read_archive,
    read_table,
    read_topic,
    get_folder_topic,
)
from swipewatch.sources.topics import FolderTopic


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the topic's mixed V1 and V2 JSON messages into flat, typed transactions."""
    return flatten(decode_json(read_topic(spark, data_dir)).drop("received_at"))


def decode_avro_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode Avro records of any registered version to the V2 schema, with a status per record."""
    records_df = (
        get_folder_topic(data_dir, "avro_records").read(spark).drop("received_at")
    )
    decoded_df = decode_avro(records_df, read_table(spark, data_dir, "schema_registry"))
    return flatten(decoded_df.drop("record_value"))


def avro_schema_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the schema versions producers use and their upgrade and rollback compatibility."""
    records_df = (
        get_folder_topic(data_dir, "avro_records").read(spark).drop(*POSITION_COLUMNS)
    )
    return schema_usage(records_df, read_table(spark, data_dir, "schema_registry"))


def decode_framed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode records in the schema registry wire format, using the full schema history.

    A field is null if the writer schema renamed it or uses a type Avro cannot resolve to the V2
    type. A value without a valid header has no schema ID, so its schema is treated as unknown.
    """
    records_df = split_header(
        get_folder_topic(data_dir, "framed_records").read(spark)
    ).drop("received_at")
    decoded_df = decode_avro(records_df, read_table(spark, data_dir, "schema_history"))
    return flatten(decoded_df.drop("record_value"))


def framed_schema_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the traffic and compatibility of each version in the schema history."""
    records_df = split_header(
        get_folder_topic(data_dir, "framed_records").read(spark)
    ).drop(*POSITION_COLUMNS)
    return schema_usage(records_df, read_table(spark, data_dir, "schema_history"))


def quarantine_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store valid messages as transactions and quarantine the rest as raw bytes with a reason."""
    quarantine = Quarantine(spark, f"{resolve_output_dir(spark, output_dir)}/messages")
    quarantine.replace(conformance.validate(read_topic(spark, data_dir)))
    output_columns = [*POSITION_COLUMNS, "value_bytes", "status"]
    return (
        quarantine.accepted()
        .select(*output_columns)
        .union(quarantine.rejected().select(*output_columns))
    )


def fill_declared_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the messages and fill missing fields with the defaults declared in the V2 schema."""
    fields = ["transaction_id", *(path.partition(".")[0] for path in FIELD_DEFAULTS)]
    parsed_df = (
        with_message(read_topic(spark, data_dir), select_fields(MESSAGE_V2, fields))
        .filter(isnotnull("message"))
        .select(*POSITION_COLUMNS, "message.*")
    )
    return with_defaults(
        parsed_df.withColumn("defaults_used", count_needed_defaults())
    ).select(
        *POSITION_COLUMNS,
        "transaction_id",
        "currency",
        "is_online",
        "customer_profile.transaction_count_24h",
        size("metadata").alias("metadata_entries"),
        "is_fraud",
        "fraud_reason",
        "defaults_used",
    )


def schema_version_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per day and schema version to track producer migration from V1 to V2."""
    return conformance.count_schema_versions(read_topic(spark, data_dir))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the observed JSON keys and types, and whether the schema declares each key."""
    return conformance.profile_json_fields(read_topic(spark, data_dir))


def enum_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid values in the archive's three enum fields."""
    return conformance.find_unknown_symbols(read_archive(spark, data_dir))


def required_field_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archive's nulls in each field that the schema declares non-nullable."""
    return conformance.count_required_field_nulls(read_archive(spark, data_dir))


def publish_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    partitions: int = 3,
) -> DataFrame:
    """Publish the archive to a topic as JSON keyed by customer, preserving per-customer order."""
    records_df = to_topic_records(read_archive(spark, data_dir), partitions)
    topic = FolderTopic(
        f"{resolve_output_dir(spark, output_dir)}/topic", records_df.schema
    )
    replace_folder(
        spark, topic.path, lambda path: FolderTopic(path).publish(records_df)
    )
    return with_key_position(topic.read(spark)).select(
        "record_id",
        col("record_key").cast("string").alias("message_key"),
        "schema_version",
        col("record_value").cast("string").alias("message_value"),
        col("partition_id").cast("int").alias("target_partition"),
        "key_position",
    )
