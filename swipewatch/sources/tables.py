"""Read the stored Parquet tables using their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from swipewatch import schema
from swipewatch.sources.topics import FolderTopic

TABLE_SCHEMAS = {
    "card_transactions": schema.DELIVERY,
    "legacy_transactions": schema.MESSAGE_V1,
    "topic_records": schema.TOPIC_RECORD,
    "avro_records": schema.AVRO_RECORD,
    "schema_registry": schema.REGISTERED_SCHEMA,
    "framed_records": schema.TOPIC_RECORD,
    "schema_history": schema.REGISTERED_SCHEMA,
    "delayed_transactions": schema.DELIVERY,
    "alert_store": schema.STORED_ALERT,
    "alert_feed": schema.build_schema(schema.ENVELOPE, record_value=schema.BYTES),
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def get_folder_topic(data_dir: str, name: str = "topic_records") -> FolderTopic:
    return FolderTopic(table_path(data_dir, name), TABLE_SCHEMAS[name])


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of decoded messages, one row per delivery."""
    return read_table(spark, data_dir, "card_transactions")


def read_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the transaction topic's raw records, partitioned for parallel decoding."""
    return get_folder_topic(data_dir).read(spark)
