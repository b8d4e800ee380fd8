"""Resolve addresses to topics and sinks.

An address is a directory on any Spark-accessible file system, `kafka://servers/topic`, or
`mongodb:database.collection`. Never put credentials in an address: the connectors read them from
the Spark configuration.
"""

from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from swipewatch.schema import TOPIC_RECORD
from swipewatch.sinks.base import Sink
from swipewatch.sinks.outlets import ConnectorSink, FolderSink
from swipewatch.sources.topics import FolderTopic, KafkaTopic


def resolve_topic(
    address: str, schema: StructType = TOPIC_RECORD
) -> FolderTopic | KafkaTopic:
    """Resolve an address to a topic. For Kafka, `?name=value&...` sets connector options."""
    url = urlsplit(address)
    if url.scheme != "kafka":
        return FolderTopic(address, schema)
    topic_name = url.path.strip("/")
    if not url.netloc or not topic_name:
        raise ValueError("a Kafka address has the form kafka://servers/topic")
    return KafkaTopic(url.netloc, topic_name, dict(parse_qsl(url.query)))


def resolve_document_sink(address: str) -> FolderSink | ConnectorSink:
    """Return a sink for a MongoDB collection or a Parquet directory."""
    url = urlsplit(address)
    if url.scheme != "mongodb":
        return FolderSink(address)
    database, _, collection = url.path.partition(".")
    if url.netloc or not database or not collection:
        raise ValueError(
            "a MongoDB address has the form mongodb:database.collection; "
            "the server goes in spark.mongodb.write.connection.uri"
        )
    return ConnectorSink("mongodb", {"database": database, "collection": collection})


def resolve_message_sink(address: str) -> Sink:
    """Return a sink for a Kafka topic or a directory of text files with one message per line."""
    topic = resolve_topic(address)
    if isinstance(topic, KafkaTopic):
        return ConnectorSink("kafka", topic.writer_options())
    return FolderSink(address, "text")


def read_messages(spark: SparkSession, address: str) -> DataFrame:
    """Read all messages written to `resolve_message_sink(address)` as records."""
    topic = resolve_topic(address)
    if isinstance(topic, KafkaTopic):
        return topic.read(spark)
    return FolderSink(address, "text").read_lines(spark).drop("value")


def resolve_record_sink(address: str) -> Sink:
    """Return a sink for keyed records: a Kafka topic or a directory readable as a topic."""
    topic = resolve_topic(address)
    return topic if isinstance(topic, KafkaTopic) else FolderSink(address)
