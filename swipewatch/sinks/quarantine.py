"""Storage for records accepted or rejected by message validation."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from swipewatch.operators.conformance import VALID
from swipewatch.schema import (
    ENVELOPE,
    LONG,
    MESSAGE_V2,
    TEXT,
    TOPIC_RECORD,
    build_schema,
)
from swipewatch.sinks.outlets import FolderSink
from swipewatch.sinks.swap import replace_table

_VALIDATION_RESULT_SCHEMA = build_schema(value_bytes=LONG, status=TEXT)


@dataclass(frozen=True)
class Quarantine:
    """Stores valid records as typed transactions and invalid ones raw, in separate partitions."""

    spark: SparkSession
    path: str

    def replace(self, validated_df: DataFrame) -> None:
        """Overwrite both partitions in a single write, so the topic is parsed only once."""
        is_valid = col("status") == VALID
        routed_df = validated_df.withColumns(
            {
                "outcome": when(is_valid, "accepted").otherwise("rejected"),
                "message": when(is_valid, col("message")),
                "record_key": when(~is_valid, col("record_key")),
                "record_value": when(~is_valid, col("record_value")),
            }
        ).select(
            "outcome",
            *TOPIC_RECORD.names,
            *_VALIDATION_RESULT_SCHEMA.names,
            "message.*",
        )
        replace_table(routed_df, self.path, partition_by=["outcome"])

    def accepted(self) -> DataFrame:
        sink = FolderSink(f"{self.path}/outcome=accepted")
        return sink.read(
            self.spark, build_schema(ENVELOPE, _VALIDATION_RESULT_SCHEMA, MESSAGE_V2)
        )

    def rejected(self) -> DataFrame:
        sink = FolderSink(f"{self.path}/outcome=rejected")
        return sink.read(
            self.spark, build_schema(TOPIC_RECORD, _VALIDATION_RESULT_SCHEMA)
        )
