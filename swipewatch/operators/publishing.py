"""Serialization of archived deliveries back into keyed topic records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
    to_json,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from swipewatch.operators.running import with_position
from swipewatch.schema import MESSAGE_V1, MESSAGE_V2


def to_json_column(schema: StructType) -> Column:
    return to_json(struct(*schema.names), {"ignoreNullFields": "false"})


def to_topic_records(deliveries: DataFrame, num_partitions: int = 3) -> DataFrame:
    """Serialize deliveries as JSON records keyed by `customer_id`, dropping rows where it is null.

    Deliveries with a null `is_fraud` use the V1 schema. Records are hash-partitioned by key, and
    each partition gets contiguous offsets in arrival order.
    """
    is_v1 = isnull("is_fraud")
    message = when(is_v1, to_json_column(MESSAGE_V1)).otherwise(
        to_json_column(MESSAGE_V2)
    )
    with_partition_id = deliveries.filter(isnotnull("customer_id")).withColumns(
        {
            "partition_id": pmod(xxhash64("customer_id"), lit(num_partitions)),
            "_arrival": unix_micros("received_at"),
        }
    )
    with_offsets = with_position(
        with_partition_id, ["partition_id"], ["_arrival", "record_id"], "record_offset"
    )
    return with_offsets.select(
        "partition_id",
        "record_offset",
        "received_at",
        col("customer_id").cast("binary").alias("record_key"),
        message.cast("binary").alias("record_value"),
        "record_id",
        when(is_v1, "V1").otherwise("V2").alias("schema_version"),
    )


def with_key_position(records: DataFrame) -> DataFrame:
    """Add `key_position`, a 1-based row number per partition and key, ordered by offset."""
    return with_position(
        records, ["partition_id", "record_key"], ["record_offset"], "key_position"
    )
