"""Schema registry reports: usage of each schema version and compatibility between versions."""

from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from swipewatch.operators.avro_decoding import OK, decode_avro, parse_definition
from swipewatch.schema import LONG, MESSAGE_V2, TEXT, build_schema, select_fields
from swipewatch.storage import create_literal_df

UNREADABLE = "UNREADABLE"
# Keyed by (new schema can read old records, old schema can read new records).
_COMPATIBILITY_LEVELS = {
    (True, True): "FULL",
    (True, False): "BACKWARD",
    (False, True): "FORWARD",
    (False, False): "NONE",
}


def compatibility(spark: SparkSession, old_definition: str, new_definition: str) -> str:
    """Return the compatibility level of two Avro schemas, using Spark's bundled Avro library."""
    checker = spark._jvm.org.apache.avro.SchemaCompatibility

    def can_read(reader: JavaObject, writer: JavaObject) -> bool:
        result = checker.checkReaderWriterCompatibility(reader, writer)
        return result.getType().name() == "COMPATIBLE"

    old_schema, new_schema = (
        parse_definition(spark, definition)
        for definition in (old_definition, new_definition)
    )
    if old_schema is None or new_schema is None:
        return UNREADABLE
    return _COMPATIBILITY_LEVELS[
        can_read(new_schema, old_schema), can_read(old_schema, new_schema)
    ]


def _iter_compatibility_levels(registry: DataFrame) -> Iterator[tuple[int, str]]:
    spark, previous = registry.sparkSession, None
    for current in registry.orderBy(
        "subject", "schema_version", "schema_id"
    ).toLocalIterator():
        if parse_definition(spark, current.definition) is None:
            yield current.schema_id, UNREADABLE
            continue
        if previous and previous.subject == current.subject:
            yield current.schema_id, compatibility(
                spark, previous.definition, current.definition
            )
        previous = current


def schema_usage(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Return usage metrics and `compatibility` for each schema id that is registered or in use.

    `compatibility` is `UNREADABLE` for an invalid schema definition. A valid schema is compared
    with the subject's previous valid version; if there is none, `compatibility` is null.
    """
    compatibility_levels = create_literal_df(
        registry.sparkSession,
        _iter_compatibility_levels(registry),
        build_schema(schema_id=LONG, compatibility=TEXT),
    )
    usage = (
        decode_avro(records, registry, select_fields(MESSAGE_V2, ["timestamp"]))
        .groupBy("schema_id")
        .agg(
            count("*").alias("records"),
            count_if(col("status") != OK).alias("undecodable"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )
    versions = registry.drop("definition").join(
        compatibility_levels, "schema_id", "left"
    )
    return versions.join(usage, "schema_id", "full").fillna(
        0, ["records", "undecodable"]
    )
