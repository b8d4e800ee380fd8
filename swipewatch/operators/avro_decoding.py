"""Decode Avro records into the V2 schema using the writer schemas in the registry."""

from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark import cloudpickle
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, conv, lit, octet_length, substr, substring, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from swipewatch.functions import avro_binary
from swipewatch.schema import FIELD_DEFAULTS, MESSAGE_V2, TEXT, build_schema

OK = "ok"
CORRUPT = "corrupt"
UNKNOWN_SCHEMA = "unknown_schema"

# A registry up to this size is shipped in the task closure; a larger one is joined to the records.
MAX_SHIPPED_REGISTRY_BYTES = 4 * 1024 * 1024

# Pickle the decoder by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(avro_binary)

_Batches = Iterator[pa.RecordBatch]


def split_header(records: DataFrame) -> DataFrame:
    """Strip the schema registry header (zero magic byte, 4-byte ID) and extract `schema_id`."""
    value = col("record_value")
    has_header = (octet_length(value) >= 5) & (substring(value, 1, 1) == lit(b"\x00"))
    schema_id = conv(F.hex(substring(value, 2, 4)), 16, 10).cast("long")
    return records.withColumns(
        {
            "schema_id": when(has_header, schema_id),
            "record_value": when(has_header, substr(value, lit(6))).otherwise(value),
        }
    )


def parse_definition(spark: SparkSession, definition: str | None) -> JavaObject | None:
    """Parse a schema definition with Avro's JVM parser, returning None if it is invalid."""
    try:
        return spark._jvm.org.apache.avro.Schema.Parser().parse(definition or "")
    except (Py4JJavaError, PySparkException):
        return None


def _make_decoder(
    definitions_by_id: Mapping[int, str], kept: list[str], reader_schema: StructType
) -> Callable[[_Batches], _Batches]:
    message_type = to_arrow_type(reader_schema)

    def decode_single_schema_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        if "definition" in batch.column_names:
            definition = batch["definition"][0].as_py()
        else:
            definition = definitions_by_id.get(batch["schema_id"][0].as_py())
        writer_schema = avro_binary.parse_record_schema(definition)
        values = batch["record_value"]
        if writer_schema is None:
            message = pa.nulls(len(batch), message_type)
            error_status = UNKNOWN_SCHEMA
        else:
            message = avro_binary.decode_column(
                values, writer_schema, message_type, FIELD_DEFAULTS
            )
            error_status = CORRUPT
        columns = {name: batch[name] for name in kept}
        columns["record_value"] = pc.if_else(message.is_valid(), None, values)
        status = pc.if_else(message.is_valid(), OK, error_status)
        return pa.record_batch({**columns, "status": status, "message": message})

    def decode_batches(batches: _Batches) -> _Batches:
        for batch in batches:
            schema_ids = pc.dictionary_encode(
                batch["schema_id"], null_encoding="encode"
            )
            for index in range(len(schema_ids.dictionary)):
                yield decode_single_schema_batch(
                    batch.filter(pc.equal(schema_ids.indices, index))
                )

    return decode_batches


def decode_avro(
    records: DataFrame, registry: DataFrame, reader_schema: StructType = MESSAGE_V2
) -> DataFrame:
    """Decode `record_value` by its `schema_id`, adding `status` and the `reader_schema` fields.

    Schema definitions are validated up front, and invalid ones are treated as unknown. Bad records
    never fail the job: their decoded fields are null, and only they retain `record_value`.
    """
    records = records.drop("record_key")
    definitions = registry.select("schema_id", "definition")
    definitions_by_id = {}
    invalid_ids = []
    size_bytes = 0
    for schema_id, definition in definitions.toLocalIterator():
        if parse_definition(records.sparkSession, definition) is None:
            invalid_ids.append(schema_id)
        elif (
            size_bytes := size_bytes + len(definition) + 8
        ) <= MAX_SHIPPED_REGISTRY_BYTES:
            definitions_by_id[schema_id] = definition
    df = records
    if size_bytes > MAX_SHIPPED_REGISTRY_BYTES:
        valid_definitions = definitions.where(~col("schema_id").isin(invalid_ids))
        df = records.join(valid_definitions, "schema_id", "left")
        definitions_by_id = {}
    output_schema = build_schema(records.schema, status=TEXT, message=reader_schema)
    decoded_df = df.mapInArrow(
        _make_decoder(definitions_by_id, records.columns, reader_schema), output_schema
    )
    return decoded_df.select(*records.columns, "status", "message.*")
