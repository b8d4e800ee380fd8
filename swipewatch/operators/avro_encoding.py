"""Encode JSON records as V2 Avro messages in the schema registry wire format."""

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    lit,
    map_keys,
    map_values,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import DataType, MapType, StructType

from swipewatch.functions import avro_writing
from swipewatch.operators.conformance import violates_schema, last_entry_per_key
from swipewatch.operators.evolution import with_defaults
from swipewatch.operators.json_decoding import with_checked_message
from swipewatch.schema import (
    FIELD_DEFAULTS,
    ENVELOPE,
    MESSAGE_V2,
    OPTIONAL_FIELDS,
    ENUM_SYMBOLS,
)

# Pickle the encoder by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(avro_writing)


def build_avro_schema(data_type: DataType = MESSAGE_V2, path: str = "") -> str | dict:
    """Build the Avro schema of the V2 message as parsed JSON, ready to be registered."""
    name = (path or "transaction").title().replace("_", "")
    if path in ENUM_SYMBOLS:
        return {"type": "enum", "name": name, "symbols": list(ENUM_SYMBOLS[path])}
    if isinstance(data_type, MapType):
        return {"type": "map", "values": "string"}
    if not isinstance(data_type, StructType):
        return data_type.simpleString().replace("bigint", "long")
    fields = []
    for field in data_type:
        field_path = f"{path}.{field.name}".lstrip(".")
        avro_field = {
            "name": field.name,
            "type": build_avro_schema(field.dataType, field_path),
        }
        if field_path in OPTIONAL_FIELDS:
            avro_field |= {"type": ["null", avro_field["type"]], "default": None}
        fields.append(
            avro_field
            | (
                {"default": FIELD_DEFAULTS[field_path]}
                if field_path in FIELD_DEFAULTS
                else {}
            )
        )
    return {"type": "record", "name": name, "fields": fields}


def to_framed_avro(records: DataFrame, schema_id: int) -> DataFrame:
    """Re-encode valid V2 JSON records as Avro, keyed by customer ID and with defaults applied.

    The `conforms` column marks valid records. Invalid records keep their original key and value.
    """
    if not 0 <= schema_id < 2**31:
        raise ValueError("a schema id is a non-negative 32-bit integer")
    avro_schema = build_avro_schema()
    conforms = col("conforms")
    encode_udf = arrow_udf(
        lambda rows: avro_writing.encode_column(rows, avro_schema), "binary"
    )
    is_valid = (~col("mistyped") & ~violates_schema()).alias("conforms")
    validated_df = with_checked_message(records).select(
        *records.columns, is_valid, "message.*"
    )
    metadata = sort_array(
        last_entry_per_key(map_keys("metadata"), map_values("metadata"))
    )
    message = when(conforms, struct(*MESSAGE_V2.names).withField("metadata", metadata))
    framed_value = concat(lit(b"\x00" + schema_id.to_bytes(4)), encode_udf(message))
    key = col("customer_id").cast("binary")
    return with_defaults(validated_df).select(
        *ENVELOPE.names,
        when(conforms, key).otherwise(col("record_key")).alias("record_key"),
        when(conforms, framed_value)
        .otherwise(col("record_value"))
        .alias("record_value"),
        conforms,
    )
