"""Reference decoder that reads Avro topic records one at a time with Apache Avro's Java library."""

import json
from functools import cache

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from swipewatch.schema import MESSAGE_V2, TEXT
from tests.comparing import fetch_rows

_JAVA_ERRORS = (Py4JJavaError, PySparkException)
REGISTRY_TABLES = {False: "schema_registry", True: "schema_history"}


def avro_records(tables: str, framed: bool) -> list[dict]:
    """Return framed or unframed Avro records with their `schema_id`, stripping any valid header."""
    if not framed:
        return fetch_rows("FROM avro_records", tables)
    rows = fetch_rows("FROM framed_records", tables)
    for row in rows:
        value, row["schema_id"] = row["record_value"] or b"", None
        if len(value) >= 5 and value[0] == 0:
            row |= {"schema_id": int.from_bytes(value[1:5]), "record_value": value[5:]}
    return rows


def _flatten_record(decoded: dict) -> dict:
    defaults = {
        "currency": "USD",
        "is_online": False,
        "is_fraud": False,
        "fraud_reason": "none",
    }
    fields = defaults | {"metadata": {}} | decoded
    text_fields = (field.name for field in MESSAGE_V2 if field.dataType == TEXT)
    fields |= {
        name: None for name in text_fields if not isinstance(fields.get(name), str)
    }
    if fields["customer_profile"]:
        fields["customer_profile"].setdefault("transaction_count_24h", 0)
    if fields["metadata"] is not None:
        entries = sorted(fields["metadata"].items())
        fields["metadata_text"] = ";".join(
            f"{key}={value or ''}" for key, value in entries
        )
    return fields | (fields["location"] or {}) | (fields["customer_profile"] or {})


@cache
def decode_with_java(
    spark: SparkSession, tables: str, framed: bool = False
) -> dict[tuple[int, int], tuple[str, dict]]:
    """Return each record's decode status and flattened fields, keyed by partition and offset."""
    avro, readers = spark._jvm.org.apache.avro, {}
    decoder_factory = avro.io.DecoderFactory.get()
    for row in fetch_rows(f"FROM {REGISTRY_TABLES[framed]}", tables):
        try:
            schema = avro.Schema.Parser().parse(row["definition"])
        except _JAVA_ERRORS:
            continue
        readers[row["schema_id"]] = avro.generic.GenericDatumReader(schema)

    def decode(schema_id: int | None, value: bytes | None) -> tuple[str, dict]:
        if schema_id not in readers:
            return "unknown_schema", {}
        decoder = decoder_factory.binaryDecoder(value or b"", None)
        try:
            record_json = readers[schema_id].read(None, decoder).toString()
        except _JAVA_ERRORS:
            return "corrupt", {}
        return (
            ("ok", _flatten_record(json.loads(record_json)))
            if decoder.isEnd()
            else ("corrupt", {})
        )

    return {
        (row["partition_id"], row["record_offset"]): decode(
            row["schema_id"], row["record_value"]
        )
        for row in avro_records(tables, framed)
    }
