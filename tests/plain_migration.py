"""Reference JSON-to-Avro migration that validates and encodes one message at a time."""

import json

from pyspark.sql.types import DataType, MapType, StructType

from swipewatch.schema import (
    FIELD_DEFAULTS,
    MESSAGE_V2,
    OPTIONAL_FIELDS,
    ENUM_SYMBOLS,
    TEXT,
)
from tests.avro_encoding import encode, encode_zigzag


def _encode_value(value: object, data_type: DataType, path: str) -> bytes:
    value = FIELD_DEFAULTS.get(path) if value is None else value
    if path in OPTIONAL_FIELDS:
        return (
            b"\x00" if value is None else b"\x02" + _encode_value(value, data_type, "")
        )
    if path in ENUM_SYMBOLS:
        return encode_zigzag(ENUM_SYMBOLS[path].index(value))
    if isinstance(data_type, StructType) and isinstance(value, dict):
        fields = ((field, f"{path}.{field.name}".lstrip(".")) for field in data_type)
        return b"".join(
            _encode_value(value.get(f.name), f.dataType, field_path)
            for f, field_path in fields
        )
    if isinstance(data_type, MapType) and isinstance(value, dict):
        entries = [
            encode(key, "string") + _encode_value(value[key], TEXT, "")
            for key in sorted(value)
        ]
        return (
            encode_zigzag(len(entries)) + b"".join(entries) if entries else b""
        ) + b"\x00"
    match data_type.simpleString(), type(value).__name__:
        case "string", "str" | "int" | "float":
            return encode(str(value), "string")
        case ("double", "int" | "float") | ("boolean", "bool"):
            return encode(value, data_type.simpleString())
        case "bigint", "int" if -(2**63) <= value < 2**63:
            return encode_zigzag(value)
        case "int", "int" if -(2**31) <= value < 2**31:
            return encode_zigzag(value)
    raise ValueError(f"{path} is missing or mistyped")


def build_framed_message(raw: bytes | None, schema_id: int) -> tuple[str, bytes] | None:
    """Return the key and framed Avro value for a JSON payload, or None if it is invalid."""
    try:
        fields = json.loads((raw or b"").decode())
        body = _encode_value(fields, MESSAGE_V2, "")
    except ValueError:
        return None
    return str(fields["customer_id"]), b"\x00" + schema_id.to_bytes(4) + body
