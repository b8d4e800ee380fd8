"""A minimal single-value Avro encoder that generates input for round-trip tests."""

import struct

from pyspark.sql.types import DataType, MapType, StructType

_PRIMITIVES = {"bigint": "long"}
_PYTHON_TYPES = {
    "null": type(None),
    "string": str,
    "double": float,
    "long": int,
    "int": int,
}


def encode_zigzag(value: int) -> bytes:
    bits = (value << 1) ^ (value >> 63)
    encoded = bytearray()
    while bits > 0x7F:
        encoded.append(bits & 0x7F | 0x80)
        bits >>= 7
    return bytes(encoded + bytes([bits]))


def encode(value: object, schema: str | list | dict) -> bytes:
    match schema:
        case "null":
            return b""
        case "boolean":
            return bytes([value])
        case "int" | "long":
            return encode_zigzag(value)
        case "float" | "double":
            return struct.pack(f"<{schema[0]}", value)
        case "string" | "bytes":
            raw = value.encode() if isinstance(value, str) else value
            return encode_zigzag(len(raw)) + raw
        case [*branches]:
            matches = [
                isinstance(value, _PYTHON_TYPES.get(str(branch), object))
                for branch in branches
            ]
            return encode_zigzag(matches.index(True)) + encode(
                value, branches[matches.index(True)]
            )
        case {"type": "enum", "symbols": symbols}:
            return encode_zigzag(symbols.index(value))
        case {"type": "fixed"}:
            return value
        case {"type": "record", "fields": fields}:
            return b"".join(
                encode(value[field["name"]], field["type"]) for field in fields
            )
        case {"type": "map", "values": item_type}:
            entries = [
                encode(key, "string") + encode(item, item_type)
                for key, item in value.items()
            ]
        case {"type": "array", "items": item_type}:
            entries = [encode(item, item_type) for item in value]
    return (
        encode_zigzag(len(entries)) + b"".join(entries) if entries else b""
    ) + b"\x00"


def build_record_schema(name: str = "Payment", /, **fields: object) -> dict:
    avro_fields = [
        {"name": field_name, "type": field_type}
        for field_name, field_type in fields.items()
    ]
    return {"type": "record", "name": name, "fields": avro_fields}


# A duplicate field, a duplicate union branch, an illegal name and an out-of-range fixed size.
INVALID_SCHEMAS = [
    build_record_schema()
    | {"fields": [{"name": "a", "type": "null"}, {"name": "a", "type": "int"}]},
    build_record_schema(a=["string", "string"]),
    build_record_schema("not a name", a="int"),
    build_record_schema(a={"type": "fixed", "name": "Huge", "size": 2**70}),
]


def to_nullable_avro_schema(data_type: DataType, name: str = "Payment") -> str | dict:
    """Convert a Spark type to an Avro schema in which every field is nullable."""
    if isinstance(data_type, StructType):
        fields = {
            field.name: ["null", to_nullable_avro_schema(field.dataType, field.name)]
            for field in data_type
        }
        return build_record_schema(name, **fields)
    if isinstance(data_type, MapType):
        return {"type": "map", "values": ["null", "string"]}
    return _PRIMITIVES.get(data_type.simpleString(), data_type.simpleString())
