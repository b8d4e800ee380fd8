"""Vectorized Avro binary encoder for Arrow columns, limited to the transaction schema's types.

Spark's `to_avro` requires an optional package. This module has no `swipewatch` imports, so it can
be pickled by value and sent to executors.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def _build_binary_array(content: np.ndarray, sizes: np.ndarray) -> pa.Array:
    offsets = np.append(0, sizes.cumsum()).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def _concat_binary(*parts: pa.Array | bytes) -> pa.Array:
    return pc.binary_join_element_wise(*parts, b"")


def _encode_varints(values: pa.Array) -> pa.Array:
    signed = values.cast(pa.int64()).fill_null(0).to_numpy()
    zigzag = (signed << 1 ^ signed >> 63).view(np.uint64)
    shifted = zigzag[:, None] >> np.arange(0, 64, 7, dtype=np.uint64)
    byte_mask = shifted > 0
    byte_mask[:, 0] = True
    varint_bytes = (
        shifted.astype(np.uint8) & 0x7F | (shifted > 0x7F).astype(np.uint8) << 7
    )
    return _build_binary_array(varint_bytes[byte_mask], byte_mask.sum(axis=1))


def encode_column(values: pa.Array, schema: str | list | dict) -> pa.Array:
    """Encode each value as Avro binary using `schema`, given as parsed JSON.

    Values must conform to the schema. Each map is passed as a list of `key`/`value` structs and
    written as a single block.
    """
    match schema:
        case "int" | "long":
            return _encode_varints(values)
        case "boolean":
            return pc.if_else(values, b"\x01", b"\x00")
        case "double":
            return _build_binary_array(
                values.fill_null(0).to_numpy().astype("<f8"), np.full(len(values), 8)
            )
        case "string":
            return _concat_binary(
                _encode_varints(pc.binary_length(values)), values.cast(pa.binary())
            )
        case ["null", value_schema]:
            encoded = _concat_binary(b"\x02", encode_column(values, value_schema))
            return pc.if_else(values.is_null(), b"\x00", encoded)
        case {"type": "enum", "symbols": symbols}:
            return _encode_varints(pc.index_in(values, pa.array(symbols)))
        case {"type": "record", "fields": fields}:
            return _concat_binary(
                *(encode_column(values.field(f["name"]), f["type"]) for f in fields)
            )
        case {"type": "map", "values": item_schema}:
            entries = values.flatten()
            counts = values.value_lengths().fill_null(0)
            keys = entries.field("key")
            items = entries.field("value")
            pairs = _concat_binary(
                encode_column(keys, "string"), encode_column(items, item_schema)
            )
            offsets = np.append(0, counts.to_numpy().cumsum()).astype(np.int32)
            block = pc.binary_join(pa.ListArray.from_arrays(offsets, pairs), b"")
            return _concat_binary(
                pc.if_else(pc.equal(counts, 0), b"", _encode_varints(counts)),
                block,
                b"\x00",
            )
    raise ValueError(f"cannot encode the Avro type {schema}")
