"""Vectorized NumPy decoder that reads an Arrow column of Avro binary records field by field.

Spark's `from_avro` requires an optional package and accepts trailing bytes after a record.
This module has no `swipewatch` imports, so it can be pickled by value and sent to executors.
"""

import json
import sys
from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_PRIMITIVES = ("null", "boolean", "int", "long", "float", "double", "bytes", "string")
_FLOATS = {"float": np.dtype("<f4"), "double": np.dtype("<f8")}


@dataclass(eq=False)
class AvroType:
    """A writer schema node. `parts` holds record field types, union branches or an element type."""

    kind: str
    parts: list["AvroType"] = field(default_factory=list)
    names: list[str] = field(default_factory=list)
    size: int = 0


def _resolve_type(
    schema: object, named_types: dict[str, AvroType], namespace: str
) -> AvroType:
    if isinstance(schema, list):
        return AvroType(
            "union",
            [_resolve_type(branch, named_types, namespace) for branch in schema],
        )
    if isinstance(schema, str):
        if schema in _PRIMITIVES:
            return AvroType(schema)
        return named_types.get(f"{namespace}.{schema}") or named_types[schema]
    kind = schema["type"]
    if kind in ("array", "map"):
        element_schema = schema["items" if kind == "array" else "values"]
        return AvroType(kind, [_resolve_type(element_schema, named_types, namespace)])
    if kind not in ("record", "enum", "fixed"):
        return _resolve_type(kind, named_types, namespace)

    qualifier, _, name = schema["name"].rpartition(".")
    namespace = qualifier or schema.get("namespace", namespace)
    named_type = named_types[f"{namespace}.{name}" if namespace else name] = AvroType(
        kind
    )
    if kind == "record":
        named_type.names = [f["name"] for f in schema["fields"]]
        named_type.parts = [
            _resolve_type(f["type"], named_types, namespace) for f in schema["fields"]
        ]
    elif kind == "enum":
        named_type.names = [str(symbol) for symbol in schema["symbols"]]
    else:
        named_type.size = int(schema["size"])
    return named_type


def parse_record_schema(definition: str | None) -> AvroType | None:
    """Parse an Avro record schema, or return None. The caller is responsible for validation."""
    try:
        writer_type = _resolve_type(json.loads(definition), {}, "")
    except (AttributeError, KeyError, TypeError, ValueError):
        return None
    return writer_type if writer_type.kind == "record" else None


def _is_utf8(value: bytes) -> bool:
    try:
        value.decode()
    except UnicodeDecodeError:
        return False
    return True


def _cast_or_null(values: pa.Array, target_type: pa.DataType) -> pa.Array:
    """Widen or narrow numeric values that fit the target type; return nulls for other mismatches."""
    if values.type == target_type:
        return values
    if target_type == pa.float64() and values.type in (pa.int64(), pa.float32()):
        return values.cast(target_type, safe=False)
    if target_type == pa.int32() and values.type == pa.int64():
        narrowed = values.cast(target_type, safe=False)
        return pc.if_else(pc.equal(narrowed, values), narrowed, None)
    return pa.nulls(len(values), target_type)


class _Reader:
    """Vectorized Avro reader with one cursor per record.

    Each method reads the next item from the records indexed by `rows`. Corrupt records are flagged
    in `broken`, and subsequent reads from them return zeros.
    """

    def __init__(self, records: pa.Array, defaults: Mapping[str, object]) -> None:
        records = records.cast(pa.large_binary())
        _, offsets, content = records.buffers()
        bounds = np.frombuffer(offsets, np.int64)[records.offset :][: len(records) + 1]
        self.content = np.frombuffer(content or b"", np.uint8)
        self.at, self.end = bounds[:-1].copy(), bounds[1:]
        self.broken = records.is_null().to_numpy(zero_copy_only=False)
        self.defaults, self.open_records = defaults, set()

    def _advance(
        self, rows: np.ndarray, sizes: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        starts = self.at[rows]
        self.broken[rows] |= (sizes < 0) | (sizes > self.end[rows] - starts)
        sizes = np.where(self.broken[rows], 0, sizes)
        self.at[rows] = starts + sizes
        return starts, sizes

    def _fixed(self, rows: np.ndarray, size: int) -> np.ndarray:
        starts, sizes = self._advance(rows, size)
        chunks = np.zeros((len(rows), size), np.uint8)
        chunks[sizes > 0] = self.content[starts[sizes > 0, None] + np.arange(size)]
        return chunks

    def _longs(self, rows: np.ndarray) -> np.ndarray:
        """Decode zigzag varints: 7 bits per byte, low bits first, high bit as continuation flag."""
        bits = np.zeros(len(rows), np.uint64)
        active = np.arange(len(rows))
        for shift in range(0, 64, 7):
            byte = self._fixed(rows[active], 1)[:, 0]
            bits[active] |= (byte & 0x7F).astype(np.uint64) << np.uint64(shift)
            active = active[byte >= 0x80]
            if not active.size:
                break
        self.broken[rows[active]] = True
        return (bits >> np.uint64(1)).astype(np.int64) ^ -(bits & np.uint64(1)).astype(
            np.int64
        )

    def _bounded(
        self, rows: np.ndarray, values: np.ndarray, low: int, high: int
    ) -> np.ndarray:
        out_of_range = (values < low) | (values >= high)
        self.broken[rows[out_of_range]] = True
        return np.where(out_of_range, 0, values)

    def _strings(self, rows: np.ndarray) -> pa.Array:
        starts, sizes = self._advance(rows, self._longs(rows))
        offsets = np.concatenate(([0], np.cumsum(sizes)))
        text_bytes = self.content[
            np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
        ]
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(text_bytes)]
        values = pa.Array.from_buffers(pa.large_binary(), len(rows), buffers)
        try:
            return values.cast(pa.string())
        except pa.ArrowInvalid:
            non_ascii_offsets = np.flatnonzero(text_bytes >= 0x80)
            non_ascii_indices = np.unique(
                np.searchsorted(offsets, non_ascii_offsets, "right") - 1
            )
            invalid = [
                index
                for index in non_ascii_indices
                if not _is_utf8(values[index].as_py())
            ]
            self.broken[rows[invalid]] = True
            return pc.if_else(self.broken[rows], b"", values).cast(pa.string())

    def _scalars(self, writer_type: AvroType, rows: np.ndarray) -> pa.Array:
        if writer_type.kind == "string":
            return self._strings(rows)
        if writer_type.kind == "long":
            return pa.array(self._longs(rows))
        if writer_type.kind == "int":
            return pa.array(self._bounded(rows, self._longs(rows), -(2**31), 2**31))
        if writer_type.kind == "boolean":
            return pa.array(self._bounded(rows, self._fixed(rows, 1)[:, 0], 0, 2) == 1)
        if writer_type.kind in _FLOATS:
            dtype = _FLOATS[writer_type.kind]
            return pa.array(self._fixed(rows, dtype.itemsize).view(dtype)[:, 0])
        if writer_type.kind == "enum":
            symbol_indices = self._bounded(
                rows, self._longs(rows), 0, len(writer_type.names)
            )
            return pa.array([*writer_type.names, None], pa.string()).take(
                symbol_indices
            )
        self._advance(
            rows, self._longs(rows) if writer_type.kind == "bytes" else writer_type.size
        )
        return pa.nulls(len(rows))

    def _union(
        self,
        writer_type: AvroType,
        target_type: pa.DataType,
        rows: np.ndarray,
        path: tuple,
    ):
        branch_indices = self._bounded(
            rows, self._longs(rows), 0, len(writer_type.parts)
        )
        chunks = [
            self.read(branch_type, target_type, rows[branch_indices == index], path)
            for index, branch_type in enumerate(writer_type.parts or [AvroType("null")])
        ]
        return pa.concat_arrays(chunks).take(
            np.argsort(np.argsort(branch_indices, kind="stable"))
        )

    def _record(
        self,
        writer_type: AvroType,
        target_type: pa.DataType,
        rows: np.ndarray,
        path: tuple,
    ):
        target_fields = (
            {f.name: f.type for f in target_type}
            if pa.types.is_struct(target_type)
            else {}
        )
        # A record that contains itself without consuming any bytes would recurse forever.
        if (
            state := (writer_type, rows.tobytes(), self.at[rows].tobytes())
        ) in self.open_records:
            self.broken[rows] = True
        self.open_records.add(state)
        columns = {
            name: self.read(
                field_type,
                target_fields.get(name, pa.null()),
                rows,
                (*path, name) if target_fields else (),
            )
            for name, field_type in zip(writer_type.names, writer_type.parts)
        }
        self.open_records.discard(state)
        if not target_fields:
            return pa.nulls(len(rows), target_type)
        for name in target_fields.keys() - columns.keys():
            default = pa.scalar(
                self.defaults.get(".".join((*path, name))), target_fields[name]
            )
            columns[name] = pa.repeat(default, len(rows))
        return pa.StructArray.from_arrays(
            [columns[name] for name in target_fields], fields=list(target_type)
        )

    def _entries(
        self,
        writer_type: AvroType,
        target_type: pa.DataType,
        rows: np.ndarray,
        path: tuple,
    ):
        """Read block-encoded maps or arrays, one entry from each active record per iteration."""
        should_keep = writer_type.kind == "map" and pa.types.is_map(target_type)
        item_type = target_type.item_type if should_keep else pa.null()
        parent_chunks, keys, values = [], [], []
        remaining_in_block = np.zeros(len(rows), np.int64)
        active = np.arange(len(rows))
        while active.size:
            at_block_start = active[remaining_in_block[active] == 0]
            counts = self._longs(rows[at_block_start])
            # A negative count is followed by the block's size in bytes.
            self._longs(rows[at_block_start[counts < 0]])
            remaining_in_block[at_block_start] = np.abs(counts)
            active = active[
                (remaining_in_block[active] > 0) & ~self.broken[rows[active]]
            ]
            start_offsets = self.at[rows[active]]
            parent_chunks.append(active)
            if writer_type.kind == "map":
                keys.append(self._strings(rows[active]))
            values.append(
                self.read(writer_type.parts[0], item_type, rows[active], path)
            )
            # Zero-byte entries need not be read individually, so skip the rest of the block.
            consumed_bytes = self.at[rows[active]] > start_offsets
            remaining_in_block[active] = np.where(
                consumed_bytes, remaining_in_block[active] - 1, 0
            )
        if not should_keep:
            return pa.nulls(len(rows), target_type)
        parent_indices = np.concatenate(parent_chunks)
        sort_order = np.argsort(parent_indices, kind="stable")
        offsets = np.searchsorted(
            parent_indices[sort_order], np.arange(len(rows) + 1)
        ).astype(np.int32)
        entries = [
            pa.concat_arrays(chunks).take(sort_order) for chunks in (keys, values)
        ]
        return pa.MapArray.from_arrays(offsets, *entries, type=target_type)

    def read(
        self,
        writer_type: AvroType,
        target_type: pa.DataType,
        rows: np.ndarray,
        path: tuple,
    ) -> pa.Array:
        """Read each record's next value as `target_type`. Pass the null type to skip the value."""
        if self.broken[rows].all():
            return pa.nulls(len(rows), target_type)
        if writer_type.kind == "union":
            return self._union(writer_type, target_type, rows, path)
        if writer_type.kind == "record":
            return self._record(writer_type, target_type, rows, path)
        if writer_type.kind in ("map", "array"):
            return self._entries(writer_type, target_type, rows, path)
        return _cast_or_null(self._scalars(writer_type, rows), target_type)


def decode_column(
    records: pa.Array,
    writer_type: AvroType,
    target_type: pa.StructType,
    defaults: Mapping[str, object],
) -> pa.StructArray:
    """Decode each value, returning null unless it is exactly one complete `writer_type` record.

    Fields are matched by name. Fields missing from the writer schema are filled from `defaults`,
    which is keyed by dotted path.
    """
    reader = _Reader(records, defaults)
    rows = np.arange(len(records))
    # Scale the recursion limit with record size: each nesting level consumes one byte and a few
    # Python frames, which are heap-allocated.
    original_limit = sys.getrecursionlimit()
    max_record_bytes = int((reader.end - reader.at).max(initial=0))
    sys.setrecursionlimit(min(original_limit + 100 * max_record_bytes, 2**31 - 1))
    try:
        decoded = reader.read(writer_type, target_type, rows, ())
    finally:
        sys.setrecursionlimit(original_limit)
    return decoded.take(pa.array(rows, mask=reader.broken | (reader.at != reader.end)))
