"""Tests for the Avro decoder and the schema registry. The corrupt payloads are synthetic."""

import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from swipewatch.functions.avro_binary import decode_column, parse_record_schema
from swipewatch.operators import avro_decoding
from swipewatch.operators.registry import compatibility, schema_usage
from swipewatch.schema import AVRO_RECORD, MESSAGE_V1, MESSAGE_V2, REGISTERED_SCHEMA
from tests.avro_encoding import (
    INVALID_SCHEMAS,
    encode,
    to_nullable_avro_schema,
    build_record_schema,
    encode_zigzag,
)
from tests.building import (
    create_dataframe,
    message,
    record,
    records,
    collect_ordered_values,
)

ALL_TYPES_SCHEMA = build_record_schema(
    count="long",
    skipped=build_record_schema(
        "Skipped",
        raw="bytes",
        digest={"type": "fixed", "name": "Digest", "size": 3},
        samples={"type": "array", "items": "float"},
    ),
    note=["null", "string"],
    kind={"type": "enum", "name": "Kind", "symbols": ["A", "B"]},
    tags={"type": "map", "values": "string"},
    weight="double",
    seen="boolean",
)
TARGET_ARROW_TYPE = pa.struct(
    {
        "count": pa.int64(),
        "note": pa.string(),
        "kind": pa.string(),
        "tags": pa.map_(pa.string(), pa.string()),
        "weight": pa.float64(),
        "seen": pa.bool_(),
    }
)
RECORD_STRATEGY = st.fixed_dictionaries(
    {
        "count": st.integers(-(2**63), 2**63 - 1),
        "skipped": st.fixed_dictionaries(
            {
                "raw": st.binary(),
                "digest": st.binary(min_size=3, max_size=3),
                "samples": st.lists(st.floats(width=32)),
            }
        ),
        "note": st.none() | st.text(),
        "kind": st.sampled_from("AB"),
        "tags": st.dictionaries(st.text(), st.text()),
        "weight": st.floats(allow_nan=False),
        "seen": st.booleans(),
    }
)
deterministic_settings = settings(deadline=None, derandomize=True, database=None)


def decode(
    payloads: list,
    schema: dict = ALL_TYPES_SCHEMA,
    target_type: pa.DataType = TARGET_ARROW_TYPE,
) -> list:
    writer_schema = parse_record_schema(json.dumps(schema))
    decoded = decode_column(
        pa.array(payloads, pa.binary()), writer_schema, target_type, {}
    )
    return decoded.to_pylist(maps_as_pydicts="strict")


def create_registry_df(spark, *schemas: dict):
    versions = (
        {
            "schema_id": n,
            "subject": "s",
            "schema_version": n,
            "definition": json.dumps(schema),
        }
        for n, schema in enumerate(schemas, 1)
    )
    return create_dataframe(spark, versions, REGISTERED_SCHEMA)


@deterministic_settings
@given(
    st.lists(st.tuples(RECORD_STRATEGY, st.none() | st.binary(max_size=15)), max_size=8)
)
def test_valid_records_round_trip_when_interleaved_with_corrupt_records(pairs):
    decoded = decode(
        [
            raw
            for value, corrupt in pairs
            for raw in (encode(value, ALL_TYPES_SCHEMA), corrupt)
        ]
    )
    assert decoded[::2] == [
        {name: value[name] for name in TARGET_ARROW_TYPE.names} for value, _ in pairs
    ]
    assert not any(decoded[1::2])


@deterministic_settings
@given(RECORD_STRATEGY)
def test_rejects_truncated_payloads_and_trailing_bytes(value):
    encoded = encode(value, ALL_TYPES_SCHEMA)
    assert not any(
        decode(
            [encoded + b"\x00", *(encoded[:length] for length in range(len(encoded)))]
        )
    )


@pytest.mark.parametrize(
    ("declared", "raw"),
    [
        ("boolean", b"\x02"),
        ("int", encode_zigzag(2**31)),
        ("long", b"\xff" * 11),
        ("string", encode_zigzag(-1)),
        ("string", encode_zigzag(2**62)),
        ("string", encode_zigzag(1) + b"\xff"),
        (["null", "long"], encode_zigzag(2)),
        ({"type": "enum", "name": "Kind", "symbols": ["A"]}, encode_zigzag(1)),
        ({"type": "array", "items": "null"}, encode_zigzag(2**60)),
    ],
)
def test_rejects_values_invalid_for_declared_type(declared, raw):
    assert decode([raw], build_record_schema(note=declared)) == [None]


def test_decodes_multi_block_maps_with_size_prefixes():
    first_entry, second_entry = (encode(key, "string") * 2 for key in "ab")
    raw = (
        encode_zigzag(-1)
        + encode_zigzag(len(first_entry))
        + first_entry
        + encode_zigzag(1)
        + second_entry
        + encode_zigzag(0)
    )
    (decoded,) = decode(
        [raw], build_record_schema(tags={"type": "map", "values": "string"})
    )
    assert decoded["tags"] == {"a": "a", "b": "b"}


@pytest.mark.parametrize("depth", [1, 120, 3000])
def test_decodes_recursive_record_types(depth):
    linked_list_schema = build_record_schema(
        "Link", count="long", rest=["null", "Link"]
    )
    (decoded,) = decode(
        [
            encode_zigzag(7)
            + (encode_zigzag(1) + encode_zigzag(8)) * depth
            + encode_zigzag(0)
        ],
        linked_list_schema,
    )
    assert decoded["count"] == 7


def test_rejects_infinitely_recursive_records():
    assert decode([b"", b"\x00"], build_record_schema("Loop", again="Loop")) == [
        None,
        None,
    ]


@pytest.mark.parametrize("shipped_bytes", [2**20, 0], ids=["shipped", "joined"])
def test_invalid_schema_is_reported_as_unknown_and_unreadable(
    spark, monkeypatch, shipped_bytes
):
    monkeypatch.setattr(avro_decoding, "MAX_SHIPPED_REGISTRY_BYTES", shipped_bytes)
    registry_df = create_registry_df(
        spark,
        build_record_schema(a="int"),
        *INVALID_SCHEMAS,
        build_record_schema(a="long")
    )
    topic_df = create_dataframe(
        spark, [record(n, b"\x00", schema_id=n) for n in range(1, 7)], AVRO_RECORD
    )
    statuses = collect_ordered_values(
        avro_decoding.decode_avro(topic_df, registry_df), "status", by="schema_id"
    )
    assert statuses == ["ok", *["unknown_schema"] * 4, "ok"]
    compatibility_levels = collect_ordered_values(
        schema_usage(topic_df, registry_df), "compatibility", by="schema_id"
    )
    assert compatibility_levels == [None, *["UNREADABLE"] * 4, "BACKWARD"]


@pytest.mark.parametrize(
    "text", [None, "", "{", '"string"', json.dumps(build_record_schema(a="Unknown"))]
)
def test_invalid_or_non_record_schema_parses_to_none(text):
    assert parse_record_schema(text) is None


@pytest.mark.parametrize("shipped_bytes", [2**20, 0], ids=["shipped", "joined"])
def test_decodes_all_writer_schema_versions_as_v2(spark, monkeypatch, shipped_bytes):
    monkeypatch.setattr(avro_decoding, "MAX_SHIPPED_REGISTRY_BYTES", shipped_bytes)
    v1 = to_nullable_avro_schema(MESSAGE_V1)
    v2 = to_nullable_avro_schema(MESSAGE_V2)
    input_message = message(is_fraud=None, fraud_reason="r")
    payloads = [
        (1, encode(input_message, v1)),
        (2, encode(input_message, v2)),
        (2, b"x"),
        (9, b"y"),
        (None, None),
    ]
    topic_records = (
        record(n, raw, schema_id=schema_id)
        for n, (schema_id, raw) in enumerate(payloads)
    )
    registry_df = create_registry_df(spark, v1, v2)
    decoded_df = avro_decoding.decode_avro(
        create_dataframe(spark, topic_records, AVRO_RECORD), registry_df
    )
    result_expr = "struct(status, location.city, is_fraud, fraud_reason, record_value)"
    assert collect_ordered_values(decoded_df, result_expr, by="record_offset") == [
        ("ok", "Lyon", False, "none", None),
        ("ok", "Lyon", None, "r", None),
        ("corrupt", None, None, None, b"x"),
        ("unknown_schema", None, None, None, b"y"),
        ("unknown_schema", None, None, None, None),
    ]


def test_split_header_extracts_schema_id(spark):
    topic_df = records(
        spark, b"\x00\x00\x00\x01\x02body", b"\x01\x00\x00\x00\x02", b"\x00\x01", None
    )
    split_df = avro_decoding.split_header(topic_df)
    assert collect_ordered_values(
        split_df, "struct(schema_id, record_value)", by="record_offset"
    ) == [
        (258, b"body"),
        (None, b"\x01\x00\x00\x00\x02"),
        (None, b"\x00\x01"),
        (None, None),
    ]


SCHEMA_WITH_DEFAULT = build_record_schema(a="string")
SCHEMA_WITH_DEFAULT["fields"].append({"name": "b", "type": "boolean", "default": False})


@pytest.mark.parametrize(
    ("newer", "verdict"),
    [
        (SCHEMA_WITH_DEFAULT, "FULL"),
        (build_record_schema(a=["null", "string"]), "BACKWARD"),
        (build_record_schema(a="string", b="boolean"), "FORWARD"),
        (build_record_schema(a="int"), "NONE"),
        (build_record_schema(renamed="string"), "NONE"),
        ({"type": "record"}, "UNREADABLE"),
    ],
)
def test_classifies_schema_change_compatibility(spark, newer, verdict):
    assert (
        compatibility(
            spark, json.dumps(build_record_schema(a="string")), json.dumps(newer)
        )
        == verdict
    )


def test_schema_usage_checks_compatibility_with_previous_version(spark):
    registry_df = create_registry_df(
        spark,
        build_record_schema(a="string"),
        SCHEMA_WITH_DEFAULT,
        build_record_schema(a="int"),
    )
    topic_records = [record(0, b"\x00", schema_id=1), record(1, b"", schema_id=1)]
    usage_df = schema_usage(
        create_dataframe(spark, topic_records, AVRO_RECORD), registry_df
    )
    assert collect_ordered_values(
        usage_df, "struct(compatibility, records, undecodable)", by="schema_id"
    ) == [
        (None, 2, 1),
        ("FULL", 0, 0),
        ("NONE", 0, 0),
    ]
