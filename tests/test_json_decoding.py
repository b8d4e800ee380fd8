"""Test strict JSON decoding and validation. The malformed payloads are synthetic."""

import json
import random

import pytest
from pyspark.errors import PySparkException

from swipewatch.operators import conformance
from swipewatch.operators.evolution import with_defaults
from swipewatch.operators.json_decoding import as_deliveries, decode_json, with_message
from swipewatch.schema import MESSAGE_V2, TOPIC_RECORD
from swipewatch.sinks.quarantine import Quarantine
from tests.building import (
    create_dataframe,
    message,
    record,
    records,
    collect_sorted_rows,
    collect_ordered_values,
)


def decode(spark, *values) -> list[dict | None]:
    decoded = collect_ordered_values(
        with_message(records(spark, *values)), "message", by="record_offset"
    )
    return [row and row.asDict(recursive=True) for row in decoded]


def is_json_object(text: str) -> bool:
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


def test_decoding_is_independent_of_whitespace_escaping_and_key_order(spark):
    expected = message(
        customer_id='é "\\\n\U0001f600', metadata={"k": "v" * 50_000, "none": None}
    )
    payloads = [
        json.dumps(expected),
        json.dumps(expected, ensure_ascii=False, separators=(",", ":")),
        f" \n{json.dumps(expected | {'unknown': [{}]}, indent=3, sort_keys=True)}\t",
    ]
    assert decode(spark, *payloads) == [expected] * 3


def test_truncated_payload_decodes_to_null(spark):
    payload = json.dumps(
        message(customer_id="é}", metadata={"a": "b"}), ensure_ascii=False
    ).encode()
    assert set(
        decode(spark, *(payload[:length] for length in range(len(payload))))
    ) == {None}


def test_decoding_requires_exactly_one_valid_json_object(spark):
    values = [
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        "[]",
        "[{}]",
        "{} {}",
        "{},{}",
        "{}x",
        "{}]",
    ]
    values += [
        "{'amount': 1}",
        '{"amount": NaN}',
        '{"amount": 1,}',
        b'{"currency": "\xff"}',
    ]
    values += ['{}],"closed":true}', '{}],"other":[1', '{}],"items":[{}']
    assert dict(zip(values, decode(spark, *values))) == dict.fromkeys(values)


def test_fuzzed_payload_validity_matches_python_parser(spark):
    rng = random.Random(3)
    payload = json.dumps(message(metadata={"a": "b"}, amount="mistyped"))
    fuzzed = []
    for _ in range(3000):
        start = rng.randrange(len(payload))
        replacement = "".join(rng.choices('{}[]",:\\ 1e-', k=rng.randint(0, 2)))
        fuzzed.append(
            payload[:start] + replacement + payload[start + rng.choice([0, 1, 2, 30]) :]
        )
    decodable = {
        text: row is not None for text, row in zip(fuzzed, decode(spark, *fuzzed))
    }
    assert [text for text in fuzzed if decodable[text] != is_json_object(text)] == []


def test_type_mismatch_nulls_only_the_affected_field(spark):
    cases = [
        *(("amount", value) for value in ("12.5", "NaN", "", True, [1], {"amount": 1})),
        *(("timestamp", value) for value in ("2026-02-10", 1.5, 2**64)),
        *(("is_fraud", value) for value in ("true", 1, 0)),
        *(("location", value) for value in ("Lyon", 7, [{"city": "Lyon"}])),
        *(("metadata", value) for value in ("{}", [])),
        *(("merchant_id", value) for value in (True, {"id": 1}, ["m"])),
    ]
    decoded = decode(
        spark, *(json.dumps(message(**{name: value})) for name, value in cases)
    )
    assert decoded == [message(**{name: None}) for name, _ in cases]


def test_nested_type_mismatch_preserves_other_struct_fields(spark):
    location = message()["location"]
    decoded = decode(spark, message(location=location | {"latitude": "north"}))
    assert decoded == [message(location=location | {"latitude": None})]


def test_numbers_are_coerced_and_json_like_strings_are_preserved(spark):
    json_like_fields = {"merchant_id": "true", "device_id": '{"a":1}', "currency": "[]"}
    decoded = decode(spark, message(amount=12, card_last_4=42, **json_like_fields))
    assert decoded == [message(amount=12.0, card_last_4="42", **json_like_fields)]


def test_defaults_fill_missing_fields_but_preserve_null_structs(spark):
    records_df = records(spark, "{}", '{"currency": "", "customer_profile": {}}')
    filled_df = with_defaults(decode_json(records_df))
    columns = "currency, is_online, customer_profile.transaction_count_24h, metadata, is_fraud"
    assert collect_ordered_values(
        filled_df, f"struct({columns})", by="record_offset"
    ) == [
        ("USD", False, None, {}, False),
        ("", False, 0, {}, False),
    ]


def test_quarantine_stores_raw_records_with_first_validation_error(spark, tmp_path):
    invalid_payloads = {
        "empty": b"",
        "malformed": b"\xff",
        "wrong_type": json.dumps(message(amount="1", merchant_id=None)).encode(),
        "missing_required": json.dumps(message(location={}, card_type="GIFT")).encode(),
        "unknown_symbol": json.dumps(message(card_type="debit")).encode(),
    }
    valid = message(currency=None, is_fraud=None)
    quarantine = Quarantine(spark, str(tmp_path / "messages"))
    for _ in range(2):
        quarantine.replace(
            conformance.validate(records(spark, valid, *invalid_payloads.values()))
        )
    assert collect_sorted_rows(
        quarantine.rejected(), "status", "record_value"
    ) == sorted(invalid_payloads.items())
    accepted = quarantine.accepted().select(*MESSAGE_V2.names).collect()
    assert [row.asDict(recursive=True) for row in accepted] == [valid]


def test_field_profile_distinguishes_types_and_uses_last_duplicate_key(spark):
    payload = r'{"a": "true", "b": true, "c": "1", "d": 1, "e": null, "\"": [], "": {"x": 1}, "a": 2}'
    profile_df = conformance.profile_json_fields(records(spark, payload, payload[:-1]))
    assert dict(
        collect_sorted_rows(
            profile_df.filter("messages = 1"), "field_name", "json_type"
        )
    ) == {
        "a": "number",
        "b": "boolean",
        "c": "string",
        "d": "number",
        "e": "null",
        '"': "array",
        "": "object",
    }


def test_record_ids_are_ordered_by_partition_and_offset(spark):
    positions = [(0, 0), (0, 2**48 - 1), (1, 0), (9, 5)]
    rows = [
        record(offset, {"amount": offset}, partition_id=partition)
        for partition, offset in positions
    ]
    deliveries_df = as_deliveries(create_dataframe(spark, reversed(rows), TOPIC_RECORD))
    assert collect_ordered_values(deliveries_df, "amount") == [
        offset for _, offset in positions
    ]
    with pytest.raises(PySparkException, match="does not fit"):
        as_deliveries(
            create_dataframe(spark, [record(2**48, "{}")], TOPIC_RECORD)
        ).collect()


def test_field_profile_groups_by_unescaped_key(spark):
    payloads = (
        r'{"a\" b": 1}',
        r'{"a\u0022 b": 2}',
        r'{"a\u0022b": 3}',
        r'{"a\\u0022": "\u0022"}',
    )
    profile_df = conformance.profile_json_fields(records(spark, *payloads))
    assert collect_sorted_rows(profile_df, "field_name", "json_type", "messages") == [
        ('a" b', "number", 2),
        ('a"b', "number", 1),
        ("a\\u0022", "string", 1),
    ]
