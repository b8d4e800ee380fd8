"""Tests for migrating JSON messages to Avro. The invalid messages are synthetic."""

import json

from swipewatch.operators.avro_decoding import parse_definition
from swipewatch.operators.avro_encoding import build_avro_schema, to_framed_avro
from tests.building import message, records, collect_ordered_values
from tests.plain_migration import build_framed_message

PROFILE = message()["customer_profile"]
VALID_MESSAGES = [
    message(),
    message(
        timestamp=-(2**63),
        amount=-0.0,
        customer_id="é🙂",
        device_id="",
        currency="true",
    ),
    message(timestamp=2**63 - 1, amount=7, card_last_4=42, risk_score=None, extra=[1]),
    message(
        currency=None, is_online=None, metadata=None, is_fraud=None, fraud_reason=None
    ),
    message(metadata={"b": "[x", "é": 1, "a": "x" * 20_000, "": "{}"}),
    message(customer_profile=PROFILE | {"age": None, "transaction_count_24h": None}),
]
INVALID_MESSAGES = [
    message(amount="7"),
    message(timestamp=1.5),
    message(is_online=0),
    message(device_id=True),
    message(currency=["EUR"]),
    message(location={"country": "FR", "city": {}}),
    message(location={"country": "FR"}),
    message(customer_id=None),
    message(card_type="debit"),
    message(metadata={"a": None}),
    message(metadata={"a": False}),
    message(metadata={"a": {}}),
    message(metadata=[]),
    message(customer_profile=PROFILE | {"age": 2**31}),
    {},
]


def test_encodes_only_valid_messages(spark):
    payloads = [json.dumps(msg).encode() for msg in VALID_MESSAGES + INVALID_MESSAGES]
    migrated_df = to_framed_avro(records(spark, *payloads), 7)
    expected = [
        (True, *build_framed_message(payload, 7))
        for payload in payloads[: len(VALID_MESSAGES)]
    ]
    expected += [(False, None, payload) for payload in payloads[len(VALID_MESSAGES) :]]
    result_expr = "struct(conforms, string(record_key), record_value)"
    assert (
        collect_ordered_values(migrated_df, result_expr, by="record_offset") == expected
    )


def test_java_avro_reader_decodes_migrated_message_with_generated_schema(spark):
    input_message = message(metadata={"a": "1", "b": "é"}, device_id="d")
    avro = spark._jvm.org.apache.avro
    value = to_framed_avro(records(spark, input_message), 7).first().record_value
    reader = avro.generic.GenericDatumReader(
        parse_definition(spark, json.dumps(build_avro_schema()))
    )
    decoder = avro.io.DecoderFactory.get().binaryDecoder(value[5:], None)
    assert (
        json.loads(reader.read(None, decoder).toString()) == input_message
        and decoder.isEnd()
    )
