"""Generators for small tables of edge cases that conform to the table schemas.

All data, including the corrupted bytes, is synthetic. Values are sampled from short lists so that
ties, hot keys, nulls and boundary values occur frequently.
"""

import json
import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from swipewatch.schema import ALERT_MESSAGE, MESSAGE_V1, MESSAGE_V2
from swipewatch.sources.tables import TABLE_SCHEMAS, table_path
from tests.avro_encoding import encode, to_nullable_avro_schema
from tests.building import DAY, HOUR, MINUTE, create_arrow_table, at, message

# A minute before midnight UTC on 2025-12-31, 2026-01-29 and 2026-01-31.
_NEW_YEAR = 1_767_225_540_000
_FIRST_START = 1_769_731_140_000
_UPGRADE = 1_769_903_940_000
_TIME_STEPS_MS = [
    0,
    0,
    0,
    1,
    59_999,
    MINUTE,
    4 * MINUTE,
    299_999,
    5 * MINUTE,
    9 * MINUTE,
    DAY - 1,
    DAY,
]
_ARRIVAL_DELAYS_MS = [
    0,
    0,
    1,
    1_000,
    1_000,
    MINUTE,
    599_999,
    10 * MINUTE,
    2 * DAY,
    -1,
    -3 * HOUR,
]

_FIELD_VALUE_CHOICES = {
    "amount": [
        None,
        0.0,
        -4000.0,
        0.01,
        0.1,
        0.2,
        2.675,
        12.5,
        2500.0,
        5000.0,
        5000.01,
        1e15,
    ],
    "currency": [None, "", "EUR", "EUR"],
    "merchant_id": [None, "M1", *(f"m{number}" for number in range(14))],
    "merchant_category": [None, "", "retail", "TRAVEL ", "TRAVEL", *["RETAIL"] * 9],
    "customer_id": [
        None,
        "",
        "Hot",
        "é",
        "～",
        "\U0001f600",
        *"abcdefgh",
        *["hot"] * 7,
    ],
    "card_type": [None, "GIFT", *["DEBIT"] * 8],
    "card_last_4": [None, "", "42", "****", "0007", "1111", "0042", "0042", "0042"],
    "location": [
        None,
        dict.fromkeys(message()["location"]),
        *(
            {
                "country": "FR",
                "city": "Lyon",
                "latitude": latitude,
                "longitude": longitude,
            }
            for latitude, longitude in [
                (45.0, 4.0),
                (0.0, 179.9),
                (0.0, -179.9),
                (91.0, 0.0),
            ]
        ),
    ],
    "is_online": [None, True, False, False],
    "device_id": [*[None] * 300, *[""] * 20, *(f"d{number}" for number in range(14))],
    "risk_score": [None, -0.1, 0.0, 0.5, 0.51, 1.0, 1.5],
    "customer_profile": [
        None,
        dict.fromkeys(message()["customer_profile"]),
        *[message()["customer_profile"]] * 6,
    ],
    "metadata": [
        None,
        {},
        {"b": "1", "a": None, "a=": '"is_fraud":\n{'},
        {"note": "x" * 5000},
    ],
    "is_fraud": [None, False, False, False, True],
    "fraud_reason": [None, "none", "none", "unusual_amount", "true"],
}
_MISTYPED_FIELDS = [
    {"amount": "6000"},
    {"is_fraud": 1},
    {"is_fraud": "true"},
    {"timestamp": "2026-02-01"},
    {"location": "Lyon"},
    {"location": {"latitude": "north", "country": "FR", "city": "Lyon"}},
    {"customer_profile": []},
    {"metadata": 7},
    {"card_last_4": 42},
    {"merchant_id": {"id": 1}},
    {"amount": 6000},
    {"Amount": 6000, "extra": [{"is_fraud": True}]},
]
_MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"null",
    b"7",
    b"[]",
    b'[{"amount":1}]',
    b"{}",
    b'{"a":"\xff"}',
]


class _EdgeCaseDataBuilder:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def timed_message(self, *base_times_ms: int) -> tuple[dict, dict]:
        """Return a random message and a dict containing its `received_at` timestamp."""
        jitter_ms = self.pick([0, 0, 0, self.random.randrange(HOUR)])
        sent_ms = self.pick(base_times_ms) + self.pick(_TIME_STEPS_MS) + jitter_ms
        random_id = f"t{self.random.randrange(150)}"
        received_at = at(sent_ms + self.pick(_ARRIVAL_DELAYS_MS)) + timedelta(
            microseconds=self.pick([0, 0, 999])
        )
        fields = message(
            transaction_id=self.pick([None, "copy", "copy", *[random_id] * 4]),
            timestamp=self.pick([None, 0, -1, sent_ms // 1000, *[sent_ms] * 30]),
            **{
                name: self.pick(values) for name, values in _FIELD_VALUE_CHOICES.items()
            },
        )
        return self.pick([dict.fromkeys(fields), *[fields] * 40]), {
            "received_at": received_at
        }

    def json_value(self, fields: dict) -> bytes | None:
        non_null_fields = {
            name: value for name, value in fields.items() if value is not None
        }
        payload_fields = self.pick([fields, non_null_fields]) | self.pick(
            [*_MISTYPED_FIELDS, *[{}] * 40]
        )
        payload = json.dumps(
            payload_fields, ensure_ascii=self.pick([True, False])
        ).encode()
        truncated = payload[: self.random.randrange(len(payload))]
        return self.pick(
            [
                self.pick(_MALFORMED_PAYLOADS),
                truncated,
                payload + b" {}",
                *[payload] * 20,
            ]
        )

    def position(self, number: int) -> dict:
        return {
            "partition_id": self.pick([0, 0, 0, 0, 1, 7]),
            "record_offset": 2**40 + number,
        }

    def delivery(self, number: int) -> dict:
        fields, arrival = self.timed_message(_NEW_YEAR, _FIRST_START)
        return {"record_id": number * 7919 % 10_007 - 5_000, **arrival, **fields}

    def topic_record(self, number: int) -> dict:
        fields, arrival = self.timed_message(_FIRST_START, _UPGRADE)
        raw = {
            "record_key": self.pick([None, b"", b"k"]),
            "record_value": self.json_value(fields),
        }
        return self.position(number) | arrival | raw

    def avro_record(self, number: int) -> dict:
        fields, arrival = self.timed_message(_UPGRADE)
        schema_id = self.pick([None, 3, 99, 1, 1, 2, 2, 2])
        payload = encode(
            fields,
            to_nullable_avro_schema(MESSAGE_V1 if schema_id == 1 else MESSAGE_V2),
        )
        value = self.pick([None, b"", payload[:-1], payload + b"\x00", *[payload] * 10])
        return (
            self.position(number)
            | arrival
            | {"schema_id": schema_id, "record_value": value}
        )

    def framed_record(self, number: int) -> dict:
        unframed = self.avro_record(number)
        header = self.pick([b"\x01", *[b"\x00"] * 9]) + (
            unframed["schema_id"] or 2**32 - 1
        ).to_bytes(4)
        return unframed | {
            "record_value": unframed["record_value"]
            and header + unframed["record_value"]
        }

    def stored_alert(self, number: int) -> dict:
        fields, arrival = self.timed_message(_NEW_YEAR)
        return fields | {
            "document_id": f"doc{number}",
            "transaction_time": (
                None if fields["timestamp"] is None else at(fields["timestamp"])
            ),
            "is_fraud": True,
            "window_transaction_count": 5 if number % 4 == 0 else None,
            "processed_at": arrival["received_at"],
        }

    def fed_alert(self, number: int) -> dict:
        fields, arrival = self.timed_message(_NEW_YEAR)
        alert = {name: fields.get(name) for name in ALERT_MESSAGE.names}
        alert["transaction_time"] = self.pick(
            [None, "soon", "1969-12-31T23:59:59.999Z", "2025-11-16T10:29:57.050Z"]
        )
        return (
            self.position(number) | arrival | {"record_value": self.json_value(alert)}
        )


def _write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            table_path(str(output_dir), name),
        )
    return str(output_dir)


def write_empty_tables(output_dir: Path) -> str:
    return _write_tables(output_dir, {})


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    builder = _EdgeCaseDataBuilder(seed)
    definitions = [
        *(
            json.dumps(to_nullable_avro_schema(schema))
            for schema in (MESSAGE_V1, MESSAGE_V2)
        ),
        "{",
    ]
    tables = {
        "card_transactions": [builder.delivery(number) for number in range(600)],
        "legacy_transactions": [builder.timed_message(_NEW_YEAR)[0] for _ in range(60)]
        * 2,
        "topic_records": [builder.topic_record(number) for number in range(500)],
        "avro_records": [builder.avro_record(number) for number in range(100)],
        "schema_registry": [
            {
                "schema_id": version,
                "subject": "s",
                "schema_version": version,
                "definition": definition,
            }
            for version, definition in enumerate(definitions, 1)
        ],
        "alert_store": [builder.stored_alert(number) for number in range(200)],
        "alert_feed": [builder.fed_alert(number) for number in range(200)],
        "framed_records": [builder.framed_record(number) for number in range(100)],
        "delayed_transactions": [builder.delivery(number) for number in range(100)],
    }
    return _write_tables(
        output_dir, tables | {"schema_history": tables["schema_registry"]}
    )
