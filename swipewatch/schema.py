"""Schemas for transaction messages, alerts and stored tables."""

from collections.abc import Iterable, Iterator

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
BYTES = BinaryType()
FLAG = BooleanType()
INSTANT = TimestampType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
LEAST_LONG, GREATEST_LONG = -(2**63), 2**63 - 1


def build_schema(*schemas: StructType, **fields: DataType) -> StructType:
    """Concatenate `schemas` and append `fields` as nullable, since senders enforce no schema."""
    base_fields = [field for schema in schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


def select_fields(schema: StructType, names: Iterable[str]) -> StructType:
    """Return a schema containing only the named top-level fields of `schema`."""
    return StructType([schema[name] for name in names])


def field_paths(schema: StructType, prefix: str = "") -> Iterator[tuple[str, DataType]]:
    """Yield the dotted path and type of every field, with each struct before its nested fields."""
    for field in schema:
        yield prefix + field.name, field.dataType
        if isinstance(field.dataType, StructType):
            yield from field_paths(field.dataType, f"{prefix}{field.name}.")


# The wire format of a transaction. `timestamp` is the event time in epoch milliseconds.
MESSAGE_V1 = build_schema(
    transaction_id=TEXT,
    timestamp=LONG,
    amount=DOUBLE,
    currency=TEXT,
    merchant_id=TEXT,
    merchant_category=TEXT,
    customer_id=TEXT,
    card_type=TEXT,
    card_last_4=TEXT,
    location=build_schema(country=TEXT, city=TEXT, latitude=DOUBLE, longitude=DOUBLE),
    transaction_type=TEXT,
    is_online=FLAG,
    device_id=TEXT,
    ip_address=TEXT,
    risk_score=DOUBLE,
    customer_profile=build_schema(
        age=INT,
        account_age_days=INT,
        average_transaction_amount=DOUBLE,
        transaction_count_24h=INT,
    ),
    metadata=MapType(TEXT, TEXT),
)
MESSAGE_V2 = build_schema(MESSAGE_V1, is_fraud=FLAG, fraud_reason=TEXT)
MESSAGE_VERSIONS = {"V1": MESSAGE_V1, "V2": MESSAGE_V2}
VERDICT_FIELDS = ("is_fraud", "fraud_reason")

# Allowed symbols for the three enum fields in the message schema.
ENUM_SYMBOLS = {
    "merchant_category": (
        "RETAIL",
        "RESTAURANT",
        "TRAVEL",
        "ENTERTAINMENT",
        "GROCERIES",
        "HEALTH",
        "UTILITIES",
        "ONLINE",
        "OTHER",
    ),
    "card_type": ("CREDIT", "DEBIT", "PREPAID"),
    "transaction_type": ("PURCHASE", "WITHDRAWAL", "TRANSFER", "REFUND", "PAYMENT"),
}

# Default values for missing fields, as declared in the message schema.
FIELD_DEFAULTS = {
    "currency": "USD",
    "is_online": False,
    "customer_profile.transaction_count_24h": 0,
    "metadata": {},
    "is_fraud": False,
    "fraud_reason": "none",
}

# Fields declared nullable in the message schema.
OPTIONAL_FIELDS = (
    "location.latitude",
    "location.longitude",
    "device_id",
    "ip_address",
    "risk_score",
    "customer_profile.age",
)

NON_NULL_FIELDS = tuple(
    path for path, _ in field_paths(MESSAGE_V1) if path not in OPTIONAL_FIELDS
)
REQUIRED_FIELDS = tuple(path for path in NON_NULL_FIELDS if path not in FIELD_DEFAULTS)

# A record's position in its topic, and the arrival-order sort keys for the topic and the archive.
POSITION_COLUMNS = ("partition_id", "record_offset")
TOPIC_ORDER = ("received_at", *POSITION_COLUMNS)
ARCHIVE_ORDER = ("received_at", "record_id")

ENVELOPE = build_schema(partition_id=LONG, record_offset=LONG, received_at=INSTANT)
TOPIC_RECORD = build_schema(ENVELOPE, record_key=BYTES, record_value=BYTES)
AVRO_RECORD = build_schema(
    ENVELOPE, record_key=BYTES, schema_id=LONG, record_value=BYTES
)
DELIVERY = build_schema(build_schema(record_id=LONG, received_at=INSTANT), MESSAGE_V2)
REGISTERED_SCHEMA = build_schema(
    schema_id=LONG, subject=TEXT, schema_version=INT, definition=TEXT
)

# Message fields used to build alerts.
ALERT_INPUT_FIELDS = (
    "transaction_id",
    "timestamp",
    "amount",
    "merchant_id",
    "merchant_category",
    "customer_id",
    "card_last_4",
    "location",
    "risk_score",
    "is_fraud",
    "fraud_reason",
)
ALERT_DOCUMENT = build_schema(
    transaction_id=TEXT,
    transaction_time=INSTANT,
    customer_id=TEXT,
    card_last_4=TEXT,
    amount=DOUBLE,
    merchant_id=TEXT,
    merchant_category=TEXT,
    country=TEXT,
    city=TEXT,
    is_fraud=FLAG,
    fraud_reason=TEXT,
    risk_score=DOUBLE,
    processed_at=INSTANT,
)
WINDOW_METRICS = build_schema(window_total_amount=DOUBLE, window_transaction_count=LONG)
STORED_ALERT = build_schema(
    build_schema(document_id=TEXT), ALERT_DOCUMENT, WINDOW_METRICS
)

# JSON payload on the alert topic. `transaction_time` is an ISO 8601 string.
ALERT_MESSAGE = build_schema(
    transaction_id=TEXT,
    transaction_time=TEXT,
    customer_id=TEXT,
    amount=DOUBLE,
    merchant_category=TEXT,
    country=TEXT,
    is_fraud=FLAG,
    fraud_reason=TEXT,
    risk_score=DOUBLE,
)
