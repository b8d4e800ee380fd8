"""Test data builders. All payments, people and devices are synthetic."""

import json
import os
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from swipewatch.schema import DELIVERY, TOPIC_RECORD

SECOND = 1_000
MINUTE = 60_000
HOUR = 3_600_000
DAY = 86_400_000
# 2026-02-10 10:00 UTC in epoch milliseconds.
T0 = 1_770_717_600_000


def at(epoch_ms: int) -> datetime:
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(milliseconds=epoch_ms)


def message(**overrides: object) -> dict:
    """Build a valid, non-fraudulent V2 message, then apply any field overrides."""
    return {
        "transaction_id": "t",
        "timestamp": T0,
        "amount": 10.0,
        "currency": "EUR",
        "merchant_id": "m",
        "merchant_category": "RETAIL",
        "customer_id": "c",
        "card_type": "DEBIT",
        "card_last_4": "0042",
        "location": {
            "country": "FR",
            "city": "Lyon",
            "latitude": 45.76,
            "longitude": 4.84,
        },
        "transaction_type": "PURCHASE",
        "is_online": False,
        "device_id": None,
        "ip_address": None,
        "risk_score": 0.1,
        "customer_profile": {
            "age": 40,
            "account_age_days": 100,
            "average_transaction_amount": 12.5,
            "transaction_count_24h": 1,
        },
        "metadata": {},
        "is_fraud": False,
        "fraud_reason": "none",
    } | overrides


def delivery(number: int, **overrides: object) -> dict:
    """Build an archived message with ids based on `number` and a default arrival delay of 1s."""
    sent_ms = overrides.get("timestamp") or T0
    received_at = overrides.get("received_at") or at(sent_ms + SECOND)
    defaults = {
        "record_id": number,
        "received_at": received_at,
        "transaction_id": f"t{number}",
    }
    return message(**defaults | overrides)


def record(offset: int, value: dict | str | bytes | None, **overrides: object) -> dict:
    """Build a topic record whose value is a JSON-encoded message, text, raw bytes or null."""
    sent_ms = value.get("timestamp") if isinstance(value, dict) else None
    payload = json.dumps(value) if isinstance(value, dict) else value
    return {
        "partition_id": 0,
        "record_offset": offset,
        "received_at": at((sent_ms if isinstance(sent_ms, int) else T0) + SECOND),
        "record_value": payload.encode() if isinstance(payload, str) else payload,
    } | overrides


def create_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_dataframe(
    spark: SparkSession, rows: Iterable[dict], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def deliveries(spark: SparkSession, *row_overrides: dict) -> DataFrame:
    """Create a DataFrame with one delivery per dict of overrides, numbered from 0."""
    return create_dataframe(
        spark,
        (delivery(n, **overrides) for n, overrides in enumerate(row_overrides)),
        DELIVERY,
    )


def records(spark: SparkSession, *values: dict | str | bytes | None) -> DataFrame:
    """Create a DataFrame with one topic record per value, with offsets starting at 0."""
    return create_dataframe(
        spark,
        (record(*offset_and_value) for offset_and_value in enumerate(values)),
        TOPIC_RECORD,
    )


def sort_nulls_first(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_sorted_rows(df: DataFrame, *expressions: str) -> list[tuple]:
    """Evaluate SQL expressions and collect the rows as sorted tuples."""
    return sort_nulls_first(map(tuple, df.selectExpr(*expressions).collect()))


def collect_ordered_values(
    df: DataFrame, expression: str, by: str = "record_id"
) -> list:
    """Collect the values of a SQL expression, using `by` as the sort key."""
    return [value for _, value in collect_sorted_rows(df, by, expression)]


def get_data_file_mtimes(folder: Path) -> dict[str, int]:
    """Return the modification time of each Parquet file visible to readers, by relative path."""
    paths = {path.relative_to(folder): path for path in folder.rglob("*.parquet")}
    return {
        str(relative_path): path.stat().st_mtime_ns
        for relative_path, path in paths.items()
        if not any(part.startswith("_") for part in relative_path.parts)
    }


class FileStreamSource:
    """A directory-backed streaming source to which tests add one Parquet file at a time."""

    def __init__(self, spark: SparkSession, folder: Path, schema: StructType) -> None:
        self.path = str(folder)
        self._spark = spark
        self._folder = folder
        self._schema = schema
        folder.mkdir()

    def add(self, *rows: dict) -> None:
        filename = f"{len(os.listdir(self._folder))}.parquet"
        pq.write_table(
            create_arrow_table(rows, self._schema), self._folder / f"_{filename}"
        )
        (self._folder / f"_{filename}").rename(self._folder / filename)

    def stream(self) -> DataFrame:
        return self._spark.readStream.schema(self._schema).parquet(self.path)
