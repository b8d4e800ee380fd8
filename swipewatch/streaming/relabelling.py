"""Producer-side streaming job: label each message, publish it as V2, and track fraud counts."""

import json
import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    struct,
    unix_micros,
)

from swipewatch import storage
from swipewatch.operators.json_decoding import with_message
from swipewatch.operators.publishing import to_json_column
from swipewatch.operators.running import count_before, with_running
from swipewatch.schema import (
    DOUBLE,
    ENVELOPE,
    LONG,
    MESSAGE_V1,
    MESSAGE_V2,
    POSITION_COLUMNS,
    TOPIC_RECORD,
    build_schema,
)
from swipewatch.settings import ALERT_TRIGGER, AMOUNT_THRESHOLD, VelocityRule
from swipewatch.sinks.base import Batch, Sink
from swipewatch.streaming.arrival_counts import rule_labeller
from swipewatch.streaming.history import ArrivalHistory
from swipewatch.streaming.service import Output, StreamService

log = logging.getLogger(__name__)

# A published record keeps its source position. The running counts include the record itself.
PUBLISHED_RECORD = build_schema(TOPIC_RECORD, message_count=LONG, fraud_count=LONG)
REPORT_SCHEMA = build_schema(messages=LONG, frauds=LONG, fraud_rate_percent=DOUBLE)


class Totals(NamedTuple):
    messages: int = 0
    frauds: int = 0

    @property
    def fraud_rate_percent(self) -> float:
        return 100 * self.frauds / max(self.messages, 1)


def _totals_folder(checkpoint_dir: str) -> str:
    return f"{checkpoint_dir}/totals"


def _read_totals_before(spark: SparkSession, folder: str, batch_number: int) -> Totals:
    for previous_batch in reversed(range(batch_number)):
        if storage.exists(spark, f"{folder}/{previous_batch}"):
            return Totals(
                **json.loads(storage.read_marker(spark, folder, str(previous_batch)))
            )
    return Totals()


def read_published_totals(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """Return one row with the job's cumulative message count, fraud count and fraud rate."""
    folder = _totals_folder(checkpoint_dir)
    latest_batch = max(map(int, storage.list_visible_names(spark, folder)), default=-1)
    totals = _read_totals_before(spark, folder, latest_batch + 1)
    return storage.create_literal_df(
        spark, [(*totals, totals.fraud_rate_percent)], REPORT_SCHEMA
    )


def _to_keyed_records(labelled_df: DataFrame) -> DataFrame:
    """Serialize rows as keyed V2 messages. A missing profile gets only the 24-hour count."""
    field_names = MESSAGE_V2["customer_profile"].dataType.names
    overrides = {"transaction_count_24h": col("count_24h")}
    profile_fields = [
        overrides.get(name, col(f"customer_profile.{name}")).alias(name)
        for name in field_names
    ]
    return labelled_df.withColumn("customer_profile", struct(profile_fields)).select(
        *ENVELOPE.names,
        col("customer_id").cast("binary").alias("record_key"),
        to_json_column(MESSAGE_V2).cast("binary").alias("record_value"),
        unix_micros("received_at").alias("arrival"),
        "is_fraud",
    )


class _Publisher:
    """A sink that publishes labelled messages with running counts, then saves the new totals."""

    def __init__(self, target: Sink, totals_folder: str) -> None:
        self._target, self._folder = target, totals_folder

    def write(self, df: DataFrame, batch: Batch) -> None:
        spark = df.sparkSession
        is_fraud = col("is_fraud")
        previous_totals = _read_totals_before(spark, self._folder, batch.number)
        with storage.Scratch() as scratch:
            records_df = scratch.store(_to_keyed_records(df))
            running_counts = {
                "messages": count_before(),
                "frauds": count_before(is_fraud),
            }
            output_df = with_running(
                records_df, [], ["arrival", *POSITION_COLUMNS], **running_counts
            ).withColumns(
                {
                    "message_count": col("messages") + previous_totals.messages + 1,
                    "fraud_count": col("frauds")
                    + previous_totals.frauds
                    + is_fraud.cast("int"),
                }
            )
            self._target.write(output_df.select(PUBLISHED_RECORD.names), batch)
            message_count, fraud_count = records_df.agg(
                count("*"), count_if(is_fraud)
            ).first()
        new_totals = Totals(
            previous_totals.messages + message_count,
            previous_totals.frauds + fraud_count,
        )
        if not storage.exists(spark, f"{self._folder}/{batch.number}"):
            totals_json = json.dumps(new_totals._asdict())
            storage.write_marker(spark, self._folder, str(batch.number), totals_json)
        log.info(
            "%d messages so far, %d frauds (%.1f%%)",
            *new_totals,
            new_totals.fraud_rate_percent,
        )


def start_relabelling(
    service: StreamService,
    records: DataFrame,
    *,
    target: Sink,
    unreadable: Sink,
    threshold: float = AMOUNT_THRESHOLD,
    velocity: VelocityRule = VelocityRule(),
    history: ArrivalHistory | None = None,
    trigger: str = ALERT_TRIGGER,
) -> None:
    """Publish every parseable JSON record with a new fraud label and its customer's 24-hour count.

    Windows are based on `received_at`; the producer's own label and timestamp are ignored.
    Malformed records are written to `unreadable` unchanged.
    """

    def select_malformed(batch_df: DataFrame) -> DataFrame:
        return batch_df.filter(isnull("message")).drop("message")

    def select_parsed(batch_df: DataFrame) -> DataFrame:
        return batch_df.filter(isnotnull("message")).select(
            *ENVELOPE.names, "message.*"
        )

    publisher = _Publisher(target, _totals_folder(service.checkpoint_dir))
    history = history or ArrivalHistory(service.spark, service.checkpoint_dir)
    labeller = rule_labeller(history, POSITION_COLUMNS, publisher, threshold, velocity)
    outputs = [
        Output("unreadable", unreadable, select_malformed),
        Output("messages", labeller, select_parsed),
    ]
    service.start(
        "relabelling", with_message(records, MESSAGE_V1), outputs, trigger=trigger
    )
