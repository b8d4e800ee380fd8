"""Streaming jobs that upsert into keyed tables: alerts, customer profiles and daily counters."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, isnull, lit, when

from swipewatch import storage
from swipewatch.operators.alerts import STORE_ORDER, alert_documents
from swipewatch.operators.behaviour import merge_profile_sums, profile_sums
from swipewatch.operators.dedup import last_per_key, get_latest_versions, unidentified
from swipewatch.operators.detection import detect_records
from swipewatch.operators.json_decoding import decode_json
from swipewatch.operators.statistics import daily_counters
from swipewatch.schema import ALERT_DOCUMENT, ENVELOPE, TOPIC_ORDER
from swipewatch.settings import ALERT_TRIGGER, AMOUNT_THRESHOLD
from swipewatch.sinks.base import Batch, Sink
from swipewatch.sinks.keyed import KeyedTable
from swipewatch.streaming.service import Output, StreamService


def _get_latest_alerts(alerts: DataFrame) -> DataFrame:
    return get_latest_versions(alerts, TOPIC_ORDER, preexisting=bool_or("preexisting"))


def alert_table(path: str) -> KeyedTable:
    return KeyedTable(path, "transaction_id", _get_latest_alerts)


def profile_table(path: str) -> KeyedTable:
    return KeyedTable(path, "customer_id", merge_profile_sums)


def counter_table(path: str) -> KeyedTable:
    """Return the daily counters table, keyed by `received_date`.

    Counters only increase, so the latest row for a day is the one with the most messages.
    """
    keep_latest = partial(last_per_key, keys=["received_date"], order=["messages"])
    return KeyedTable(path, "received_date", keep_latest, buckets=1)


def start_alert_upsert(
    service: StreamService,
    records: DataFrame,
    existing: DataFrame,
    *,
    store: KeyedTable,
    without_id: Sink,
    threshold: float = AMOUNT_THRESHOLD,
    trigger: str = ALERT_TRIGGER,
) -> None:
    """Upsert one alert document per transaction, built from its latest flagged record.

    On the first run, the store is seeded with the latest `existing` document per transaction.
    Documents retain their source record's topic position, so a replayed or out-of-order record
    cannot overwrite a newer one. Alerts without an id are written to `without_id`.
    """
    if not store.exists(service.spark):
        null_envelope = [
            lit(None).cast(field.dataType).alias(field.name) for field in ENVELOPE
        ]
        columns = [
            *ALERT_DOCUMENT.names,
            *null_envelope,
            lit(True).alias("preexisting"),
        ]
        without_id.write(unidentified(existing).select(*columns), Batch("existing", 0))
        store.seed(get_latest_versions(existing, STORE_ORDER).select(*columns))

    flagged_df = detect_records(records, threshold, alerts_only=True)
    alerts_df = alert_documents(flagged_df, keep=ENVELOPE.names).withColumn(
        "preexisting", lit(False)
    )
    outputs = [
        Output("without_id", without_id, unidentified),
        Output("store", store, _get_latest_alerts),
    ]
    service.start("alert-upsert", alerts_df, outputs, trigger=trigger)


def with_merge_action(stored_alerts: DataFrame) -> DataFrame:
    """Add a `merge_action` column marking each stored alert as `kept`, `updated` or `inserted`."""
    upsert_action = when(col("preexisting"), "updated").otherwise("inserted")
    action = when(isnull("record_offset"), "kept").otherwise(upsert_action)
    return stored_alerts.withColumn("merge_action", action)


def start_profiles(
    service: StreamService,
    records: DataFrame,
    archive: DataFrame,
    *,
    table: KeyedTable,
    threshold: float = AMOUNT_THRESHOLD,
    trigger: str = ALERT_TRIGGER,
) -> None:
    """Seed the profile table from the archive, then upsert customer profiles from each batch."""
    table.seed(profile_sums(archive, threshold))
    decoded_df = decode_json(
        records, fields=["customer_id", "timestamp", "amount", "is_fraud"]
    )
    output = Output("profiles", table, partial(profile_sums, threshold=threshold))
    service.start("profiles", decoded_df, [output], trigger=trigger)


def start_counters(
    service: StreamService,
    records: DataFrame,
    *,
    table: KeyedTable,
    threshold: float = AMOUNT_THRESHOLD,
    trigger: str = ALERT_TRIGGER,
) -> None:
    """Count messages, frauds and alerts by arrival date, and upsert the days that changed.

    State is one row per day, so no watermark is needed and late records are never dropped.
    """
    counters_df = daily_counters(
        decode_json(records, fields=["amount", "is_fraud"]), threshold
    )
    table.seed(storage.create_empty_df(service.spark, counters_df.schema))
    output = Output("counters", table)
    service.start(
        "counters", counters_df, [output], trigger=trigger, output_mode="update"
    )
