"""Stateful streaming jobs, run to completion over a stored table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_millis, unix_millis
from pyspark.sql.types import StructType

from swipewatch.operators.behaviour import profiles
from swipewatch.operators.json_decoding import with_message
from swipewatch.plans.common import (
    create_catch_up_service,
    checkpoint_path,
    columns,
    resolve_output_dir,
    replay_in_arrival_order,
)
from swipewatch.schema import (
    ALERT_DOCUMENT,
    ARCHIVE_ORDER,
    DOUBLE,
    FLAG,
    INSTANT,
    LONG,
    MESSAGE_V2,
    POSITION_COLUMNS,
    TEXT,
    VERDICT_FIELDS,
    WINDOW_METRICS,
    build_schema,
    select_fields,
)
from swipewatch.settings import (
    AMOUNT_THRESHOLD,
    DAY_MS,
    HOUR_MS,
    VelocityRule,
    WindowRule,
)
from swipewatch.sinks.lake import Lake
from swipewatch.sinks.outlets import FolderSink
from swipewatch.sources.tables import (
    read_archive,
    read_table,
    read_topic,
    get_folder_topic,
)
from swipewatch.streaming import arrival_counts, tables, windowed
from swipewatch.streaming.dedup import start_dedup
from swipewatch.streaming.event_time import Lateness
from swipewatch.streaming.history import ArrivalHistory
from swipewatch.streaming.relabelling import PUBLISHED_RECORD, start_relabelling

# Replays are not latency-sensitive, so they use long spans to reduce state size.
_IN_REPLAY = Lateness(span_ms=HOUR_MS)

_CARD_FIGURES = build_schema(
    window_transaction_count=LONG, window_total_amount=DOUBLE, window_avg_amount=DOUBLE
)


def _read_deliveries(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Read only the archive columns a job needs; join on `record_id` to recover the rest."""
    return read_archive(spark, data_dir).select(*ARCHIVE_ORDER, *fields)


def _replay_with_side_output(
    deliveries: DataFrame,
    output_dir: str | None,
    job: Callable[..., None],
    schema: StructType,
    **settings: object,
) -> DataFrame:
    """Replay deliveries through a job that routes rows that are not on time to a side output."""
    folder = resolve_output_dir(deliveries.sparkSession, output_dir)
    sink = FolderSink(f"{folder}/results")
    side_sink = FolderSink(f"{folder}/not_on_time")
    replay_in_arrival_order(
        deliveries, folder, job, output=sink, set_aside=side_sink, **settings
    )
    return sink.read(deliveries.sparkSession, schema)


def _replay_with_history(
    df: DataFrame,
    folder: str,
    job: Callable[..., None],
    *inputs: object,
    **settings: object,
) -> None:
    history = ArrivalHistory(df.sparkSession, checkpoint_path(folder))
    replay_in_arrival_order(df, folder, job, *inputs, history=history, **settings)


def stream_sliding_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: WindowRule = WindowRule(),
    lateness: Lateness = _IN_REPLAY,
) -> DataFrame:
    """Aggregate sliding windows per card and emit each with its rule flags when it closes."""
    deliveries = _read_deliveries(spark, data_dir, "card_last_4", "timestamp", "amount")
    schema = build_schema(
        build_schema(card_last_4=TEXT, window_start=INSTANT),
        _CARD_FIGURES,
        amount_exceeded=FLAG,
        velocity_exceeded=FLAG,
    )
    return _replay_with_side_output(
        deliveries,
        output_dir,
        windowed.start_sliding_windows,
        schema,
        rule=window,
        lateness=lateness,
    )


def stream_window_join(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: WindowRule = WindowRule(),
    lateness: Lateness = _IN_REPLAY,
) -> DataFrame:
    """Left join the transaction stream to its own flagged windows."""
    deliveries = _read_deliveries(spark, data_dir, "card_last_4", "timestamp", "amount")
    schema = build_schema(
        build_schema(record_id=LONG, window_start=INSTANT),
        columns("card_last_4", "amount"),
        WINDOW_METRICS,
    )
    return _replay_with_side_output(
        deliveries,
        output_dir,
        windowed.start_window_join,
        schema,
        rule=window,
        lateness=lateness,
    )


def stream_velocity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    velocity: VelocityRule = VelocityRule(),
    lateness: Lateness = _IN_REPLAY,
) -> DataFrame:
    """Emit event-time velocity alerts from an out-of-order stream."""
    fields = ("transaction_id", "customer_id", "timestamp")
    deliveries = _read_deliveries(spark, data_dir, *fields)
    schema = build_schema(
        columns("record_id", *fields), previous_count=LONG, fraud_reason=TEXT
    )
    return _replay_with_side_output(
        deliveries,
        output_dir,
        windowed.start_velocity,
        schema,
        rule=velocity,
        lateness=lateness,
    )


def stream_trailing_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lateness: Lateness = _IN_REPLAY,
) -> DataFrame:
    """Compute each transaction's per-card metrics over a trailing five-minute event-time window."""
    deliveries = _read_deliveries(spark, data_dir, "card_last_4", "timestamp", "amount")
    schema = build_schema(columns("record_id", "card_last_4"), _CARD_FIGURES)
    return _replay_with_side_output(
        deliveries,
        output_dir,
        windowed.start_trailing_features,
        schema,
        lateness=lateness,
    )


def stream_dedup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lateness: Lateness = _IN_REPLAY,
) -> DataFrame:
    """Deduplicate the transaction stream so that retries do not raise duplicate alerts."""
    fields = ("transaction_id", "timestamp", "customer_id", "amount")
    deliveries = _read_deliveries(spark, data_dir, *fields, "is_fraud")
    schema = build_schema(columns("record_id", *fields), alerted=FLAG)
    return _replay_with_side_output(
        deliveries, output_dir, start_dedup, schema, lateness=lateness
    )


def stream_windowed_detection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: WindowRule = WindowRule(),
    lateness: Lateness = _IN_REPLAY,
) -> DataFrame:
    """Detect fraud on the topic using sender labels and per-card windows, and write to the lake."""
    folder = resolve_output_dir(spark, output_dir)
    document_sink = FolderSink(f"{folder}/documents")
    replay_in_arrival_order(
        read_topic(spark, data_dir),
        folder,
        windowed.start_windowed_detection,
        lake=Lake(spark, f"{folder}/lake"),
        documents=document_sink,
        rule=window,
        lateness=lateness,
    )
    alerts = document_sink.read(
        spark, build_schema(columns(*POSITION_COLUMNS), ALERT_DOCUMENT, WINDOW_METRICS)
    )
    return alerts.drop("processed_at")


def stream_rule_labelling(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = AMOUNT_THRESHOLD,
) -> DataFrame:
    """Label each incoming transaction by amount and per-customer velocity in arrival time."""
    folder = resolve_output_dir(spark, output_dir)
    sink = FolderSink(f"{folder}/labels")
    deliveries = _read_deliveries(
        spark, data_dir, "transaction_id", "customer_id", "amount"
    )
    _replay_with_history(
        deliveries,
        folder,
        arrival_counts.start_rule_labelling,
        output=sink,
        threshold=threshold,
    )
    counts_schema = build_schema(
        columns("record_id", "customer_id"), count_60s=LONG, count_24h=LONG
    )
    return sink.read(spark, build_schema(counts_schema, columns(*VERDICT_FIELDS)))


def stream_label_and_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = AMOUNT_THRESHOLD,
) -> DataFrame:
    """Relabel each topic message, publish it as V2, and maintain running fraud counts."""
    folder = resolve_output_dir(spark, output_dir)
    sinks = {name: FolderSink(f"{folder}/{name}") for name in ("target", "unreadable")}
    records = read_topic(spark, data_dir)
    _replay_with_history(
        records, folder, start_relabelling, threshold=threshold, **sinks
    )
    message_schema = select_fields(
        MESSAGE_V2, ["transaction_id", "customer_profile", *VERDICT_FIELDS]
    )
    return with_message(
        sinks["target"].read(spark, PUBLISHED_RECORD), message_schema
    ).select(
        *POSITION_COLUMNS,
        "message.transaction_id",
        col("record_key").cast("string").alias("message_key"),
        "message.customer_profile.transaction_count_24h",
        "message.is_fraud",
        "message.fraud_reason",
        "message_count",
        "fraud_count",
    )


def stream_activity_warm_start(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count 24-hour activity on the topic, bootstrapping the preceding day from the archive."""
    folder = resolve_output_dir(spark, output_dir)
    sink = FolderSink(f"{folder}/counts")
    records = read_topic(spark, data_dir)
    first_arrival_ms = records.agg(F.min(unix_millis("received_at"))).first()[0]
    lookback_start = timestamp_millis(lit(first_arrival_ms) - DAY_MS)
    seed_df = read_archive(spark, data_dir).filter(col("received_at") > lookback_start)
    _replay_with_history(
        records, folder, arrival_counts.start_activity_counts, seed_df, output=sink
    )
    schema = build_schema(
        columns(*POSITION_COLUMNS, "customer_id"), from_archive=LONG, count_24h=LONG
    )
    return sink.read(spark, schema)


def stream_customer_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Bootstrap a customer profile table from the archive and update it from the topic."""
    folder = resolve_output_dir(spark, output_dir)
    table = tables.profile_table(f"{folder}/profiles")
    records = get_folder_topic(data_dir).stream(spark)
    archive = read_archive(spark, data_dir)
    create_catch_up_service(spark, folder).run(
        tables.start_profiles, records, archive, table=table
    )
    return profiles(table.read(spark))


def stream_fraud_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain running message, fraud and alert counts per arrival date."""
    folder = resolve_output_dir(spark, output_dir)
    table = tables.counter_table(f"{folder}/counters")
    records = get_folder_topic(data_dir).stream(spark)
    create_catch_up_service(spark, folder).run(
        tables.start_counters, records, table=table
    )
    return table.read(spark)


def alert_store_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the topic's alerts into the existing store, leaving one document per transaction."""
    folder = resolve_output_dir(spark, output_dir)
    store = tables.alert_table(f"{folder}/alerts")
    create_catch_up_service(spark, folder).run(
        tables.start_alert_upsert,
        get_folder_topic(data_dir).stream(spark),
        read_table(spark, data_dir, "alert_store"),
        store=store,
        without_id=FolderSink(f"{folder}/alerts_without_id"),
    )
    return tables.with_merge_action(store.read(spark)).select(
        "transaction_id",
        "transaction_time",
        "customer_id",
        "amount",
        "fraud_reason",
        "merge_action",
    )
