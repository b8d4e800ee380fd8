"""Commands that run streaming queries on a topic until interrupted or caught up."""

import signal
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from swipewatch import storage
from swipewatch.cli.addresses import (
    resolve_document_sink,
    resolve_message_sink,
    resolve_record_sink,
    resolve_topic,
)
from swipewatch.operators.avro_decoding import split_header
from swipewatch.operators.json_decoding import as_deliveries
from swipewatch.schema import AVRO_RECORD, REGISTERED_SCHEMA
from swipewatch.settings import (
    ALERT_TRIGGER,
    AMOUNT_THRESHOLD,
    VelocityRule,
    WindowRule,
)
from swipewatch.sinks.lake import Lake
from swipewatch.sinks.outlets import ConsoleSink, FolderSink, TeeSink
from swipewatch.sources.topics import LATEST, KafkaTopic, StartPosition
from swipewatch.streaming.dedup import start_dedup
from swipewatch.streaming.detection import start_avro_detection, start_detection
from swipewatch.streaming.event_time import Lateness
from swipewatch.streaming.history import ArrivalHistory
from swipewatch.streaming.in_order import start_in_arrival_order
from swipewatch.streaming.migration import start_avro_migration
from swipewatch.streaming.relabelling import read_published_totals, start_relabelling
from swipewatch.streaming.scoring import start_scoring
from swipewatch.streaming.service import STREAM_STATUS, StreamService, Transform
from swipewatch.streaming.tables import counter_table, start_counters
from swipewatch.streaming.windowed import start_velocity, start_windowed_detection

Job = Callable[..., None]


@dataclass(frozen=True)
class Subscription:
    """Source topic, start position and stop condition for a streaming service."""

    topic: str
    checkpoint_dir: str
    start: str = LATEST
    start_at: datetime | None = None
    until_caught_up: bool = False
    batch_rows: int | None = None

    def records(self, spark: SparkSession) -> DataFrame:
        return resolve_topic(self.topic).stream(spark, self._start_position())

    def avro_records(self, spark: SparkSession) -> DataFrame:
        topic = resolve_topic(self.topic, AVRO_RECORD)
        records_df = topic.stream(spark, self._start_position())
        return split_header(records_df) if isinstance(topic, KafkaTopic) else records_df

    def serve(
        self, job: Job, stream_df: DataFrame, /, **job_kwargs: object
    ) -> DataFrame:
        """Run `job` and return its final query statuses. Stop gracefully on SIGINT or SIGTERM."""
        service = StreamService(
            stream_df.sparkSession, self.checkpoint_dir, self.until_caught_up
        )
        previous_handlers = {
            signum: signal.signal(signum, lambda *_: service.request_stop())
            for signum in (signal.SIGINT, signal.SIGTERM)
        }
        try:
            statuses = service.run(job, stream_df, **job_kwargs)
        finally:
            for signum, handler in previous_handlers.items():
                signal.signal(signum, handler)
        return storage.create_literal_df(service.spark, statuses, STREAM_STATUS)

    def serve_in_order(
        self,
        spark: SparkSession,
        job: Job,
        decode: Transform = lambda df: df,
        *,
        trigger: str,
        **job_kwargs: object,
    ) -> DataFrame:
        """Run a job that requires arrival order, which file sources do not guarantee."""

        def start_job(service: StreamService, records_df: DataFrame) -> None:
            job(service, decode(records_df), trigger=trigger, **job_kwargs)

        topic = resolve_topic(self.topic)
        backlog_df = topic.stream(spark, self._start_position(), whole_backlog=True)
        if isinstance(topic, KafkaTopic):
            return self.serve(start_job, backlog_df)
        return self.serve(
            start_in_arrival_order,
            backlog_df,
            job=start_job,
            batch_rows=self.batch_rows,
            trigger=trigger,
        )

    def _start_position(self) -> StartPosition:
        return StartPosition(self.checkpoint_dir, self.start, self.start_at)


def detect(
    spark: SparkSession,
    subscription: Subscription,
    lake: str | None = None,
    documents: str | None = None,
    messages: str | None = None,
    metrics: str | None = None,
    debug: bool = False,
    debug_print: bool = False,
    debug_rows: int | None = None,
    threshold: float = AMOUNT_THRESHOLD,
    schema_version: str = "V2",
    strict: bool = False,
    lake_trigger: str | None = None,
    alert_trigger: str = ALERT_TRIGGER,
    independent: bool = False,
) -> DataFrame:
    """Detect fraud on a JSON topic and write to the lake, alert document sink and alert topic."""
    debug_sink = (
        FolderSink(f"{subscription.checkpoint_dir}/debug-view") if debug else None
    )
    if debug_print or debug_rows is not None:
        console_sink = ConsoleSink(debug_rows)
        debug_sink = TeeSink((debug_sink, console_sink)) if debug_sink else console_sink
    return subscription.serve(
        start_detection,
        subscription.records(spark),
        lake=Lake(spark, lake) if lake else None,
        documents=resolve_document_sink(documents) if documents else None,
        messages=resolve_message_sink(messages) if messages else None,
        metrics=FolderSink(metrics) if metrics else None,
        debug=debug_sink,
        threshold=threshold,
        schema_version=schema_version,
        strict=strict,
        lake_trigger=lake_trigger,
        alert_trigger=alert_trigger,
        independent=independent,
    )


def detect_avro(
    spark: SparkSession,
    subscription: Subscription,
    registry: str,
    lake: str,
    documents: str,
    undecodable: str,
    threshold: float = AMOUNT_THRESHOLD,
    trigger: str = ALERT_TRIGGER,
) -> DataFrame:
    """Detect fraud on an Avro topic, using writer schemas from a schema registry table."""
    return subscription.serve(
        start_avro_detection,
        subscription.avro_records(spark),
        read_registry=lambda: spark.read.schema(REGISTERED_SCHEMA).parquet(registry),
        lake=Lake(spark, lake),
        documents=resolve_document_sink(documents),
        undecodable=FolderSink(undecodable),
        threshold=threshold,
        trigger=trigger,
    )


def detect_windows(
    spark: SparkSession,
    subscription: Subscription,
    lake: str,
    documents: str,
    set_aside: str | None = None,
    window: WindowRule = WindowRule(),
    lateness: Lateness = Lateness(),
    trigger: str = ALERT_TRIGGER,
) -> DataFrame:
    """Detect fraud on a JSON topic using the producer's fraud flag and per-card sliding windows.

    Records that are not assigned to a window in time are quarantined, by default under the
    checkpoint directory.
    """
    return subscription.serve_in_order(
        spark,
        start_windowed_detection,
        set_aside=FolderSink(set_aside or f"{subscription.checkpoint_dir}/set-aside"),
        lake=Lake(spark, lake),
        documents=resolve_document_sink(documents),
        rule=window,
        lateness=lateness,
        trigger=trigger,
    )


def detect_velocity(
    spark: SparkSession,
    subscription: Subscription,
    documents: str,
    set_aside: str,
    velocity: VelocityRule = VelocityRule(),
    lateness: Lateness = Lateness(),
    trigger: str = ALERT_TRIGGER,
) -> DataFrame:
    """Monitor a JSON topic and alert when a customer violates the transaction velocity rule."""
    return subscription.serve_in_order(
        spark,
        start_velocity,
        as_deliveries,
        output=resolve_document_sink(documents),
        set_aside=FolderSink(set_aside),
        rule=velocity,
        lateness=lateness,
        trigger=trigger,
    )


def dedup(
    spark: SparkSession,
    subscription: Subscription,
    documents: str,
    set_aside: str,
    threshold: float = AMOUNT_THRESHOLD,
    lateness: Lateness = Lateness(),
    trigger: str = ALERT_TRIGGER,
) -> DataFrame:
    """Deduplicate a JSON topic, emitting each transaction once regardless of redeliveries."""
    return subscription.serve_in_order(
        spark,
        start_dedup,
        as_deliveries,
        output=resolve_document_sink(documents),
        set_aside=FolderSink(set_aside),
        threshold=threshold,
        lateness=lateness,
        trigger=trigger,
    )


def score(
    spark: SparkSession,
    subscription: Subscription,
    model: str,
    documents: str,
    trigger: str = ALERT_TRIGGER,
) -> DataFrame:
    """Compute a risk score for each transaction on a JSON topic using a saved model."""
    return subscription.serve(
        start_scoring,
        subscription.records(spark),
        model_path=model,
        output=resolve_document_sink(documents),
        trigger=trigger,
    )


def label(
    spark: SparkSession,
    subscription: Subscription,
    target: str,
    set_aside: str,
    threshold: float = AMOUNT_THRESHOLD,
    velocity: VelocityRule = VelocityRule(),
    trigger: str = ALERT_TRIGGER,
) -> DataFrame:
    """Label a JSON topic using the amount and velocity rules, and publish keyed V2 messages.

    The message count, fraud count and fraud rate are logged after each batch and shown on exit.
    """
    subscription.serve_in_order(
        spark,
        start_relabelling,
        target=resolve_record_sink(target),
        unreadable=FolderSink(set_aside),
        threshold=threshold,
        velocity=velocity,
        history=ArrivalHistory(spark, subscription.checkpoint_dir),
        trigger=trigger,
    )
    return read_published_totals(spark, subscription.checkpoint_dir)


def count_frauds(
    spark: SparkSession,
    subscription: Subscription,
    counters: str,
    threshold: float = AMOUNT_THRESHOLD,
    trigger: str = ALERT_TRIGGER,
) -> DataFrame:
    """Maintain a table of a JSON topic's daily message, fraud and alert counts; show it on exit."""
    table = counter_table(counters)
    records_df = subscription.records(spark)
    subscription.serve(
        start_counters, records_df, table=table, threshold=threshold, trigger=trigger
    )
    return table.read(spark).orderBy("received_date")


def to_avro(
    spark: SparkSession,
    subscription: Subscription,
    target: str,
    set_aside: str,
    schema_id: int,
    trigger: str = ALERT_TRIGGER,
) -> DataFrame:
    """Republish a JSON topic's schema-conforming messages as V2 Avro, framed with a schema id."""
    return subscription.serve(
        start_avro_migration,
        subscription.records(spark),
        target=resolve_record_sink(target),
        rejected=FolderSink(set_aside),
        schema_id=schema_id,
        trigger=trigger,
    )
