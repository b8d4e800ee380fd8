"""Jobs that run streaming detection on a stored topic until caught up, then read the sinks."""

from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit

from swipewatch import storage
from swipewatch.operators.alerts import (
    decode_alert_messages,
    get_earliest_transaction_alerts,
)
from swipewatch.operators.detection import DEBUG_COLUMNS, DETECTION_COLUMNS
from swipewatch.operators.evolution import with_defaults
from swipewatch.operators.json_decoding import decode_json
from swipewatch.plans.common import create_catch_up_service, columns, resolve_output_dir
from swipewatch.schema import (
    ALERT_DOCUMENT,
    ALERT_MESSAGE,
    POSITION_COLUMNS,
    VERDICT_FIELDS,
)
from swipewatch.settings import AMOUNT_THRESHOLD
from swipewatch.sinks.lake import DAY_COLUMNS, Lake
from swipewatch.sinks.outlets import FolderSink
from swipewatch.sources.replay import Replay
from swipewatch.sources.tables import read_table, read_topic, get_folder_topic
from swipewatch.sources.topics import LATEST, StartPosition
from swipewatch.streaming.detection import start_avro_detection, start_detection
from swipewatch.streaming.metrics import PROGRESS_SCHEMA, summarize_by_sink
from swipewatch.streaming.service import STREAM_STATUS, StreamStatus

_VERDICT_VIEW = (
    "transaction_id",
    "transaction_time",
    "customer_id",
    "amount",
    *DETECTION_COLUMNS,
)


class _Deployment:
    """The streaming job's sinks and checkpoints under a single output directory."""

    def __init__(self, spark: SparkSession, output_dir: str | None) -> None:
        self.folder = resolve_output_dir(spark, output_dir)
        self.service = create_catch_up_service(spark, self.folder)
        self.lake = Lake(spark, f"{self.folder}/lake")
        self.documents = FolderSink(f"{self.folder}/documents")
        self.messages = FolderSink(f"{self.folder}/messages", "text")
        self.debug = FolderSink(f"{self.folder}/debug")
        self.metrics = FolderSink(f"{self.folder}/metrics")
        self.durable = {
            "lake": self.lake,
            "documents": self.documents,
            "messages": self.messages,
        }

    def detect(self, data_dir: str, **settings: object) -> list[StreamStatus]:
        records_df = get_folder_topic(data_dir).stream(self.service.spark)
        return self.service.run(start_detection, records_df, **settings)


def stream_detect_and_route(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = AMOUNT_THRESHOLD,
) -> DataFrame:
    """Run the full streaming job and return the rows in the lake and both alert sinks."""
    deployment = _Deployment(spark, output_dir)
    deployment.detect(data_dir, threshold=threshold, **deployment.durable)

    rename_map = dict(zip(VERDICT_FIELDS, DETECTION_COLUMNS))
    messages_df = decode_alert_messages(deployment.messages.read_lines(spark))
    sink_dfs = {
        "lake": deployment.lake.read(columns(*_VERDICT_VIEW)),
        "documents": deployment.documents.read(
            spark, ALERT_DOCUMENT
        ).withColumnsRenamed(rename_map),
        "messages": messages_df.withColumnsRenamed(rename_map),
    }
    tagged_dfs = [
        df.select(lit(name).alias("sink"), *_VERDICT_VIEW)
        for name, df in sink_dfs.items()
    ]
    return reduce(DataFrame.union, tagged_dfs)


def inspect_live_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, how_many: int = 5
) -> DataFrame:
    """Run the streaming job, count and sample its alert documents, and replay its alert topic."""
    deployment = _Deployment(spark, output_dir)
    deployment.detect(
        data_dir, documents=deployment.documents, messages=deployment.messages
    )

    output_columns = [
        "transaction_id",
        "transaction_time",
        "customer_id",
        "amount",
        "fraud_reason",
    ]
    documents_df = deployment.documents.read(spark, ALERT_DOCUMENT)
    sections = {
        "count": documents_df.agg(count("*").alias("documents")),
        "sample": get_earliest_transaction_alerts(documents_df, how_many).select(
            output_columns
        ),
        "replay": decode_alert_messages(deployment.messages.read_lines(spark)).select(
            output_columns
        ),
    }
    tagged_dfs = (
        df.select(lit(name).alias("section"), "*") for name, df in sections.items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs)


def stream_lake_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream every record into the lake, decoded, with fraud flags, partitioned by event date."""
    deployment = _Deployment(spark, output_dir)
    deployment.detect(data_dir, lake=deployment.lake)
    return deployment.lake.read(columns("location", *_VERDICT_VIEW)).select(
        "transaction_id",
        "customer_id",
        "amount",
        "location.country",
        "transaction_time",
        *DAY_COLUMNS,
        *DETECTION_COLUMNS,
    )


def stream_alert_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream flagged transactions into the document store as flat alerts for investigators."""
    deployment = _Deployment(spark, output_dir)
    deployment.detect(data_dir, documents=deployment.documents)
    return deployment.documents.read(spark, ALERT_DOCUMENT).drop("processed_at")


def stream_alert_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Republish flagged transactions as JSON messages for downstream consumers."""
    deployment = _Deployment(spark, output_dir)
    deployment.detect(data_dir, messages=deployment.messages)
    return decode_json(deployment.messages.read_lines(spark), ALERT_MESSAGE)


def stream_debug_view(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the detection result for every transaction, flagged or not, to the debug sink."""
    deployment = _Deployment(spark, output_dir)
    deployment.detect(data_dir, debug=deployment.debug)
    return deployment.debug.read(spark, columns(*DEBUG_COLUMNS))


def stream_avro_detection(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the streaming job on the Avro topic, accepting any registered schema version."""
    deployment = _Deployment(spark, output_dir)
    deployment.service.run(
        start_avro_detection,
        get_folder_topic(data_dir, "avro_records").stream(spark),
        lambda: read_table(spark, data_dir, "schema_registry"),
        lake=deployment.lake,
        documents=deployment.documents,
        undecodable=FolderSink(f"{deployment.folder}/undecodable"),
    )
    return deployment.lake.read(columns(*POSITION_COLUMNS, *_VERDICT_VIEW)).drop(
        *DAY_COLUMNS
    )


def stream_restart_recovery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stop the job midway, restart it twice, and report lake copies and alert status per record."""
    deployment = _Deployment(spark, output_dir)
    settings = {
        "lake": deployment.lake,
        "documents": deployment.documents,
        "document_extras": POSITION_COLUMNS,
    }
    for step in Replay(read_topic(spark, data_dir), f"{deployment.folder}/replay"):
        deployment.service.run(start_detection, step.stream, **settings)
        if step.is_last:
            deployment.service.run(start_detection, step.stream, **settings)

    lake_df = deployment.lake.read(
        columns(*POSITION_COLUMNS, "transaction_id")
    ).withColumn("in_lake", lit(True))
    alerts_df = deployment.documents.read(spark, columns(*POSITION_COLUMNS)).withColumn(
        "in_lake", lit(False)
    )
    return (
        lake_df.unionByName(alerts_df, allowMissingColumns=True)
        .groupBy(*POSITION_COLUMNS)
        .agg(
            F.max("transaction_id").alias("transaction_id"),
            count_if("in_lake").alias("lake_copies"),
            bool_or(~col("in_lake")).alias("alerted"),
        )
    )


def stream_start_at_latest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    position: str = LATEST,
    first_start: datetime = datetime(2026, 1, 30, tzinfo=UTC),
) -> DataFrame:
    """Start the streaming job from the latest offsets by default, skipping the topic's backlog."""
    deployment = _Deployment(spark, output_dir)
    start_position = StartPosition(
        deployment.service.checkpoint_dir, position, first_start
    )
    deployment.service.run(
        start_detection,
        get_folder_topic(data_dir).stream(spark, start_position),
        lake=deployment.lake,
    )
    lake_df = deployment.lake.read(
        columns(*POSITION_COLUMNS, "transaction_id", "is_fraud_detected")
    )
    return lake_df.drop(*DAY_COLUMNS)


def stream_schema_upgrade(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    upgrade_at: datetime = datetime(2026, 2, 1, tzinfo=UTC),
) -> DataFrame:
    """Consume as V1, resume as V2 from the same checkpoint, and read the shared lake as V2."""
    deployment = _Deployment(spark, output_dir)
    for step in Replay(
        read_topic(spark, data_dir), f"{deployment.folder}/replay", at=[upgrade_at]
    ):
        version = "V2" if step.is_last else "V1"
        deployment.service.run(
            start_detection, step.stream, lake=deployment.lake, schema_version=version
        )
    read_schema = columns(
        *POSITION_COLUMNS,
        "transaction_id",
        "amount",
        "consumer_version",
        *VERDICT_FIELDS,
    )
    return with_defaults(deployment.lake.read(read_schema), VERDICT_FIELDS).drop(
        *DAY_COLUMNS
    )


def stream_progress_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the streaming job with a metrics table and aggregate its progress metrics per sink."""
    deployment = _Deployment(spark, output_dir)
    deployment.detect(data_dir, metrics=deployment.metrics, **deployment.durable)
    return summarize_by_sink(
        deployment.metrics.read(spark, PROGRESS_SCHEMA), list(deployment.durable)
    )


def stream_supervision(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run one stream per sink in a single service and report their final states and row counts.

    If any stream fails, all are stopped and `StreamFailure` identifies the stream and the cause.
    """
    deployment = _Deployment(spark, output_dir)
    sinks = {**deployment.durable, "debug": deployment.debug}
    statuses = deployment.detect(
        data_dir, metrics=deployment.metrics, independent=True, **sinks
    )
    sink_metrics_df = summarize_by_sink(
        deployment.metrics.read(spark, PROGRESS_SCHEMA), list(sinks)
    )
    return (
        storage.create_literal_df(spark, statuses, STREAM_STATUS)
        .join(sink_metrics_df, col("stream") == col("sink"))
        .select("stream", "state", "error", "input_rows", "output_rows")
    )
