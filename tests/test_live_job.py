"""Test the streaming detection job: sinks, restarts, start position and supervision."""

import json
import threading
from itertools import islice
from pathlib import Path

import pytest

from swipewatch.schema import (
    ALERT_DOCUMENT,
    AVRO_RECORD,
    MESSAGE_V2,
    REGISTERED_SCHEMA,
    TEXT,
    TOPIC_RECORD,
    build_schema,
)
from swipewatch.sinks.outlets import FolderSink
from swipewatch.sources.replay import Replay
from swipewatch.sources.topics import EARLIEST, FolderTopic, StartPosition
from swipewatch.streaming.detection import start_avro_detection, start_detection
from swipewatch.streaming.service import Output, StreamFailure, StreamService
from tests.avro_encoding import INVALID_SCHEMAS, encode, to_nullable_avro_schema
from tests.building import (
    HOUR,
    T0,
    FileStreamSource,
    at,
    get_data_file_mtimes,
    deliveries,
    create_dataframe,
    message,
    record,
    collect_sorted_rows,
)
from tests.streams import InMemorySink, FailAfterWriteSink

FRAUD_MESSAGE = message(amount=6000.0)


def test_records_are_written_exactly_once_across_crash_and_restarts(
    spark, service, topic, lake, tmp_path
):
    document_sink = FolderSink(str(tmp_path / "documents"))
    message_sink = FolderSink(str(tmp_path / "messages"), "text")
    alert_sinks = {"documents": document_sink, "messages": message_sink}
    topic.add(record(0, message()), record(1, FRAUD_MESSAGE), record(2, None))
    with pytest.raises(StreamFailure, match="the sink is lost"):
        service.run(
            start_detection,
            topic.stream(),
            lake=FailAfterWriteSink(lake),
            **alert_sinks,
        )

    topic.add(record(7, FRAUD_MESSAGE))
    service.run(start_detection, topic.stream(), lake=lake, **alert_sinks)
    assert collect_sorted_rows(lake.read(), "record_offset") == [(0,), (1,), (2,), (7,)]
    assert document_sink.read(spark, ALERT_DOCUMENT).count() == 2
    assert message_sink.read(spark, build_schema(value=TEXT)).count() == 2

    mtimes_before = get_data_file_mtimes(tmp_path)
    service.run(start_detection, topic.stream(), lake=lake, **alert_sinks)
    assert get_data_file_mtimes(tmp_path) == mtimes_before


def test_lake_stores_full_messages_with_same_processed_at_as_alerts(
    service, topic, lake
):
    document_sink = InMemorySink()
    topic.add(record(0, FRAUD_MESSAGE))
    service.run(start_detection, topic.stream(), lake=lake, documents=document_sink)
    stored = lake.read().first()
    assert stored.asDict(recursive=True).items() >= FRAUD_MESSAGE.items()
    assert document_sink.values("processed_at") == [stored.processed_at]
    assert stored.processing_date is not None


def test_metrics_have_one_row_per_sink_and_batch(service, topic, lake):
    metrics_sink = InMemorySink()
    sinks = {"lake": lake, "documents": FolderSink(f"{lake.path}-documents")}
    for batch in (
        [record(0, FRAUD_MESSAGE), record(1, message())],
        [record(2, message())],
    ):
        topic.add(*batch)
        service.run(start_detection, topic.stream(), metrics=metrics_sink, **sinks)
    assert metrics_sink.rows("sink", "batch_number", "input_rows", "output_rows") == [
        ("documents", 0, 2, 1),
        ("documents", 1, 1, 0),
        ("lake", 0, 2, 2),
        ("lake", 1, 1, 1),
    ]


def test_v2_upgrade_resumes_from_checkpoint_and_preserves_v1_files(
    service, topic, lake
):
    topic.add(record(0, message(is_fraud=True)))
    service.run(start_detection, topic.stream(), lake=lake, schema_version="V1")
    v1_files = get_data_file_mtimes(Path(lake.path))
    topic.add(record(1, message(is_fraud=True)))
    service.run(start_detection, topic.stream(), lake=lake, schema_version="V2")
    assert collect_sorted_rows(lake.read(), "record_offset", "is_fraud") == [
        (0, None),
        (1, True),
    ]
    assert get_data_file_mtimes(Path(lake.path)).items() > v1_files.items()


def test_checkpoint_overrides_start_position_on_restart(spark, service, topic, lake):
    def run_from(**position) -> list[tuple]:
        start = StartPosition(service.checkpoint_dir, **position)
        service.run(
            start_detection, FolderTopic(topic.path).stream(spark, start), lake=lake
        )
        return collect_sorted_rows(lake.read(), "partition_id", "record_offset")

    later = {"received_at": at(T0 + 2 * HOUR)}
    topic.add(record(4, None, **later), record(5, None), record(9, None, **later))
    topic.add(record(0, None, partition_id=1, **later))
    assert run_from(at=at(T0 + HOUR)) == [(0, 9), (1, 0)]
    topic.add(record(10, None, **later))
    assert run_from(at=at(T0 + 3 * HOUR)) == [(0, 9), (0, 10), (1, 0)]
    assert run_from(position=EARLIEST) == [(0, 9), (0, 10), (1, 0)]


def test_large_backlog_is_split_into_micro_batches(spark, service, topic):
    debug_sink = InMemorySink()
    for offset in range(3):
        topic.add(record(offset, message(amount=float(offset))))
    backlog_df = FolderTopic(topic.path, TOPIC_RECORD, max_bytes_per_batch=1).stream(
        spark
    )
    service.run(start_detection, backlog_df, debug=debug_sink)
    assert (
        debug_sink.values("amount") == [0.0, 1.0, 2.0] and len(debug_sink.batches) == 3
    )


def test_failed_stream_is_reported_and_stops_other_streams(spark, topic, tmp_path):
    topic.add(record(0, FRAUD_MESSAGE))
    long_running_service = StreamService(spark, str(tmp_path / "checkpoints"))
    sinks = {
        "documents": FailAfterWriteSink(InMemorySink()),
        "messages": InMemorySink(),
        "debug": InMemorySink(),
    }
    with pytest.raises(StreamFailure, match="documents") as exc_info:
        long_running_service.run(
            start_detection, topic.stream(), independent=True, **sinks
        )
    states = {status.stream: status.state for status in exc_info.value.statuses}
    assert states == {"documents": "failed", "messages": "stopped", "debug": "stopped"}
    assert not spark.streams.active


def test_service_consumes_new_records_until_stop_is_requested(spark, topic, tmp_path):
    long_running_service = StreamService(spark, str(tmp_path / "checkpoints"))

    class StopAtSecondBatch(InMemorySink):
        def write(self, df, batch):
            super().write(df, batch)
            if batch.number == 0:
                topic.add(record(1, FRAUD_MESSAGE))
            else:
                long_running_service.request_stop()

    debug_sink = StopAtSecondBatch()
    watchdog = threading.Timer(120, long_running_service.request_stop)
    topic.add(record(0, message()))
    watchdog.start()
    (status,) = long_running_service.run(
        start_detection, topic.stream(), debug=debug_sink, alert_trigger="1 second"
    )
    watchdog.cancel()
    assert status.state == "stopped" and not spark.streams.active
    assert debug_sink.values("is_fraud_detected") == [False, True]


def test_keyboard_interrupt_stops_all_streams(spark, topic, tmp_path):
    def start_then_interrupt(service):
        start_detection(service, topic.stream(), debug=InMemorySink())
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        StreamService(spark, str(tmp_path / "checkpoints")).run(start_then_interrupt)
    assert not spark.streams.active


def test_avro_records_are_dead_lettered_while_schema_is_unregistered(
    spark, service, lake, tmp_path
):
    topic = FileStreamSource(spark, tmp_path / "avro", AVRO_RECORD)
    registry = FileStreamSource(spark, tmp_path / "registry", REGISTERED_SCHEMA)
    avro_schema = to_nullable_avro_schema(MESSAGE_V2)
    payload = encode(FRAUD_MESSAGE, avro_schema)
    document_sink = InMemorySink()
    dead_letter_sink = InMemorySink()
    for offset in range(2):
        topic.add(record(offset, payload, schema_id=0))
        service.run(
            start_avro_detection,
            topic.stream(),
            lambda: spark.read.schema(REGISTERED_SCHEMA).parquet(registry.path),
            lake=lake,
            documents=document_sink,
            undecodable=dead_letter_sink,
        )
        registry.add({"schema_id": offset, "definition": json.dumps(avro_schema)})
    assert dead_letter_sink.rows("record_offset", "record_value") == [(0, payload)]
    assert collect_sorted_rows(lake.read(), "record_offset") == [(1,)]
    assert document_sink.values("fraud_reason") == ["Spark: High Amount"]


@pytest.mark.parametrize("slices", [4, 10])
def test_replay_preserves_order_after_interruption(spark, service, tmp_path, slices):
    df = deliveries(spark, *({"timestamp": T0 + n * 7 % 20 * HOUR} for n in range(60)))
    sink = InMemorySink()
    for steps_before_stop in (2, None, None):
        replay = Replay(df.repartition(4), str(tmp_path / "replay"), slices)
        for step in islice(replay, steps_before_stop):
            service.run(
                StreamService.start, "replay", step.stream, [Output("seen", sink)]
            )
    arrival_times = [
        sorted(row.received_at for row in batch) for batch in sink.batches.values()
    ]
    assert len(arrival_times) == slices and sum(arrival_times, []) == sink.values(
        "received_at"
    )
    assert sink.values("record_id") == list(range(60))


def test_records_with_invalid_schemas_are_dead_lettered(spark, service, tmp_path):
    topic = FileStreamSource(spark, tmp_path / "avro", AVRO_RECORD)
    lake_sink = InMemorySink()
    dead_letter_sink = InMemorySink()
    schemas = list(enumerate(map(json.dumps, INVALID_SCHEMAS)))
    registry_rows = [
        {"schema_id": schema_id, "definition": text} for schema_id, text in schemas
    ]
    topic.add(
        *(record(schema_id, b"\x00", schema_id=schema_id) for schema_id, _ in schemas)
    )
    sinks = {
        "lake": lake_sink,
        "documents": InMemorySink(),
        "undecodable": dead_letter_sink,
    }
    registry_df = create_dataframe(spark, registry_rows, REGISTERED_SCHEMA)
    service.run(start_avro_detection, topic.stream(), lambda: registry_df, **sinks)
    assert (
        dead_letter_sink.values("status") == ["unknown_schema"] * 4
        and not lake_sink.rows()
    )


def test_lake_trigger_requires_independent_streams(service, topic):
    sinks = {
        "lake": InMemorySink(),
        "documents": InMemorySink(),
        "lake_trigger": "1 minute",
    }
    with pytest.raises(ValueError, match="independent"):
        service.run(start_detection, topic.stream(), **sinks)
    assert (
        len(service.run(start_detection, topic.stream(), independent=True, **sinks))
        == 2
    )
