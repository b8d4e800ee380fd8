"""Tests for the CLI and source/sink address resolution. Hosts and credentials are fake."""

import json
import os
import signal
from datetime import UTC, date, datetime

import pytest

from swipewatch.catalog import JOBS
from swipewatch.cli.addresses import (
    resolve_document_sink,
    resolve_message_sink,
    resolve_topic,
)
from swipewatch.cli.main import build_parser, execute
from swipewatch.cli.options import build_kwargs
from swipewatch.schema import (
    DELIVERY,
    ENVELOPE,
    MESSAGE_V2,
    TEXT,
    TOPIC_RECORD,
    build_schema,
)
from swipewatch.settings import WindowRule
from swipewatch.sinks.base import Batch
from swipewatch.sinks.outlets import ConnectorSink, ConsoleSink, FolderSink
from swipewatch.sources.tables import table_path
from swipewatch.sources.topics import StartPosition, from_kafka_columns
from tests.building import (
    HOUR,
    MINUTE,
    SECOND,
    T0,
    at,
    deliveries,
    message,
    record,
    collect_sorted_rows,
)

CATCH_UP_ARGS = "--checkpoint-dir ~/checkpoints --start earliest --until-caught-up"


@pytest.fixture
def swipewatch(spark, tmp_path):
    """Return a CLI runner that expands `~` to the test's temporary directory."""

    def run(command_line: str) -> int:
        argv = [arg.replace("~", str(tmp_path)) for arg in command_line.split()]
        return execute(spark, build_parser().parse_args(argv))

    return run


def settings(command_line: str) -> dict:
    options = build_parser().parse_args(command_line.split())
    return build_kwargs(options.run, options)


def test_jobs_require_only_data_dir_and_preserve_defaults():
    parser = build_parser()
    for name, job in JOBS.items():
        options = parser.parse_args(["run", name, "--data-dir", "tables"])
        assert tuple(build_kwargs(job, options).values()) == (
            "tables",
            *(job.__defaults__ or ()),
        )


def test_options_are_parsed_into_typed_settings():
    job_kwargs = settings(
        "run alert_episodes --data-dir d --length-ms 600000 --slide-ms 120000"
    )
    assert job_kwargs["window"] == WindowRule(600_000, 120_000)
    assert settings("compact --lake l --before 2026-02-01")["before"] == date(
        2026, 2, 1
    )
    cutoff = settings("run risk_model --data-dir d --cut 2026-01-02T03:00")["cut"]
    assert cutoff == datetime(2026, 1, 2, 3, tzinfo=UTC)


def test_job_prints_and_saves_result(spark, swipewatch, data_dir, tmp_path, capsys):
    assert (
        swipewatch(
            f"run alert_sample --data-dir {data_dir} --how-many 3 --save ~/sample"
        )
        == 0
    )
    assert "sample_rank" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path / "sample")).count() == 3


def test_command_cleans_up_intermediate_tables(spark, swipewatch, data_dir, tmp_path):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    initial_entries = set(os.listdir(checkpoint_dir))
    assert swipewatch(f"run alert_latency --data-dir {data_dir} --save ~/latency") == 0
    assert set(os.listdir(checkpoint_dir)) == initial_entries
    assert spark.read.parquet(str(tmp_path / "latency")).count() > 0


def test_compacts_output_folder(spark, swipewatch, tmp_path):
    for batch_id in range(4):
        FolderSink(f"{tmp_path}/alerts").write(
            spark.range(1), Batch("stream", batch_id)
        )
    assert swipewatch("compact-folder --folder ~/alerts") == 0
    assert len(os.listdir(tmp_path / "alerts")) == 2


def test_streaming_job_preserves_published_transactions(spark, swipewatch, tmp_path):
    input_df = deliveries(
        spark, {}, {"amount": 200.0}, {"customer_id": "é", "metadata": {"k": None}}
    )
    input_df.write.parquet(str(tmp_path / "archive"))
    for command_line in (
        "publish --archive ~/archive --topic ~/topic",
        f"detect --topic ~/topic {CATCH_UP_ARGS} --lake ~/lake --messages ~/messages --threshold 100",
        "compact --lake ~/lake",
        "scan --lake ~/lake --first-day 2026-02-10 --last-day 2026-02-10 --save ~/day",
    ):
        assert swipewatch(command_line) == 0
    json_expr = f"to_json(struct({', '.join(MESSAGE_V2.names)}))"
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "day")), json_expr
    ) == collect_sorted_rows(input_df, json_expr)
    alert = "".join(
        file.read_text() for file in (tmp_path / "messages").glob("*/*.txt")
    )
    assert json.loads(alert)["transaction_id"] == "t1"


@pytest.mark.parametrize(
    ("command", "alerts"),
    [
        ("detect-windows --lake ~/lake --min-count 3", 3),
        ("detect-velocity --set-aside ~/late --min-previous 1", 2),
        ("dedup --set-aside ~/late", 2),
    ],
)
def test_stateful_services_consume_topic(
    spark, swipewatch, topic, tmp_path, command, alerts
):
    duplicates = [record(offset, message()) for offset in range(3)]
    topic.add(*duplicates, record(3, message(timestamp=T0 + HOUR)))
    assert (
        swipewatch(f"{command} --topic {topic.path} {CATCH_UP_ARGS} --documents ~/out")
        == 0
    )
    assert (
        FolderSink(str(tmp_path / "out"))
        .read(spark, build_schema(customer_id=TEXT))
        .count()
        == alerts
    )


@pytest.mark.parametrize(
    "command",
    ["detect-windows --lake ~/{}/lake", "detect-velocity --min-previous 2", "dedup"],
)
def test_backlog_output_is_independent_of_batch_size(
    spark, swipewatch, topic, tmp_path, monkeypatch, command
):
    monkeypatch.setattr("swipewatch.sources.topics._BATCH_BYTES_PER_CORE", 1)
    for partition in range(3):
        timestamps = range(T0 + partition * 20 * SECOND, T0 + 2 * HOUR, MINUTE)
        topic.add(
            *(
                record(t - T0, message(timestamp=t), partition_id=partition)
                for t in timestamps
            )
        )

    def run_with_batch_size(batch_rows: int) -> list[tuple]:
        command_line = (
            f"{command} --topic {topic.path} --start earliest --until-caught-up --batch-rows {{}} "
            "--checkpoint-dir ~/{}/checkpoints --documents ~/{}/out --set-aside ~/{}/aside"
        )
        assert swipewatch(command_line.replace("{}", str(batch_rows))) == 0
        run_dir = tmp_path / str(batch_rows)
        output_df, dead_letter_df = (
            spark.read.parquet(f"{run_dir}/{name}/*") for name in ("out", "aside")
        )
        assert dead_letter_df.isEmpty()
        return collect_sorted_rows(output_df.drop("processed_at"), "to_json(struct(*))")

    single_batch_output = run_with_batch_size(1000)
    assert (
        run_with_batch_size(120) == single_batch_output
        and len(single_batch_output) > 250
    )
    assert len(list((tmp_path / "120/out").iterdir())) >= 3


def test_inspection_commands_read_streaming_job_output(
    spark, swipewatch, topic, tmp_path, capsys
):
    messages = [
        message(transaction_id=f"id-{n}", timestamp=T0 - n, amount=n * 200)
        for n in range(33)
    ]
    topic.add(
        *(record(*offset_and_message) for offset_and_message in enumerate(messages))
    )
    for command_line in (
        f"detect --topic {topic.path} {CATCH_UP_ARGS} --documents ~/docs --messages ~/feed --debug"
        " --debug-print",
        "count-alerts --documents ~/docs --save ~/count",
        "sample-alerts --documents ~/docs --how-many 2 --save ~/sample",
        "replay-alerts --messages ~/feed --save ~/replay",
    ):
        assert swipewatch(command_line) == 0
    stdout = capsys.readouterr().out
    assert all(f"id-{n}\t" in stdout for n in range(33))
    names = "count", "sample", "replay"
    saved_dfs = {name: spark.read.parquet(f"{tmp_path}/{name}") for name in names}
    assert collect_sorted_rows(saved_dfs["count"], "documents") == [(7,)]
    assert collect_sorted_rows(saved_dfs["sample"], "transaction_id") == [
        ("id-31",),
        ("id-32",),
    ]
    assert collect_sorted_rows(saved_dfs["replay"], "amount") == [
        (n * 200.0,) for n in range(26, 33)
    ]


def test_labelled_topic_supports_fraud_counts_and_avro_migration(
    spark, swipewatch, topic, tmp_path
):
    topic.add(record(0, message()), record(1, message(amount=200.0)), record(2, None))
    for command_line in (
        f"label --topic {topic.path} --target ~/labelled --set-aside ~/bad --threshold 100",
        "count-frauds --topic ~/labelled --counters ~/counters",
    ):
        assert swipewatch(f"{command_line} {CATCH_UP_ARGS} --save ~/report") == 0
        assert collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/report"), "messages", "frauds"
        ) == [(2, 1)]
    command_line = (
        "to-avro --topic ~/labelled --target ~/avro --set-aside ~/bad --schema-id 258"
    )
    assert swipewatch(f"{command_line} {CATCH_UP_ARGS}") == 0
    migrated_df = resolve_topic(f"{tmp_path}/avro").read(spark)
    assert (
        collect_sorted_rows(migrated_df, "hex(substr(record_value, 1, 5))")
        == [("0000000102",)] * 2
    )


@pytest.mark.parametrize(
    "job",
    [
        "risk_model",
        "behaviour_anomaly_model",
        "publish_transactions",
        "lake_compaction",
    ],
)
def test_job_can_rerun_with_same_output_dir(spark, data_dir, tmp_path, job):
    first_count, second_count = (
        JOBS[job](spark, data_dir, str(tmp_path)).count() for _ in range(2)
    )
    assert first_count == second_count > 0


def test_restart_mid_backlog_loses_no_records(spark, swipewatch, topic, tmp_path):
    topic.add(*(record(n, message(timestamp=T0 + n * HOUR)) for n in range(9)))
    command_line = f"dedup --topic {topic.path} {CATCH_UP_ARGS} --batch-rows 3 --documents ~/out --set-aside ~/x"
    original_write = FolderSink.write
    output_sink = FolderSink(f"{tmp_path}/out")

    def write_and_send_sigterm(*args):
        original_write(*args)
        os.kill(os.getpid(), signal.SIGTERM)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(FolderSink, "write", write_and_send_sigterm)
        assert swipewatch(command_line) == 0
    assert output_sink.read(spark, ENVELOPE).count() < 9 and not spark.streams.active
    topic.add(*(record(n + 1, message(timestamp=T0 + n * HOUR)) for n in (8, 9)))
    assert swipewatch(command_line) == 0
    assert collect_sorted_rows(output_sink.read(spark, DELIVERY), "record_id") == [
        (n,) for n in [*range(9), 10]
    ]


def test_avro_service_writes_every_record_to_lake_or_dead_letter_sink(
    spark, swipewatch, data_dir, tmp_path
):
    topic_path, registry_path = (
        table_path(data_dir, name) for name in ("avro_records", "schema_registry")
    )
    sink_args = "--lake ~/lake --documents ~/alerts --undecodable ~/bad"
    assert (
        swipewatch(
            f"detect-avro --topic {topic_path} --registry {registry_path} {CATCH_UP_ARGS} {sink_args}"
        )
        == 0
    )
    output_dfs = [
        FolderSink(str(tmp_path / name)).read(spark, ENVELOPE)
        for name in ("lake", "bad")
    ]
    assert (
        sum(df.count() for df in output_dfs) == spark.read.parquet(topic_path).count()
    )


@pytest.mark.parametrize(
    ("command", "rows"),
    [("reprocess --alerts ~/alerts", 2), ("merge --without-id ~/aside", 1)],
)
def test_correction_commands_create_lake_if_missing(
    spark, swipewatch, topic, tmp_path, command, rows
):
    topic.add(record(0, message()), record(1, message()))
    assert swipewatch(f"{command} --topic {topic.path} --lake ~/lake") == 0
    assert swipewatch("inventory --lake ~/lake --save ~/days") == 0
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "days")), "row_count"
    ) == [(rows,)]


def test_debug_view_persists_all_rows_without_printing(
    spark, swipewatch, topic, tmp_path, capsys
):
    topic.add(*(record(n, message(transaction_id=f"id-{n}")) for n in range(33)))
    assert swipewatch(f"detect --topic {topic.path} {CATCH_UP_ARGS} --debug") == 0
    assert "id-0\t" not in capsys.readouterr().out
    debug_df = FolderSink(f"{tmp_path}/checkpoints/debug-view").read(
        spark, build_schema(transaction_id=TEXT)
    )
    assert collect_sorted_rows(debug_df, "transaction_id") == sorted(
        (f"id-{n}",) for n in range(33)
    )


def test_sigterm_shuts_down_streaming_job_gracefully(
    spark, swipewatch, topic, monkeypatch
):
    monkeypatch.setattr(
        ConsoleSink, "write", lambda *_: os.kill(os.getpid(), signal.SIGTERM)
    )
    topic.add(record(0, message()))
    command_line = f"detect --topic {topic.path} --checkpoint-dir ~/checkpoints --start earliest --debug"
    assert swipewatch(f"{command_line} --debug-print") == 0
    assert (
        not spark.streams.active and signal.getsignal(signal.SIGTERM) == signal.SIG_DFL
    )


def test_failed_stream_returns_nonzero_exit_code(swipewatch, topic, tmp_path):
    topic.add(record(0, message()))
    (tmp_path / "a-file").touch()
    source_args = (
        f"--topic {topic.path} --checkpoint-dir ~/checkpoints --start earliest"
    )
    assert swipewatch(f"detect {source_args} --documents ~/a-file/documents") == 1


def test_kafka_source_uses_start_position_and_tolerates_data_loss():
    topic = resolve_topic("kafka://one:9092,two:9092/payments?maxOffsetsPerTrigger=5")
    assert topic.reader_options(StartPosition("checkpoints")) == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "payments",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "5",
    }
    assert topic.reader_options()["startingOffsets"] == "earliest"
    assert topic.reader_options(StartPosition("c", at=at(T0)))[
        "startingTimestamp"
    ] == str(T0)


def test_kafka_columns_map_to_topic_record_schema(spark):
    kafka_df = spark.sql(
        "SELECT X'00' key, X'01' value, 't' topic, 1 partition, 2L offset, now() timestamp"
    )
    assert (
        from_kafka_columns(kafka_df).schema.simpleString()
        == TOPIC_RECORD.simpleString()
    )


def test_resolves_sinks_and_rejects_invalid_addresses():
    kafka_sink = ConnectorSink(
        "kafka", {"kafka.bootstrap.servers": "broker:9092", "topic": "alerts"}
    )
    mongodb_sink = ConnectorSink(
        "mongodb", {"database": "risk", "collection": "alerts"}
    )
    assert resolve_message_sink("kafka://broker:9092/alerts") == kafka_sink
    assert resolve_document_sink("mongodb:risk.alerts") == mongodb_sink
    assert resolve_document_sink("hdfs://cluster/alerts") == FolderSink(
        "hdfs://cluster/alerts"
    )
    with pytest.raises(ValueError, match="kafka://servers/topic"):
        resolve_topic("kafka://broker:9092")
    with pytest.raises(ValueError) as exc_info:
        resolve_document_sink("mongodb://user:secret@host/risk.alerts")
    assert "secret" not in str(exc_info.value)
