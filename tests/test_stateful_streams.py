"""Test stateful streams, restarting each from its checkpoint for every batch."""

import json
import random
from itertools import batched, count

import pytest

from swipewatch.catalog import JOBS
from swipewatch.operators import windows
from swipewatch.operators.behaviour import profiles
from swipewatch.operators.rules import with_velocity
from swipewatch.operators.trailing import with_trailing_features
from swipewatch.schema import DELIVERY, STORED_ALERT
from swipewatch.settings import VelocityRule, WindowRule
from swipewatch.sinks.outlets import FolderSink
from swipewatch.streaming import arrival_counts, tables, windowed
from swipewatch.streaming.dedup import start_dedup
from swipewatch.streaming.event_time import Lateness
from swipewatch.streaming.history import ARRIVALS_SCHEMA, ArrivalHistory
from swipewatch.streaming.relabelling import read_published_totals, start_relabelling
from swipewatch.streaming.service import StreamFailure
from tests.building import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    T0,
    FileStreamSource,
    at,
    deliveries,
    delivery,
    create_dataframe,
    message,
    record,
    collect_sorted_rows,
)
from tests.comparing import REFERENCE_SQL, assert_matches_sql
from tests.streams import InMemorySink, delete_last_commit, count_state_rows

WINDOW_METRIC_COLUMNS = ("window_transaction_count", "window_total_amount")
CUSTOM_WINDOW_RULE = WindowRule(6 * MINUTE, 2 * MINUTE, 3000, 9)
UNALIGNED_SPAN_LATENESS = Lateness(span_ms=7 * MINUTE + 1)
LONG_WINDOW_VELOCITY_RULE = VelocityRule(8 * MINUTE, 9)

# Each case is (event-time job, settings, batch equivalent, columns to compare).
STREAM_BATCH_PARITY_CASES = {
    "windows": (
        windowed.start_sliding_windows,
        {"rule": CUSTOM_WINDOW_RULE},
        lambda df: windows.sliding_windows(df, CUSTOM_WINDOW_RULE),
        (
            "card_last_4",
            "window_start",
            *WINDOW_METRIC_COLUMNS,
            "amount_exceeded",
            "velocity_exceeded",
        ),
    ),
    "window-join": (
        windowed.start_window_join,
        {"rule": CUSTOM_WINDOW_RULE, "lateness": UNALIGNED_SPAN_LATENESS},
        lambda df: windows.match_flagged_windows(
            df, CUSTOM_WINDOW_RULE, keep_unmatched=True
        ),
        ("record_id", "window_start", *WINDOW_METRIC_COLUMNS),
    ),
    "velocity": (
        windowed.start_velocity,
        {"rule": LONG_WINDOW_VELOCITY_RULE},
        lambda df: with_velocity(df, LONG_WINDOW_VELOCITY_RULE).filter(
            "velocity_failed"
        ),
        ("record_id", "transaction_id", "previous_count"),
    ),
    "trailing-features": (
        windowed.start_trailing_features,
        {"lateness": UNALIGNED_SPAN_LATENESS},
        lambda df: with_trailing_features(df).filter("card_last_4 IS NOT NULL"),
        ("record_id", *WINDOW_METRIC_COLUMNS),
    ),
}


@pytest.fixture
def archive(spark, tmp_path) -> FileStreamSource:
    return FileStreamSource(spark, tmp_path / "archive", DELIVERY)


def generate_out_of_order_events() -> list[dict]:
    """Return on-time, late and future-dated deliveries in arrival order."""
    rng = random.Random(8)
    delays = [599_999, 600_000, -DAY, *range(0, 600_000, 50_000)]
    return [
        delivery(
            record_id,
            received_at=at(arrival_ms),
            timestamp=arrival_ms - rng.choice(delays),
            customer_id=rng.choice(["a", "a", "b", None]),
            card_last_4=rng.choice(["0042", "0042", "", None]),
            amount=rng.choice([None, 0.1, 900.0, -50.0]),
        )
        for record_id, arrival_ms in enumerate(range(T0, T0 + HOUR, 20 * SECOND))
    ]


@pytest.mark.parametrize("stream", STREAM_BATCH_PARITY_CASES)
def test_stream_matches_batch_result_after_crash(spark, service, archive, stream):
    job, settings, batch_fn, columns = STREAM_BATCH_PARITY_CASES[stream]
    rows = generate_out_of_order_events()
    output = InMemorySink()
    side_output = InMemorySink()

    def run() -> None:
        service.run(
            job, archive.stream(), output=output, set_aside=side_output, **settings
        )

    for batch in batched(rows, 60):
        archive.add(*batch)
        run()
    assert output.rows(*columns) and count_state_rows(service, stream) > 0

    delete_last_commit(service, stream)
    service.end_input()
    run()
    df = create_dataframe(spark, rows, DELIVERY)
    on_time = Lateness().on_time
    assert output.rows(*columns) == collect_sorted_rows(
        batch_fn(df.filter(on_time)), *columns
    )
    assert side_output.rows("record_id") == collect_sorted_rows(
        df.filter(~on_time), "record_id"
    )
    assert count_state_rows(service, stream) == 0


def test_window_alerts_wait_for_watermark_but_late_frauds_emit_immediately(
    service, topic
):
    lake, documents = InMemorySink(), InMemorySink()

    def run_batch(*batch: dict) -> list[tuple]:
        topic.add(*batch)
        job = windowed.start_windowed_detection
        service.run(job, topic.stream(), lake=lake, documents=documents)
        return documents.rows("record_offset", "fraud_reason", "window_total_amount")

    late_fraud = message(timestamp=T0 - DAY, is_fraud=True, fraud_reason="r")
    first = [
        record(0, message(amount=3000.0)),
        record(1, late_fraud, received_at=at(T0 + MINUTE)),
    ]
    assert run_batch(*first) == [(1, "r", None)]

    delayed_record = record(2, message(amount=3000.0), received_at=at(T0 + 9 * MINUTE))
    assert run_batch(delayed_record, record(3, message(timestamp=T0 + HOUR))) == [
        (0, "window_amount_exceeded", 6000.0),
        (1, "r", None),
        (2, "window_amount_exceeded", 6000.0),
    ]
    assert lake.values("record_offset") == [0, 1, 2, 3]


def test_duplicates_are_dropped_across_restarts_until_state_expires(service, archive):
    output = InMemorySink()
    side_output = InMemorySink()

    def run_batch(*batch: dict) -> list[int]:
        archive.add(*batch)
        service.run(start_dedup, archive.stream(), output=output, set_aside=side_output)
        return output.values("record_id")

    def duplicate(record_id: int, delay_ms: int) -> dict:
        return delivery(
            record_id, transaction_id="resent", received_at=at(T0 + delay_ms)
        )

    without_id = [delivery(record_id, transaction_id=None) for record_id in (4, 5)]
    assert run_batch(
        duplicate(1, 2), duplicate(2, 1), duplicate(3, 1), *without_id
    ) == [2, 4, 5]
    delete_last_commit(service, "dedup")
    assert run_batch(duplicate(0, 10 * MINUTE - 1)) == [2, 4, 5]
    assert run_batch(duplicate(6, HOUR), delivery(7, timestamp=T0 + HOUR)) == [
        2,
        4,
        5,
        7,
    ]
    assert (
        side_output.values("record_id") == [6]
        and count_state_rows(service, "dedup") == 1
    )


def test_label_counts_span_batches_and_expire_after_one_day(spark, service, archive):
    rng, labels = random.Random(6), InMemorySink()
    offsets = [0, 0, 1, MINUTE - 1, MINUTE, HOUR]
    arrivals = sorted(
        T0 + rng.randrange(6) * DAY // 2 + rng.choice(offsets) for _ in range(120)
    )
    customers = rng.choices(["a", "a", "b", None], k=len(arrivals))
    events = [
        delivery(index, received_at=at(arrival_ms), customer_id=customers[index])
        for index, arrival_ms in enumerate(arrivals)
    ]
    for batch in batched(events, 30):
        archive.add(*batch)
        service.run(
            arrival_counts.start_rule_labelling, archive.stream(), output=labels
        )
        delete_last_commit(service, "labelling")

    def count_prior(index: int, horizon: int) -> int:
        preceding = [
            n for n in range(index) if customers[n] and customers[n] == customers[index]
        ]
        return sum(arrivals[index] - arrivals[n] < horizon for n in preceding)

    expected = [
        (n, count_prior(n, MINUTE), count_prior(n, DAY)) for n in range(len(arrivals))
    ]
    assert labels.rows("record_id", "count_60s", "count_24h") == expected
    history_df = FolderSink(f"{service.checkpoint_dir}/history").read(
        spark, ARRIVALS_SCHEMA
    )
    ((oldest_ms,),) = collect_sorted_rows(history_df, "min(arrival) div 1000")
    assert oldest_ms // HOUR >= (arrivals[-1] - DAY) // HOUR


def test_history_reads_individual_arrivals_only_at_lookback_boundaries(spark, tmp_path):
    def create_arrivals(*minutes: int):
        timestamps_us = (1000 * (T0 + minute * MINUTE) for minute in minutes)
        rows = [
            {"customer_id": "c", "arrival": ts, "arrivals": 1} for ts in timestamps_us
        ]
        return create_dataframe(spark, rows, ARRIVALS_SCHEMA)

    history = ArrivalHistory(spark, str(tmp_path))
    now = 1000 * (T0 + 30 * HOUR + 30 * MINUTE)
    history.add(create_arrivals(*range(0, 1830, 10)), "first")
    history.forget_until(now - 1000 * DAY)
    assert len(list(tmp_path.glob("*/*"))) == 25

    customers_df = create_arrivals(0).select("customer_id")
    for expected in (143, 144):
        history_df = history.recall(customers_df, now, now, [1000 * MINUTE, 1000 * DAY])
        assert collect_sorted_rows(history_df, "sum(arrivals)") == [(expected,)]
        assert sum("/arrivals/" in file for file in history_df.inputFiles()) == 2
        history.add(create_arrivals(1000), "straggler")


def test_published_counts_persist_across_crashes_and_empty_batches(
    spark, service, topic
):
    target = InMemorySink()
    dead_letters = InMemorySink()
    batches = [[message(amount=6000.0), "{}"], ["{"], [message(is_fraud=True)] * 5]
    offsets = count()
    for values in batches:
        topic.add(*(record(next(offsets), value) for value in values))
        service.run(
            start_relabelling, topic.stream(), target=target, unreadable=dead_letters
        )
        delete_last_commit(service, "relabelling")
    assert dead_letters.rows("record_offset", "record_value") == [(2, b"{")]
    published = target.rows(
        "message_count", "fraud_count", "record_key", "record_value"
    )
    assert [row[:2] for row in published] == [*((n, 1) for n in range(1, 7)), (7, 2)]
    assert [row[2] for row in published] == [b"c", None, *[b"c"] * 5]
    assert json.loads(published[-1][3]) == message(
        customer_profile=message()["customer_profile"] | {"transaction_count_24h": 5},
        is_fraud=True,
        fraud_reason="velocity_check_failed",
    )
    assert read_published_totals(spark, service.checkpoint_dir).first() == (
        7,
        2,
        200 / 7,
    )


@pytest.mark.parametrize(
    "job", [start_dedup, windowed.start_trailing_features, windowed.start_window_join]
)
def test_lagging_partition_rows_are_processed_or_sent_to_side_output(
    service, archive, job
):
    output = InMemorySink()
    side_output = InMemorySink()
    rows = [
        delivery(n, timestamp=T0 + n // 2 * MINUTE, card_last_4=str(n))
        for n in range(82)
    ]
    for partition in (rows[::2], rows[1::2]):
        archive.add(*partition)
        service.run(job, archive.stream(), output=output, set_aside=side_output)
        service.end_input()
    assert sorted(output.values("record_id") + side_output.values("record_id")) == list(
        range(82)
    )
    assert (
        set(side_output.values("set_aside_reason")) == {"overtaken"}
        and len(output.rows()) > 41
    )


def test_warm_start_counts_archive_once(spark, service, topic):
    history_df = deliveries(
        spark, *({"timestamp": T0 - age} for age in (DAY, DAY - 1, 0, -HOUR))
    )
    output = InMemorySink()
    for offset, timestamp in enumerate((T0, T0 + 1, T0 + HOUR)):
        topic.add(record(offset, message(timestamp=timestamp)))
        service.run(
            arrival_counts.start_activity_counts,
            topic.stream(),
            history_df,
            output=output,
        )
    actual = output.rows("record_offset", "from_archive", "count_24h")
    assert actual == [(0, 2, 2), (1, 1, 2), (2, 2, 4)]


def test_profiles_count_replayed_batch_once(spark, service, topic, tmp_path):
    table = tables.profile_table(str(tmp_path / "profiles"))
    history_df = deliveries(spark, {})
    for offset, customer in enumerate(("c", "new")):
        topic.add(record(offset, message(customer_id=customer, amount=6000.0)))
        service.run(tables.start_profiles, topic.stream(), history_df, table=table)
        delete_last_commit(service, "profiles")
    columns = ("customer_id", "transaction_count", "total_amount", "alerts")
    assert collect_sorted_rows(profiles(table.read(spark)), *columns) == [
        ("c", 2, 6010, 1),
        ("new", 1, 6000, 1),
    ]


def test_counters_update_per_batch_and_are_idempotent_on_replay(
    spark, service, topic, tmp_path
):
    table = tables.counter_table(str(tmp_path / "counters"))
    for offset in range(3):
        topic.add(record(offset, message(is_fraud=offset == 0)))
        service.run(tables.start_counters, topic.stream(), table=table)
        assert collect_sorted_rows(table.read(spark), "messages", "frauds") == [
            (offset + 1, 1)
        ]
        delete_last_commit(service, "counters")


def test_alert_upsert_ignores_older_and_non_fraud_records(
    spark, service, topic, tmp_path
):
    store = tables.alert_table(str(tmp_path / "alerts"))
    without_id = InMemorySink()
    alert = {
        "transaction_id": "t",
        "amount": 1.0,
        "processed_at": at(T0 + DAY),
        "document_id": "d",
    }
    seed_df = create_dataframe(
        spark, [alert, alert | {"transaction_id": "other"}], STORED_ALERT
    )
    batches = [
        [
            record(5, message(amount=7000.0)),
            record(6, message(amount=6000.0, transaction_id=None)),
        ],
        [record(4, message(amount=6000.0)), record(7, message())],
    ]
    for batch in batches:
        topic.add(*batch)
        job = tables.start_alert_upsert
        service.run(job, topic.stream(), seed_df, store=store, without_id=without_id)
        delete_last_commit(service, "alert-upsert")
    stored_df = tables.with_merge_action(store.read(spark))
    assert collect_sorted_rows(
        stored_df, "transaction_id", "amount", "merge_action"
    ) == [
        ("other", 1.0, "kept"),
        ("t", 7000.0, "updated"),
    ]
    assert without_id.values("record_offset") == [6]


@pytest.mark.parametrize(
    "name", ["stream_trailing_features", "stream_activity_warm_start"]
)
def test_catalog_job_resumes_from_output_folder_after_crash(
    spark, data_dir, tmp_path, name
):
    original_write = FolderSink.write

    def write_then_crash(sink, df, batch):
        original_write(sink, df, batch)
        if batch.number > 0:
            raise ConnectionError("the job is lost")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamFailure):
        patch.setattr(FolderSink, "write", write_then_crash)
        JOBS[name](spark, data_dir, str(tmp_path))
    for _ in range(2):
        result = JOBS[name](spark, data_dir, str(tmp_path))
        assert_matches_sql(result.toArrow(), REFERENCE_SQL[name], data_dir)


def test_results_are_correct_without_batch_caching(spark, data_dir, monkeypatch):
    persist_calls = []
    monkeypatch.setattr(
        type(spark.range(0)), "persist", lambda df: persist_calls.append(df)
    )
    result = JOBS["stream_window_join"](spark, data_dir).toArrow()
    assert persist_calls
    assert_matches_sql(result, REFERENCE_SQL["stream_window_join"], data_dir)
