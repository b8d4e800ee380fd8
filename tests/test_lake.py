"""Test the day-partitioned lake: layout, partition pruning, compaction, upserts and recovery."""

import shutil
from collections import Counter
from datetime import date
from itertools import count
from pathlib import Path

import duckdb
import pytest

from swipewatch import storage
from swipewatch.operators.detection import detect_records
from swipewatch.schema import DELIVERY
from swipewatch.sinks import swap
from swipewatch.sinks.base import Batch
from swipewatch.sinks.corrections import merge_records, reprocess_records
from swipewatch.sinks.lake import DayPartition, Lake
from tests.building import (
    DAY,
    T0,
    get_data_file_mtimes,
    deliveries,
    message,
    records,
    collect_sorted_rows,
    collect_ordered_values,
)

FIRST_DAY_PARTITION = "year=2026/month=2/day=10"
NULL_DATE_PARTITION = "/".join(
    f"{column}=__HIVE_DEFAULT_PARTITION__" for column in ("year", "month", "day")
)


def files(lake: Lake, subdir: str = "") -> dict[str, int]:
    return get_data_file_mtimes(Path(lake.path) / subdir)


def content(lake: Lake) -> list[tuple]:
    return collect_sorted_rows(lake.read(DELIVERY), "to_json(struct(*))")


def write_small_files(spark, lake: Lake) -> None:
    """Write one file for the first day and three each for the second day and null timestamps."""
    lake.append(deliveries(spark, {}))
    for amount in (1.0, 2.0, 3.0):
        rows = ({"timestamp": ts, "amount": amount} for ts in (T0 + DAY, None))
        lake.append(deliveries(spark, *rows))


def test_partitions_by_utc_event_date(spark, lake):
    timestamps = [T0, T0 + DAY * 14 // 24 - 1, -1, None]
    lake.append(deliveries(spark, *({"timestamp": ts} for ts in timestamps)))
    partitions = {str(Path(name).parent) for name in files(lake)}
    assert partitions == {
        FIRST_DAY_PARTITION,
        "year=1969/month=12/day=31",
        NULL_DATE_PARTITION,
    }


def test_date_range_read_prunes_partitions(spark, lake):
    lake.append(
        deliveries(spark, *({"timestamp": T0 + days * DAY} for days in range(-45, -35)))
    )
    df = lake.read_days(date(2025, 12, 31), date(2026, 1, 1))
    assert collect_sorted_rows(df, "year", "month", "day") == [
        (2025, 12, 31),
        (2026, 1, 1),
    ]
    assert len(df.inputFiles()) == 2
    assert lake.read_days(date(2020, 1, 1), date(2020, 1, 2), DELIVERY).isEmpty()


def test_compaction_preserves_rows_and_skips_compacted_partitions(spark, lake):
    write_small_files(spark, lake)
    expected_rows = content(lake)
    mtimes_before = files(lake, FIRST_DAY_PARTITION)
    assert lake.compact(before=date(2026, 2, 11)) == []
    assert set(lake.compact()) == {
        DayPartition(2026, 2, 11),
        DayPartition(None, None, None),
    }
    assert content(lake) == expected_rows and len(files(lake)) == 3
    assert files(lake, FIRST_DAY_PARTITION) == mtimes_before
    assert lake.compact() == []


def test_compaction_splits_large_partition_by_target_file_size(spark, lake):
    for _ in range(5):
        lake.append(deliveries(spark, *[{}] * 50))
    ((total_bytes,),) = collect_sorted_rows(lake.inventory(), "total_bytes")
    lake.compact(target_file_bytes=total_bytes // 2 + 1)
    assert collect_sorted_rows(lake.inventory(), "row_count", "file_count") == [
        (250, 2)
    ]


def test_compaction_preserves_columns_added_by_schema_evolution(spark, lake):
    for version in ("V1", "V2", "V1"):
        lake.append(
            detect_records(
                records(spark, message(is_fraud=True)), schema_version=version
            )
        )
    lake.compact()
    stored = collect_sorted_rows(lake.read(), "consumer_version", "is_fraud")
    assert stored == [("V1", None), ("V1", None), ("V2", True)]


def test_compaction_can_be_retried_after_crash_at_any_step(spark, lake, tmp_path):
    write_small_files(spark, lake)
    expected_rows = content(lake)
    original_move = storage.move
    for moves_before_crash in count():
        lake_copy = Lake(
            spark,
            str(shutil.copytree(lake.path, tmp_path / f"copy-{moves_before_crash}")),
        )
        move_counter = count()

        def move_or_crash(*args):
            if next(move_counter) == moves_before_crash:
                raise ConnectionError("the job is lost")
            original_move(*args)

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(storage, "move", move_or_crash)
            try:
                lake_copy.compact()
                break
            except ConnectionError:
                pass
        lake_copy.compact()
        assert content(lake_copy) == expected_rows and len(files(lake_copy)) == 3
    assert moves_before_crash > 4


def test_batch_retry_writes_only_missing_rows(spark, lake):
    batch_df = detect_records(
        records(spark, message(), message(), None, message(timestamp=0))
    )
    lake.write(batch_df.filter("record_offset IN (0, 2)"), Batch("stream", 0))
    for _ in range(2):
        lake.write(batch_df, Batch("stream", 0))
    assert collect_sorted_rows(lake.read(), "record_offset") == [(0,), (1,), (2,), (3,)]


def test_task_output_from_failed_append_is_not_committed(spark, lake):
    lake.append(deliveries(spark, {}))
    root = Path(lake.path)
    shutil.copytree(
        root / FIRST_DAY_PARTITION,
        root / "_temporary/0/task_1_0001_m_000000" / NULL_DATE_PARTITION,
    )
    lake.append(deliveries(spark, {}))
    assert lake.read().count() == 2


@pytest.mark.parametrize(
    "broadcast_bytes", [2**20, -1], ids=["few changes", "many changes"]
)
def test_merge_moves_updated_rows_and_skips_unaffected_partitions(
    spark, lake, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("swipewatch.sinks.lake.MAX_BROADCAST_BYTES", broadcast_bytes)
    lake.append(deliveries(spark, {}, {"timestamp": T0 + DAY}))
    mtimes_before = files(lake, FIRST_DAY_PARTITION)
    rejected_path = str(tmp_path / "without-id")
    changes_df = records(
        spark,
        message(transaction_id="t1", timestamp=T0 + 2 * DAY, amount=1.0),
        message(transaction_id="t1", timestamp=T0 + 2 * DAY, amount=None),
        message(transaction_id="new", timestamp=None),
        "{}",
    )
    for _ in range(2):
        merge_records(lake, changes_df, rejected_path)
        stored = collect_sorted_rows(lake.read(), "transaction_id", "day", "amount")
        assert stored == [("new", None, 10.0), ("t0", 10, 10.0), ("t1", 12, None)]
        assert collect_sorted_rows(
            spark.read.parquet(rejected_path), "record_value"
        ) == [(b"{}",)]
    assert files(lake, FIRST_DAY_PARTITION) == mtimes_before

    merge_records(
        lake,
        records(spark, message(transaction_id="t1", timestamp=T0 + DAY)),
        rejected_path,
    )
    assert collect_ordered_values(lake.read(), "day", by="transaction_id") == [
        None,
        10,
        11,
    ]


def test_reprocessing_preserves_rows_expired_from_topic(spark, lake, tmp_path):
    records_df = records(spark, *[message(amount=6000.0)] * 2)
    alerts_path = str(tmp_path / "alerts")
    assert reprocess_records(lake, records_df, alerts_path).count() == 2
    for _ in range(2):
        alerts_df = reprocess_records(
            lake, records_df.filter("record_offset > 0"), alerts_path, threshold=10_000
        )
        assert collect_ordered_values(
            lake.read(), "is_fraud_detected", by="record_offset"
        ) == [True, False]
        assert collect_sorted_rows(alerts_df, "record_offset") == [(0,)]
    for path, row_count in ((lake.path, 2), (alerts_path, 1)):
        assert duckdb.sql(f"SELECT count(*) FROM '{path}/**/*.parquet'").fetchall() == [
            (row_count,)
        ]


@pytest.mark.parametrize("rewrite", ["compact", "upsert"])
def test_rewrite_preserves_concurrent_append(spark, lake, monkeypatch, rewrite):
    write_small_files(spark, lake)
    original_swap = swap._carry_out
    new_row = {"timestamp": T0 + DAY, "transaction_id": "new"}

    def append_then_swap(*args):
        lake.append(deliveries(spark, new_row))
        original_swap(*args)

    monkeypatch.setattr(swap, "_carry_out", append_then_swap)
    if rewrite == "compact":
        lake.compact()
    else:
        lake.upsert(
            deliveries(spark, new_row | {"transaction_id": "other"}), ["transaction_id"]
        )
    id_counts = Counter(collect_ordered_values(lake.read(), "transaction_id"))
    assert id_counts == Counter(t0=4, t1=3, new=1, other=rewrite == "upsert")


def test_restarts_and_reprocessing_list_only_affected_partitions(
    spark, lake, tmp_path, monkeypatch
):
    records_df = records(
        spark, *(message(amount=6000.0, timestamp=T0 + n * DAY) for n in range(3))
    )
    alerts_path = tmp_path / "alerts"
    first_day_df = records_df.filter("record_offset = 0")
    reprocess_records(lake, records_df, str(alerts_path))
    mtimes_before = get_data_file_mtimes(alerts_path / "year=2026/month=2/day=11")
    listed_paths = set()
    original_read = lake._read_folders

    def track_reads(paths, *args):
        listed_paths.update(paths)
        return original_read(paths, *args)

    monkeypatch.setattr(lake, "_read_folders", track_reads)
    lake.write(detect_records(first_day_df), Batch("stream", 0))
    assert (
        reprocess_records(
            lake, first_day_df, str(alerts_path), threshold=10_000
        ).count()
        == 2
    )
    assert listed_paths == {f"{lake.path}/{FIRST_DAY_PARTITION}"}
    assert (
        get_data_file_mtimes(alerts_path / "year=2026/month=2/day=11")
        == mtimes_before
        != {}
    )
