"""Test shared storage, table replacement, and sinks that update tables incrementally."""

from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from swipewatch import storage
from swipewatch.schema import LONG, TEXT, build_schema
from swipewatch.session import by_default
from swipewatch.sinks.base import Batch
from swipewatch.sinks.keyed import KeyedTable
from swipewatch.sinks.outlets import ConnectorSink, FolderSink
from swipewatch.sinks.swap import REPLACED, recover_pending_swaps, replace_table
from tests.building import get_data_file_mtimes, collect_sorted_rows


def test_intermediate_tables_are_written_to_shared_folder(spark):
    (file,) = storage.materialize(spark.range(0, 3, 1, 1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_temporary_defaults_respect_session_config_and_reset_on_exit(spark):
    set_key = "spark.sql.session.timeZone"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    time_zone = spark.conf.get(set_key)
    with by_default(spark, {set_key: "Europe/Paris", unset_key: "7"}):
        assert (spark.conf.get(set_key), spark.conf.get(unset_key)) == (time_zone, "7")
    assert (spark.conf.get(set_key), spark.conf.get(unset_key, None)) == (
        time_zone,
        None,
    )


def test_scratch_tables_are_removed_on_error(spark):
    shared_dir = Path(storage.get_shared_folder(spark))
    before = set(shared_dir.iterdir())
    with pytest.raises(PySparkException), storage.Scratch() as scratch:
        stored_df = scratch.store(spark.range(3))
        scratch.store(stored_df.selectExpr("1 div id AS quotient"))
    assert set(shared_dir.iterdir()) == before


def test_releasing_tables_removes_only_tables_created_in_scope(spark):
    folder = Path(storage.get_shared_folder(spark))
    prior_df = storage.materialize(spark.range(1))
    before = set(folder.iterdir())
    with storage.releasing_tables():
        outer_df = storage.materialize(spark.range(2))
        with storage.releasing_tables():
            storage.materialize(spark.range(3))
        assert (outer_df.count(), len(set(folder.iterdir()) - before)) == (2, 1)
    assert set(folder.iterdir()) == before
    assert (prior_df.count(), storage.materialize(spark.range(4)).count()) == (1, 4)


def test_replace_table_keeps_backup_and_leaves_table_intact_on_failure(spark, tmp_path):
    path = str(tmp_path / "report")
    replace_table(spark.range(1), path)
    with pytest.raises(PySparkException):
        replace_table(spark.range(3).selectExpr("1 div id AS id"), path)
    assert spark.read.parquet(path).count() == 1

    assert replace_table(spark.range(2), path).count() == 2
    (backup_path,) = (tmp_path / REPLACED).glob("*/report")
    assert spark.read.parquet(str(backup_path)).count() == 1


def test_swap_recovery_does_not_overwrite_later_replacement(spark, tmp_path):
    path = str(tmp_path / "report")
    original_move = storage.move

    def move_then_crash(spark, source, target):
        original_move(spark, source, target)
        if REPLACED in target:
            raise ConnectionError("the job is lost")

    replace_table(spark.range(1), path)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(storage, "move", move_then_crash)
        replace_table(spark.range(2), path)
    replace_table(spark.range(3), path)
    recover_pending_swaps(spark, path)
    assert spark.read.parquet(path).count() == 3


def test_folder_sink_writes_are_idempotent_and_atomic(spark, tmp_path):
    sink = FolderSink(str(tmp_path / "sink"))
    for batch in (Batch("one", 0), Batch("one", 0), Batch("other", 0)):
        sink.write(spark.range(1), batch)
    with pytest.raises(PySparkException):
        sink.write(spark.range(9).selectExpr("1 div (id - 8) AS id"), Batch("one", 1))
    assert collect_sorted_rows(sink.read(spark, build_schema(id=LONG)), "id") == [
        (0,),
        (0,),
    ]


def create_populated_sink(
    spark, folder: Path, batches: list[Batch], file_format: str
) -> FolderSink:
    """Create a sink and write one row per batch, containing the batch label."""
    sink = FolderSink(str(folder / "sink"), file_format)
    for batch in batches:
        sink.write(
            storage.create_literal_df(
                spark, [(batch.label,)], build_schema(value=TEXT)
            ),
            batch,
        )
    return sink


def read_labels(spark, sink: FolderSink) -> list[str]:
    return [
        label
        for (label,) in collect_sorted_rows(
            sink.read(spark, build_schema(value=TEXT)), "value"
        )
    ]


@pytest.mark.parametrize("file_format", ["parquet", "text"])
def test_folder_compaction_preserves_rows_and_idempotency(spark, tmp_path, file_format):
    batches = [
        Batch(stream, batch_id) for stream in ("one", "other") for batch_id in range(3)
    ]
    sink = create_populated_sink(spark, tmp_path, batches, file_format)
    assert [sink.compact(spark), sink.compact(spark)] == [4, 0]
    create_populated_sink(
        spark, tmp_path, [Batch("one", 2), Batch("other", 2)], file_format
    )
    assert len(list(Path(sink.path).rglob("part-*"))) == 3
    assert read_labels(spark, sink) == [batch.label for batch in batches]


def test_interrupted_folder_compaction_is_detected_and_recovered(spark, tmp_path):
    batches = [Batch("one", batch_id) for batch_id in range(4)]
    original_move = storage.move
    sink = create_populated_sink(spark, tmp_path, batches[:3], "parquet")

    def crash_before_publish(spark, source, target):
        if target.startswith(sink.path):
            raise ConnectionError("the job is lost")
        original_move(spark, source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(storage, "move", crash_before_publish)
        sink.compact(spark)
    with pytest.raises(RuntimeError, match="compact it again"):
        read_labels(spark, sink)
    create_populated_sink(spark, tmp_path, batches[3:], "parquet").compact(spark)
    assert read_labels(spark, sink) == [batch.label for batch in batches]


def test_folder_compaction_rejects_mismatched_format(spark, tmp_path):
    sink = create_populated_sink(
        spark, tmp_path, [Batch("one", batch_id) for batch_id in range(3)], "parquet"
    )
    with pytest.raises(ValueError, match="as text"):
        FolderSink(sink.path, "text").compact(spark)


def test_connector_sink_applies_options_and_omits_them_from_repr(spark, tmp_path):
    sink = ConnectorSink("json", {"path": str(tmp_path / "hidden")})
    sink.write(spark.range(2), Batch("stream", 0))
    assert spark.read.json(str(tmp_path / "hidden")).count() == 2
    assert "hidden" not in repr(sink)


def create_sum_table(spark, folder: Path, keys: int, **settings: int) -> KeyedTable:
    """Create a table that sums values by key, so lost or duplicated updates are detectable."""

    def merge(df):
        return df.groupBy("id").agg(F.sum("value").alias("value"))

    table = KeyedTable(str(folder / "table"), "id", merge, **settings)
    table.seed(create_unit_increments(spark, 0, keys))
    return table


def create_unit_increments(spark, start_id: int, count: int = 1):
    return spark.range(start_id, start_id + count, 1, 1).selectExpr("id", "1L AS value")


@pytest.mark.parametrize(
    "broadcast_bytes", [2**20, -1], ids=["few changes", "many changes"]
)
def test_keyed_table_upserts_across_compactions_and_skips_replayed_batches(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("swipewatch.sinks.lake.MAX_BROADCAST_BYTES", broadcast_bytes)
    table = create_sum_table(spark, tmp_path, 20, buckets=2, fold_every=2)
    expected = Counter(range(20))
    for batch_id in range(8):
        for _ in range(2):
            table.write(
                create_unit_increments(spark, 18 + batch_id % 3, 2),
                Batch("stream", batch_id),
            )
        expected.update([18 + batch_id % 3, 19 + batch_id % 3])
        if batch_id % 3 == 1:
            assert collect_sorted_rows(table.read(spark), "id", "value") == sorted(
                expected.items()
            )


def test_keyed_table_compaction_rewrites_only_heavily_updated_buckets(spark, tmp_path):
    table = create_sum_table(spark, tmp_path, 1600)
    before = get_data_file_mtimes(Path(table.path))
    bucket_df = create_unit_increments(spark, 0, 1600).filter(
        f"pmod(hash(id), {table.buckets}) = 3"
    )
    for batch_id in range(33):
        table.write(
            create_unit_increments(spark, batch_id) if batch_id else bucket_df,
            Batch("stream", batch_id),
        )
    after = get_data_file_mtimes(Path(table.path))
    rewritten = {
        name.partition("/")[0] for name in before if after.get(name) != before[name]
    }
    assert rewritten == {"bucket=3"}
    total = 1600 + 32 + bucket_df.count()
    assert collect_sorted_rows(table.read(spark), "count(*)", "sum(value)") == [
        (1600, total)
    ]


def test_keyed_table_is_seeded_once_and_ignores_partial_writes(spark, tmp_path):
    table = create_sum_table(spark, tmp_path, 1)
    table.seed(create_unit_increments(spark, 0, 5))
    with pytest.raises(PySparkException):
        failing_df = create_unit_increments(spark, 0, 9).withColumn(
            "id", expr("1 div (id - 8)")
        )
        table.write(failing_df, Batch("stream", 0))
    assert table.read(spark).count() == 1


def test_batch_replay_completes_interrupted_keyed_table_compaction(spark, tmp_path):
    table = create_sum_table(spark, tmp_path, 1, fold_every=1)
    original_move = storage.move

    def move_then_crash(spark, source, target):
        original_move(spark, source, target)
        if REPLACED in target:
            raise ConnectionError("the job is lost")

    table.write(create_unit_increments(spark, 0), Batch("stream", 0))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(storage, "move", move_then_crash)
        table.write(create_unit_increments(spark, 0), Batch("stream", 1))
    with pytest.raises(BlockingIOError):
        table.read(spark)
    table.write(create_unit_increments(spark, 0), Batch("stream", 1))
    assert collect_sorted_rows(table.read(spark), "id", "value") == [(0, 3)]
