"""Crash-safe overwrites that keep a backup of the replaced data.

Spark's overwrite mode deletes the old files before the new ones are in place. Here the new data is
fully staged first and then swapped in by renaming, and an interrupted swap can be recovered.
Staging and backup files are stored outside the table directory, so readers see neither.
"""

import json
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from swipewatch import storage

REPLACED = "_replaced"
_PENDING, _READY = "_swaps", "_ready"
_PARALLEL_MOVES = 8


def swap_parts(
    spark: SparkSession,
    table: str,
    outgoing: Iterable[str],
    write: Callable[[str], list[str]],
) -> None:
    """Replace the `outgoing` paths of a table with those that `write` stages and returns."""
    parent, name = storage.parent_and_name(spark, table)
    staging_dir = storage.ManagedFolder(spark, "swap", f"{parent}/{_PENDING}/{name}")
    try:
        incoming = write(f"{staging_dir.path}/{name}")
    except BaseException:
        staging_dir.discard()
        raise
    storage.write_marker(
        spark, staging_dir.path, _READY, json.dumps([list(outgoing), incoming])
    )
    _carry_out(spark, table, staging_dir.name)
    staging_dir.discard()


def _carry_out(spark: SparkSession, table: str, swap: str) -> None:
    """Commit a fully staged swap by moving its files. Each move is idempotent."""
    parent, name = storage.parent_and_name(spark, table)
    staging_dir = f"{parent}/{_PENDING}/{name}/{swap}"
    backup_dir = f"{parent}/{REPLACED}/{swap}"
    outgoing, incoming = json.loads(storage.read_marker(spark, staging_dir, _READY))

    def move_if_needed(source: str, target: str) -> None:
        if storage.exists(spark, source) and not storage.exists(spark, target):
            storage.move(spark, source, target)

    moves = (outgoing, table, f"{backup_dir}/{name}"), (
        incoming,
        f"{staging_dir}/{name}",
        table,
    )
    with ThreadPoolExecutor(_PARALLEL_MOVES) as pool:
        for paths, *roots in moves:
            list(
                pool.map(
                    move_if_needed,
                    *([f"{root}/{path}" for path in paths] for root in roots),
                )
            )


def list_pending_swaps(spark: SparkSession, table: str) -> list[str]:
    parent, name = storage.parent_and_name(spark, table)
    return storage.list_marked_folders(spark, f"{parent}/{_PENDING}/{name}", _READY)


def recover_pending_swaps(spark: SparkSession, table: str) -> None:
    """Complete any of the table's swaps that were interrupted after being fully staged."""
    parent, name = storage.parent_and_name(spark, table)
    for swap in list_pending_swaps(spark, table):
        _carry_out(spark, table, swap)
        journal_dir = f"{parent}/{_PENDING}/{name}/{swap}"
        storage.move(spark, journal_dir, f"{parent}/{REPLACED}/{swap}/_journal")


def replace_files(
    table: str, outgoing: Iterable[str], df: DataFrame, partition_by: Sequence[str]
) -> None:
    """Replace the `outgoing` files or directories, given relative to `table`, with `df`.

    No other paths are modified, so files added concurrently by another job are preserved.
    """
    spark = df.sparkSession

    def write(staging_dir: str) -> list[str]:
        df.write.partitionBy(*partition_by).parquet(staging_dir)
        staged_df = spark.read.schema(df.schema).parquet(staging_dir)
        return storage.list_input_files(staged_df, len(partition_by))

    swap_parts(spark, table, outgoing, write)


def replace_folder(
    spark: SparkSession, path: str, write: Callable[[str], None]
) -> None:
    """Create or replace the entire directory at `path` with the one that `write` creates."""

    def write_folder(staging_dir: str) -> list[str]:
        write(staging_dir)
        return [""]

    recover_pending_swaps(spark, path)
    swap_parts(spark, path, [""] if storage.exists(spark, path) else [], write_folder)


def replace_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Create or replace the table at `path` with `df`, and read it back."""
    replace_folder(
        df.sparkSession, path, df.write.partitionBy(list(partition_by)).parquet
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)
