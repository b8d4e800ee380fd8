"""Replay a stored table as a stream in arrival order."""

import math
from collections.abc import Iterator, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_micros

from swipewatch import storage
from swipewatch.operators.blocks import with_bucket_index
from swipewatch.schema import INSTANT
from swipewatch.session import ROCKSDB_STATE_SETTINGS

# Keeps the state created by one micro-batch well within a task's memory.
ROWS_PER_TASK = 400_000
# Once this limit is reached, the slice size increases instead of the slice count.
MAX_SLICES = 512

# With more slices than this, rebalance by slice before writing to limit the file count.
_MAX_FILES_PER_TASK = 8
_SAMPLES_PER_SLICE = 100
_SLICE_COUNT = "_slice_count"
_FINISHED = "_finished"


class Slice(NamedTuple):
    """One replay step. `stream` reads all slices released so far, each within one micro-batch."""

    is_last: bool
    rows: DataFrame
    folder: str

    @property
    def stream(self) -> DataFrame:
        return self.stream_in(self.rows.sparkSession)

    def stream_in(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(self.rows.schema)
        return reader.parquet(self.folder, recursiveFileLookup=True)


class Replay:
    """Replays a table as a stream of slices ordered by arrival time.

    Stateful streams need arrival order, which the stored files do not follow. The table is split on
    `received_at` in one parallel write, then each slice is moved to the stream's input directory.
    `at` sets explicit slice start times. Otherwise there are at least `min_slices` of roughly equal
    size, with up to `slice_rows` rows each (default: the cluster's capacity for one micro-batch).
    """

    def __init__(
        self,
        df: DataFrame,
        path: str,
        min_slices: int = 2,
        slice_rows: int | None = None,
        at: Sequence[datetime] = (),
    ) -> None:
        self._spark = df.sparkSession
        self._rows = df
        self._path = path
        self._at = at
        self._cores = self._spark.sparkContext.defaultParallelism
        self._row_count = df.count()
        required_slices = math.ceil(
            self._row_count / (slice_rows or ROWS_PER_TASK * self._cores)
        )
        self._even_slices = min(max(min_slices, required_slices), MAX_SLICES)

    def state_settings(self) -> dict[str, str]:
        """Return Spark settings sized for the slices, with one RocksDB state partition per task."""
        num_tasks = max(
            self._cores,
            math.ceil(self._row_count / (ROWS_PER_TASK * self._even_slices)),
        )
        return {
            "spark.sql.shuffle.partitions": str(num_tasks),
            **ROCKSDB_STATE_SETTINGS,
        }

    def __iter__(self) -> Iterator[Slice]:
        """Release the slices in order. After an interruption, resume at the last released slice."""
        spark, created_dir = self._spark, None
        if storage.exists(spark, f"{self._path}/{_FINISHED}"):
            return
        if not storage.list_marked_folders(spark, self._path, _SLICE_COUNT):
            created_dir = storage.ManagedFolder(spark, "slices", self._path)
            self._cut_into(created_dir.path)
        folder = f"{self._path}/{storage.list_marked_folders(spark, self._path, _SLICE_COUNT)[0]}"
        num_slices = int(storage.read_marker(spark, folder, _SLICE_COUNT))
        for index in range(num_slices):
            if not storage.exists(spark, f"{folder}/released/{index + 1}"):
                yield Slice(
                    index == num_slices - 1, self._rows, self._release(folder, index)
                )
        storage.write_marker(spark, self._path, _FINISHED)
        if created_dir:
            created_dir.discard()

    def _cut_into(self, folder: str) -> None:
        arrivals_df = self._rows.withColumn("_arrival", unix_micros("received_at"))
        boundaries = sorted(map(INSTANT.toInternal, self._at)) or self._even_boundaries(
            arrivals_df
        )
        sliced_df = with_bucket_index(
            arrivals_df, "_arrival", boundaries, "slice"
        ).drop("_arrival")
        if len(boundaries) >= _MAX_FILES_PER_TASK:
            sliced_df = sliced_df.hint("rebalance", "slice")
        sliced_df.write.partitionBy("slice").parquet(f"{folder}/waiting")
        storage.write_marker(
            self._spark, folder, _SLICE_COUNT, str(len(boundaries) + 1)
        )

    def _even_boundaries(self, arrivals_df: DataFrame) -> list[int]:
        """Estimate arrival-time quantiles from a bounded sample. Error only affects slice sizes."""
        sample_size = _SAMPLES_PER_SLICE * self._even_slices
        fraction = sample_size / max(self._row_count, sample_size)
        sample = sorted(
            arrivals_df.select("_arrival").sample(fraction, seed=0).collect()
        )
        indices = (
            len(sample) * n // self._even_slices for n in range(1, self._even_slices)
        )
        return [sample[index]["_arrival"] for index in indices] if sample else []

    def _release(self, folder: str, index: int) -> str:
        pending_dir = f"{folder}/waiting/slice={index}"
        released_dir = f"{folder}/released"
        if storage.exists(self._spark, pending_dir):
            storage.move(self._spark, pending_dir, f"{released_dir}/{index}")
        else:
            storage.make_folder(self._spark, f"{released_dir}/{index}")
        return released_dir
