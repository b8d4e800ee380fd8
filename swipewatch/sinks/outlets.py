"""Basic sinks that write micro-batches to a directory, a Spark connector or the console."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from swipewatch import storage
from swipewatch.schema import TEXT, build_schema
from swipewatch.sinks.base import Batch, Sink
from swipewatch.sinks.swap import recover_pending_swaps, swap_parts, list_pending_swaps

# Spark's file extension for each format that can be compacted without an explicit schema.
_FILE_EXTENSIONS = {"parquet": "parquet", "text": "txt"}


@dataclass(frozen=True)
class FolderSink:
    """An exactly-once file sink that commits each batch atomically as a subdirectory."""

    path: str
    file_format: str = "parquet"

    def write(self, df: DataFrame, batch: Batch) -> None:
        spark = df.sparkSession
        target = f"{self.path}/{batch.label}"
        staging_dir = storage.ManagedFolder(spark, "_draft", self.path)
        # Evaluate retried batches too, otherwise a stateful stream would not commit its state.
        df.write.format(self.file_format).mode("append").save(staging_dir.path)
        if storage.exists(spark, target):
            staging_dir.discard()
        else:
            storage.move(spark, staging_dir.path, target)

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the columns in `schema` from all committed batches."""
        if not storage.exists(spark, self.path):
            return storage.create_empty_df(spark, schema)
        if list_pending_swaps(spark, self.path):
            raise RuntimeError(
                f"{self.path} is being compacted; if that crashed, compact it again"
            )
        reader = spark.read.format(self.file_format).schema(schema)
        return reader.load(self.path, recursiveFileLookup=True)

    def read_lines(self, spark: SparkSession) -> DataFrame:
        """Read text output as one record per line, in both `value` and `record_value`."""
        return self.read(spark, build_schema(value=TEXT)).selectExpr(
            "value", "value AS record_value"
        )

    def compact(self, spark: SparkSession) -> int:
        """Compact the batch directories into one, and return the number of batches merged.

        Each stream's latest batch is left in place for retry detection, so streams can keep
        writing. Previously compacted data is not rewritten. A stream reading this directory would
        reprocess the compacted files as new input.
        """
        recover_pending_swaps(spark, self.path)
        batches = sorted(
            filter(
                None, map(Batch.labelled, storage.list_visible_names(spark, self.path))
            )
        )
        old_labels = [
            old.label
            for old, new in pairwise(batches)
            if old.stream_id == new.stream_id
        ]
        if len(old_labels) < 2:
            return 0
        folders = [f"{self.path}/{label}" for label in old_labels]
        ext = _FILE_EXTENSIONS.get(self.file_format)
        if not (ext and storage.has_glob_match(spark, f"{folders[0]}/*.{ext}")):
            raise ValueError(f"cannot compact {self.path} as {self.file_format}")
        df = spark.read.format(self.file_format).load(folders, mergeSchema=True)
        merged_dir = f"merged-{uuid.uuid4().hex}"

        def write(staging_dir: str) -> list[str]:
            df.hint("rebalance").write.format(self.file_format).save(
                f"{staging_dir}/{merged_dir}"
            )
            return [merged_dir]

        swap_parts(spark, self.path, old_labels, write)
        return len(old_labels)


@dataclass(frozen=True)
class ConnectorSink:
    """Appends through a data source on the classpath, such as `kafka` or `mongodb`.

    Delivery is at-least-once: a batch retried after a crash is sent again. The options may contain
    credentials, so they are excluded from the repr.
    """

    connector: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def write(self, df: DataFrame, batch: Batch) -> None:
        df.write.format(self.connector).options(**self.options).mode("append").save()

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        return (
            spark.read.format(self.connector)
            .options(**self.options)
            .schema(schema)
            .load()
        )


@dataclass(frozen=True)
class ConsoleSink:
    """Prints every row of each batch, or the first `rows_shown`, without truncating values."""

    rows_shown: int | None = None

    def write(self, df: DataFrame, batch: Batch) -> None:
        print(f"Batch {batch.number}")
        print(*df.columns, sep="\t")
        display_df = df if self.rows_shown is None else df.limit(self.rows_shown)
        for row in display_df.toLocalIterator(prefetchPartitions=True):
            print(*row, sep="\t")


@dataclass(frozen=True)
class TeeSink:
    """Writes each batch to multiple sinks sequentially."""

    sinks: tuple[Sink, ...]

    def write(self, df: DataFrame, batch: Batch) -> None:
        for sink in self.sinks:
            sink.write(df, batch)
