"""Topics of raw records, backed by Kafka or by Parquet files that emulate it.

Both yield `partition_id`, `record_offset`, `received_at`, `record_key` and `record_value`.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, when
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from swipewatch import storage
from swipewatch.schema import POSITION_COLUMNS, TOPIC_ORDER, TOPIC_RECORD
from swipewatch.sinks.base import Batch

EARLIEST, LATEST = "earliest", "latest"

_PINNED = "_pinned"
_BATCH_BYTES_PER_CORE = 128 * 1024**2
_BATCH_RECORDS_PER_CORE = 400_000
_SMALL_FILE_BYTES = 256 * 1024**2


def _cores(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


@dataclass(frozen=True)
class StartPosition:
    """The starting position of a new stream. An existing checkpoint always takes precedence.

    `LATEST` skips the records each partition received before `at`, which defaults to the time the
    stream first starts. `FolderTopic` persists those offsets in `checkpoint_dir`.
    """

    checkpoint_dir: str
    position: str = LATEST
    at: datetime | None = None

    def __post_init__(self) -> None:
        if self.position not in (EARLIEST, LATEST):
            raise ValueError(f"the start position must be {EARLIEST!r} or {LATEST!r}")


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files. New files may be added, and offset gaps are tolerated.

    A backlog is consumed file by file, in batches sized for the cluster unless
    `max_bytes_per_batch` is set. This is only safe for jobs that do not depend on arrival order.
    """

    path: str
    schema: StructType = field(default_factory=lambda: TOPIC_RECORD)
    max_bytes_per_batch: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records, starting from the earliest offset."""
        return self._on_all_cores(self._stored(spark))

    def stream(
        self,
        spark: SparkSession,
        start: StartPosition | None = None,
        whole_backlog: bool = False,
    ) -> DataFrame:
        """Stream the records from `start`, or from the earliest offset by default.

        With `whole_backlog`, each batch reads all new files, as `start_in_arrival_order` requires.
        """
        source_path = self.path
        if storage.is_file(spark, source_path):
            # The file stream source accepts a directory or a glob, but not a plain file path.
            folder, separator, name = source_path.rpartition("/")
            source_path = f"{folder}{separator}{{{name}}}"
        default_max_bytes = _BATCH_BYTES_PER_CORE * _cores(spark)
        reader = spark.readStream.schema(self.schema)
        if not whole_backlog:
            reader = reader.option(
                "maxBytesPerTrigger", self.max_bytes_per_batch or default_max_bytes
            )
        df = reader.parquet(source_path, recursiveFileLookup=True)
        if start is not None:
            in_backlog = expr(
                "partition_id = backlog_partition AND record_offset <= backlog_end"
            )
            df = df.join(self._backlog_ends(spark, start), in_backlog, "left_anti")
        return self._on_all_cores(df)

    def publish(self, df: DataFrame) -> None:
        """Write the topic, which must be new, with a directory per partition and offset-sorted files."""
        sorted_df = df.withColumn(
            "partition", col("partition_id")
        ).sortWithinPartitions("partition", "record_offset")
        sorted_df.write.partitionBy("partition").parquet(self.path)

    def _stored(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.schema).parquet(
            self.path, recursiveFileLookup=True
        )

    def _on_all_cores(self, df: DataFrame) -> DataFrame:
        """Repartition a topic with only a few small files: decoding costs far more than a shuffle."""
        spark = df.sparkSession
        files = self._stored(spark).inputFiles()
        cores = _cores(spark)
        if 0 < 2 * len(files) <= cores:
            if all(
                storage.size_in_bytes(spark, file) < _SMALL_FILE_BYTES for file in files
            ):
                return df.repartition(cores, *POSITION_COLUMNS)
        return df

    def _backlog_ends(self, spark: SparkSession, start: StartPosition) -> DataFrame:
        """Return the last offset to skip per partition, computed and persisted on the first start."""
        parent = f"{start.checkpoint_dir}/start-position"
        if not storage.list_marked_folders(spark, parent, _PINNED):
            before_start = col("received_at") < (start.at or datetime.now(UTC))
            end_offsets_df = (
                self._stored(spark)
                .filter(before_start & lit(start.position == LATEST))
                .groupBy(col("partition_id").alias("backlog_partition"))
                .agg(F.max("record_offset").alias("backlog_end"))
            )
            folder = storage.ManagedFolder(spark, start.position, parent)
            folder.store(end_offsets_df)
            storage.write_marker(spark, folder.path, _PINNED)
        return spark.read.parquet(
            f"{parent}/{storage.list_marked_folders(spark, parent, _PINNED)[0]}"
        )


def from_kafka_columns(df: DataFrame) -> DataFrame:
    """Map the Kafka source's columns to the topic record schema."""
    return df.select(
        col("partition").cast("long").alias("partition_id"),
        col("offset").alias("record_offset"),
        col("timestamp").alias("received_at"),
        col("key").alias("record_key"),
        col("value").alias("record_value"),
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector; lost offsets are skipped without failing.

    `options` are passed to the connector. They may contain credentials, so the repr omits them.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def reader_options(self, start: StartPosition | None = None) -> dict[str, str]:
        start_options = {"startingOffsets": start.position if start else EARLIEST}
        if start and start.position == LATEST and start.at:
            start_options = {
                "startingTimestamp": str(round(start.at.timestamp() * 1000)),
                "startingOffsetsByTimestampStrategy": LATEST,
            }
        subscription = {"kafka.bootstrap.servers": self.servers, "subscribe": self.name}
        return {
            **subscription,
            **start_options,
            "failOnDataLoss": "false",
            **self.options,
        }

    def writer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }

    def read(self, spark: SparkSession) -> DataFrame:
        return self._load(spark, spark.read, None)

    def stream(
        self,
        spark: SparkSession,
        start: StartPosition | None = None,
        whole_backlog: bool = False,
    ) -> DataFrame:
        """Stream the records in batches sized for the cluster, unless overridden in `options`.

        Kafka splits a backlog by offset, not by time, so order-dependent jobs need `whole_backlog`.
        """
        reader = spark.readStream
        default_max_offsets = _BATCH_RECORDS_PER_CORE * _cores(spark)
        if not whole_backlog:
            reader = reader.option("maxOffsetsPerTrigger", default_max_offsets)
        return self._load(spark, reader, start)

    def publish(self, df: DataFrame) -> None:
        """Publish the records, preserving offset order per key."""
        self._send(df, ["record_offset"])

    def write(self, df: DataFrame, batch: Batch) -> None:
        """Publish a micro-batch of records, preserving arrival order per key."""
        self._send(df, TOPIC_ORDER)

    def _send(self, df: DataFrame, order: Sequence[str]) -> None:
        """Send each key's records from one task, since Kafka only guarantees order per producer."""
        null_key_salt = when(isnull("record_key"), col("record_offset"))
        sorted_df = df.repartition("record_key", null_key_salt).sortWithinPartitions(
            *order
        )
        kafka_df = sorted_df.selectExpr("record_key AS key", "record_value AS value")
        kafka_df.write.save(format="kafka", mode="append", **self.writer_options())

    def _load(
        self,
        spark: SparkSession,
        reader: DataFrameReader | DataStreamReader,
        start: StartPosition | None,
    ) -> DataFrame:
        # Split offset ranges across all cores, even if the topic has few or skewed partitions.
        parallel_reader = reader.option("minPartitions", _cores(spark))
        return from_kafka_columns(
            parallel_reader.load(format="kafka", **self.reader_options(start))
        )
