"""Keyed Parquet tables with one logical row per key, upserted by streaming micro-batches."""

import json
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod
from pyspark.sql.types import StructType

from swipewatch import storage
from swipewatch.schema import INT, build_schema
from swipewatch.sinks.base import Batch
from swipewatch.sinks.lake import fits_broadcast
from swipewatch.sinks.outlets import FolderSink
from swipewatch.sinks.swap import (
    recover_pending_swaps,
    replace_files,
    replace_folder,
    list_pending_swaps,
)

_PARTITION_SCHEMA = build_schema(bucket=INT, tier=INT)
_RECENT, _COLUMNS = "_recent/batches", "_columns"
# A tier is compacted with the incoming changes once it has at most this many times their row count.
_TIER_RATIO = 4


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table whose upsert cost is proportional to the size of the changes.

    `merge` reduces the rows of each `key` to one and must be associative and commutative, so an
    upsert is just an append. Every `fold_every` batches, the appended rows are compacted into hash
    buckets. Within a bucket they form a new tier, or are merged with older tiers of comparable
    size; unaffected buckets are not rewritten. Only one stream may write at a time. A read that
    overlaps a compaction fails and can be retried.
    """

    path: str
    key: str
    merge: Callable[[DataFrame], DataFrame]
    buckets: int = 16
    fold_every: int = 30

    def exists(self, spark: SparkSession) -> bool:
        return storage.exists(spark, f"{self.path}/{_COLUMNS}")

    def seed(self, df: DataFrame) -> None:
        """Initialize the table with the schema and rows of `df`, one per key, unless it exists."""
        spark = df.sparkSession

        def write(folder: str) -> None:
            base_df = self._with_bucket(df).withColumn("tier", lit(0))
            base_df.hint("rebalance", "bucket").write.partitionBy(
                _PARTITION_SCHEMA.names
            ).parquet(folder)
            storage.write_marker(spark, folder, _COLUMNS, df.schema.toNullable().json())

        if not self.exists(spark):
            replace_folder(spark, self.path, write)

    def write(self, df: DataFrame, batch: Batch) -> None:
        """Upsert a batch of changes into a seeded table, exactly once."""
        spark = df.sparkSession
        recover_pending_swaps(spark, self.path)
        self._recent.write(df, batch)
        # Exclude the latest batch from compaction so that a retry of it can be detected.
        earlier_labels = set(storage.list_visible_names(spark, self._recent.path)) - {
            batch.label
        }
        if len(earlier_labels) >= self.fold_every:
            self._fold(spark, [f"{_RECENT}/{label}" for label in earlier_labels])

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current rows. Unchanged rows skip the shuffle if changed keys fit a broadcast."""
        if list_pending_swaps(spark, self.path):
            raise BlockingIOError(
                f"the stream that writes {self.path} has a fold to finish"
            )
        schema = self._columns(spark)
        compacted_df = self._settled(spark)
        base_df, delta_df = (
            compacted_df.filter(f"tier {op} 0").select(schema.names) for op in "=>"
        )
        changes_df = delta_df.unionByName(self._recent.read(spark, schema))
        if not fits_broadcast(changes_df.select(self.key)):
            return self.merge(base_df.unionByName(changes_df))
        keys_df = broadcast(changes_df.select(self.key))
        merged_df = self.merge(
            changes_df.unionByName(base_df.join(keys_df, self.key, "left_semi"))
        )
        return merged_df.unionByName(base_df.join(keys_df, self.key, "left_anti"))

    @property
    def _recent(self) -> FolderSink:
        return FolderSink(f"{self.path}/{_RECENT}")

    def _columns(self, spark: SparkSession) -> StructType:
        return StructType.fromJson(
            json.loads(storage.read_marker(spark, self.path, _COLUMNS))
        )

    def _with_bucket(self, df: DataFrame) -> DataFrame:
        return df.withColumn("bucket", pmod(F.hash(self.key), lit(self.buckets)))

    def _settled(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(
            build_schema(self._columns(spark), _PARTITION_SCHEMA)
        ).parquet(self.path)

    def _fold(self, spark: SparkSession, batch_dirs: list[str]) -> None:
        def read_merged(folders: list[str]) -> DataFrame:
            paths = (f"{self.path}/{folder}" for folder in folders)
            stored_df = spark.read.schema(self._columns(spark)).parquet(*paths)
            return self._with_bucket(self.merge(stored_df))

        tier_sizes = defaultdict(list)
        counts_df = self._settled(spark).groupBy(_PARTITION_SCHEMA.names).count()
        for bucket, _, row_count in sorted(counts_df.collect()):
            tier_sizes[bucket].append(row_count)
        tier_dirs = []
        for bucket, row_count in (
            read_merged(batch_dirs).groupBy("bucket").count().collect()
        ):
            while (
                tier_sizes[bucket] and tier_sizes[bucket][-1] <= _TIER_RATIO * row_count
            ):
                row_count += tier_sizes[bucket].pop()
                tier_dirs.append(f"bucket={bucket}/tier={len(tier_sizes[bucket])}")
        tier = lit([len(tier_sizes[bucket]) for bucket in range(self.buckets)])[
            col("bucket")
        ]
        merged_df = (
            read_merged(batch_dirs + tier_dirs)
            .withColumn("tier", tier)
            .hint("rebalance", "bucket")
        )
        replace_files(
            self.path, batch_dirs + tier_dirs, merged_df, _PARTITION_SCHEMA.names
        )
