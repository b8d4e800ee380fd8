"""Parquet data lake, partitioned by the UTC year/month/day of event time.

The lake is a plain directory tree with no transaction log, so batch jobs can compact and correct
the stream's output, and any Parquet reader can query it. Batch jobs replace only the files they
read, so the stream can keep appending concurrently. Only one job may rewrite a lake at a time.
"""

import json
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, timedelta
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    concat_ws,
    count_if,
    from_json,
    lit,
    make_date,
    octet_length,
    pmod,
    struct,
    timestamp_micros,
    to_json,
    unix_micros,
)
from pyspark.sql.types import StructType

from swipewatch import storage
from swipewatch.functions.clock import event_date, millis_to_timestamp
from swipewatch.schema import (
    BYTES,
    ENVELOPE,
    INSTANT,
    INT,
    LONG,
    TEXT,
    build_schema,
    select_fields,
)
from swipewatch.sinks.base import Batch
from swipewatch.sinks.swap import recover_pending_swaps, replace_files

DAY_PARTITION_SCHEMA = build_schema(year=INT, month=INT, day=INT)
DAY_COLUMNS = tuple(DAY_PARTITION_SCHEMA.names)
TARGET_FILE_BYTES = 128 * 1024**2
MAX_BROADCAST_BYTES = 32 * 1024**2

_BINARY_FILE_SCHEMA = build_schema(
    path=TEXT, modificationTime=INSTANT, length=LONG, content=BYTES
)
# Spark's directory name for a null partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Names the staging directory where Hadoop collects the output of committed tasks.
_ATTEMPT_OPTION = "mapreduce.job.application.attempt.id"


class DayPartition(NamedTuple):
    """A daily partition of the lake. All fields are None for rows with no event time."""

    year: int | None
    month: int | None
    day: int | None

    @property
    def folder(self) -> str:
        parts = (_HIVE_DEFAULT_PARTITION if part is None else part for part in self)
        return "/".join(f"{name}={part}" for name, part in zip(DAY_COLUMNS, parts))

    @property
    def code(self) -> str:
        return "/".join(str(part) for part in self if part is not None)


def _day_partition_key() -> Column:
    return concat_ws("/", *DAY_COLUMNS)


def collect_day_partitions(df: DataFrame) -> set[DayPartition]:
    return {DayPartition(*row) for row in df.select(*DAY_COLUMNS).distinct().collect()}


def _rebalance_by_day(df: DataFrame) -> DataFrame:
    """Rebalance by day to limit the file count while adaptive execution splits skewed days."""
    return df.hint("rebalance", *DAY_COLUMNS)


def fits_broadcast(keys: DataFrame) -> bool:
    size_bytes = keys.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    return size_bytes <= MAX_BROADCAST_BYTES


def _anti_join_keys(existing: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the `existing` rows that match none of the `keys`, still clustered by day.

    A small key set is broadcast to avoid a shuffle. A large one needs a shuffle join and rebalance.
    """
    if fits_broadcast(keys):
        return existing.join(broadcast(keys), keys.columns, "left_anti")
    return _rebalance_by_day(existing.join(keys, keys.columns, "left_anti"))


def _repartition_into_files(
    existing: DataFrame, file_counts: Mapping[DayPartition, int]
) -> DataFrame:
    """Distribute each day's rows evenly over its own range of Spark partitions, one per file."""
    starts = accumulate(file_counts.values(), initial=0)
    ranges = {
        day.code: [start, count]
        for (day, count), start in zip(file_counts.items(), starts)
    }
    id_range = from_json(lit(json.dumps(ranges)), "map<string,array<int>>")[
        _day_partition_key()
    ]
    row_hash = F.hash("_metadata.file_name", "_metadata.row_index")
    return (
        existing.withColumn("_file", id_range[0] + pmod(row_hash, id_range[1]))
        .repartitionById(sum(file_counts.values()), "_file")
        .drop("_file")
    )


def with_day_columns(df: DataFrame) -> DataFrame:
    """Add the year, month and day partition columns."""
    day = event_date()
    return df.withColumns(
        dict(zip(DAY_COLUMNS, (F.year(day), F.month(day), F.day(day))))
    )


def join_on_day_partition(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join two partition-level DataFrames on a null-safe day partition key."""
    keyed_right = right.withColumn("_day", _day_partition_key()).drop(*DAY_COLUMNS)
    return (
        left.withColumn("_day", _day_partition_key())
        .join(keyed_right, "_day")
        .drop("_day")
    )


class Lake:
    """Append, read, compaction and upsert operations for the lake at `path`.

    Writes that depend on existing rows first complete any interrupted compaction or upsert.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._spark = spark

    def exists(self) -> bool:
        """Return whether the lake has at least one partition directory."""
        return storage.has_glob_match(self._spark, f"{self.path}/{DAY_COLUMNS[0]}=*")

    def append(self, df: DataFrame) -> None:
        """Append `df`, which must have a `timestamp` column."""
        writer = (
            _rebalance_by_day(with_day_columns(df))
            .write.partitionBy(*DAY_COLUMNS)
            .mode("append")
        )
        # With the default attempt ID, this write would also commit files left by a crashed write.
        writer.option(
            _ATTEMPT_OPTION, random.SystemRandom().randrange(1, 2**31)
        ).parquet(self.path)

    def write(self, df: DataFrame, batch: Batch) -> None:
        """Append a micro-batch of topic records with exactly-once semantics."""
        if batch.maybe_repeated and self.exists():
            recover_pending_swaps(self._spark, self.path)
            df = self._not_yet_stored(df)
        self.append(df)

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the whole lake with `schema` (default: merged schema) plus the partition columns."""
        return self._read_folders(self._root(), schema)

    def read_days(
        self, start: date, end: date, schema: StructType | None = None
    ) -> DataFrame:
        """Read the days from `start` to `end` inclusive, without listing other partitions."""
        dates = (start + timedelta(offset) for offset in range((end - start).days + 1))
        return self.read_only(
            (DayPartition(day.year, day.month, day.day) for day in dates), schema
        )

    def read_only(
        self, days: Iterable[DayPartition], schema: StructType | None = None
    ) -> DataFrame:
        """Read the given partitions without listing any others."""
        return self._read_folders(self._folders_with_files(days), schema)

    def files(self) -> DataFrame:
        """List the partition and `length` in bytes of every data file, without opening any."""
        return self._read_folders(self._root(), _BINARY_FILE_SCHEMA, "binaryFile").drop(
            "content"
        )

    def inventory(self) -> DataFrame:
        """Return the row count, time range, file count and size of each non-empty partition."""
        row_stats = (
            self.read(build_schema(timestamp=LONG))
            .groupBy(*DAY_COLUMNS)
            .agg(
                F.count("*").alias("row_count"),
                millis_to_timestamp(F.min("timestamp")).alias("first_time"),
                millis_to_timestamp(F.max("timestamp")).alias("last_time"),
            )
        )
        file_stats = (
            self.files()
            .groupBy(*DAY_COLUMNS)
            .agg(F.count("*").alias("file_count"), F.sum("length").alias("total_bytes"))
        )
        return join_on_day_partition(row_stats, file_stats)

    def compact(
        self, target_file_bytes: int = TARGET_FILE_BYTES, before: date | None = None
    ) -> list[DayPartition]:
        """Compact partitions that have multiple small files, and return those partitions.

        `before` limits compaction to earlier days and also excludes the null-date partition.
        """
        recover_pending_swaps(self._spark, self.path)
        files = self.files()
        if before is not None:
            files = files.filter(make_date(*DAY_COLUMNS) < before)
        fragmented = (
            files.groupBy(*DAY_COLUMNS)
            .agg(
                ceil(F.sum("length") / target_file_bytes).alias("wanted"),
                F.count("*").alias("present"),
                count_if(col("length") * 2 < target_file_bytes).alias("small"),
            )
            .filter((col("small") > 1) & (col("present") > col("wanted")))
        )
        target_file_counts = {
            DayPartition(*row[:3]): row["wanted"] for row in fragmented.collect()
        }
        if target_file_counts:
            existing = self.read_only(target_file_counts)
            self._replace(
                existing, _repartition_into_files(existing, target_file_counts)
            )
        return list(target_file_counts)

    def upsert(
        self,
        changes: DataFrame,
        keys: Sequence[str],
        action: str | None = None,
        days_can_change: bool = True,
    ) -> set[DayPartition]:
        """Replace existing rows that match a change on `keys`, and insert the remaining changes.

        Keys must be non-null and unique within `changes`. A row whose timestamp changed moves to
        its new partition, which requires a scan of all existing keys. If `days_can_change` is
        False, only the partitions in `changes` are read. Returns the partitions that gain or lose
        a row; no others are modified. If `action` is set, a column of that name records whether
        each change was `updated` or `inserted`.
        """
        recover_pending_swaps(self._spark, self.path)
        with storage.Scratch() as scratch:
            incoming, key_schema = scratch.store(
                with_day_columns(changes)
            ), select_fields(changes.schema, keys)
            days = collect_day_partitions(incoming)
            existing_keys = (
                self.read(key_schema)
                if days_can_change
                else self.read_only(days, key_schema)
            )
            matched_keys = scratch.store(
                existing_keys.join(incoming, list(keys), "left_semi").distinct()
            )
            days |= collect_day_partitions(matched_keys)
            if action:
                updated_keys = matched_keys.groupBy(*keys).agg(
                    lit("updated").alias(action)
                )
                incoming = incoming.join(updated_keys, list(keys), "left").fillna(
                    {action: "inserted"}
                )
            existing, replacement = self.read_only(days), _rebalance_by_day(incoming)
            if existing.inputFiles():
                unchanged = _anti_join_keys(existing, matched_keys.select(*keys))
                replacement = unchanged.unionByName(
                    replacement, allowMissingColumns=True
                )
            self._replace(existing, replacement)
        return days

    def replace_days(self, days: Iterable[DayPartition], df: DataFrame) -> None:
        """Overwrite the given partitions with `df`, which must include the partition columns."""
        recover_pending_swaps(self._spark, self.path)
        self._replace(
            self.read_only(days, build_schema(timestamp=LONG)), _rebalance_by_day(df)
        )

    def _root(self) -> list[str]:
        return [self.path] if self.exists() else []

    def _folders_with_files(self, days: Iterable[DayPartition]) -> list[str]:
        paths = (f"{self.path}/{day.folder}" for day in days)
        return [
            path
            for path in paths
            if storage.has_glob_match(self._spark, f"{path}/*.parquet")
        ]

    def _read_folders(
        self,
        paths: list[str],
        schema: StructType | None = None,
        file_format: str = "parquet",
    ) -> DataFrame:
        read_schema = build_schema(schema or build_schema(), DAY_PARTITION_SCHEMA)
        if not paths:
            return storage.create_empty_df(self._spark, read_schema)
        reader = self._spark.read.format(file_format).option("basePath", self.path)
        if schema is not None:
            return reader.schema(read_schema).load(paths)
        df = reader.load(paths, mergeSchema=True)
        return df.withColumns({name: col(name).cast(INT) for name in DAY_COLUMNS})

    def _not_yet_stored(self, records: DataFrame) -> DataFrame:
        """Drop records already stored by a full or partial write attempt before a crash."""
        min_received_at = F.min(unix_micros("received_at"))
        first_arrivals = (
            with_day_columns(records)
            .groupBy(*DAY_COLUMNS)
            .agg(min_received_at)
            .collect()
        )
        cutoff = timestamp_micros(
            lit(min((row[-1] for row in first_arrivals), default=0))
        )
        existing = self.read_only(
            (DayPartition(*row[:-1]) for row in first_arrivals), ENVELOPE
        )
        recent = existing.filter(col("received_at") >= cutoff)
        return records.join(recent, ENVELOPE.names, "left_anti").select(
            *records.columns
        )

    def _replace(self, existing: DataFrame, replacement: DataFrame) -> None:
        """Replace exactly the input files of `existing` with `replacement`."""
        replace_files(
            self.path,
            storage.list_input_files(existing, len(DAY_COLUMNS)),
            replacement,
            DAY_COLUMNS,
        )
