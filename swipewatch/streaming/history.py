"""Recent arrivals for all customers, stored in hourly partitions next to a stream's checkpoint.

One day of data for a high-volume customer is far too large for a single Spark state store value.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when

from swipewatch import storage
from swipewatch.functions.clock import floor_div
from swipewatch.schema import FLAG, LONG, TEXT, build_schema
from swipewatch.settings import HOUR_MS
from swipewatch.sinks.swap import REPLACED

# `arrivals` is the number of the customer's rows received at `arrival` (epoch microseconds).
ARRIVALS_SCHEMA = build_schema(
    customer_id=TEXT, arrival=LONG, archived=FLAG, arrivals=LONG
)
MICROS_PER_MS = 1000

_HOUR_MICROS = HOUR_MS * MICROS_PER_MS
_SEED = "seed"


def _sum_arrivals(arrivals_df: DataFrame, *keys: str) -> DataFrame:
    return (
        arrivals_df.filter(isnotnull("customer_id"))
        .groupBy("customer_id", "arrival", "archived", *keys)
        .agg(F.sum("arrivals").alias("arrivals"))
    )


class ArrivalHistory:
    """Hourly partitions of per-batch arrivals, with per-customer totals computed on demand.

    Expired partitions are deleted. Those written by an earlier run are moved to `_replaced`
    instead, because the library only deletes what it created in the current run.
    """

    def __init__(self, spark: SparkSession, checkpoint_dir: str) -> None:
        self.path = f"{checkpoint_dir}/history"
        self._spark = spark
        self._expired = f"{checkpoint_dir}/{REPLACED}"
        self._own: dict[int, storage.ManagedFolder] = {}

    def seed(self, arrivals_df: DataFrame) -> None:
        """Backfill arrivals that predate the stream, unless the history is already seeded."""
        if not storage.exists(self._spark, f"{self.path}/_{_SEED}"):
            self.add(arrivals_df, _SEED)
            storage.write_marker(self._spark, self.path, f"_{_SEED}")

    def holds(self, batch_label: str) -> bool:
        return storage.has_glob_match(
            self._spark, f"{self.path}/[!_]*/arrivals/{batch_label}"
        )

    def add(self, arrivals_df: DataFrame, batch_label: str) -> None:
        """Store a batch idempotently: a retry only adds it to the partitions still missing it."""
        hourly_df = _sum_arrivals(arrivals_df).withColumn(
            "hour", floor_div(col("arrival"), _HOUR_MICROS)
        )
        self._file(hourly_df, lambda hour: f"arrivals/{batch_label}")

    def forget_until(self, cutoff_micros: int) -> None:
        """Expire the hourly partitions that end at or before `cutoff_micros`."""
        for hour, name in self._hours().items():
            if (hour + 1) * _HOUR_MICROS - 1 > cutoff_micros:
                continue
            if hour in self._own:
                self._own.pop(hour).discard()
            else:
                storage.move(
                    self._spark, f"{self.path}/{name}", f"{self._expired}/{name}"
                )

    def recall(
        self,
        customers_df: DataFrame,
        min_arrival: int,
        max_arrival: int,
        horizons: Sequence[int],
    ) -> DataFrame:
        """Load the history needed for these customers' rows from `min_arrival` to `max_arrival`.

        `horizons` are the trailing window lengths, in ascending order. Most arrivals fall inside
        the longest window and outside the others for every one of those rows. These are rolled up
        into one row per customer, and full hours of them are read from pre-aggregated totals.
        """
        *shorter_horizons, max_horizon = horizons
        rollup_start = max_arrival - max_horizon + 1
        rollup_end = min_arrival - max(shorter_horizons, default=0)
        detail_paths, rollup_partitions = [], {}
        for hour, name in self._hours().items():
            start = hour * _HOUR_MICROS
            end = (hour + 1) * _HOUR_MICROS - 1
            if rollup_start <= start and end <= rollup_end:
                rollup_partitions[hour] = f"{self.path}/{name}"
            elif min_arrival - max_horizon < end and start <= max_arrival:
                detail_paths.append(f"{self.path}/{name}/arrivals")
        detail_paths = [
            path for path in detail_paths if storage.exists(self._spark, path)
        ]
        arrival = col("arrival")
        rollup_arrival = when(arrival.between(rollup_start, rollup_end), rollup_end)
        history_df = (
            self._read([*detail_paths, *self._totals(rollup_partitions)])
            .filter(arrival.between(min_arrival - max_horizon + 1, max_arrival))
            .withColumn("arrival", rollup_arrival.otherwise(arrival))
        )
        return _sum_arrivals(history_df).join(customers_df, "customer_id", "left_semi")

    def _hours(self) -> dict[int, str]:
        names = storage.list_visible_names(self._spark, self.path)
        return {int(name.rpartition("-")[0]): name for name in names}

    def _read(self, paths: Sequence[str]) -> DataFrame:
        return self._spark.read.schema(ARRIVALS_SCHEMA).parquet(
            *paths, recursiveFileLookup=True
        )

    def _totals(self, partition_paths: Mapping[int, str]) -> list[str]:
        """Return the paths of the hourly totals, computing any missing or outdated by new batches."""
        spark, subpaths = self._spark, {}
        for hour, path in partition_paths.items():
            if batch_count := storage.count_glob_matches(spark, f"{path}/arrivals/*"):
                subpaths[hour] = f"totals/{batch_count}"
        totals_paths = {
            hour: f"{partition_paths[hour]}/{subpath}"
            for hour, subpath in subpaths.items()
        }
        if missing_hours := [
            hour for hour in subpaths if not storage.exists(spark, totals_paths[hour])
        ]:
            hour = floor_div(col("arrival"), _HOUR_MICROS)
            detail_df = self._read(
                [f"{partition_paths[h]}/arrivals" for h in missing_hours]
            )
            hourly_df = detail_df.withColumns(
                {"hour": hour, "arrival": hour * _HOUR_MICROS}
            )
            self._file(_sum_arrivals(hourly_df, "hour"), subpaths.__getitem__)
        return list(totals_paths.values())

    def _file(self, df: DataFrame, get_subpath: Callable[[int], str]) -> None:
        """Write `df` to a staging folder in one job, then move each `hour` partition into place."""
        spark = self._spark
        partition_names = self._hours()
        staging = storage.ManagedFolder(spark, "_draft", self.path)
        df.hint("rebalance", "hour").write.partitionBy("hour").mode("append").parquet(
            staging.path
        )
        for staged_name in storage.list_visible_names(spark, staging.path):
            hour = int(staged_name.removeprefix("hour="))
            if hour not in partition_names:
                self._own[hour] = storage.ManagedFolder(spark, str(hour), self.path)
                partition_names[hour] = self._own[hour].name
            target = f"{self.path}/{partition_names[hour]}/{get_subpath(hour)}"
            if not storage.exists(spark, target):
                storage.move(spark, f"{staging.path}/{staged_name}", target)
        staging.discard()
