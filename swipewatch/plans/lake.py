"""Jobs that read, inspect, compact and update the day-partitioned lake."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    count,
    count_distinct,
    lit,
    make_date,
    pmod,
    unix_millis,
    zeroifnull,
)

from swipewatch import storage
from swipewatch.functions.clock import floor_div
from swipewatch.functions.money import total_amount
from swipewatch.operators.dedup import get_latest_versions, unidentified
from swipewatch.operators.detection import DETECTION_COLUMNS, detect, with_times
from swipewatch.plans.common import columns, resolve_output_dir
from swipewatch.schema import (
    ARCHIVE_ORDER,
    MESSAGE_V2,
    POSITION_COLUMNS,
    TEXT,
    build_schema,
)
from swipewatch.settings import AMOUNT_THRESHOLD, DAY_MS
from swipewatch.sinks.corrections import merge_records, reprocess_records
from swipewatch.sinks.lake import (
    DAY_COLUMNS,
    TARGET_FILE_BYTES,
    Lake,
    join_on_day_partition,
)
from swipewatch.sinks.swap import replace_folder, replace_table
from swipewatch.sources.tables import read_archive, read_topic


def _build_lake(spark: SparkSession, output_dir: str | None, *loads: DataFrame) -> Lake:
    """Build a lake with one append per load. Reruns overwrite it to avoid duplicate rows."""

    def append_loads(path: str) -> None:
        for df in loads:
            Lake(spark, path).append(df)

    lake = Lake(spark, f"{resolve_output_dir(spark, output_dir)}/lake")
    replace_folder(spark, lake.path, append_loads)
    return lake


def lake_day_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date = date(2025, 12, 30),
    last_day: date = date(2026, 1, 2),
) -> DataFrame:
    """Load the archive into a lake with fraud flags and read back a range of event dates."""
    lake = _build_lake(
        spark, output_dir, detect(with_times(read_archive(spark, data_dir)))
    )
    read_schema = columns(
        "record_id",
        "transaction_id",
        "transaction_time",
        "customer_id",
        "amount",
        "is_fraud_detected",
    )
    return lake.read_days(first_day, last_day, read_schema)


def lake_inventory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the archive into a lake and report row, file and byte counts per day partition."""
    return _build_lake(spark, output_dir, read_archive(spark, data_dir)).inventory()


def lake_compaction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target_file_bytes: int = TARGET_FILE_BYTES,
    appends: int = 3,
) -> DataFrame:
    """Append the archive in time-of-day batches, compact the lake, and report partition stats."""
    archive_df = read_archive(spark, data_dir)
    time_bucket = floor_div(
        pmod(unix_millis("received_at"), lit(DAY_MS)) * appends, DAY_MS
    )
    loads = (archive_df.filter(time_bucket == bucket) for bucket in range(appends))
    lake = _build_lake(spark, output_dir, *loads)

    def count_files(column_name: str) -> DataFrame:
        return lake.files().groupBy(*DAY_COLUMNS).agg(count("*").alias(column_name))

    files_before_df = storage.materialize(count_files("files_before"))
    lake.compact(target_file_bytes)
    totals_df = (
        lake.read(columns("record_id", "amount"))
        .groupBy(*DAY_COLUMNS)
        .agg(
            count("*").alias("row_count"),
            count_distinct("record_id").alias("distinct_records"),
            total_amount().alias("total_amount"),
        )
    )
    return join_on_day_partition(
        join_on_day_partition(totals_df, files_before_df), count_files("files_after")
    )


def lake_merge_topic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert topic records into a current-state transaction lake seeded from the archive."""
    base_dir = resolve_output_dir(spark, output_dir)
    lake = Lake(spark, f"{base_dir}/lake")
    archive_df = read_archive(spark, data_dir)
    if not lake.exists():
        replace_table(unidentified(archive_df), f"{base_dir}/archived_without_id")
        lake.append(
            get_latest_versions(archive_df, ARCHIVE_ORDER).select(*MESSAGE_V2.names)
        )
    merge_records(lake, read_topic(spark, data_dir), f"{base_dir}/records_without_id")
    return lake.read(build_schema(MESSAGE_V2, merge_action=TEXT)).select(
        "transaction_id",
        "timestamp",
        make_date(*DAY_COLUMNS).alias("event_date"),
        "customer_id",
        "amount",
        "is_fraud",
        coalesce("merge_action", lit("kept")).alias("merge_action"),
    )


def reprocess_topic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    old_threshold: float = AMOUNT_THRESHOLD,
    new_threshold: float = 10000.0,
) -> DataFrame:
    """Process the topic, then reprocess it with a new threshold into the same lake and alerts."""
    base_dir = resolve_output_dir(spark, output_dir)
    lake = Lake(spark, f"{base_dir}/lake")
    records_df = read_topic(spark, data_dir)
    reprocess_records(lake, records_df, f"{base_dir}/alerts", old_threshold)
    alerts_df = reprocess_records(lake, records_df, f"{base_dir}/alerts", new_threshold)

    lake_df = lake.read(
        columns(*POSITION_COLUMNS, "transaction_id", "amount", *DETECTION_COLUMNS)
    )
    return lake_df.join(
        alerts_df.groupBy(*POSITION_COLUMNS).count(), list(POSITION_COLUMNS), "left"
    ).select(
        *POSITION_COLUMNS,
        "transaction_id",
        make_date(*DAY_COLUMNS).alias("event_date"),
        "amount",
        *DETECTION_COLUMNS,
        zeroifnull("count").alias("alert_copies"),
    )
