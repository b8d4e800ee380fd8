"""Pipeline health metrics: late deliveries, offset gaps, load and alert latency."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    struct,
    timestamp_millis,
    unix_millis,
    unix_seconds,
    when,
)

from swipewatch.functions.clock import (
    delivery_delay_ms,
    floor_div,
    received_date,
    to_utc_date,
)
from swipewatch.functions.verdicts import is_alert
from swipewatch.operators.conformance import value_bytes
from swipewatch.operators.running import max_before, sum_before, with_running
from swipewatch.settings import (
    ALLOWED_LATENESS_MS,
    AMOUNT_THRESHOLD,
    HOUR_MS,
    LATENCY_TARGET_MS,
)
from swipewatch.storage import materialize


def summarize_daily_lateness(
    deliveries: DataFrame,
    allowed_lateness_ms: int = ALLOWED_LATENESS_MS,
    threshold: float = AMOUNT_THRESHOLD,
) -> DataFrame:
    """Count on-time and late deliveries, and the alerts lost to lateness, per arrival date."""
    delay = col("delay")
    is_late = delay >= allowed_lateness_ms
    return (
        deliveries.withColumn("delay", delivery_delay_ms())
        .groupBy(received_date().alias("received_date"))
        .agg(
            count("*").alias("deliveries"),
            count_if(delay.isNull()).alias("without_time"),
            count_if(delay < 0).alias("future_dated"),
            count_if((delay >= 0) & ~is_late).alias("on_time"),
            count_if(is_late).alias("late"),
            count_if(is_late & is_alert(threshold)).alias("late_alerts"),
            F.max(delay).alias("max_delay_ms"),
        )
    )


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Return the missing offset ranges between consecutive records in each partition."""
    previous = col("previous")
    offset = col("record_offset")
    with_previous = with_running(
        records,
        keys=["partition_id"],
        order=["record_offset"],
        previous=max_before(struct("record_offset", "received_at")),
    )
    return with_previous.select(
        "partition_id",
        (previous["record_offset"] + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - previous["record_offset"] - 1).alias("missing_records"),
        previous["received_at"].alias("received_before"),
        col("received_at").alias("received_after"),
    ).filter(col("missing_records") > 0)


def summarize_hourly_load(records: DataFrame) -> DataFrame:
    """Return records, bytes, peak records per second and top-key count per partition and hour."""
    hour_start = timestamp_millis(
        floor_div(unix_millis("received_at"), HOUR_MS) * HOUR_MS
    )
    enriched = records.withColumns(
        {
            "hour_start": hour_start,
            "second": unix_seconds("received_at"),
            "size": value_bytes(),
        }
    )
    group_cols = ["partition_id", "hour_start"]
    # Grouping sets compute both breakdowns in one scan; in each set, the other's column is null.
    counts = enriched.groupingSets(
        [[*group_cols, "second"], [*group_cols, "record_key"]],
        *group_cols,
        "second",
        "record_key",
    ).agg(count("*").alias("records"), F.sum("size").alias("bytes"))

    def get_metric(dimension: str, metric: str) -> Column:
        return when(isnotnull(dimension), col(metric)).otherwise(0)

    return counts.groupBy(*group_cols).agg(
        F.sum(get_metric("second", "records")).alias("record_count"),
        F.sum(get_metric("second", "bytes")).alias("value_bytes"),
        F.max(get_metric("second", "records")).alias("peak_per_second"),
        F.max(get_metric("record_key", "records")).alias("top_key_records"),
    )


def summarize_daily_latency(
    stored_alerts: DataFrame,
    target_ms: int = LATENCY_TARGET_MS,
    percentiles: Sequence[int] = (50, 95, 99),
) -> DataFrame:
    """Compute exact latency percentiles, from transaction to stored alert, per processing date.

    Percentiles come from a cumulative count over a latency histogram, so a day's values are never
    collected in a single task. Alerts with negative latency are excluded.
    """
    latency = col("latency")
    document_count = col("documents")
    elapsed_ms = unix_millis("processed_at") - unix_millis("transaction_time")
    histogram = materialize(
        stored_alerts.filter(elapsed_ms >= 0)
        .groupBy(
            to_utc_date("processed_at").alias("processed_date"),
            elapsed_ms.alias("latency"),
        )
        .agg(count("*").alias("documents"))
    )
    daily_totals = histogram.groupBy("processed_date").agg(
        F.sum(document_count).alias("alerts")
    )
    cumulative = with_running(
        histogram, ["processed_date"], ["latency"], faster=sum_before(document_count)
    )

    def compute_percentile(percentile: int) -> Column:
        reaches_percentile = (col("faster") + document_count) * 100 >= col(
            "alerts"
        ) * percentile
        return F.min(when(reaches_percentile, latency)).alias(f"p{percentile}_ms")

    return (
        cumulative.join(daily_totals, "processed_date")
        .groupBy("processed_date", "alerts")
        .agg(
            F.sum(when(latency < target_ms, document_count).otherwise(0)).alias(
                "within_target"
            ),
            *map(compute_percentile, percentiles),
            F.max(latency).alias("max_ms"),
        )
    )
