"""Streaming deduplication of redelivered transactions, with bounded state."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnull, min_by, struct, when

from swipewatch.functions.clock import transaction_time
from swipewatch.functions.verdicts import is_alert
from swipewatch.schema import ARCHIVE_ORDER
from swipewatch.settings import ALERT_TRIGGER, AMOUNT_THRESHOLD
from swipewatch.sinks.base import Sink
from swipewatch.streaming.event_time import (
    EVENT_TIME,
    Lateness,
    select_arrivals,
    select_results,
    set_aside_of,
    start_with_late_row_tracking,
)
from swipewatch.streaming.service import Output, StreamService


def start_dedup(
    service: StreamService,
    deliveries: DataFrame,
    *,
    output: Sink,
    set_aside: Sink,
    threshold: float = AMOUNT_THRESHOLD,
    lateness: Lateness = Lateness(),
    trigger: str = ALERT_TRIGGER,
) -> None:
    """Emit the first on-time delivery per transaction id and timestamp, in the batch it arrives in.

    `dropDuplicates` would shuffle all of a batch's duplicates to one task and keep an arbitrary
    one. An aggregation picks the first and combines duplicates before the shuffle. An id is evicted
    from state once the watermark shows that no further duplicate can be on time.
    """
    payload = struct(
        "record_id",
        "timestamp",
        "customer_id",
        "amount",
        is_alert(threshold).alias("alerted"),
    )
    fallback_key = when(isnull("transaction_id"), col("record_id"))
    dedup_key = struct(
        "transaction_id", "timestamp", fallback_key.alias("alone")
    ).alias("identity")
    updates_df = (
        deliveries.filter(lateness.on_time)
        .withColumn(EVENT_TIME, transaction_time())
        .withWatermark(EVENT_TIME, lateness.watermark_delay)
        .groupBy(EVENT_TIME, "transaction_id", fallback_key)
        .agg(
            min_by(payload, struct(*ARCHIVE_ORDER)).alias("first"),
            count("*").alias("count"),
        )
        .select("transaction_id", "first.*", "count")
    )

    def select_new_transactions(batch_df: DataFrame) -> DataFrame:
        """Keep the ids first seen in this batch: their count in state equals their batch count."""
        counts_df = (
            select_arrivals(batch_df)
            .filter(isnull("set_aside_reason"))
            .groupBy(dedup_key)
            .count()
        )
        results_df = select_results(batch_df).select("*", dedup_key)
        return results_df.join(counts_df, counts_df.columns, "left_semi").drop(
            *counts_df.columns
        )

    start_with_late_row_tracking(
        service,
        "dedup",
        updates_df,
        deliveries,
        [
            Output("passed", output, select_new_transactions),
            Output("set_aside", set_aside, set_aside_of),
        ],
        lateness=lateness,
        closes_ms=col("timestamp"),
        all_arrivals=True,
        trigger=trigger,
        output_mode="update",
    )
