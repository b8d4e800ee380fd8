"""Event-time buffering of out-of-order rows, using Spark's watermark and state store.

Keying state by card or customer would skew a third of the stream into one task. State is keyed
by row instead, so it is evenly distributed for any traffic pattern. Each event-time span is
buffered, with a margin on either side, until the watermark passes it. The whole span is then
emitted in one micro-batch, where the batch operators compute the final values for its rows.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
    unix_millis,
    when,
    window,
)

from swipewatch.functions.clock import is_on_time, transaction_time
from swipewatch.settings import ALLOWED_LATENESS_MS, MINUTE_MS
from swipewatch.streaming.service import Output, StreamService

log = logging.getLogger(__name__)

EVENT_TIME = "event_time"
SPAN = "span"
IN_SPAN = "in_span"
NOT_ON_TIME = "not_on_time"
OVERTAKEN = "overtaken"

_END_OF_STREAM_TIMESTAMP = datetime(9999, 1, 1, tzinfo=UTC)


@dataclass(frozen=True)
class Lateness:
    """Settings for how long to wait for late data before emitting results.

    A row is on time if it arrives less than `allowed_ms` after its event time. This is evaluated
    per row, so neither batch boundaries nor another row's clock skew can make it late. If the
    source can deliver rows out of arrival order, e.g. across topic partitions, `disorder_ms` should
    cover the maximum delay; a row read after its result was emitted is set aside as `OVERTAKEN`.
    Row-level results are emitted in spans of `span_ms`: shorter spans reduce latency, while longer
    ones keep fewer copies of each row in state.
    """

    allowed_ms: int = ALLOWED_LATENESS_MS
    disorder_ms: int = 0
    span_ms: int = 5 * MINUTE_MS

    def __post_init__(self) -> None:
        if self.allowed_ms <= 0 or self.span_ms <= 0 or self.disorder_ms < 0:
            raise ValueError(
                "the allowance and the span must be positive, the disorder at least 0"
            )

    @property
    def on_time(self) -> Column:
        return is_on_time(self.allowed_ms)

    @property
    def span_start_ms(self) -> Column:
        return col("timestamp") - pmod("timestamp", lit(self.span_ms))

    @property
    def watermark_delay(self) -> str:
        return format_duration(self.allowed_ms + self.disorder_ms)


def format_duration(milliseconds: int) -> str:
    return f"{milliseconds} milliseconds"


def with_watermark(
    service: StreamService, stream_df: DataFrame, lateness: Lateness
) -> DataFrame:
    """Watermark the on-time rows on `event_time`; end of input advances it past all rows."""
    on_time_df = stream_df.filter(lateness.on_time).withColumn(
        EVENT_TIME, transaction_time()
    )
    sentinel_df = service.end_of_input_signals().select(
        lit(_END_OF_STREAM_TIMESTAMP).alias(EVENT_TIME)
    )
    return (
        on_time_df.unionByName(sentinel_df, allowMissingColumns=True).withWatermark(
            EVENT_TIME, lateness.watermark_delay
        )
        # Event-time filters are not pushed below the watermark, so the sentinel still advances it.
        .filter(col(EVENT_TIME) < lit(_END_OF_STREAM_TIMESTAMP))
    )


def emit_finalized_spans(
    service: StreamService,
    stream_df: DataFrame,
    lateness: Lateness,
    margin_columns: Sequence[str],
    before_ms: int,
    after_ms: int = 0,
) -> DataFrame:
    """Emit each `span` once no more on-time rows can arrive for it or its margins.

    Every on-time row is emitted exactly once with `in_span` true. It is also emitted as context for
    each span whose margin contains it. Context rows carry only `margin_columns`, which must include
    `timestamp` and the columns that uniquely identify a row.
    """
    padded_window = window(
        EVENT_TIME,
        format_duration(before_ms + lateness.span_ms + after_ms),
        format_duration(lateness.span_ms),
        format_duration(-before_ms % lateness.span_ms),
    )
    payload_columns = [
        name
        for name in stream_df.columns
        if name not in (*margin_columns, "received_at")
    ]
    in_span_payload = when(
        unix_millis("reach.start") == lateness.span_start_ms - before_ms,
        struct(lit(True).alias(IN_SPAN), *payload_columns),
    )
    return (
        with_watermark(service, stream_df, lateness)
        .select(padded_window.alias("reach"), *stream_df.columns)
        .groupBy("reach", *margin_columns, in_span_payload.alias("own"))
        .count()
        .select(unix_millis("reach.start").alias(SPAN), *margin_columns, "own.*")
    )


def start_with_late_row_tracking(
    service: StreamService,
    name: str,
    results_df: DataFrame,
    arrivals_df: DataFrame,
    outputs: Sequence[Output],
    *,
    lateness: Lateness,
    closes_ms: Column,
    all_arrivals: bool = False,
    **options: str,
) -> None:
    """Start a query that emits the stateful `results_df` along with any late input rows.

    Spark silently drops a row once the watermark reaches `closes_ms`, the end of its state window.
    To capture these rows, `arrivals_df` also bypasses the stateful operator. Each batch includes
    the arrivals that have a `set_aside_reason`, or all of them if `all_arrivals` is set. Outputs
    separate the two kinds of row with `select_results` and `select_arrivals`.
    """
    bypass_df = arrivals_df.select(
        struct("*").alias("_arrival"),
        lateness.on_time.alias("_on_time"),
        when(lateness.on_time, closes_ms).alias("_closes_ms"),
    )

    def tag_late_rows(batch: DataFrame) -> DataFrame:
        is_behind_watermark = col("_closes_ms") <= service.watermark_ms(name)
        reason = when(~col("_on_time"), NOT_ON_TIME).when(
            is_behind_watermark, OVERTAKEN
        )
        filtered_df = batch.filter(
            lit(all_arrivals) | isnull("_arrival") | reason.isNotNull()
        )
        return filtered_df.withColumn("set_aside_reason", reason).drop(
            "_on_time", "_closes_ms"
        )

    combined_df = results_df.unionByName(bypass_df, allowMissingColumns=True)
    service.start(
        name, combined_df, outputs, prepare=tag_late_rows, reread=True, **options
    )


def select_results(batch: DataFrame) -> DataFrame:
    return batch.filter(isnull("_arrival")).drop("_arrival", "set_aside_reason")


def select_arrivals(batch: DataFrame) -> DataFrame:
    return batch.filter(isnotnull("_arrival")).select("_arrival.*", "set_aside_reason")


def set_aside_of(batch: DataFrame) -> DataFrame:
    """Return the complete input rows excluded from the results, for later batch reprocessing.

    Logs a warning if any on-time rows arrived behind the watermark.
    """
    late_df = select_arrivals(batch).filter(isnotnull("set_aside_reason"))
    if behind_watermark_count := late_df.filter(
        col("set_aside_reason") == OVERTAKEN
    ).count():
        log.warning(
            "%d on-time rows came after their results; raise disorder_ms",
            behind_watermark_count,
        )
    return late_df
