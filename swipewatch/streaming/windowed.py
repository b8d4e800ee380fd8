"""Streaming jobs that evaluate transactions over event-time windows.

Each result is appended once, when no on-time row can change it any more. Closed windows and idle
keys are evicted from state as the watermark advances, and open ones survive a restart. Rows that
are not on time, or that are read after their result was emitted, go to the `set_aside` sink.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    pmod,
    when,
    window,
)

from swipewatch.functions.money import (
    add_up,
    money_to_double,
    cents,
    mean_amount,
    build_money,
    vast,
)
from swipewatch.functions.verdicts import VELOCITY_FAILED, holds
from swipewatch.operators import windows
from swipewatch.operators.alerts import alert_documents
from swipewatch.operators.detection import detect_records, with_times
from swipewatch.operators.json_decoding import decode_json
from swipewatch.operators.rules import with_velocity
from swipewatch.operators.trailing import with_trailing_features
from swipewatch.schema import ALERT_INPUT_FIELDS, POSITION_COLUMNS, WINDOW_METRICS
from swipewatch.settings import ALERT_TRIGGER, VelocityRule, WindowRule
from swipewatch.sinks.base import Sink
from swipewatch.streaming.event_time import (
    EVENT_TIME,
    IN_SPAN,
    SPAN,
    Lateness,
    select_arrivals,
    format_duration,
    select_results,
    set_aside_of,
    emit_finalized_spans,
    start_with_late_row_tracking,
    with_watermark,
)
from swipewatch.streaming.service import Output, StreamService, Transform

_SPAN_CARD_KEYS = (SPAN, "card_last_4")
_WINDOW_INPUT_COLUMNS = ("card_last_4", "timestamp", "amount")


def _outputs(
    output: Sink, set_aside: Sink, transform: Transform = lambda df: df
) -> list[Output]:
    return [
        Output("results", output, lambda batch_df: transform(select_results(batch_df))),
        Output("set_aside", set_aside, set_aside_of),
    ]


def _span_close_time_ms(key: str, lateness: Lateness, margin_ms: int = 0) -> Column:
    return when(isnotnull(key), lateness.span_start_ms + lateness.span_ms + margin_ms)


def _filter_in_span_rows(df: DataFrame) -> DataFrame:
    return df.filter(IN_SPAN).drop(SPAN, IN_SPAN)


def _window_margin_ms(rule: WindowRule, lateness: Lateness) -> int:
    """Return how far a row's windows can extend beyond its span, in milliseconds."""
    is_slide_aligned = lateness.span_ms % rule.slide_ms == 0
    return rule.length_ms - rule.slide_ms if is_slide_aligned else rule.length_ms


def start_sliding_windows(
    service: StreamService,
    deliveries: DataFrame,
    *,
    output: Sink,
    set_aside: Sink,
    rule: WindowRule = WindowRule(),
    lateness: Lateness = Lateness(),
    trigger: str = ALERT_TRIGGER,
) -> None:
    """Append sliding-window aggregates per card, with the amount and velocity rule flags.

    A row is treated as overtaken by the watermark once its earliest window has closed. It still
    counts towards the windows that remain open.
    """
    row_count = count("*")
    total = add_up(build_money(col("cents"), col("vast")))
    amount_columns = {"cents": cents(), "vast": vast()}
    with_card_df = deliveries.filter(isnotnull("card_last_4")).withColumns(
        amount_columns
    )
    sliding_window = window(
        EVENT_TIME, format_duration(rule.length_ms), format_duration(rule.slide_ms)
    )
    aggregated_df = (
        with_watermark(service, with_card_df, lateness)
        .groupBy("card_last_4", sliding_window)
        .agg(
            row_count.alias("window_transaction_count"),
            money_to_double(total).alias("window_total_amount"),
            mean_amount(total, count("amount")).alias("window_avg_amount"),
            windows.amount_exceeded(total, rule).alias("amount_exceeded"),
            windows.velocity_exceeded(row_count, rule).alias("velocity_exceeded"),
        )
        .withColumn("window", col("window.start"))
        .withColumnRenamed("window", "window_start")
    )
    first_window_end_ms = (
        col("timestamp") - pmod("timestamp", lit(rule.slide_ms)) + rule.slide_ms
    )
    start_with_late_row_tracking(
        service,
        "windows",
        aggregated_df,
        deliveries,
        _outputs(output, set_aside),
        lateness=lateness,
        closes_ms=when(isnotnull("card_last_4"), first_window_end_ms),
        trigger=trigger,
    )


def start_window_join(
    service: StreamService,
    deliveries: DataFrame,
    *,
    output: Sink,
    set_aside: Sink,
    rule: WindowRule = WindowRule(),
    lateness: Lateness = Lateness(),
    trigger: str = ALERT_TRIGGER,
) -> None:
    """Left join on-time rows to the flagged windows that contain them and append the result."""

    def join_flagged_windows(df: DataFrame) -> DataFrame:
        joined_df = windows.match_flagged_windows(
            df, rule, _SPAN_CARD_KEYS, keep_unmatched=True
        )
        return _filter_in_span_rows(joined_df)

    columns = ["record_id", *_WINDOW_INPUT_COLUMNS]
    margin_ms = _window_margin_ms(rule, lateness)
    input_df = deliveries.select("received_at", *columns)
    spans_df = emit_finalized_spans(
        service, input_df, lateness, columns, margin_ms, margin_ms
    )
    start_with_late_row_tracking(
        service,
        "window-join",
        spans_df,
        deliveries,
        _outputs(output, set_aside, join_flagged_windows),
        lateness=lateness,
        closes_ms=_span_close_time_ms("card_last_4", lateness, margin_ms),
        trigger=trigger,
    )


def start_velocity(
    service: StreamService,
    deliveries: DataFrame,
    *,
    output: Sink,
    set_aside: Sink,
    rule: VelocityRule = VelocityRule(),
    lateness: Lateness = Lateness(),
    trigger: str = ALERT_TRIGGER,
) -> None:
    """Append an alert for each on-time row that fails the velocity rule in event time."""

    def build_velocity_alerts(df: DataFrame) -> DataFrame:
        velocity_df = _filter_in_span_rows(
            with_velocity(df, rule, keys=[SPAN, "customer_id"])
        )
        failed_df = velocity_df.filter("velocity_failed").drop("velocity_failed")
        return failed_df.withColumn("fraud_reason", lit(VELOCITY_FAILED))

    columns = ["record_id", "customer_id", "timestamp"]
    with_customer_df = deliveries.filter(isnotnull("customer_id"))
    input_df = with_customer_df.select("received_at", "transaction_id", *columns)
    spans_df = emit_finalized_spans(
        service, input_df, lateness, columns, rule.horizon_ms
    )
    start_with_late_row_tracking(
        service,
        "velocity",
        spans_df,
        deliveries,
        _outputs(output, set_aside, build_velocity_alerts),
        lateness=lateness,
        closes_ms=_span_close_time_ms("customer_id", lateness),
        trigger=trigger,
    )


def start_trailing_features(
    service: StreamService,
    deliveries: DataFrame,
    *,
    output: Sink,
    set_aside: Sink,
    horizon_ms: int = WindowRule.length_ms,
    lateness: Lateness = Lateness(),
    trigger: str = ALERT_TRIGGER,
) -> None:
    """Append each on-time row with the count, total and mean of its card's trailing window."""

    def compute_features(df: DataFrame) -> DataFrame:
        return _filter_in_span_rows(
            with_trailing_features(df, horizon_ms, _SPAN_CARD_KEYS)
        )

    columns = ["record_id", *_WINDOW_INPUT_COLUMNS]
    input_df = deliveries.filter(isnotnull("card_last_4")).select(
        "received_at", *columns
    )
    spans_df = emit_finalized_spans(service, input_df, lateness, columns, horizon_ms)
    start_with_late_row_tracking(
        service,
        "trailing-features",
        spans_df,
        deliveries,
        _outputs(output, set_aside, compute_features),
        lateness=lateness,
        closes_ms=_span_close_time_ms("card_last_4", lateness),
        trigger=trigger,
    )


def _build_windowed_documents(df: DataFrame) -> DataFrame:
    """Build alerts for rows flagged by a window or the producer, preferring the window's reason."""
    detection_columns = {
        "is_fraud_detected": isnotnull("window_reason") | holds(col("is_fraud")),
        "fraud_detection_reason": coalesce("window_reason", "fraud_reason"),
    }
    return alert_documents(
        df.withColumns(detection_columns),
        keep=[*WINDOW_METRICS.names, *POSITION_COLUMNS],
    )


def start_windowed_detection(
    service: StreamService,
    records: DataFrame,
    *,
    lake: Sink,
    documents: Sink,
    set_aside: Sink | None = None,
    rule: WindowRule = WindowRule(),
    lateness: Lateness = Lateness(),
    trigger: str = ALERT_TRIGGER,
) -> None:
    """Alert on JSON records using the producer's fraud flag and the card window rules.

    All records are written to the lake. Records that have no card or are set aside skip windowing
    and are evaluated immediately on the producer's flag. The rest are buffered until their windows
    close.
    """
    has_card = isnotnull("card_last_4")

    def build_alerts(batch_df: DataFrame) -> DataFrame:
        windowed_df = windows.with_worst_window(
            select_results(batch_df), rule, _SPAN_CARD_KEYS, POSITION_COLUMNS
        )
        unwindowed_df = select_arrivals(batch_df).filter(
            ~has_card | isnotnull("set_aside_reason")
        )
        combined_df = with_times(_filter_in_span_rows(windowed_df)).unionByName(
            unwindowed_df, allowMissingColumns=True
        )
        return _build_windowed_documents(combined_df)

    outputs = [
        Output("documents", documents, build_alerts),
        Output(
            "lake",
            lake,
            lambda batch_df: select_arrivals(batch_df).drop("set_aside_reason"),
        ),
        *([Output("set_aside", set_aside, set_aside_of)] if set_aside else []),
    ]
    input_df = decode_json(records, fields=ALERT_INPUT_FIELDS).filter(has_card)
    margin_ms = _window_margin_ms(rule, lateness)
    start_with_late_row_tracking(
        service,
        "window-alerts",
        emit_finalized_spans(
            service,
            input_df,
            lateness,
            [*POSITION_COLUMNS, *_WINDOW_INPUT_COLUMNS],
            margin_ms,
            margin_ms,
        ),
        detect_records(records, rule.amount_threshold),
        outputs,
        lateness=lateness,
        closes_ms=_span_close_time_ms("card_last_4", lateness, margin_ms),
        all_arrivals=True,
        trigger=trigger,
    )
