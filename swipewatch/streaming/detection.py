"""Streaming fraud detection: decode a topic, flag fraud, and write to the lake and alert sinks."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from swipewatch.operators.alerts import alert_documents, alert_messages
from swipewatch.operators.avro_decoding import OK, decode_avro
from swipewatch.operators.detection import (
    debug_view,
    detect,
    detect_records,
    with_times,
)
from swipewatch.schema import ENVELOPE
from swipewatch.settings import ALERT_TRIGGER, AMOUNT_THRESHOLD, LAKE_TRIGGER
from swipewatch.sinks.base import Sink
from swipewatch.streaming.service import Output, StreamService


def start_detection(
    service: StreamService,
    records: DataFrame,
    *,
    lake: Sink | None = None,
    documents: Sink | None = None,
    messages: Sink | None = None,
    debug: Sink | None = None,
    metrics: Sink | None = None,
    threshold: float = AMOUNT_THRESHOLD,
    schema_version: str = "V2",
    strict: bool = False,
    document_extras: Sequence[str] = (),
    lake_trigger: str | None = None,
    alert_trigger: str = ALERT_TRIGGER,
    independent: bool = False,
) -> None:
    """Write every record to the `lake` and `debug` sinks, and flagged records to the alert sinks.

    By default, a single query reads and decodes the topic once for all sinks, so they share the
    same `processed_at`. It uses the alert trigger unless the lake is its only sink. With
    `independent`, each sink has its own query, trigger and checkpoint, so a slow sink cannot
    block the others. Passing `lake_trigger` raises `ValueError` unless the lake has its own
    query. A checkpoint folder cannot be reused across the two modes.
    """
    routes = {
        "documents": (documents, partial(alert_documents, keep=document_extras)),
        "messages": (messages, alert_messages),
        "debug": (debug, debug_view),
        "lake": (lake,),
    }
    outputs = [
        Output(name, *route) for name, route in routes.items() if route[0] is not None
    ]
    if not outputs:
        raise ValueError("the job needs at least one sink")
    outputs_by_query = (
        {output.name: [output] for output in outputs}
        if independent
        else {"detection": outputs}
    )
    if lake_trigger and (lake is None or len(outputs_by_query) < len(outputs)):
        raise ValueError(
            "lake_trigger needs a lake with a stream of its own; see independent"
        )
    for name, query_outputs in outputs_by_query.items():
        output_names = {output.name for output in query_outputs}
        service.start(
            name,
            detect_records(
                records, threshold, schema_version, strict, "lake" not in output_names
            ),
            query_outputs,
            trigger=(
                (lake_trigger or LAKE_TRIGGER)
                if output_names == {"lake"}
                else alert_trigger
            ),
            metrics=metrics,
        )


def start_avro_detection(
    service: StreamService,
    records: DataFrame,
    read_registry: Callable[[], DataFrame],
    *,
    lake: Sink,
    documents: Sink,
    undecodable: Sink,
    threshold: float = AMOUNT_THRESHOLD,
    trigger: str = ALERT_TRIGGER,
) -> None:
    """Run fraud detection on Avro records, dead-lettering undecodable ones with their raw bytes.

    The schema registry is reloaded for every batch, so producers can switch to a new schema
    without a job restart.
    """
    is_decoded = col("status") == OK

    def decode_and_detect(batch_df: DataFrame) -> DataFrame:
        return detect(
            decode_avro(batch_df, read_registry()).transform(with_times), threshold
        )

    def select_decoded(batch_df: DataFrame) -> DataFrame:
        return batch_df.filter(is_decoded).drop("status", "record_value")

    def select_undecodable(batch_df: DataFrame) -> DataFrame:
        return batch_df.filter(~is_decoded).select(
            *ENVELOPE.names, "schema_id", "status", "record_value"
        )

    outputs = [
        Output("documents", documents, alert_documents),
        Output("lake", lake, select_decoded),
        Output("undecodable", undecodable, select_undecodable),
    ]
    service.start(
        "avro-detection", records, outputs, trigger=trigger, prepare=decode_and_detect
    )
