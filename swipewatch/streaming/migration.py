"""Streaming migration of a topic from JSON to Avro."""

from pyspark.sql import DataFrame

from swipewatch.operators.avro_encoding import to_framed_avro
from swipewatch.settings import ALERT_TRIGGER
from swipewatch.sinks.base import Sink
from swipewatch.streaming.service import Output, StreamService


def start_avro_migration(
    service: StreamService,
    records: DataFrame,
    *,
    target: Sink,
    rejected: Sink,
    schema_id: int,
    trigger: str = ALERT_TRIGGER,
) -> None:
    """Republish valid JSON records as framed V2 Avro and write the rest to `rejected` unchanged."""
    outputs = [
        Output("target", target, lambda df: df.filter("conforms").drop("conforms")),
        Output(
            "rejected", rejected, lambda df: df.filter("NOT conforms").drop("conforms")
        ),
    ]
    service.start(
        "avro-migration", to_framed_avro(records, schema_id), outputs, trigger=trigger
    )
