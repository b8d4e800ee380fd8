"""Streaming inference with a saved risk model."""

from pyspark.sql import DataFrame

from swipewatch import storage
from swipewatch.models.features import FEATURE_INPUTS
from swipewatch.models.risk import RiskModel
from swipewatch.operators.dedup import drop_null_transaction_ids
from swipewatch.operators.json_decoding import decode_json
from swipewatch.settings import ALERT_TRIGGER
from swipewatch.sinks.base import Sink
from swipewatch.streaming.service import Output, StreamService

_MODEL_IN_USE = "model-in-use"


def start_scoring(
    service: StreamService,
    records: DataFrame,
    model_path: str,
    *,
    output: Sink,
    trigger: str = ALERT_TRIGGER,
) -> None:
    """Add `model_score` to every JSON record that has a transaction id and append it to `output`.

    The checkpoint is pinned to its initial model, so all scores in the output are comparable.
    """
    spark = service.spark
    checkpoint_dir = service.checkpoint_dir
    if not storage.exists(spark, f"{checkpoint_dir}/{_MODEL_IN_USE}"):
        storage.write_marker(spark, checkpoint_dir, _MODEL_IN_USE, model_path)
    pinned_model_path = storage.read_marker(spark, checkpoint_dir, _MODEL_IN_USE)
    if pinned_model_path != model_path:
        raise ValueError(
            f"this checkpoint scores with {pinned_model_path}; a new model needs a new one"
        )

    fields = ["transaction_id", "timestamp", "customer_id", "is_fraud", *FEATURE_INPUTS]
    scored_df = RiskModel.load(model_path).score(
        drop_null_transaction_ids(decode_json(records, fields=fields))
    )
    service.start("scoring", scored_df, [Output("scores", output)], trigger=trigger)
