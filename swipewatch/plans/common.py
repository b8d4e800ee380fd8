"""Shared plan helpers for resolving output paths and running streaming jobs on stored tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from swipewatch import storage
from swipewatch.schema import (
    DELIVERY,
    ENVELOPE,
    FLAG,
    INSTANT,
    TEXT,
    build_schema,
    select_fields,
)
from swipewatch.session import by_default
from swipewatch.sources.replay import Replay
from swipewatch.streaming.service import StreamService

_KNOWN_COLUMNS = build_schema(
    select_fields(ENVELOPE, ["partition_id", "record_offset"]),
    DELIVERY,
    transaction_time=INSTANT,
    is_fraud_detected=FLAG,
    fraud_detection_reason=TEXT,
    consumer_version=TEXT,
)

# Tracking the state row count costs a read before every write, and replay metrics are not monitored.
_NO_STATE_ROW_TRACKING_CONF = {
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false"
}


def columns(*names: str) -> StructType:
    """Return the schema of the named transaction columns, for reading job output back."""
    return select_fields(_KNOWN_COLUMNS, names)


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    return output_dir or storage.ManagedFolder(spark, "output").path


def checkpoint_path(folder: str) -> str:
    return f"{folder}/checkpoints"


def create_catch_up_service(spark: SparkSession, folder: str) -> StreamService:
    """Create a service that checkpoints under `folder` and stops once all input is processed."""
    return StreamService(spark, checkpoint_path(folder), until_caught_up=True)


def replay_in_arrival_order(
    df: DataFrame,
    folder: str,
    job: Callable[..., None],
    *job_args: object,
    **job_kwargs: object,
) -> None:
    """Stream all of `df` through `job`. A rerun resumes from where the previous run stopped."""
    service = create_catch_up_service(df.sparkSession, folder)
    replay = Replay(df, f"{folder}/replay")
    with by_default(
        service.spark, replay.state_settings() | _NO_STATE_ROW_TRACKING_CONF
    ):
        for step in replay:
            if step.is_last:
                service.end_input()
            service.run(job, step.stream, *job_args, **job_kwargs)
