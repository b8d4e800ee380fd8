"""Runs multiple streaming queries as one service with a shared lifecycle."""

import json
import logging
import time
import uuid
from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from swipewatch import storage
from swipewatch.schema import LONG, TEXT, build_schema
from swipewatch.settings import ALERT_TRIGGER
from swipewatch.sinks.base import Batch, Sink
from swipewatch.streaming.metrics import Progress, progress_to_df

log = logging.getLogger(__name__)

Transform = Callable[[DataFrame], DataFrame]

STREAM_STATUS = build_schema(stream=TEXT, state=TEXT, last_batch=LONG, error=TEXT)

_POLL_SECONDS = 0.25
_END_OF_INPUT = "end-of-input"


def _unchanged(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class Output:
    """A named sink and the transform applied to each micro-batch before writing to it."""

    name: str
    sink: Sink
    select: Transform = _unchanged


class StreamStatus(NamedTuple):
    """Final status of a stream: `finished` on its own, `stopped` by the service, or `failed`."""

    stream: str
    state: str
    last_batch: int | None
    error: str | None


class StreamFailure(RuntimeError):
    """Raised after a stream fails and the others are stopped. `statuses` covers every stream."""

    def __init__(self, statuses: Sequence[StreamStatus]) -> None:
        failures = [
            f"{status.stream}: {status.error}" for status in statuses if status.error
        ]
        super().__init__("stream failed - " + "; ".join(failures))
        self.statuses = list(statuses)


class StreamStopped(Exception):
    """Raised by a sink to abort its batch after a stop request. Not treated as a failure."""


class _MicroBatchWriter:
    """A `foreachBatch` callback that computes each micro-batch once and writes to all outputs."""

    def __init__(
        self,
        outputs: Sequence[Output],
        prepare: Transform,
        reread: bool,
        metrics: Sink | None,
    ) -> None:
        self._outputs = outputs
        self._prepare = prepare
        self._metrics = metrics
        self._cache = reread or len(outputs) > 1 or metrics is not None
        self._just_started = True

    def __call__(self, rows: DataFrame, number: int) -> None:
        query_id = rows.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch = Batch(query_id, number, maybe_repeated=self._just_started)
        self._just_started = False
        rows = self._prepare(rows)
        if not self._cache:
            self._outputs[0].sink.write(self._outputs[0].select(rows), batch)
            return
        rows.persist()
        try:
            self._share(rows, batch)
        finally:
            rows.unpersist()

    def _share(self, rows: DataFrame, batch: Batch) -> None:
        start_time = time.perf_counter()
        rows_in = rows.count()
        read_seconds = time.perf_counter() - start_time
        if not rows_in:
            return
        if self._metrics is None:
            for output in self._outputs:
                output.sink.write(output.select(rows), batch)
            return
        progress = []
        for output in self._outputs:
            start_time = time.perf_counter()
            observation = Observation()
            output.sink.write(
                output.select(rows).observe(observation, count("*").alias("n")), batch
            )
            duration_ms = (read_seconds + time.perf_counter() - start_time) * 1000
            rows_out = observation.get["n"]
            progress.append(
                Progress(output.name, batch.number, rows_in, rows_out, duration_ms)
            )
        self._metrics.write(progress_to_df(rows.sparkSession, progress), batch)


class StreamService:
    """Manages a job's streaming queries, each with its own checkpoint under `checkpoint_dir`.

    With `until_caught_up`, queries process the available data and terminate instead of running on
    processing-time triggers. In both modes, the next run resumes from the checkpoints.
    """

    def __init__(
        self, spark: SparkSession, checkpoint_dir: str, until_caught_up: bool = False
    ) -> None:
        self.spark = spark
        self.checkpoint_dir = checkpoint_dir
        self._until_caught_up = until_caught_up
        self._queries: dict[str, StreamingQuery] = {}
        self._stop_requested = False
        self._parent: StreamService | None = None

    def catching_up(self) -> "StreamService":
        """Create a child service for `availableNow` runs inside a micro-batch of this service.

        The child shares this service's checkpoint directory and honours its stop requests.
        """
        child = StreamService(self.spark, self.checkpoint_dir, until_caught_up=True)
        child._parent = self
        return child

    def run(
        self, job: Callable[..., None], /, *args: object, **kwargs: object
    ) -> list[StreamStatus]:
        """Call `job` to start its queries and wait for them to terminate.

        All queries are stopped on exit, even on an interrupt. If one fails, `StreamFailure` is
        raised once the others have stopped.
        """
        self._queries = {}
        try:
            job(self, *args, **kwargs)
            self._wait()
        finally:
            statuses = [
                self._stop(name, query) for name, query in self._queries.items()
            ]
            self._stop_requested = False
        if any(status.error for status in statuses):
            raise StreamFailure(statuses)
        return statuses

    def start(
        self,
        name: str,
        stream: DataFrame,
        outputs: Sequence[Output],
        *,
        trigger: str = ALERT_TRIGGER,
        output_mode: str = "append",
        prepare: Transform = _unchanged,
        reread: bool = False,
        metrics: Sink | None = None,
    ) -> None:
        """Start a query that reads `stream` once and writes to all `outputs`.

        `prepare` transforms each micro-batch before it reaches the outputs. Set `reread` if an
        output scans a batch more than once. `metrics` receives a progress row per output and batch.
        """
        trigger_options = (
            {"availableNow": True}
            if self._until_caught_up
            else {"processingTime": trigger}
        )
        self._queries[name] = (
            stream.writeStream.queryName(f"{name}-{uuid.uuid4().hex[:8]}")
            .foreachBatch(_MicroBatchWriter(outputs, prepare, reread, metrics))
            .outputMode(output_mode)
            .trigger(**trigger_options)
            .start(checkpointLocation=f"{self.checkpoint_dir}/{name}")
        )

    def request_stop(self) -> None:
        """Make `run` stop the streams and return. Safe in a signal handler or another thread."""
        self._stop_requested = True

    def end_input(self) -> None:
        """Signal end of input so that the next batch closes all open windows.

        This is irreversible for the checkpoint: all rows in subsequent batches are treated as late.
        """
        signal_dir = f"{self.checkpoint_dir}/{_END_OF_INPUT}"
        if not storage.exists(self.spark, f"{signal_dir}/signal"):
            storage.write_marker(self.spark, signal_dir, "signal", _END_OF_INPUT)

    def end_of_input_signals(self) -> DataFrame:
        """Return a stream that stays empty until `end_input` is called."""
        signal_dir = f"{self.checkpoint_dir}/{_END_OF_INPUT}"
        storage.make_folder(self.spark, signal_dir)
        return self.spark.readStream.text(signal_dir)

    def watermark_ms(self, stream: str) -> int:
        """Return the watermark used to drop late rows. Call from within a batch of `stream`.

        This is the previous batch's watermark, which Spark records in the checkpoint's offset log.
        """
        batch_id = int(
            self.spark.sparkContext.getLocalProperty("streaming.sql.batchId")
        )
        if batch_id == 0:
            return 0
        offsets_dir = f"{self.checkpoint_dir}/{stream}/offsets"
        offset_log_entry = storage.read_marker(
            self.spark, offsets_dir, str(batch_id - 1)
        )
        return json.loads(offset_log_entry.splitlines()[1])["batchWatermarkMs"]

    def _wait(self) -> None:
        while active := [query for query in self._queries.values() if query.isActive]:
            terminated = [
                query for query in self._queries.values() if query not in active
            ]
            must_stop = any(
                query.exception() or not self._until_caught_up for query in terminated
            )
            if must_stop or (self._parent or self)._stop_requested:
                return
            with suppress(StreamingQueryException):
                active[0].awaitTermination(_POLL_SECONDS)

    @staticmethod
    def _stop(name: str, query: StreamingQuery) -> StreamStatus:
        state = "stopped" if query.isActive else "finished"
        # Read the exception before stopping: interrupting a batch can raise spurious errors.
        error = query.exception()
        query.stop()
        if error and f"{__name__}.{StreamStopped.__name__}" in str(error):
            state, error = "stopped", None
        progress = query.lastProgress
        status = StreamStatus(
            name,
            "failed" if error else state,
            progress["batchId"] if progress else None,
            str(error) if error else None,
        )
        log.log(
            logging.ERROR if error else logging.INFO, "stream %s %s", name, status.state
        )
        return status
