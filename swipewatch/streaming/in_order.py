"""Run a job that requires records in arrival order on an unordered source.

Each file of a file-based topic covers a long time range of one partition. Splitting a backlog on
file boundaries would give a stateful job the end of one partition before the start of the next.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from swipewatch import storage
from swipewatch.settings import ALERT_TRIGGER
from swipewatch.sinks.base import Batch
from swipewatch.sources.replay import Replay
from swipewatch.streaming.service import Output, StreamService, StreamStopped


class _ReplaySink:
    """A sink that replays each batch through a job in arrival-time slices."""

    def __init__(
        self, service: StreamService, job: Callable[..., None], batch_rows: int | None
    ) -> None:
        self._service = service
        self._job = job
        self._batch_rows = batch_rows
        self._played: list[storage.ManagedFolder] = []

    def write(self, df: DataFrame, batch: Batch) -> None:
        folder = self._folder_for(batch)
        for step in Replay(df, folder, min_slices=1, slice_rows=self._batch_rows):
            stream_df = step.stream_in(self._service.spark)
            if any(
                status.state != "finished"
                for status in self._service.run(self._job, stream_df)
            ):
                raise StreamStopped

    def _folder_for(self, batch: Batch) -> str:
        """Return the batch's replay folder, reusing the existing one for an interrupted batch."""
        spark = self._service.spark
        parent = f"{self._service.checkpoint_dir}/slices"
        while self._played:
            self._played.pop().discard()
        for name in storage.list_visible_names(spark, parent):
            if name.startswith(batch.label):
                return f"{parent}/{name}"
        self._played.append(storage.ManagedFolder(spark, batch.label, parent))
        return self._played[-1].path


def start_in_arrival_order(
    service: StreamService,
    records: DataFrame,
    *,
    job: Callable[[StreamService, DataFrame], None],
    batch_rows: int | None = None,
    trigger: str = ALERT_TRIGGER,
) -> None:
    """Run `job` on `records` in arrival order. Each source batch must include all available data.

    A backlog is split into batches of about `batch_rows` rows, sized for the cluster by default.
    No record in a batch has an earlier arrival time than a record in a previous batch.
    """
    replay_sink = _ReplaySink(service.catching_up(), job, batch_rows)
    service.start("arrivals", records, [Output("job", replay_sink)], trigger=trigger)
