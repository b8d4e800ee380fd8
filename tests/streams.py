"""Helpers for running streaming jobs one micro-batch at a time."""

from itertools import chain
from pathlib import Path

from pyspark.sql import DataFrame, Row

from swipewatch.sinks.base import Batch, Sink
from swipewatch.streaming.service import StreamService
from tests.building import sort_nulls_first


class InMemorySink:
    """In-memory sink whose writes are idempotent per batch, like the production sinks."""

    def __init__(self) -> None:
        self.batches: dict[str, list[Row]] = {}

    def write(self, df: DataFrame, batch: Batch) -> None:
        self.batches[batch.label] = df.collect()

    def rows(self, *columns: str) -> list[tuple]:
        written_rows = chain.from_iterable(self.batches.values())
        return sort_nulls_first(
            tuple(row[name] for name in columns) for row in written_rows
        )

    def values(self, column: str) -> list:
        return [value for (value,) in self.rows(column)]


class FailAfterWriteSink:
    """Writes a batch to the wrapped sink, then raises before the stream can commit it."""

    def __init__(self, sink: Sink) -> None:
        self._sink = sink

    def write(self, df: DataFrame, batch: Batch) -> None:
        self._sink.write(df, batch)
        raise ConnectionError("the sink is lost")


def count_state_rows(service: StreamService, stream_name: str) -> int:
    """Return the number of rows in the stream's state store."""
    reader = service.spark.read.format("statestore")
    return reader.load(f"{service.checkpoint_dir}/{stream_name}").count()


def delete_last_commit(service: StreamService, stream_name: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash just before that batch committed."""
    commits_dir = Path(service.checkpoint_dir) / stream_name / "commits"
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink()
