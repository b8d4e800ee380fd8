"""Common interface and micro-batch metadata for streaming sinks."""

import re
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame


class Batch(NamedTuple):
    """Identifies a micro-batch. A batch retried after a crash keeps the same identity.

    `stream_id` is stored in the checkpoint, which distinguishes a stream with a new checkpoint
    from its predecessor even though both number their batches from 0. Only the first batch after
    startup can be a retry, so it has `maybe_repeated` set.
    """

    stream_id: str
    number: int
    maybe_repeated: bool = True

    @property
    def label(self) -> str:
        return f"{self.stream_id}.{self.number:010d}"

    @classmethod
    def labelled(cls, label: str) -> "Batch | None":
        """Parse `label` into a batch, or return None if it is not a valid batch label."""
        match = re.fullmatch(r"(.+)\.(\d{10})", label)
        return cls(match[1], int(match[2])) if match else None


class Sink(Protocol):
    def write(self, df: DataFrame, batch: Batch) -> None:
        """Write one micro-batch. The last batch may be retried after a crash."""
