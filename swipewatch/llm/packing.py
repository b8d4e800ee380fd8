"""Online, bounded-space bin packing of tokenized documents into training sequences."""

import os
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import count, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    floor,
    lit,
    make_valid_utf8,
    struct,
    substring,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from swipewatch.llm.batches import split_batches
from swipewatch.llm.frames import broadcast_with_code, encode_utf8, workspace
from swipewatch.llm.tokenizing import TextEncoder
from swipewatch.storage import materialize

BATCH_BYTES = 1 << 22
PARTITIONS_PER_MERGE = 8
# Sequence id layout: partition id, a flag bit for merged leftovers, and a 31-bit counter.
PARTITION_SHIFT = 32
MERGED = 1 << 31

ID_TYPE = np.dtype("<u4")
NUMBERS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "origin")
PIECE_SCHEMA = pa.schema({**dict.fromkeys(NUMBERS, pa.int64()), "ids": pa.binary()})


class Piece(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def split(self, length: int) -> tuple["Piece", "Piece"]:
        doc_id, doc_tokens, start, ids = self
        head = Piece(doc_id, doc_tokens, start, ids[:length])
        return head, Piece(doc_id, doc_tokens, start + length, ids[length:])


Window = list[Piece]


class OpenWindows:
    """Best-fit packer holding up to `limit` partially filled sequences, ordered fullest first."""

    def __init__(self, capacity: int, limit: int, max_gap: int) -> None:
        self._capacity = capacity
        self._limit = limit
        self._max_gap = max_gap
        self._rooms: list[int] = []
        self.windows: list[Window] = []

    def place(self, piece: Piece) -> Iterator[Window]:
        """Add a piece to the best-fitting window and yield any windows closed as a result."""
        while size := len(piece.ids):
            if size >= self._capacity:
                head, piece = piece.split(self._capacity)
                yield [head]
                continue
            best_fit = bisect_left(self._rooms, size)
            if best_fit == self._limit:
                free_space, fullest = self._take(0)
                if free_space > self._max_gap:
                    head, piece = piece.split(free_space)
                    fullest.append(head)
                yield fullest
                continue
            free_space, window = (
                self._take(best_fit)
                if best_fit < len(self._rooms)
                else (self._capacity, [])
            )
            window.append(piece)
            if free_space == size:
                yield window
            else:
                index = bisect_left(self._rooms, free_space - size)
                self._rooms.insert(index, free_space - size)
                self.windows.insert(index, window)
            return

    def drain(self) -> Iterator[Window]:
        """Flush all windows, fullest first, filling gaps over `max_gap` from the emptiest ones."""
        while self.windows:
            _, fullest = self._take(0)
            free_space = self._capacity - sum(len(piece.ids) for piece in fullest)
            while free_space > self._max_gap and self.windows:
                head, tail = self.windows[-1].pop().split(free_space)
                fullest.append(head)
                free_space -= len(head.ids)
                if len(tail.ids):
                    self.windows[-1].append(tail)
                elif not self.windows[-1]:
                    self._take(-1)
            yield fullest

    def _take(self, index: int) -> tuple[int, Window]:
        return self._rooms.pop(index), self.windows.pop(index)


def _rows(
    windows: Iterable[Window], sequence_ids: Iterator[int | None], partition_id: int
) -> pa.RecordBatch:
    rows = []
    for window, sequence_id in zip(windows, sequence_ids):
        offset = 0
        for doc_id, doc_tokens, start, ids in window:
            location = sequence_id, offset, partition_id
            rows.append((doc_id, start, len(ids), doc_tokens, *location, ids.tobytes()))
            offset += len(ids)
    return pa.record_batch(
        list(zip(*rows)) or [()] * len(PIECE_SCHEMA), schema=PIECE_SCHEMA
    )


def _pack_partition(
    batches: Iterator[pa.RecordBatch],
    encoder: TextEncoder,
    separator_id: int,
    packer: OpenWindows,
) -> Iterator[pa.RecordBatch]:
    """Tokenize and pack one partition. Pieces in windows left open get a null `sequence_id`."""
    partition_id = TaskContext.get().partitionId()
    sequence_ids = count(partition_id << PARTITION_SHIFT)
    separator = np.array([separator_id], ID_TYPE)
    for batch in split_batches(batches, "data", BATCH_BYTES):
        ids, bounds = encoder.encode(batch["data"])
        closed_windows = []
        for doc_id, tokens in zip(
            batch["doc_id"].to_pylist(), np.split(ids, bounds[1:-1])
        ):
            closed_windows += packer.place(
                Piece(doc_id, len(tokens) + 1, 0, np.concatenate([tokens, separator]))
            )
        yield _rows(closed_windows, sequence_ids, partition_id)
    yield _rows(packer.windows, repeat(None), partition_id)


def _merge_leftovers(leftovers: pa.Table, capacity: int, max_gap: int) -> pa.Table:
    """Repack the open windows of several partitions, longest piece first."""
    tiebreakers = [
        (name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")
    ]
    packer = OpenWindows(capacity, leftovers.num_rows, max_gap)
    closed_windows = []
    for row in leftovers.sort_by([("length", "descending"), *tiebreakers]).to_pylist():
        ids = np.frombuffer(row["ids"], ID_TYPE)
        closed_windows += packer.place(
            Piece(row["doc_id"], row["doc_tokens"], row["start"], ids)
        )
    partition_id = int(leftovers["origin"].to_numpy().min())
    sequence_ids = count(partition_id << PARTITION_SHIFT | MERGED)
    return pa.table(
        _rows([*closed_windows, *packer.drain()], sequence_ids, partition_id)
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = 1024,
    separator_id: int = 0,
    open_windows: int = 64,
    max_gap: int = 16,
) -> DataFrame:
    """Tokenize each `text`, append `separator_id`, and pack the token ids into sequences.

    Returns one row per piece: `doc_id`, `start` (token offset in the document), `length`,
    `doc_tokens`, `sequence_id`, `offset` (in the sequence, contiguous from 0) and `ids`
    (little-endian uint32). The tokenizer defaults to `$TOKENIZER_DIR/byte_bpe_50k.json`.

    A long document fills whole sequences first. The remainder goes into the best fit among its
    partition's `open_windows`; if none has room, the fullest is emitted. The piece is split to fill
    that window only if it would otherwise need more than `max_gap` padding tokens. Windows left
    open are merged at the end in groups of `PARTITIONS_PER_MERGE` partitions, which is the only
    shuffle. The pieces are materialized so that sequence ids are stable if an executor is lost.

    An empty or null text yields only the separator, and texts are never truncated. Every row is
    packed, even with a null or duplicate `doc_id`. Other columns are ignored.
    """
    if min(capacity, open_windows) < 1 or max_gap < 0:
        raise ValueError(
            "capacity and open_windows must be positive, and max_gap not negative"
        )
    path = tokenizer_path or os.path.join(
        os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    encoder = broadcast_with_code(docs.sparkSession, TextEncoder(path))
    schema = from_arrow_schema(PIECE_SCHEMA)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = OpenWindows(capacity, open_windows, max_gap)
        return _pack_partition(batches, encoder.value, separator_id, packer)

    data = encode_utf8(make_valid_utf8("text")).alias("data")
    texts = docs.select(col("doc_id").cast("long"), data)
    with workspace(docs.sparkSession):
        pieces = materialize(texts.mapInArrow(pack, schema))
    merged = (
        pieces.where("sequence_id IS NULL")
        .groupBy(floor(col("origin") / PARTITIONS_PER_MERGE))
        .applyInArrow(
            lambda leftovers: _merge_leftovers(leftovers, capacity, max_gap), schema
        )
    )
    return pieces.where("sequence_id IS NOT NULL").unionByName(merged).drop("origin")


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with `sequence_id`, `n_tokens`, piece `offsets` and token `ids`.

    The ids are padded to `capacity` unless the token count is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        array_sort(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    pad_length = when(bit_count("n_tokens") > 1, capacity - col("n_tokens")).otherwise(
        0
    )
    full_padding = lit(np.full(capacity, pad_id, ID_TYPE).tobytes())
    padding = substring(full_padding, 1, (ID_TYPE.itemsize * pad_length).cast("int"))
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        concat(token_ids, padding).alias("ids"),
    )
