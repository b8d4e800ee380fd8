"""Near-duplicate document detection based on the Hamming distance between SimHash fingerprints."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, isnull, struct, when

from swipewatch.llm.frames import (
    with_passthrough_columns,
    restore_passthrough_columns,
    row_key,
    encode_utf8,
    workspace,
)
from swipewatch.llm.trie_join import find_trie_links
from swipewatch.operators.graphs import find_component_roots
from swipewatch.operators.joins import skew_aware_join
from swipewatch.storage import materialize

SEED = 42
SHINGLES_PER_STEP = 1 << 15


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for chunk_start in range(0, num_shingles, SHINGLES_PER_STEP):
        shifted_words = (
            words[i : i + SHINGLES_PER_STEP]
            for i in range(chunk_start, chunk_start + width)
        )
        hashes = b"".join(
            map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted_words)), repeat(SEED))
        )
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def shingle_simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text's word shingles as a long column.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. The text is
    lowercased (A-Z only) and split on ASCII whitespace. The words of a shingle are joined by
    spaces, and duplicate shingles are counted. A text with fewer than `shingle_words` words forms
    a single shingle. Null texts and texts without words hash to 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        packed = b"".join(_simhash(text.as_py(), shingle_words) for text in texts)
        return pa.array(np.frombuffer(packed, ">i8").astype(np.int64))

    return arrow_udf(compute_fingerprints, "long")(encode_utf8(text))


def _with_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int, leaf_size: int
) -> DataFrame:
    """Return (fingerprint, own, leader) for each row.

    `own` is the row's key and `leader` is the key of its group's representative. Both sort in
    `doc_id` order.
    """
    doc_key = struct(isnull("doc_id").alias("unnamed"), *row_key()).alias("own")
    fingerprint = shingle_simhash("text", shingle_words).alias("fingerprint")
    with workspace(docs.sparkSession) as scratch:
        store = scratch.store
        hashed_docs = store(docs.select(fingerprint, doc_key))
        fingerprints = store(
            hashed_docs.groupBy("fingerprint").agg(
                count("*").alias("rows"), F.min("own").alias("first")
            )
        )
        edges = find_trie_links(
            fingerprints.select("fingerprint"), max_distance, leaf_size, scratch
        )
        roots = find_component_roots(edges, scratch).toDF("fingerprint", "root")
        with_roots = store(
            fingerprints.join(roots, "fingerprint", "left").withColumn(
                "root", coalesce("root", "fingerprint")
            )
        )
        components = store(
            with_roots.groupBy("root").agg(
                count("*").alias("size"), F.min("first").alias("leader")
            )
        )
        representatives = store(
            skew_aware_join(
                with_roots.drop("first"), components, ["root"], "size"
            ).drop("root", "size")
        )
        return materialize(
            skew_aware_join(hashed_docs, representatives, ["fingerprint"], "rows").drop(
                "rows"
            )
        )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    leaf_size: int = 1 << 15,
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for each row of `docs`, ignoring other columns.

    Fingerprints (see `shingle_simhash`) are connected if their Hamming distance is at most
    `max_distance`, and `component_id` is the smallest `doc_id` in the connected component.
    Fingerprints are deduplicated first, so exact duplicates add no search cost. `leaf_size` only
    affects task size.

    Texts are never truncated. Null texts and texts without words share fingerprint 0. Duplicate
    input rows each produce an output row. `component_id` is null only if every `doc_id` in the
    component is null.
    """
    doc_id, component_id = (
        when(~col(f"{key_col}.unnamed"), col(f"{key_col}.key"))
        for key_col in ("own", "leader")
    )
    return _with_representatives(docs, shingle_words, max_distance, leaf_size).select(
        doc_id.alias("doc_id"), "fingerprint", component_id.alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    leaf_size: int = 1 << 15,
) -> DataFrame:
    """Keep one row, with all its columns, per group found by `near_duplicate_groups`.

    The row with the smallest `doc_id` is kept. If that row is duplicated, only one copy is kept.
    """
    assignments = _with_representatives(docs, shingle_words, max_distance, leaf_size)
    representatives = assignments.filter("own = leader").select("own.key", "own.check")
    keyed_docs = with_passthrough_columns(docs, *row_key())
    row_number = F.row_number().over(
        Window.partitionBy(*representatives.columns).orderBy("key")
    )
    ranked_docs = keyed_docs.join(
        representatives, representatives.columns, "left_semi"
    ).withColumn("copy", row_number)
    return restore_passthrough_columns(ranked_docs.filter("copy = 1"), docs.columns)
