"""DataFrame helpers shared by the corpus operators."""

import pickle
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, xxhash64

from swipewatch.session import by_default
from swipewatch.storage import Scratch

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Clean up shuffle files as soon as a step is materialized, and cap Arrow batches at a few MB.
LOW_RESOURCE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def encode_utf8(text_col: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(text_col, lit("")).cast("binary")


def row_key() -> list[Column]:
    """Return a non-null composite key that rows share only if `doc_id` and `text` both match."""
    return [
        coalesce(col("doc_id").cast("long"), lit(0)).alias("key"),
        xxhash64(isnull("doc_id"), encode_utf8("text")).alias("check"),
    ]


def with_passthrough_columns(df: DataFrame, *working_cols: Column | str) -> DataFrame:
    """Select `working_cols`, followed by all columns of `df` aliased to avoid name collisions."""
    combined_df = df.select(*working_cols, "*")
    aliases = (f"carried_{index}" for index in range(len(df.columns)))
    return combined_df.toDF(*combined_df.columns[: len(working_cols)], *aliases)


def get_passthrough_column(df: DataFrame, name: str) -> Column:
    """Reference a column of `df` by its passthrough alias."""
    return col(f"carried_{df.columns.index(name)}")


def restore_passthrough_columns(
    df: DataFrame, names: Sequence[str], **result_cols: Column
) -> DataFrame:
    """Restore the passthrough columns' `names`, adding or replacing columns from `result_cols`."""
    passthrough_cols = {
        name: col(f"carried_{index}") for index, name in enumerate(names)
    }
    result_names = {name.lower() for name in result_cols}
    retained_names = [
        name
        for name in names
        if name in result_cols or name.lower() not in result_names
    ]
    output_cols = {
        name: passthrough_cols[name] for name in retained_names
    } | result_cols
    return df.select([column.alias(name) for name, column in output_cols.items()])


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Scratch]:
    """Provide scratch tables and low-resource Spark defaults for a multi-step job."""
    with by_default(spark, LOW_RESOURCE_CONF), Scratch() as scratch:
        yield scratch


class _PickleByValue:
    """Wrapper that pickles a value with its class definitions and unpickles as that value."""

    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast_with_code(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of bounded size. Each Python worker loads it once for all its tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))
