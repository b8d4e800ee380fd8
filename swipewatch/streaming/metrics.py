"""The metrics table: one row per output and micro-batch."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, try_divide, zeroifnull

from swipewatch.schema import DOUBLE, LONG, TEXT, build_schema
from swipewatch.storage import create_literal_df

PROGRESS_SCHEMA = build_schema(
    sink=TEXT, batch_number=LONG, input_rows=LONG, output_rows=LONG, duration_ms=DOUBLE
)


class Progress(NamedTuple):
    """Metrics for one output of a batch. `duration_ms` covers reading, decoding and writing."""

    sink: str
    batch_number: int | None
    input_rows: int
    output_rows: int
    duration_ms: float


def progress_to_df(spark: SparkSession, progress: Sequence[Progress]) -> DataFrame:
    return create_literal_df(spark, progress, PROGRESS_SCHEMA)


def summarize_by_sink(metrics_df: DataFrame, sinks: Sequence[str]) -> DataFrame:
    """Return totals and throughput per sink, including any of `sinks` that had no input."""
    defaults_df = progress_to_df(
        metrics_df.sparkSession, [Progress(sink, None, 0, 0, 0.0) for sink in sinks]
    )
    rows_per_second = try_divide(F.sum("input_rows") * 1000, F.sum("duration_ms"))
    return (
        metrics_df.unionByName(defaults_df)
        .groupBy("sink")
        .agg(
            F.sum("input_rows").alias("input_rows"),
            F.sum("output_rows").alias("output_rows"),
            count_if(col("input_rows") > 0).alias("batches"),
            zeroifnull(rows_per_second).alias("rows_per_second"),
        )
    )
