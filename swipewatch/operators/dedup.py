"""Deduplicate resent and replayed records to one row per transaction.

These operators use aggregations rather than window functions. With map-side partial aggregation, a
transaction that was resent millions of times is shuffled only once per task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, min_by, struct, when

from swipewatch.functions.verdicts import holds
from swipewatch.schema import ARCHIVE_ORDER


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_fn: Callable[[Column, Column], Column],
    **extra: Column,
) -> DataFrame:
    input_cols = [name for name in rows.columns if name not in extra]
    value_cols = [name for name in input_cols if name not in keys]
    deduplicated_df = rows.groupBy(*keys).agg(
        agg_fn(struct(*value_cols), struct(*order)).alias("_row"),
        *[aggregate.alias(name) for name, aggregate in extra.items()],
    )
    return deduplicated_df.select(*keys, "_row.*", *extra).select(*input_cols, *extra)


def get_first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    return _deduplicate_by_key(rows, keys, order, min_by)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    return _deduplicate_by_key(rows, keys, order, max_by)


def drop_null_transaction_ids(rows: DataFrame) -> DataFrame:
    return rows.filter(col("transaction_id").isNotNull())


def unidentified(rows: DataFrame) -> DataFrame:
    return rows.filter(col("transaction_id").isNull())


def get_latest_versions(
    rows: DataFrame, order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per non-null transaction ID, with `aggregates` over all its rows."""
    return _deduplicate_by_key(
        drop_null_transaction_ids(rows), ["transaction_id"], order, max_by, **aggregates
    )


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return each transaction's first delivery, with a delivery count and an amount conflict flag.

    Each delivery with a null transaction ID is treated as a separate transaction.
    """
    fallback_key = when(col("transaction_id").isNull(), col("record_id"))
    return _deduplicate_by_key(
        deliveries.withColumn("_alone", fallback_key),
        ["transaction_id", "_alone"],
        ARCHIVE_ORDER,
        min_by,
        deliveries=count("*"),
        amount_conflict=holds(F.min("amount") < F.max("amount")),
    ).drop("_alone")
