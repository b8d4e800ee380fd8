"""Approximate aggregates from fixed-size sketches. Each scans once and shuffles only sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    posexplode,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from swipewatch.functions.clock import received_date

KEY_FIELDS = ("customer_id", "card_last_4", "merchant_id", "device_id", "ip_address")

# A KLL sketch of this size has a rank error below 0.01% of the row count.
_KLL_SIZE = 32_768
# 2**15 registers give distinct counts a standard error of 0.6%.
_HLL_LOG_REGISTERS = 15
# Bounds the error of top-k counts at 0.1% of the row count.
_TRACKED_VALUES = 3_000
_MERGE_GROUPS = 256


def _merge_group_id() -> Column:
    """Return the group id for first-stage merges, so no single task reads every partial sketch."""
    return spark_partition_id() % _MERGE_GROUPS


def amount_quantiles(
    transactions: DataFrame, permilles: Sequence[int] = (500, 950, 990, 999)
) -> DataFrame:
    """Estimate amount quantiles per merchant category. Each estimate is an observed amount."""
    probabilities = lit([permille / 1000 for permille in permilles])
    sketch = kll_sketch_agg_double("amount", _KLL_SIZE)
    estimates = kll_sketch_get_quantile_double(
        kll_merge_agg_double("sketch"), probabilities
    )
    return (
        transactions.filter(isnotnull("amount"))
        .groupBy("merchant_category", _merge_group_id())
        .agg(count("*").alias("rows"), sketch.alias("sketch"))
        .groupBy("merchant_category")
        .agg(F.sum("rows").alias("amounts"), estimates.alias("estimates"))
        .select("*", posexplode("estimates").alias("index", "amount_estimate"))
        .withColumn("permille", lit(list(permilles))[col("index")])
        .select("merchant_category", "permille", "amounts", "amount_estimate")
    )


def _distinct_sketch(field: str) -> Column:
    # The HLL sketch ignores empty strings, so hash the values first to have them counted.
    return hll_sketch_agg(when(isnotnull(field), xxhash64(field)), _HLL_LOG_REGISTERS)


def estimate_active_keys(deliveries: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Estimate daily distinct customers, cards and devices, and customers over a trailing window.

    The trailing count comes from a union of the daily sketches, so the input is not rescanned.
    """
    distinct_fields = {
        "customers": "customer_id",
        "cards": "card_last_4",
        "devices": "device_id",
    }
    daily = (
        deliveries.groupBy(received_date().alias("day"), _merge_group_id())
        .agg(
            count("*").alias("rows"),
            *[
                _distinct_sketch(field).alias(name)
                for name, field in distinct_fields.items()
            ],
        )
        .groupBy("day")
        .agg(
            F.sum("rows").alias("deliveries"),
            *[
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in distinct_fields
            ],
            hll_union_agg("customers").alias("sketch"),
        )
    )
    same_day_metrics = [
        F.max(when(col("age") == 0, col(name))).alias(name)
        for name in ("deliveries", *distinct_fields)
    ]
    trailing_customers = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        daily.withColumn("age", explode(lit(list(range(trailing_days)))))
        .groupBy(date_add("day", "age").alias("received_date"))
        .agg(*same_day_metrics, trailing_customers.alias(f"customers_{trailing_days}d"))
        .filter(isnotnull("deliveries"))
    )


def heavy_hitters(
    transactions: DataFrame, fields: Sequence[str] = KEY_FIELDS, min_share: float = 0.01
) -> DataFrame:
    """Find the values of each field that occur in at least `min_share` of the rows.

    Counts are approximate, so values that reach 75% of `min_share` are also included.
    """
    cutoff_share = 0.75 * min_share
    max_items_tracked = max(_TRACKED_VALUES, int(30 / min_share))
    top_k = int(1 / cutoff_share) + 2
    partial_sketches = transactions.groupBy(_merge_group_id()).agg(
        count("*").alias("rows"),
        *[
            call_function(
                "approx_top_k_accumulate", col(field), lit(max_items_tracked)
            ).alias(field)
            for field in fields
        ],
    )

    def estimate_top_k(field: str) -> Column:
        merged = call_function(
            "approx_top_k_combine", col(field), lit(max_items_tracked)
        )
        values = call_function("approx_top_k_estimate", merged, lit(top_k))
        return struct(lit(field).alias("field_name"), values.alias("values"))

    # Group by a constant so that empty input, which has no sketches to merge, returns no rows.
    return (
        partial_sketches.groupBy(lit(True))
        .agg(
            F.sum("rows").alias("total_rows"),
            array(*map(estimate_top_k, fields)).alias("fields"),
        )
        .select("total_rows", inline("fields"))
        .select(
            "total_rows",
            "field_name",
            inline("values").alias("key_value", "estimated_rows"),
        )
        .filter(isnotnull("key_value"))
        .filter(col("estimated_rows") >= col("total_rows") * cutoff_share)
        .select("field_name", "key_value", "estimated_rows", "total_rows")
    )
