"""Fraud counts and rates: overall, over time, by reason, by day and by merchant."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    lit,
    row_number,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from swipewatch.functions.clock import event_date, received_date
from swipewatch.functions.money import total_amount
from swipewatch.functions.verdicts import fraud_rate_percent, holds, is_alert
from swipewatch.operators.dedup import get_first_per_key, drop_null_transaction_ids
from swipewatch.operators.json_decoding import decode_json
from swipewatch.operators.running import count_before, with_running
from swipewatch.schema import ARCHIVE_ORDER, POSITION_COLUMNS
from swipewatch.settings import AMOUNT_THRESHOLD


def _verdict_counts() -> list[Column]:
    return [
        count("is_fraud").alias("v2_messages"),
        count_if("is_fraud").alias("frauds"),
    ]


def _with_fraud_rate(counts: DataFrame) -> DataFrame:
    rate = fraud_rate_percent(col("frauds"), col("v2_messages"))
    return counts.withColumn("fraud_rate_percent", rate)


def overall_fraud_rate(transactions: DataFrame) -> DataFrame:
    """Return one row of total, labelled and fraud counts, and the fraud rate of labelled rows."""
    return _with_fraud_rate(
        transactions.agg(count("*").alias("total_messages"), *_verdict_counts())
    )


def daily_counters(
    deliveries: DataFrame, threshold: float = AMOUNT_THRESHOLD
) -> DataFrame:
    """Compute message, fraud and alert counts and the fraud rate per arrival date.

    Supports both batch and streaming DataFrames.
    """
    counts = deliveries.groupBy(received_date().alias("received_date")).agg(
        count("*").alias("messages"),
        *_verdict_counts(),
        count_if(is_alert(threshold)).alias("alerts"),
    )
    return _with_fraud_rate(counts)


def cumulative_counts(deliveries: DataFrame, interval: int = 10) -> DataFrame:
    """Return cumulative message and fraud counts every `interval` deliveries, in arrival order."""
    is_fraud = holds(col("is_fraud"))
    with_counts = with_running(
        deliveries.withColumn("arrival", unix_micros("received_at")),
        keys=[],
        order=["arrival", "record_id"],
        messages_before=count_before(),
        frauds_before=count_before(is_fraud),
    )
    return with_counts.select(
        (col("messages_before") + 1).alias("message_count"),
        "record_id",
        timestamp_micros("arrival").alias("received_at"),
        (col("frauds_before") + is_fraud.cast("long")).alias("fraud_count"),
    ).filter(col("message_count") % interval == 0)


def reason_breakdown(transactions: DataFrame) -> DataFrame:
    """Summarize sender-labelled fraud by reason: count, distinct customers, amount and share."""
    frauds = transactions.filter("is_fraud")
    total_frauds = frauds.agg(count("*")).scalar()
    return (
        frauds.groupBy("fraud_reason")
        .agg(
            count("*").alias("frauds"),
            count_distinct("customer_id").alias("customers"),
            total_amount().alias("total_amount"),
        )
        .withColumn("share", col("frauds") / total_frauds)
    )


def daily_report(
    archive: DataFrame, topic_records: DataFrame, threshold: float = AMOUNT_THRESHOLD
) -> DataFrame:
    """Summarize transactions, alerts and amounts per event date and merchant category.

    Both sources are combined and deduplicated by `transaction_id`, keeping the first delivery.
    Archive records take precedence over topic records.
    """
    fields = ["transaction_id", "timestamp", "amount", "merchant_category", "is_fraud"]
    archive_deliveries = archive.select(lit(0).alias("source"), *ARCHIVE_ORDER, *fields)
    topic_deliveries = decode_json(topic_records, fields=fields).withColumn(
        "source", lit(1)
    )
    deliveries = drop_null_transaction_ids(
        archive_deliveries.unionByName(topic_deliveries, allowMissingColumns=True)
    )
    alert_condition = is_alert(threshold)
    return (
        get_first_per_key(
            deliveries,
            ["transaction_id"],
            ["source", *ARCHIVE_ORDER, *POSITION_COLUMNS],
        )
        .groupBy(event_date().alias("event_date"), "merchant_category")
        .agg(
            count("*").alias("transaction_count"),
            count_if(alert_condition).alias("alerts"),
            zeroifnull(total_amount()).alias("total_amount"),
            zeroifnull(total_amount(only_if=alert_condition)).alias("alerted_amount"),
        )
        .withColumn("alert_rate", col("alerts") / col("transaction_count"))
    )


def most_alerted_merchants(
    transactions: DataFrame, top_n: int = 10, threshold: float = AMOUNT_THRESHOLD
) -> DataFrame:
    """Return the `top_n` merchants by alert count in each category.

    Spark applies the rank filter in every task before the shuffle, so a category of any size
    sends only `top_n` rows per task to its final sort.
    """
    alert_condition = is_alert(threshold)
    rank_window = Window.partitionBy("merchant_category").orderBy(
        desc("alerts"), "merchant_id"
    )
    metrics = {
        "transaction_count": count("*"),
        "alerts": count_if(alert_condition),
        "alerted_customers": count_distinct(when(alert_condition, col("customer_id"))),
    }
    return (
        transactions.filter(isnotnull("merchant_category") & isnotnull("merchant_id"))
        .groupBy("merchant_category", "merchant_id")
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
        .filter(col("alerts") > 0)
        .withColumn("merchant_rank", row_number().over(rank_window))
        .filter(col("merchant_rank") <= top_n)
        .select("merchant_category", "merchant_rank", "merchant_id", *metrics)
    )
