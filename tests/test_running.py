"""Compare running and trailing aggregates with brute force, with and without key splitting."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, expr, lit, spark_partition_id

from swipewatch.operators import running
from swipewatch.operators.running import (
    count_before,
    max_before,
    min_before,
    sum_before,
)
from swipewatch.operators.trailing import (
    TrailingSum,
    with_trailing_features,
    with_trailing_sums,
)
from swipewatch.schema import LONG, TEXT, build_schema
from tests.building import (
    MINUTE,
    T0,
    deliveries,
    create_dataframe,
    collect_ordered_values,
)

INPUT_SCHEMA = build_schema(record_id=LONG, key=TEXT, timestamp=LONG, value=LONG)


@pytest.fixture(params=["whole keys", "split keys"])
def either_way(request):
    if request.param == "split keys":
        request.getfixturevalue("tiny_blocks")


def generate_random_rows(timestamps: list) -> list[dict]:
    rng = random.Random(11)
    return [
        {
            "record_id": record_id,
            "key": rng.choice(["hot", "hot", "hot", None, "", f"k{rng.randrange(8)}"]),
            "timestamp": rng.choice([rng.choice(timestamps), rng.randint(-300, 300)]),
            "value": rng.choice([None, rng.randint(-9, 9)]),
        }
        for record_id in range(900)
    ]


def place(row: dict) -> tuple:
    return row["timestamp"], row["record_id"]


@pytest.mark.usefixtures("either_way")
@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates(spark, keys):
    rows = generate_random_rows([7])
    value = col("value")

    def brute_force(row: dict) -> tuple:
        group = [r for r in rows if not keys or r["key"] == row["key"]]
        preceding = [r["value"] for r in group if place(r) < place(row)]
        values = [v for v in preceding if v is not None]
        return (
            len(preceding),
            sum(values),
            min(values, default=None),
            max(values, default=None),
        )

    result = running.with_running(
        create_dataframe(spark, rows, INPUT_SCHEMA),
        keys,
        ["timestamp", "record_id"],
        count=count_before(),
        total=sum_before(value),
        least=min_before(value),
        most=max_before(value),
    )
    assert collect_ordered_values(result, "struct(count, total, least, most)") == [
        *map(brute_force, rows)
    ]


@pytest.mark.usefixtures("either_way")
@pytest.mark.parametrize("include_ties", [False, True])
def test_trailing_sums(spark, include_ties):
    extremes = [
        ts for gap in (0, 1, 4, 5, 29, 30) for ts in (gap - 2**63, 2**63 - 1 - gap)
    ]
    rows = generate_random_rows([None, *[7] * 6, 12, 37, *extremes])

    def brute_force(row: dict, horizon: int) -> int:
        if row["key"] is None or row["timestamp"] is None:
            return 0
        group = [r for r in rows if r["key"] == row["key"] and None not in place(r)]
        return sum(
            r["value"] or 0
            for r in group
            if 0 <= row["timestamp"] - r["timestamp"] < horizon
            and (include_ties or place(r) < place(row))
        )

    sums = {
        "short": TrailingSum(col("value"), 5),
        "long": TrailingSum(col("value"), 30),
    }
    df = create_dataframe(spark, rows, INPUT_SCHEMA)
    result = with_trailing_sums(df, ["key"], sums, include_ties=include_ties)
    expected = [(brute_force(row, 5), brute_force(row, 30)) for row in rows]
    assert collect_ordered_values(result, "struct(short, long)") == expected


def test_trailing_total_keeps_precision_after_huge_amount_expires(spark):
    amounts = {0: 1.7e308, 4: 3e30, 5: -1e30, 6: 0.1, 10: 0.2}
    rows = (
        {"timestamp": T0 + minute * MINUTE, "amount": amounts[minute]}
        for minute in amounts
    )
    totals = collect_ordered_values(
        with_trailing_features(deliveries(spark, *rows)), "window_total_amount"
    )
    assert totals == pytest.approx([1.7e308, 1.7e308, 2e30, 2e30, 0.3], rel=1e-15)


@pytest.mark.usefixtures("tiny_blocks")
def test_aggregate_can_overwrite_its_input_column(spark):
    df = spark.range(200).withColumn("value", lit(1))
    result = running.with_running(df, [], ["id"], value=sum_before(col("value") * 2))
    assert collect_ordered_values(result, "value", by="id") == list(range(0, 400, 2))


def test_hot_key_with_identical_timestamps_is_spread_across_partitions(
    spark, configure
):
    configure(
        {"spark.sql.shuffle.partitions": "8", "spark.sql.adaptive.enabled": "false"}
    )
    skewed_df = spark.range(400_000).selectExpr("id", "'hot' AS key", "0L AS timestamp")
    numbered_df = running.with_position(
        skewed_df, ["key"], ["timestamp", "id"], "position"
    )
    partition_stats = numbered_df.groupBy(spark_partition_id()).agg(
        count("*").alias("rows"), expr("bool_and(position = id + 1) AS right")
    )
    max_rows, positions_correct = partition_stats.agg(
        F.max("rows"), bool_and("right")
    ).first()
    assert positions_correct and max_rows < 100_000
