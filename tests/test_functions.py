"""Tests for the time, money, distance and random sampling column expressions."""

import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import Column
from pyspark.sql.functions import col, lit, struct, unix_millis

from swipewatch.functions import clock, draws, geo, money
from swipewatch.schema import DOUBLE, LONG, TEXT, build_schema
from swipewatch.settings import VelocityRule, WindowRule
from swipewatch.streaming.event_time import Lateness
from tests.building import (
    DAY,
    MINUTE,
    T0,
    at,
    deliveries,
    create_dataframe,
    collect_ordered_values,
)

EXTREME_TIMES = [-(2**63), -DAY - 1, -DAY, -1, 0, DAY - 1, DAY, T0, 2**63 - 1]


def evaluate(spark, expression: Column, values: list, **field) -> list:
    (column_name,) = field
    rows = ({"number": i, column_name: value} for i, value in enumerate(values))
    df = create_dataframe(spark, rows, build_schema(number=LONG, **field))
    return collect_ordered_values(
        df.withColumn("result", expression), "result", by="number"
    )


def test_floor_div_rounds_down_for_extreme_timestamps(spark):
    actual = evaluate(spark, clock.floor_div(col("ms"), DAY), EXTREME_TIMES, ms=LONG)
    assert actual == [ms // DAY for ms in EXTREME_TIMES]


def test_whole_days_between_does_not_overflow(spark):
    days = clock.whole_days_between(lit(-(2**63)), col("ms"))
    actual = evaluate(spark, days, EXTREME_TIMES, ms=LONG)
    assert actual == [(ms + 2**63) // DAY for ms in EXTREME_TIMES]


def test_event_date_uses_utc_and_is_null_for_invalid_timestamps(spark):
    actual = evaluate(
        spark, clock.event_date(), [-1, DAY - 1, None, 2**63 - 1], timestamp=LONG
    )
    assert actual == [date(1969, 12, 31), date(1970, 1, 1), None, None]


def test_is_on_time_requires_non_negative_delay_below_allowed_lateness(spark):
    event_times = [T0 + 1, T0, T0 - 10 * MINUTE + 1, T0 - 10 * MINUTE, None, -(2**63)]
    df = deliveries(
        spark, *({"timestamp": ms, "received_at": at(T0)} for ms in event_times)
    )
    result_df = df.withColumn("on_time", clock.is_on_time(10 * MINUTE))
    assert collect_ordered_values(result_df, "on_time") == [
        False,
        True,
        True,
        False,
        False,
        False,
    ]


def test_parses_only_valid_iso_timestamps(spark):
    cases = {
        "2026-02-10T10:00:00.120Z": T0 + 120,
        "2026-02-10T11:00:00+01:00": T0,
        "2026-02-10T10:00": T0,
        "1969-12-31T23:59:59.999Z": -1,
        "2026-02-30T10:00:00Z": None,
        "2026": None,
        "now": None,
        "": None,
    }
    parsed = unix_millis(clock.parse_iso_timestamp(col("text")))
    assert evaluate(spark, parsed, list(cases), text=TEXT) == list(cases.values())


def test_cents_round_half_up_at_any_magnitude(spark):
    rng = random.Random(5)
    amounts = [
        0.005,
        -0.005,
        1.005,
        2.675,
        0.1 + 0.2,
        9999999999999.99,
        1e13,
        1e20,
        5e-324,
    ]
    amounts += [
        round(rng.uniform(-1, 1) * 10 ** rng.randint(0, 12), 2) for _ in range(500)
    ]
    amounts += [round(rng.uniform(-99, 99), 3) for _ in range(500)]
    expected = [
        (Decimal(repr(amount)) * 100).quantize(1, ROUND_HALF_UP) for amount in amounts
    ]
    assert evaluate(spark, money.cents(), amounts, amount=DOUBLE) == expected


@pytest.mark.parametrize(
    ("amounts", "total"),
    [
        ([3e30, -1e30], 2e30),
        ([1e308, 1e308, 0.25, -1e308, -1e308], 0.25),
        ([9.999999999999999e25, 1e26], 2e26),
        ([None, -1e26], -1e26),
    ],
)
def test_total_amount_sums_large_values_without_overflow(spark, amounts, total):
    df = deliveries(spark, *({"amount": amount} for amount in amounts))
    assert df.agg(money.total_amount()).first()[0] == pytest.approx(total, rel=1e-15)


def test_total_amount_avoids_floating_point_error(spark):
    df = deliveries(
        spark, *({"amount": amount} for amount in (1e17, 0.1, 0.2, -1e17, None))
    )
    assert df.agg(money.total_amount()).first()[0] == 0.3


@pytest.mark.parametrize(
    ("here", "there", "km"),
    [
        ((0, 179.5), (0, -179.5), 111.195),
        ((90, 0), (-90, 0), 20015.087),
        ((45, 4), (45, 4), 0),
    ],
)
def test_great_circle_distance(spark, here, there, km):
    def build_location(latitude: float, longitude: float) -> Column:
        return struct(
            lit(latitude).alias("latitude"), lit(longitude).alias("longitude")
        )

    distance = (
        spark.range(1)
        .select(geo.great_circle_km(build_location(*here), build_location(*there)))
        .first()[0]
    )
    assert distance == pytest.approx(km, abs=0.001)


def test_sampled_scores_cover_range_and_are_independent_of_partitioning(spark):
    score = draws.sample_uniform_score(col("id"), "risk", 0.85, 0.99).alias("score")
    single_partition_scores, multi_partition_scores = (
        collect_ordered_values(
            spark.range(0, 500, 1, num_partitions).select("id", score), "score", by="id"
        )
        for num_partitions in (1, 7)
    )
    assert single_partition_scores == multi_partition_scores
    assert set(single_partition_scores) == {
        hundredths / 100 for hundredths in range(85, 100)
    }


@pytest.mark.parametrize(
    ("settings", "values"),
    [
        (WindowRule, {"slide_ms": 2 * MINUTE}),
        (WindowRule, {"slide_ms": 0}),
        (VelocityRule, {"horizon_ms": 0}),
        (Lateness, {"allowed_ms": 0}),
    ],
)
def test_invalid_settings_raise_value_error(settings, values):
    with pytest.raises(ValueError):
        settings(**values)
