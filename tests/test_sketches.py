"""Test sketch accuracy with enough rows and partitions to force compression and merging."""

import pytest

from swipewatch.operators import sketches
from tests.building import collect_sorted_rows

ROWS = 1_000_000


@pytest.fixture
def traffic(spark):
    """Generate ten days of 100,000 customers each, with 50% overlap between consecutive days."""
    return spark.range(0, ROWS, 1, 13).selectExpr(
        "timestamp_seconds(id % 10 * 86400) AS received_at",
        f"double(id * 7919 % {ROWS}) AS amount",
        "string(NULL) AS merchant_category",
        "string(id % 10 * 50000 + id div 10) AS customer_id",
        "CASE WHEN id % 100 = 0 THEN '' WHEN id % 250 = 1 THEN 'rare' ELSE string(id) END AS key",
        "'' AS card_last_4",
        "string(NULL) AS device_id",
    )


def test_quantiles(traffic):
    estimates = dict(
        collect_sorted_rows(
            sketches.amount_quantiles(traffic), "permille", "amount_estimate"
        )
    )
    exact = {permille: ROWS * permille / 1000 for permille in (500, 950, 990, 999)}
    assert estimates == pytest.approx(exact, abs=0.0005 * ROWS)


def test_distinct_counts(traffic):
    for day, row in enumerate(
        sketches.estimate_active_keys(traffic).orderBy("received_date").collect()
    ):
        assert (row.deliveries, row.cards, row.devices) == (100_000, 1, 0)
        assert row.customers == pytest.approx(100_000, rel=0.03)
        assert row.customers_7d == pytest.approx(
            100_000 + 50_000 * min(day, 6), rel=0.03
        )


def test_heavy_hitters_in_high_cardinality_column(traffic):
    (heavy_hitter,) = sketches.heavy_hitters(traffic, ["key", "device_id"]).collect()
    assert heavy_hitter == (
        "key",
        "",
        pytest.approx(ROWS / 100, abs=0.001 * ROWS),
        ROWS,
    )
