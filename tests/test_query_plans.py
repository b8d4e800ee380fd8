"""Check the physical plan properties that the jobs need in order to scale."""

import re

import pytest
from pyspark.sql import DataFrame

from swipewatch.catalog import JOBS
from swipewatch.operators import blocks
from swipewatch.operators.trailing import with_trailing_features

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
HUGE_METHOD_LIMIT = 8000


@pytest.fixture
def plan_of(spark, data_dir, capsys, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def explain_job(name: str) -> str:
        result: DataFrame = JOBS[name](spark, data_dir)
        result.explain("formatted")
        return capsys.readouterr().out

    return explain_job


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("detect_archive", 0),
        ("alert_sample", 0),
        ("dedup_transactions", 1),
        ("required_field_report", 1),
        ("threshold_backtest", 1),
        ("alert_sink_reconciliation", 1),
        ("sliding_card_windows", 2),
        ("alert_episodes", 2),
        ("late_window_corrections", 2),
        ("window_setting_backtest", 3),
    ],
)
def test_jobs_have_expected_shuffle_count(plan_of, name, shuffles):
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plan_of(name), re.MULTILINE)) == shuffles
    )


@pytest.mark.parametrize(
    "name",
    [
        "activity_count_24h",
        "amount_anomalies",
        "card_suffix_collisions",
        "four_rule_labels",
        "heavy_hitter_keys",
        "rule_overlap",
        "rule_scoring",
        "running_stats",
        "sender_label_audit",
        "suspicious_location_jumps",
        "trailing_card_features",
        "transactions_in_flagged_windows",
    ],
)
def test_jobs_prune_columns_and_avoid_python_udfs_and_cross_joins(plan_of, name):
    plan = plan_of(name)
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)
    for read_schema in re.findall("ReadSchema: .*", plan):
        assert not re.search("metadata|currency|city|account_age_days", read_schema)


@pytest.mark.parametrize(
    "name",
    [
        "delayed_window_corrections",
        "late_window_corrections",
        "sliding_card_windows",
        "window_amount_alerts",
        "window_velocity_alerts",
    ],
)
def test_aggregates_shuffles_and_sorts_operate_on_panes_not_windows(plan_of, name):
    plan = plan_of(name)
    nodes = re.findall(
        r"^\(\d+\) (?:\w*Aggregate|Exchange|Sort)\b(?:.*\n)+?\n", plan, re.M
    )
    assert nodes and not any("first_pane" in node for node in nodes)


def test_windows_are_filtered_before_grouping_by_customer(plan_of):
    plan = plan_of("card_suffix_collisions")
    rule_filter = re.search(r"^Condition.*rows#\d+L >= 5", plan, re.M)
    assert rule_filter.start() < re.search(r"^Keys.*first_pane", plan, re.M).start()


def test_filter_on_message_fields_does_not_reparse_json(plan_of):
    assert plan_of("topic_alerts").count("from_json(StructField(items") == 1


def test_top_merchants_applies_partial_limit_before_final_shuffle(plan_of):
    assert re.search(r"row_number\(\), 10, Partial", plan_of("top_alerted_merchants"))


def test_codegen_stays_under_huge_method_limit_at_max_blocks(
    spark, capsys, configure, monkeypatch
):
    configure(
        {"spark.sql.shuffle.partitions": "2000", "spark.sql.adaptive.enabled": "false"}
    )
    monkeypatch.setattr(blocks, "MIN_BLOCK_ROWS", 8)
    skewed_df = spark.range(8 * blocks.MAX_BLOCKS).selectExpr(
        "id AS record_id",
        "nullif(string(id div 1000000), '') AS card_last_4",
        "nullif(id * (id % 2), 1) AS timestamp",
        "nullif(id / 100, 1) AS amount",
    )
    with_trailing_features(skewed_df).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(-?\d+)", capsys.readouterr().out)
    assert method_sizes and all(
        0 < int(size) < HUGE_METHOD_LIMIT for size in method_sizes
    )
