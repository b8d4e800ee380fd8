"""Test every catalog job on sample, edge-case and empty tables.

Results that can be expressed in SQL must match their reference query. For other jobs, deterministic
columns are compared with SQL and the remaining columns are checked against invariants.
"""

import json
import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from swipewatch.catalog import JOBS
from swipewatch.operators import blocks
from swipewatch.plans import lake_sql, live_sql, messages_sql, operations_sql, rules_sql
from swipewatch.schema import MESSAGE_VERSIONS
from tests.awkward_tables import write_edge_case_tables, write_empty_tables
from tests.building import at
from tests.comparing import (
    REFERENCE_SQL,
    assert_matches_sql_columns,
    assert_matches_sql,
    fetch_rows,
)
from tests.java_avro import REGISTRY_TABLES, avro_records, decode_with_java
from tests.plain_migration import build_framed_message


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def tables(request, tmp_path_factory) -> Iterator[str]:
    if request.param == "sample":
        yield request.getfixturevalue("data_dir")
    elif request.param == "empty":
        yield write_empty_tables(tmp_path_factory.mktemp("empty"))
    else:
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(blocks, "MIN_BLOCK_ROWS", 16)
            yield write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="module")
def runs(request, spark, tables) -> Iterator[dict[str, Future]]:
    """Run the selected tests' jobs concurrently, since a single job would leave cores idle."""
    selected_tests = [
        item for item in request.session.items if item.parent is request.node
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(lambda job: job(spark, tables).toArrow(), JOBS[name])
            for name in dict.fromkeys(
                item.callspec.params["name"] for item in selected_tests
            )
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(runs, name) -> pa.Table:
    return runs[name].result()


def parametrize_jobs(*names: str) -> pytest.MarkDecorator:
    return pytest.mark.parametrize("name", names)


def load_transactions_by_id(tables: str) -> dict[int, dict]:
    return {
        row["record_id"]: row for row in fetch_rows("FROM card_transactions", tables)
    }


def has_two_decimals(score: float) -> bool:
    return score == round(score, 2)


def area_under_roc(rows: list[dict], score_col: str) -> float:
    negatives = sorted(row[score_col] for row in rows if row["is_fraud"] is False)
    positives = [row[score_col] for row in rows if row["is_fraud"]]
    u_statistic = (
        sum(bisect_left(negatives, x) + bisect_right(negatives, x) for x in positives)
        / 2
    )
    return u_statistic / (len(negatives) * len(positives))


@parametrize_jobs(*REFERENCE_SQL)
def test_result_matches_reference_sql(result, tables, name):
    assert_matches_sql(result, REFERENCE_SQL[name], tables)


@parametrize_jobs("stream_alert_messages")
def test_alert_messages_preserve_field_order_and_omit_nulls(result, tables):
    assert_matches_sql_columns(result, live_sql.ALERT_MESSAGE_FIELDS, tables)
    for row in result.to_pylist():
        json_fields = json.loads(row.pop("value"), object_pairs_hook=list)
        assert json_fields == [
            (key, value) for key, value in row.items() if value is not None
        ]


@parametrize_jobs("stream_progress_metrics")
def test_metrics_match_sink_row_counts(result, tables):
    assert_matches_sql_columns(result, live_sql.ROWS_PER_SINK, tables)
    for row in result.to_pylist():
        assert (
            (row["batches"] > 0)
            == (row["rows_per_second"] > 0)
            == (row["input_rows"] > 0)
        )


@parametrize_jobs("stream_supervision")
def test_supervised_streams_all_finish(result, tables):
    sink_counts = {
        row["sink"]: row["output_rows"]
        for row in fetch_rows(live_sql.ROWS_PER_SINK, tables)
    }
    rows = result.to_pylist()
    assert {row["stream"]: row["output_rows"] for row in rows} == sink_counts | {
        "debug": sink_counts["lake"]
    }
    assert {(row["state"], row["error"]) for row in rows} == {("finished", None)}


@parametrize_jobs("publish_transactions")
def test_published_messages_decode_to_source_rows(result, tables):
    assert_matches_sql_columns(result, messages_sql.PUBLISHED_KEYS, tables)
    transactions = load_transactions_by_id(tables)
    partition_by_key = {}
    for row in result.to_pylist():
        source, fields = (
            transactions[row["record_id"]],
            MESSAGE_VERSIONS[row["schema_version"]].names,
        )
        assert json.loads(row["message_value"]) == {
            field: source[field] for field in fields
        }
        partition = partition_by_key.setdefault(
            row["message_key"], row["target_partition"]
        )
        assert row["target_partition"] == partition and partition in (0, 1, 2)


@parametrize_jobs("migrate_topic_to_avro")
def test_migrated_messages_match_reference_encoder(result, tables):
    expected = {}
    for row in fetch_rows("FROM topic_records", tables):
        key, value = build_framed_message(row["record_value"], 12) or (None, None)
        position = row["partition_id"], row["record_offset"]
        expected[position] = bool(value), key, value and value.hex()
    rows = [tuple(row.values()) for row in result.to_pylist()]
    assert {row[:2]: row[2:] for row in rows} == expected and len(rows) == len(expected)


@parametrize_jobs("decode_avro_records", "decode_framed_records")
def test_avro_decoding_matches_java_library(spark, result, tables, name):
    expected = decode_with_java(spark, tables, "framed" in name)
    assert result.num_rows == len(expected)
    for row in result.drop_columns("schema_id").to_pylist():
        status, fields = expected[row.pop("partition_id"), row.pop("record_offset")]
        assert row.pop("status") == status
        assert row == {column: fields.get(column) for column in row}


@parametrize_jobs("stream_avro_detection")
def test_avro_lake_contains_every_decodable_record(spark, result, tables):
    decoded = decode_with_java(spark, tables)
    expected = {position: fields for position, (_, fields) in decoded.items() if fields}
    for row in result.to_pylist():
        source = expected.pop((row["partition_id"], row["record_offset"]))
        signals = (
            source["is_fraud"],
            None if source["amount"] is None else source["amount"] > 5000,
        )
        assert row["is_fraud_detected"] == (
            any(signals) or (None if None in signals else False)
        )
        assert (row["transaction_id"], row["amount"]) == (
            source["transaction_id"],
            source["amount"],
        )
        assert source["timestamp"] is None or row["transaction_time"] == at(
            source["timestamp"]
        )
    assert not expected


@parametrize_jobs("avro_schema_usage", "framed_schema_usage")
def test_schema_usage_counts_every_record(spark, result, tables, name):
    framed = "framed" in name
    decoded = decode_with_java(spark, tables, framed)
    expected = {
        row["schema_id"]: [0, 0]
        for row in fetch_rows(f"FROM {REGISTRY_TABLES[framed]}", tables)
    }
    for row in avro_records(tables, framed):
        counts = expected.setdefault(row["schema_id"], [0, 0])
        counts[0] += 1
        counts[1] += decoded[row["partition_id"], row["record_offset"]][0] != "ok"
    actual = {
        row["schema_id"]: [row["records"], row["undecodable"]]
        for row in result.to_pylist()
    }
    assert actual == expected


@parametrize_jobs("lake_inventory")
def test_inventory_lists_every_partition(result, tables):
    assert_matches_sql_columns(result, lake_sql.DAY_SPANS, tables)
    assert all(0 < row["file_count"] < row["total_bytes"] for row in result.to_pylist())


@parametrize_jobs("lake_compaction")
def test_compaction_preserves_rows_and_writes_one_file_per_partition(result, tables):
    assert_matches_sql_columns(result, lake_sql.DAY_TOTALS, tables)
    assert set(result["files_after"].to_pylist()) <= {1}
    assert max(result["files_before"].to_pylist(), default=2) > 1


@parametrize_jobs("rule_scoring")
def test_rule_scores_are_within_bounds(result, tables):
    assert_matches_sql_columns(result, rules_sql.RULE_LABELS, tables)
    for row in result.to_pylist():
        assert row["risk_low"] <= row["risk_score"] <= row["risk_high"]
        assert has_two_decimals(row["risk_score"])


@parametrize_jobs("sampled_rule_flags")
def test_sampled_rules_fire_at_expected_rates(result, tables):
    assert_matches_sql_columns(result, rules_sql.SAMPLING_ELIGIBILITY, tables)
    bounds = {
        "suspicious_location": (0.7, 0.85),
        "anomaly_detected": (0.65, 0.8),
        "none": (0, 0.3),
    }
    transactions = load_transactions_by_id(tables)
    reason_counts = defaultdict(Counter)
    for row in result.to_pylist():
        if not row["eligible"]:
            assert row["sampled_reason"] is None and row["risk_score"] is None
            continue
        low, high = bounds[row["sampled_reason"]]
        assert low <= row["risk_score"] <= high and has_two_decimals(row["risk_score"])
        for group in ("all", transactions[row["record_id"]]["merchant_category"]):
            reason_counts[group][row["sampled_reason"]] += 1
    for counts in reason_counts.values():
        for reason, rate in {
            "suspicious_location": 0.05,
            "anomaly_detected": 0.0475,
        }.items():
            expected_count = rate * counts.total()
            assert (
                abs(counts[reason] - expected_count)
                <= 5 * math.sqrt(expected_count) + 5
            )


@parametrize_jobs("approx_amount_quantiles")
def test_approx_quantiles_are_within_rank_tolerance(result, tables):
    amounts = defaultdict(list)
    for row in fetch_rows(
        "FROM card_transactions WHERE amount IS NOT NULL ORDER BY amount", tables
    ):
        amounts[row["merchant_category"]].append(row["amount"])
    assert result.num_rows == 4 * len(amounts)
    for row in result.to_pylist():
        sorted_amounts = amounts[row["merchant_category"]]
        estimate = row["amount_estimate"]
        target_rank = len(sorted_amounts) * row["permille"] / 1000
        tolerance = 0.0005 * len(sorted_amounts) + 1
        min_rank = bisect_left(sorted_amounts, estimate) + 1
        max_rank = bisect_right(sorted_amounts, estimate)
        assert row["amounts"] == len(sorted_amounts)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= target_rank <= max_rank + tolerance
        )


@parametrize_jobs("approx_active_keys")
def test_approx_distinct_counts_are_within_tolerance(result, tables):
    exact_by_date = {
        row["received_date"]: row
        for row in fetch_rows(operations_sql.ACTIVE_KEYS, tables)
    }
    assert result.num_rows == len(exact_by_date)
    for row in result.to_pylist():
        expected = exact_by_date[row["received_date"]]
        assert row["deliveries"] == expected["deliveries"]
        for metric in ("customers", "cards", "devices", "customers_7d"):
            assert row[metric] == pytest.approx(expected[metric], rel=0.05)


@parametrize_jobs("heavy_hitter_keys")
def test_heavy_hitters_are_all_found(result, tables):
    total = len(load_transactions_by_id(tables))
    frequencies = fetch_rows(operations_sql.KEY_FREQUENCIES, tables)
    exact_counts = {
        (row["field_name"], row["key_value"]): row["row_count"] for row in frequencies
    }
    actual = {(row["field_name"], row["key_value"]): row for row in result.to_pylist()}
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * total
    } <= actual.keys()
    for key, row in actual.items():
        assert exact_counts[key] >= 0.005 * total and row["total_rows"] == total
        assert abs(row["estimated_rows"] - exact_counts[key]) <= 0.005 * total


@parametrize_jobs("risk_model", "stream_risk_scoring")
def test_risk_models_meet_auc_and_bias_thresholds_on_holdout(
    result, tables, data_dir, name
):
    expected_sql = {
        "risk_model": "SELECT record_id, is_fraud FROM card_transactions "
        "WHERE received_at >= '2026-01-19'",
        "stream_risk_scoring": "SELECT partition_id, record_offset, transaction_id, is_fraud "
        f"FROM ({messages_sql.PARSE_MESSAGES}) WHERE transaction_id IS NOT NULL",
    }
    assert_matches_sql_columns(result, expected_sql[name], tables)
    assert all(0 <= score <= 1 for score in result["model_score"].to_pylist())
    if tables == data_dir:
        labelled = [row for row in result.to_pylist() if row["is_fraud"] is not None]
        bias = sum(row["model_score"] - row["is_fraud"] for row in labelled) / len(
            labelled
        )
        assert area_under_roc(labelled, "model_score") >= 0.8 and abs(bias) <= 0.03


@parametrize_jobs("behaviour_anomaly_model")
def test_top_five_percent_by_anomaly_score_have_higher_fraud_rate(
    result, tables, data_dir
):
    assert_matches_sql_columns(
        result, "SELECT record_id, is_fraud FROM card_transactions", tables
    )
    ranked = sorted(
        result.to_pylist(), key=lambda row: (-row["anomaly_score"], row["record_id"])
    )
    top_n = math.ceil(len(ranked) / 20)
    assert all(math.isfinite(row["anomaly_score"]) for row in ranked)
    assert [row["anomalous"] for row in ranked] == [
        rank < top_n for rank in range(len(ranked))
    ]

    def compute_fraud_rate(rows: list[dict]) -> float:
        labels = [row["is_fraud"] for row in rows if row["is_fraud"] is not None]
        return sum(labels) / len(labels)

    if tables == data_dir:
        assert compute_fraud_rate(ranked[:top_n]) >= 3 * compute_fraud_rate(ranked)
