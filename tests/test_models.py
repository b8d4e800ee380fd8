"""Test the risk and anomaly models for label leakage, reproducibility and persistence."""

import pytest
from pyspark.sql.functions import col, when

from swipewatch.cli import services
from swipewatch.models.anomaly import AnomalyModel, flag_top_anomalies
from swipewatch.models.risk import RiskModel, evaluate_model
from swipewatch.sources.tables import read_archive
from swipewatch.sources.topics import EARLIEST
from swipewatch.streaming.scoring import start_scoring
from tests.building import (
    deliveries,
    message,
    record,
    collect_sorted_rows,
    collect_ordered_values,
)
from tests.streams import InMemorySink

LABEL_LEAKAGE_FIELDS = {
    "is_fraud": True,
    "fraud_reason": "unusual_amount",
    "risk_score": 0.99,
}
MESSAGE_OVERRIDES = [
    {},
    LABEL_LEAKAGE_FIELDS,
    {"amount": 9000.0},
    {"amount": -1e300},
    dict.fromkeys(message()),
]


@pytest.fixture(scope="module")
def history(spark, data_dir):
    return read_archive(spark, data_dir)


@pytest.fixture(scope="module")
def saved_model(history, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("risk") / "model")
    RiskModel.fit(history).save(path)
    return path


def test_risk_scores_are_independent_of_leakage_fields_and_row_order(
    spark, history, saved_model
):
    test_df = deliveries(spark, *MESSAGE_OVERRIDES)
    scores = collect_ordered_values(
        RiskModel.load(saved_model).score(test_df), "model_score"
    )
    assert scores[0] == scores[1] < scores[2] and all(0 < score < 1 for score in scores)

    train_df = history.drop("risk_score", "fraud_reason").repartition(5)
    assert (
        collect_ordered_values(RiskModel.fit(train_df).score(test_df), "model_score")
        == scores
    )


def test_stream_scoring_matches_batch_and_rejects_model_change(
    spark, service, topic, saved_model
):
    sink = InMemorySink()
    for offset, overrides in enumerate(MESSAGE_OVERRIDES[:3:2]):
        topic.add(record(offset, message(**overrides)))
        service.run(start_scoring, topic.stream(), saved_model, output=sink)
    batch_scores_df = RiskModel.load(saved_model).score(
        deliveries(spark, *MESSAGE_OVERRIDES[:3:2])
    )
    expected = collect_sorted_rows(batch_scores_df, "record_id", "model_score")
    assert sink.rows("record_offset", "model_score") == expected
    with pytest.raises(ValueError, match="a new model"):
        service.run(start_scoring, topic.stream(), f"{saved_model}-2", output=sink)


def test_score_command_writes_scores_to_parquet(spark, topic, saved_model, tmp_path):
    topic.add(record(0, message()), record(1, message(transaction_id=None)))
    checkpoint_dir = str(tmp_path / "checkpoints")
    source = services.Subscription(
        topic.path, checkpoint_dir, EARLIEST, until_caught_up=True
    )
    statuses_df = services.score(spark, source, saved_model, str(tmp_path / "scores"))
    assert collect_sorted_rows(statuses_df, "state") == [("finished",)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/scores/*"), "model_score > 0"
    ) == [(True,)]


def test_auc_gives_half_credit_for_tied_scores(spark):
    cases = [(True, 0.75), (True, 0.25), (False, 0.25), (False, 0.0), (None, 1.0)]
    df = deliveries(
        spark, *({"is_fraud": label, "risk_score": score} for label, score in cases)
    )
    metrics = evaluate_model(df.withColumnRenamed("risk_score", "model_score")).first()
    assert (metrics.labelled_rows, metrics.fraud_share, metrics.area_under_roc) == (
        4,
        0.5,
        0.875,
    )


def test_anomaly_model_is_unsupervised_and_can_be_saved_and_loaded(
    spark, history, tmp_path
):
    model = AnomalyModel.fit(history.drop(*LABEL_LEAKAGE_FIELDS))
    model.save(spark, str(tmp_path))
    assert AnomalyModel.load(spark, str(tmp_path)) == model
    scores = collect_ordered_values(
        model.score(deliveries(spark, *MESSAGE_OVERRIDES)), "anomaly_score"
    )
    assert scores[0] == scores[1] < scores[2] and None not in scores


@pytest.mark.usefixtures("tiny_blocks")
def test_ties_at_anomaly_cutoff_are_broken_by_smallest_record_id(spark):
    score = when(col("id") == 200, 2.0).otherwise(1.0).alias("anomaly_score")
    flagged_df = flag_top_anomalies(
        spark.range(201).select(col("id").alias("record_id"), score)
    )
    assert collect_sorted_rows(flagged_df.filter("anomalous"), "record_id") == [
        *zip(range(10)),
        (200,),
    ]
    assert flagged_df.count() == 201
