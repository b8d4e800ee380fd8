"""Model training and scoring jobs."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from swipewatch import storage
from swipewatch.models.anomaly import AnomalyModel, flag_top_anomalies
from swipewatch.models.risk import RiskModel, evaluate_model
from swipewatch.plans.common import create_catch_up_service, columns, resolve_output_dir
from swipewatch.schema import DOUBLE, POSITION_COLUMNS, build_schema
from swipewatch.sinks.outlets import FolderSink
from swipewatch.sinks.swap import replace_folder, replace_table
from swipewatch.sources.tables import read_archive, get_folder_topic
from swipewatch.streaming.scoring import start_scoring


def risk_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cut: datetime = datetime(2026, 1, 19, tzinfo=UTC),
) -> DataFrame:
    """Train a fraud risk model on records received before `cut` and score those from then on.

    The model, scores and evaluation metrics are written to the output directory.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    archive_df = read_archive(spark, data_dir)
    is_training = col("received_at") < cut
    model = RiskModel.fit(archive_df.filter(is_training))
    replace_folder(spark, f"{base_dir}/model", model.save)
    holdout_scores_df = model.score(archive_df.filter(~is_training)).select(
        "record_id", "is_fraud", "model_score"
    )
    scores_df = replace_table(holdout_scores_df, f"{base_dir}/scores")
    replace_table(evaluate_model(scores_df), f"{base_dir}/quality")
    return scores_df


def stream_risk_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the topic as a stream, using a model trained once on the full archive."""
    base_dir = resolve_output_dir(spark, output_dir)
    model_path = f"{base_dir}/model"
    scores_sink = FolderSink(f"{base_dir}/scores")
    if not storage.exists(spark, model_path):
        replace_folder(
            spark, model_path, RiskModel.fit(read_archive(spark, data_dir)).save
        )
    records_df = get_folder_topic(data_dir).stream(spark)
    create_catch_up_service(spark, base_dir).run(
        start_scoring, records_df, model_path, output=scores_sink
    )
    read_schema = build_schema(
        columns(*POSITION_COLUMNS, "transaction_id", "is_fraud"), model_score=DOUBLE
    )
    return scores_sink.read(spark, read_schema)


def behaviour_anomaly_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    share: float = 0.05,
) -> DataFrame:
    """Train and save an unsupervised spending model, then flag the most anomalous transactions."""
    archive_df = read_archive(spark, data_dir)
    model = AnomalyModel.fit(archive_df)
    replace_folder(
        spark,
        f"{resolve_output_dir(spark, output_dir)}/model",
        partial(model.save, spark),
    )
    scores_df = model.score(archive_df).select("record_id", "is_fraud", "anomaly_score")
    return flag_top_anomalies(scores_df, share)
