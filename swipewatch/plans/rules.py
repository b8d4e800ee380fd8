"""Jobs that apply the detection rules to the archive and backtest alternative settings."""

from pyspark.sql import DataFrame, SparkSession

from swipewatch.operators import backtests, rules
from swipewatch.operators.detection import DETECTION_COLUMNS, compare_with_strict
from swipewatch.settings import AMOUNT_THRESHOLD, VelocityRule, WindowRule
from swipewatch.sources.tables import read_archive


def detect_archive(
    spark: SparkSession, data_dir: str, threshold: float = AMOUNT_THRESHOLD
) -> DataFrame:
    """Run the live detection logic in batch, with and without the V2 defaults applied."""
    return compare_with_strict(read_archive(spark, data_dir), threshold).select(
        "record_id",
        "transaction_id",
        "high_amount",
        *DETECTION_COLUMNS,
        "strict_detected",
        "strict_reason",
    )


def rule_scoring(
    spark: SparkSession,
    data_dir: str,
    threshold: float = AMOUNT_THRESHOLD,
    velocity: VelocityRule = VelocityRule(),
) -> DataFrame:
    """Label and score every transaction using the amount and velocity rules."""
    return rules.score(read_archive(spark, data_dir), threshold, velocity)


def sampled_rule_flags(
    spark: SparkSession,
    data_dir: str,
    threshold: float = AMOUNT_THRESHOLD,
    velocity: VelocityRule = VelocityRule(),
) -> DataFrame:
    """Deterministically flag 5% of non-fraud rows for location and 5% of the rest as anomalies."""
    return rules.sample_flags(read_archive(spark, data_dir), threshold, velocity)


def four_rule_labels(
    spark: SparkSession,
    data_dir: str,
    threshold: float = AMOUNT_THRESHOLD,
    velocity: VelocityRule = VelocityRule(),
) -> DataFrame:
    """Label every transaction, including V1, using all four rules without random sampling."""
    return rules.label_by_all_rules(read_archive(spark, data_dir), threshold, velocity)


def sender_label_audit(
    spark: SparkSession,
    data_dir: str,
    threshold: float = AMOUNT_THRESHOLD,
    velocity: VelocityRule = VelocityRule(),
) -> DataFrame:
    """Compare sender labels, which the live job trusts, with labels recomputed from the rules."""
    return rules.audit_labels(read_archive(spark, data_dir), threshold, velocity)


def rule_overlap(
    spark: SparkSession,
    data_dir: str,
    threshold: float = AMOUNT_THRESHOLD,
    velocity: VelocityRule = VelocityRule(),
    window: WindowRule = WindowRule(),
) -> DataFrame:
    """Aggregate transactions by which combination of the five rules they trigger."""
    return backtests.summarize_rule_combinations(
        read_archive(spark, data_dir), threshold, velocity, window
    )


def threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare candidate amount thresholds by alert volume, precision and recall."""
    return backtests.compare_thresholds(read_archive(spark, data_dir))


def window_setting_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare flag counts across window lengths and thresholds, keyed by card and by customer."""
    return backtests.compare_window_settings(read_archive(spark, data_dir))


def risk_score_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC curve of the sender-provided risk score."""
    return backtests.roc_curve(read_archive(spark, data_dir))
