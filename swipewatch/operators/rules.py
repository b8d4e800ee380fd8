"""The senders' fraud rules, recomputed from the data: amount, velocity and two sampled rules."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    isnotnull,
    lit,
    nullif,
    struct,
    when,
)

from swipewatch.functions import verdicts
from swipewatch.functions.draws import sample_bernoulli, sample_uniform_score
from swipewatch.functions.verdicts import NO_REASON, holds, is_high_amount, rule_reason
from swipewatch.operators.behaviour import find_behaviour_anomalies
from swipewatch.operators.trailing import with_previous_count
from swipewatch.settings import AMOUNT_THRESHOLD, VelocityRule

# The (min, max) risk score for each fraud reason.
RISK_BANDS = {
    NO_REASON: (0.0, 0.30),
    verdicts.UNUSUAL_AMOUNT: (0.85, 0.99),
    verdicts.VELOCITY_FAILED: (0.80, 0.95),
    verdicts.SUSPICIOUS_LOCATION: (0.70, 0.85),
    verdicts.ANOMALY_DETECTED: (0.65, 0.80),
}
# The probability that each sampled rule fires, in evaluation order.
SAMPLED_RULES = {verdicts.SUSPICIOUS_LOCATION: 0.05, verdicts.ANOMALY_DETECTED: 0.05}


def with_velocity(
    deliveries: DataFrame,
    rule: VelocityRule = VelocityRule(),
    keys: Sequence[str] = ("customer_id",),
) -> DataFrame:
    """Add `previous_count` over the rule's lookback window, and the `velocity_failed` flag."""
    with_counts = with_previous_count(deliveries, rule.horizon_ms, keys=keys)
    return with_counts.withColumn(
        "velocity_failed", col("previous_count") >= rule.min_previous
    )


def _risk_struct(reason: str) -> Column:
    low, high = RISK_BANDS[reason]
    return struct(
        lit(reason).alias("reason"),
        lit(low).alias("risk_low"),
        lit(high).alias("risk_high"),
        sample_uniform_score(col("record_id"), f"risk of {reason}", low, high).alias(
            "risk_score"
        ),
    )


def score(
    deliveries: DataFrame,
    threshold: float = AMOUNT_THRESHOLD,
    velocity: VelocityRule = VelocityRule(),
) -> DataFrame:
    """Label each delivery using the amount and velocity rules, with a deterministic risk score.

    If both rules fire, the velocity reason takes precedence and the higher risk score is used.
    """
    velocity_failed = col("velocity_failed")
    risks = [
        _risk_struct(NO_REASON),
        when(is_high_amount(threshold), _risk_struct(verdicts.UNUSUAL_AMOUNT)),
        when(velocity_failed, _risk_struct(verdicts.VELOCITY_FAILED)),
    ]
    max_risk_cols = [
        greatest(*[risk[field] for risk in risks]).alias(field)
        for field in ("risk_low", "risk_high", "risk_score")
    ]
    reason = rule_reason(velocity_failed, threshold)
    return with_velocity(deliveries, velocity).select(
        "record_id",
        (reason != NO_REASON).alias("is_fraud"),
        reason.alias("fraud_reason"),
        *max_risk_cols,
    )


def sample_flags(
    deliveries: DataFrame,
    threshold: float = AMOUNT_THRESHOLD,
    velocity: VelocityRule = VelocityRule(),
) -> DataFrame:
    """Apply the sampled rules to deliveries not flagged by the amount or velocity rule."""
    is_eligible = rule_reason(col("velocity_failed"), threshold) == NO_REASON
    rule_results = [
        when(
            sample_bernoulli(col("record_id"), reason, probability),
            _risk_struct(reason),
        )
        for reason, probability in SAMPLED_RULES.items()
    ]
    sampled_risk = when(is_eligible, coalesce(*rule_results, _risk_struct(NO_REASON)))
    return with_velocity(deliveries, velocity).select(
        "record_id",
        is_eligible.alias("eligible"),
        sampled_risk["reason"].alias("sampled_reason"),
        sampled_risk["risk_score"].alias("risk_score"),
    )


def label_by_all_rules(
    deliveries: DataFrame,
    threshold: float = AMOUNT_THRESHOLD,
    velocity: VelocityRule = VelocityRule(),
) -> DataFrame:
    """Label each delivery using all four rules, replacing sampling with history-based checks.

    The first rule that fires sets the reason, in this order: velocity, amount, location, anomaly.
    """
    threshold_reason = nullif(
        rule_reason(col("velocity_failed"), threshold), lit(NO_REASON)
    )
    history_reason = when(col("is_jump"), verdicts.SUSPICIOUS_LOCATION).when(
        col("is_outsized"), verdicts.ANOMALY_DETECTED
    )
    reason = coalesce(threshold_reason, history_reason, lit(NO_REASON))
    return (
        with_velocity(deliveries, velocity)
        .join(find_behaviour_anomalies(deliveries), "record_id", "left")
        .select(
            "record_id",
            col("is_fraud").alias("sender_fraud"),
            (reason != NO_REASON).alias("is_fraud"),
            reason.alias("fraud_reason"),
        )
    )


def audit_labels(
    deliveries: DataFrame,
    threshold: float = AMOUNT_THRESHOLD,
    velocity: VelocityRule = VelocityRule(),
) -> DataFrame:
    """Cross-tabulate the senders' fraud labels against the recomputed labels.

    Unlabelled rows count towards velocity but are excluded from the result.
    """
    labels_agree = col("sender_fraud") == (col("rule_reason") != NO_REASON)
    return (
        with_velocity(deliveries, velocity)
        .filter(isnotnull("is_fraud"))
        .groupBy(
            col("is_fraud").alias("sender_fraud"),
            col("fraud_reason").alias("sender_reason"),
            rule_reason(col("velocity_failed"), threshold).alias("rule_reason"),
        )
        .agg(
            count("*").alias("row_count"),
            count_distinct("customer_id").alias("customers"),
        )
        .withColumn("verdicts_agree", holds(labels_agree))
    )
