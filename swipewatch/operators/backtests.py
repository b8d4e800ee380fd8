"""Backtest alternative thresholds, windows and score cutoffs against historical data."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exists,
    inline,
    isnotnull,
    lit,
    size,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from swipewatch.functions.clock import delivery_delay_ms, floor_div
from swipewatch.functions.money import add_up, money_to_double
from swipewatch.functions.verdicts import holds, is_alert, is_high_amount
from swipewatch.operators import windows
from swipewatch.operators.rules import with_velocity
from swipewatch.operators.running import sum_before, with_running
from swipewatch.settings import AMOUNT_THRESHOLD, MINUTE_MS, VelocityRule, WindowRule
from swipewatch.storage import materialize

CANDIDATE_WINDOWS = (
    WindowRule(),
    WindowRule(length_ms=10 * MINUTE_MS, slide_ms=2 * MINUTE_MS),
)


def _aggregate_to_rows(df: DataFrame, metrics: Sequence[Column]) -> DataFrame:
    """Evaluate several structs of aggregates in one pass, and return each as a row."""
    return df.agg(array(*metrics).alias("figures")).select(inline("figures"))


def compare_thresholds(
    transactions: DataFrame, thresholds: Sequence[int] = (1000, 2000, 5000, 10000)
) -> DataFrame:
    """Compute alert volume per amount threshold, with precision and recall against `is_fraud`."""
    is_fraud = col("is_fraud")

    def build_metrics(threshold: int) -> Column:
        is_high = is_high_amount(threshold)
        tp = count_if(is_high & is_fraud)
        fp = count_if(is_high & ~is_fraud)
        return struct(
            lit(threshold).alias("threshold"),
            count_if(is_high).alias("over_threshold"),
            count_if(is_alert(threshold)).alias("alerts"),
            tp.alias("true_positives"),
            fp.alias("false_positives"),
            try_divide(tp, tp + fp).alias("rule_precision"),
            try_divide(tp, count_if(is_fraud)).alias("rule_recall"),
        )

    return _aggregate_to_rows(
        transactions, [build_metrics(threshold) for threshold in thresholds]
    )


def compare_allowances(
    deliveries: DataFrame,
    minutes: Sequence[int] = (1, 5, 10, 30, 60, 1440),
    threshold: float = AMOUNT_THRESHOLD,
) -> DataFrame:
    """Count the deliveries and alerts that each allowed lateness setting would have dropped."""
    delay = col("delay")

    def build_metrics(allowed_minutes: int) -> Column:
        is_late = delay >= allowed_minutes * MINUTE_MS
        return struct(
            lit(allowed_minutes).alias("allowed_minutes"),
            count_if((delay >= 0) & ~is_late).alias("on_time"),
            count_if(is_late).alias("late"),
            count_if(is_late & is_alert(threshold)).alias("late_alerts"),
            try_divide(count_if(is_late), count_if(delay >= 0)).alias("late_share"),
        )

    delays_df = deliveries.withColumn("delay", delivery_delay_ms())
    return _aggregate_to_rows(
        delays_df, [build_metrics(allowed_minutes) for allowed_minutes in minutes]
    )


def _evaluate_window_settings(
    transactions: DataFrame,
    settings: Sequence[tuple[str, WindowRule]],
    thresholds: Sequence[int],
) -> DataFrame:
    """Return one row per setting (key field and window rule) and threshold, from a single scan.

    All rules must have the same number of panes. Measuring time in slide intervals then makes their
    windows identical, so each row is replicated once per setting into one shared aggregation.
    """
    _, first_rule = settings[0]
    normalized_rule = WindowRule(
        first_rule.panes, 1, min(thresholds), first_rule.min_count
    )
    setting_structs = [
        struct(
            lit(index).alias("setting"),
            col(key).alias("key"),
            floor_div(col("timestamp"), rule.slide_ms).alias("timestamp"),
        )
        for index, (key, rule) in enumerate(settings)
    ]
    keys = ["setting", "key"]
    fraud_count = count_if("is_fraud").alias("frauds")
    exploded_df = transactions.select(
        "amount", "is_fraud", inline(array(*setting_structs))
    )
    panes_df = windows.flagged_panes(
        exploded_df, normalized_rule, keys, extra=[fraud_count]
    )

    def get_flagged_windows(threshold: int) -> Column:
        return windows.filter_flagged_windows(
            "windows", replace(normalized_rule, amount_threshold=threshold)
        )

    def build_key_metrics(threshold: int) -> Column:
        is_flagged = size(get_flagged_windows(threshold)) > 0
        return struct(
            F.sum(windows.count_new_windows(get_flagged_windows(threshold))).alias(
                "windows"
            ),
            F.sum(when(is_flagged, col("rows"))).alias("rows"),
            F.sum(when(is_flagged, col("frauds"))).alias("frauds"),
        )

    def build_summary(index: int, threshold: int) -> Column:
        key, rule = settings[index]
        metrics = when(
            col("setting") == index, col("outcomes")[thresholds.index(threshold)]
        )
        return struct(
            lit(key).alias("key_field"),
            lit(rule.length_ms // MINUTE_MS).alias("window_minutes"),
            lit(threshold).alias("threshold"),
            zeroifnull(F.sum(metrics["windows"])).alias("flagged_windows"),
            count(metrics["rows"]).alias("flagged_keys"),
            zeroifnull(F.sum(metrics["rows"])).alias("flagged_rows"),
            zeroifnull(F.sum(metrics["frauds"])).alias("flagged_frauds"),
        )

    per_key_df = panes_df.groupBy(*keys).agg(
        array(*map(build_key_metrics, thresholds)).alias("outcomes")
    )
    combinations = product(range(len(settings)), thresholds)
    return _aggregate_to_rows(
        per_key_df, [build_summary(*params) for params in combinations]
    )


def compare_window_settings(
    transactions: DataFrame,
    keys: Sequence[str] = ("card_last_4", "customer_id"),
    window_rules: Sequence[WindowRule] = CANDIDATE_WINDOWS,
    thresholds: Sequence[int] = (5000, 10000),
) -> DataFrame:
    """Count the windows, keys, rows and known frauds flagged by each combination of settings."""
    groups = defaultdict(list)
    for key, rule in product(keys, window_rules):
        groups[rule.panes, rule.min_count].append((key, rule))
    results = [
        _evaluate_window_settings(transactions, group, thresholds)
        for group in groups.values()
    ]
    return reduce(DataFrame.unionByName, results)


def summarize_rule_combinations(
    deliveries: DataFrame,
    threshold: float = AMOUNT_THRESHOLD,
    velocity: VelocityRule = VelocityRule(),
    window: WindowRule = WindowRule(),
) -> DataFrame:
    """Return the row count and total amount for each observed combination of the five rules.

    The panes are split by the three row-level rules, so rows are never joined back to windows.
    """
    row_rules = {
        "by_sender": holds(col("is_fraud")),
        "by_amount": holds(is_high_amount(threshold)),
        "by_velocity": col("velocity_failed"),
    }
    flags_df = with_velocity(deliveries, velocity).withColumns(row_rules)
    exceeds_amount = exists(
        "windows", lambda w: windows.amount_exceeded(w["total"], window)
    )
    exceeds_count = exists(
        "windows", lambda w: windows.velocity_exceeded(w["rows"], window)
    )
    panes_df = windows.aggregate_panes(flags_df, window, split_by=list(row_rules))
    return (
        windows.with_windows(panes_df, window)
        .groupBy(
            *row_rules,
            holds(exceeds_amount).alias("by_window_amount"),
            holds(exceeds_count).alias("by_window_count"),
        )
        .agg(
            F.sum("rows").alias("row_count"),
            money_to_double(add_up(col("total"))).alias("total_amount"),
        )
    )


def _cumulative_label_counts(df: DataFrame, score_col: str) -> DataFrame:
    """Count fraud and non-fraud (`others`) rows at each distinct score, above it and overall."""
    valid_df = df.filter(isnotnull("is_fraud") & col(score_col).between(0, 1))
    counts_df = materialize(
        valid_df.groupBy(col(score_col).alias("cutoff")).agg(
            count_if("is_fraud").alias("frauds"),
            count_if(~col("is_fraud")).alias("others"),
        )
    )
    total_positives, total_negatives = counts_df.agg(
        F.sum("frauds"), F.sum("others")
    ).first()
    cumulative_df = with_running(
        counts_df.withColumn("descending", -col("cutoff")),
        keys=[],
        order=["descending"],
        frauds_above=sum_before(col("frauds")),
        others_above=sum_before(col("others")),
    )
    return cumulative_df.withColumns(
        {
            "all_frauds": lit(total_positives or 0),
            "all_others": lit(total_negatives or 0),
        }
    )


def roc_curve(transactions: DataFrame, score_col: str = "risk_score") -> DataFrame:
    """Compute the ROC curve and precision, using each distinct score as an inclusive cutoff."""
    tp = col("frauds_above") + col("frauds")
    fp = col("others_above") + col("others")
    return _cumulative_label_counts(transactions, score_col).select(
        "cutoff",
        tp.alias("true_positives"),
        fp.alias("false_positives"),
        try_divide(tp, "all_frauds").alias("true_positive_rate"),
        try_divide(fp, "all_others").alias("false_positive_rate"),
        (tp / (tp + fp)).alias("cutoff_precision"),
    )


def area_under_roc(
    transactions: DataFrame, score_col: str = "risk_score"
) -> float | None:
    """Return the ROC AUC, counting ties as half, or None if either class is missing."""
    fraud_share_above = try_divide(
        col("frauds_above") + col("frauds") / 2, "all_frauds"
    )
    auc = F.sum(fraud_share_above * try_divide("others", "all_others"))
    return _cumulative_label_counts(transactions, score_col).agg(auc).first()[0]
