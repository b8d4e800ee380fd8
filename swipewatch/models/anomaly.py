"""Unsupervised anomaly detection for spending.

A transaction's score is the sum of the surprisals of a few bucketed features, as in the
histogram-based outlier score (HBOS) of Goldstein and Dengel (2012).
"""

import json
import math
from collections import defaultdict
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    from_json,
    lit,
    percentile_approx,
    try_element_at,
)

from swipewatch import storage
from swipewatch.models.features import FEATURES, MISSING, feature_columns
from swipewatch.operators.running import with_position

_SPENDING_FEATURES = ("amount_level", "amount_to_average_level", "activity_level")
_UNSEEN = "unseen"
_MODEL_FILE = "surprises.json"
_QUANTILE_ERROR = 0.001


def _compute_surprisals(counts: dict[str, int]) -> dict[str, float]:
    """Return the negative log frequency of each level. Missing values get the mean surprisal."""
    observed = {
        level: count for level, count in sorted(counts.items()) if level != MISSING
    }
    total = sum(observed.values())
    surprisals = {
        level: math.log((total + 1) / (count + 1)) for level, count in observed.items()
    }
    mean = math.fsum(
        surprisals[level] * count / total for level, count in observed.items()
    )
    return {**surprisals, MISSING: mean, _UNSEEN: math.log(total + 1)}


@dataclass(frozen=True)
class AnomalyModel:
    """Histogram-based anomaly model that stores the surprisal of each feature level."""

    surprises: dict[str, dict[str, float]]

    @classmethod
    def fit(cls, transactions: DataFrame) -> "AnomalyModel":
        """Fit on all rows in one pass. Only a few dozen counts are collected to the driver."""
        histograms = (
            transactions.selectExpr(*feature_columns(_SPENDING_FEATURES))
            .unpivot([], list(_SPENDING_FEATURES), "feature", "level")
            .groupBy("feature", "level")
            .count()
        )
        counts: dict[str, dict[str, int]] = defaultdict(dict)
        for feature, level, count in histograms.collect():
            counts[feature][level] = count
        return cls(
            {
                feature: _compute_surprisals(counts[feature])
                for feature in _SPENDING_FEATURES
            }
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "AnomalyModel":
        return cls(json.loads(storage.read_marker(spark, path, _MODEL_FILE)))

    def save(self, spark: SparkSession, path: str) -> None:
        storage.write_marker(
            spark, path, _MODEL_FILE, json.dumps(self.surprises, indent=2)
        )

    def score(self, transactions: DataFrame) -> DataFrame:
        """Add a finite `anomaly_score` to a batch or streaming DataFrame; higher is more unusual."""

        def lookup_surprisal(feature: str) -> Column:
            by_level = self.surprises[feature]
            lookup = from_json(lit(json.dumps(by_level)), "map<string,double>")
            surprisal = try_element_at(lookup, expr(FEATURES[feature]))
            return coalesce(surprisal, lit(by_level[_UNSEEN]))

        return transactions.withColumn(
            "anomaly_score", reduce(add, map(lookup_surprisal, self.surprises))
        )


def flag_top_anomalies(scored_df: DataFrame, fraction: float = 0.05) -> DataFrame:
    """Flag exactly the top `fraction` of rows by score as `anomalous`, breaking ties by `record_id`.

    An approximate quantile gives a guaranteed lower bound on the cutoff score. Only rows at or
    above that bound are ranked; the rest are never shuffled.
    """
    scored_df = storage.materialize(scored_df)
    score = col("anomaly_score")
    lower_quantile = max(0.0, 1 - fraction - 5 * _QUANTILE_ERROR)
    estimate = percentile_approx(score, lower_quantile, round(1 / _QUANTILE_ERROR))
    row_count, lower_bound = scored_df.agg(F.count("*"), estimate).first()

    candidates = scored_df.filter(score >= lower_bound).withColumn(
        "_descending", -score
    )
    ranked_df = with_position(candidates, [], ["_descending", "record_id"], "_rank")
    is_top = col("_rank") <= math.ceil(row_count * Fraction(str(fraction)))
    inliers = scored_df.filter(score < lower_bound).withColumn("anomalous", lit(False))
    return inliers.unionByName(
        ranked_df.select(*scored_df.columns, is_top.alias("anomalous"))
    )
