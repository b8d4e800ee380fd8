"""Logistic regression model of fraud probability, trained on historical labels."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, lit

from swipewatch.models.features import FEATURES, MISSING, feature_columns
from swipewatch.operators.backtests import area_under_roc
from swipewatch.storage import Scratch

_HASH_SLOTS = 1 << 12
_MAX_ITERATIONS = 30


def _count_by_label_and_features(labelled_df: DataFrame) -> DataFrame:
    """Count rows per label and feature combination, which is sufficient to fit the model.

    A pseudocount of 0.5 per label is added as a prior, which keeps the fit well defined when the
    training data has only one class or is empty.
    """
    observed = labelled_df.groupBy(
        *FEATURES, col("is_fraud").cast("double").alias("label")
    ).agg(count("*").cast("double").alias("weight"))
    prior = labelled_df.sparkSession.range(2).select(
        *[lit(MISSING).alias(name) for name in FEATURES],
        col("id").cast("double").alias("label"),
        lit(0.5).alias("weight"),
    )
    return observed.unionByName(prior)


@dataclass(frozen=True)
class RiskModel:
    """Feature preparation and logistic regression in a single Spark ML pipeline."""

    pipeline: PipelineModel

    @classmethod
    def fit(cls, transactions: DataFrame, regularization: float = 0.002) -> "RiskModel":
        """Fit the model in one pass over the labelled rows."""
        featurizer = SQLTransformer(
            statement=f"SELECT *, {', '.join(feature_columns())} FROM __THIS__"
        )
        encoder = FeatureHasher(
            inputCols=list(FEATURES), outputCol="features", numFeatures=_HASH_SLOTS
        )
        regression = LogisticRegression(
            weightCol="weight",
            regParam=regularization,
            maxIter=_MAX_ITERATIONS,
            family="binomial",
        )
        labelled_df = featurizer.transform(transactions.filter(isnotnull("is_fraud")))
        with Scratch() as scratch:
            # Feature cardinality limits the counts to a few hundred thousand rows. Summing them in
            # a fixed order makes the coefficients bit-for-bit reproducible across runs.
            counts = scratch.store(_count_by_label_and_features(labelled_df)).coalesce(
                1
            )
            sorted_counts = counts.sortWithinPartitions(*counts.columns)
            model = regression.fit(encoder.transform(sorted_counts))
        return cls(PipelineModel([featurizer, encoder, model]))

    @classmethod
    def load(cls, path: str) -> "RiskModel":
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        self.pipeline.save(path)

    def score(self, transactions: DataFrame) -> DataFrame:
        """Add a non-null `model_score` between 0 and 1 to a batch or streaming DataFrame."""
        probability = vector_to_array(col("probability"))[1].alias("model_score")
        return self.pipeline.transform(transactions).select(
            *transactions.columns, probability
        )


def evaluate_model(scored_df: DataFrame) -> DataFrame:
    """Return one row of ranking and calibration metrics for `model_score` on the labelled rows."""
    label = col("is_fraud").cast("double")
    score = col("model_score")
    return scored_df.filter(label.isNotNull()).agg(
        count("*").alias("labelled_rows"),
        avg(label).alias("fraud_share"),
        avg(score).alias("mean_score"),
        avg(F.pow(score - label, 2)).alias("brier_score"),
        lit(area_under_roc(scored_df, "model_score"))
        .cast("double")
        .alias("area_under_roc"),
    )
