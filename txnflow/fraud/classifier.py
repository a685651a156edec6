"""Supervised fraud classifier trained on labels from analyst reviews."""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, col, expr, lit

from txnflow.fraud.signals import BEHAVIOUR_SIGNALS, CONTEXT_SIGNALS, SIGNAL_FIELDS
from txnflow.operators.versions import current_transactions, verdicts
from txnflow.session import materialize, materialize_with_metrics, new_scratch_path
from txnflow.sources.files import Folder
from txnflow.sources.tables import read_table

log = logging.getLogger(__name__)

SIGNALS = BEHAVIOUR_SIGNALS | CONTEXT_SIGNALS
REGULARISATION = 0.01

_LABEL = "double(is_fraud) AS label"


@dataclass(frozen=True)
class FraudModel:
    """Logistic regression on the fraud signals, with nulls imputed using the training means."""

    regression: GeneralizedLinearRegressionModel
    means: dict[str, float]

    @classmethod
    def train(
        cls, transactions: DataFrame, reviews: DataFrame, known_at: datetime
    ) -> FraudModel:
        """Fit the model on transactions labelled before `known_at`."""
        labelled, means = materialize_with_metrics(
            transactions.join(verdicts(reviews, known_at), "transactionid"),
            **{
                name: expr(f"coalesce(avg({signal}), 0D)")
                for name, signal in SIGNALS.items()
            },
        )
        examples = labelled.select(_build_feature_vector(means), expr(_LABEL))
        # Laplace smoothing: one mean-valued example per class keeps the fit defined on few labels.
        pseudo_examples = transactions.sparkSession.range(2, numPartitions=1).select(
            array_to_vector(array_repeat(lit(0.0), len(SIGNALS))),
            col("id").cast("double"),
        )
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=REGULARISATION
        )
        return cls(estimator.fit(examples.union(pseudo_examples)), means)

    def save(self, spark: SparkSession, path: str) -> None:
        self.regression.save(f"{path}/regression")
        Folder(spark, path).write_text_once("means.json", json.dumps(self.means))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FraudModel:
        regression = GeneralizedLinearRegressionModel.load(f"{path}/regression")
        return cls(regression, json.loads(Folder(spark, path).read_text("means.json")))

    def score(self, records: DataFrame) -> DataFrame:
        """Add a `fraud_probability` column to a batch or streaming DataFrame."""
        scored = self.regression.transform(
            records.select("*", _build_feature_vector(self.means))
        )
        return scored.drop("features").withColumnRenamed(
            "prediction", "fraud_probability"
        )


def train_on_store(
    store: DataFrame, reviews: DataFrame, known_at: datetime
) -> FraudModel:
    """Train on the current version of every stored transaction labelled before `known_at`."""
    return FraudModel.train(
        current_transactions(store, *SIGNAL_FIELDS), reviews, known_at
    )


def evaluate_ranking(
    scored: DataFrame, reviews: DataFrame, score_col: str
) -> dict[str, float | None]:
    """Return class counts and ROC AUC for reviewed rows. AUC is None if either class is empty."""
    labelled, class_counts = materialize_with_metrics(
        scored.join(verdicts(reviews), "transactionid").selectExpr(score_col, _LABEL),
        frauds=expr("count_if(label = 1)"),
        genuine=expr("count_if(label = 0)"),
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score_col)
    return class_counts | {
        "roc_auc": evaluator.evaluate(labelled) if all(class_counts.values()) else None
    }


def fraud_classifier(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2024, 4, 1, tzinfo=UTC),
) -> DataFrame:
    """Train on transactions and labels before `cutoff`, and score later ones with the saved model.

    Evaluation metrics on the held-out labels are logged and saved alongside the model.
    """
    store = read_table(spark, data_dir, "received_txns")
    reviews = read_table(spark, data_dir, "fraud_reviews")
    transactions = materialize(current_transactions(store, "accountid", *SIGNAL_FIELDS))
    is_before_cutoff = col("transactiondate") < cutoff

    model_path = new_scratch_path(spark, "fraud-model")
    FraudModel.train(transactions.where(is_before_cutoff), reviews, cutoff).save(
        spark, model_path
    )
    scored = FraudModel.load(spark, model_path).score(
        transactions.where(~is_before_cutoff)
    )

    metrics = evaluate_ranking(scored, reviews, "fraud_probability")
    Folder(spark, model_path).write_text_once("quality.json", json.dumps(metrics))
    log.info("model %s on held-out verdicts: %s", model_path, metrics)
    return scored.select("transactionid", "accountid", "fraud_probability")


def _build_feature_vector(means: dict[str, float]) -> Column:
    centred = (
        f"coalesce({signal} - {means[name]!r}D, 0D)" for name, signal in SIGNALS.items()
    )
    return array_to_vector(expr(f"array({', '.join(centred)})")).alias("features")
