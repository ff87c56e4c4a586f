"""Train a fraud classifier on point-in-time features and score later transactions."""

import logging
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame

from curbside.functions.columns import named
from curbside.functions.times import wall_clock
from curbside.models.features import (
    LABEL_DELAY_DAYS,
    deduplicate_transactions,
    with_spending,
    with_terminal_labels,
)
from curbside.scratch import materialize

log = logging.getLogger(__name__)

# Model features, with missing values imputed as 0. They target three fraud patterns: a large
# amount, an unusually large amount for the cardholder, and prior fraud at the terminal.
PREDICTORS = {
    "log_amount_over_100": "ln(greatest(tx_amount / 100, 1))",
    "log_ratio_to_usual": "ln(greatest(try_divide(tx_amount, cust_avg_amount_30), 1))",
    "terminal_fraud_rate": "frauds_7 / (labelled_7 + 1)",
}
_IS_LABELLED = "tx_fraud IN (0, 1)"


@dataclass(frozen=True)
class FraudScores:
    """Scored transactions and the ROC AUC on the labelled subset."""

    scores: DataFrame
    area_under_roc: float


def model_inputs(customer_transactions: DataFrame) -> DataFrame:
    """Build `predictors` for each transaction without leaking future data or recent labels."""
    transactions = deduplicate_transactions(customer_transactions)
    enriched = with_terminal_labels(
        with_spending(transactions, {30: 30}), transactions, {7: 7}
    )
    predictors_sql = ", ".join(
        f"coalesce(nanvl({sql}, NULL), 0)" for sql in PREDICTORS.values()
    )
    return enriched.selectExpr(
        "transaction_id",
        "tx_datetime",
        "tx_fraud",
        f"array({predictors_sql}) AS predictors",
    )


def train(inputs: DataFrame) -> LogisticRegressionModel:
    """Fit an L2-regularized logistic regression to the labelled inputs.

    One all-zero example per class is added as a prior, so the model parameters stay finite even
    if the training period contains no fraud.
    """
    examples = inputs.where(_IS_LABELLED).selectExpr(
        "double(tx_fraud) AS label", "predictors"
    )
    prior = inputs.sparkSession.range(0, 2, 1, 1).selectExpr(
        "double(id)", f"array_repeat(0D, {len(PREDICTORS)})"
    )
    return LogisticRegression(regParam=0.01, tol=1e-4).fit(
        _with_feature_vector(examples.union(prior))
    )


def score(model: LogisticRegressionModel, inputs: DataFrame) -> DataFrame:
    """Return each transaction's label and predicted fraud probability (`fraud_score`)."""
    fraud_score = vector_to_array(named("probability"))[1].alias("fraud_score")
    return model.transform(_with_feature_vector(inputs)).select(
        "transaction_id", "tx_fraud", fraud_score
    )


def area_under_roc(scores: DataFrame) -> float:
    """Compute the ROC AUC on labelled transactions."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="fraud_score", labelCol="tx_fraud"
    )
    return evaluator.evaluate(scores.where(_IS_LABELLED))


def train_and_score(
    customer_transactions: DataFrame, score_from: datetime, model_dir: str
) -> FraudScores:
    """Train on labels available by `score_from`, save the model, then reload it for scoring."""
    inputs = materialize(model_inputs(customer_transactions))
    train_cutoff = score_from - timedelta(days=LABEL_DELAY_DAYS)
    train(inputs.where(named("tx_datetime") < wall_clock(train_cutoff))).save(model_dir)
    scoring_inputs = inputs.where(named("tx_datetime") >= wall_clock(score_from))
    scores = score(LogisticRegressionModel.load(model_dir), scoring_inputs)
    result = FraudScores(scores, area_under_roc(scores))
    log.info(
        "Fraud model %s: area under the ROC curve %.4f",
        model_dir,
        result.area_under_roc,
    )
    return result


def _with_feature_vector(inputs: DataFrame) -> DataFrame:
    return inputs.withColumn("features", array_to_vector(named("predictors")))
