"""Fraud feature engineering, model training and scoring."""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from curbside.models import features
from curbside.models.fraud import train_and_score
from curbside.operators.frames import create_literal_df
from curbside.sources.catalog import read_source
from curbside.sources.tables import Warehouse


def fraud_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one labelled row per transaction with time, cardholder and terminal features."""
    features_df = features.fraud_feature_table(
        read_source(spark, data_dir, "customer_transactions")
    )
    return Warehouse(spark, output_dir).table("fraud_features").replace(features_df)


def fraud_model_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    score_from: datetime = datetime(2022, 6, 1),
) -> DataFrame:
    """Train a fraud model on earlier labels and score transactions from `score_from` onward.

    The model is saved, and its path and ROC AUC are recorded in `fraud_model_runs`.
    """
    warehouse = Warehouse(spark, output_dir)
    model_dir = warehouse.path(f"fraud_models/{uuid.uuid4().hex}")
    transactions = read_source(spark, data_dir, "customer_transactions")
    result = train_and_score(transactions, score_from, model_dir)
    run_metadata = create_literal_df(
        spark,
        [(model_dir, score_from, result.area_under_roc)],
        "model_dir string, score_from timestamp_ntz, area_under_roc double",
    )
    warehouse.table("fraud_model_runs").append(run_metadata)
    return result.scores
