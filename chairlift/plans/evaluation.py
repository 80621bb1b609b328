"""Threshold and metric jobs over model-free stand-in churn scores.

The stand-in score (100 - age) / 100 needs no fitted model, so the threshold
search, confusion matrix and ranking metrics can be checked exactly against
independent SQL. The same operators score a real model's output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairlift.functions.columns import stand_in_churn_score
from chairlift.operators import intervals, metrics
from chairlift.plans.warehouse import customer_features
from chairlift.session import shared_root

LABEL = metrics.LABEL


def stand_in_scores(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Labelled feature rows with the stand-in churn score, checkpointed once."""
    shared_root(spark)
    features = customer_features(spark, raw_dir)
    return (features.where(F.col(LABEL).isNotNull())
            .select("customer_key", LABEL, stand_in_churn_score("age").alias(metrics.SCORE))
            .checkpoint(eager=True))


def pr_curve(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Precision, recall and F2 of predicting churn at every distinct score."""
    return metrics.pr_curve(stand_in_scores(spark, raw_dir))


def best_threshold(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The churn-score threshold that maximises F2, lowest on ties."""
    return metrics.best_threshold(metrics.pr_curve(stand_in_scores(spark, raw_dir)))


def confusion_matrix(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Actual by predicted counts at the best threshold."""
    scored = stand_in_scores(spark, raw_dir)
    return metrics.confusion_matrix(scored, metrics.best_threshold_value(scored))


def classification_metrics(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Metric bundle at the best threshold, churn positive."""
    scored = stand_in_scores(spark, raw_dir)
    return metrics.classification_metrics(scored, metrics.best_threshold_value(scored))


def classification_metrics_reference(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Metric bundle at the best threshold in the stored model history's polarity."""
    scored = stand_in_scores(spark, raw_dir)
    return metrics.classification_metrics(scored, metrics.best_threshold_value(scored),
                                          polarity="reference")


def roc_auc(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Area under the ROC curve of the churn score for finding churners."""
    return metrics.roc_auc(stand_in_scores(spark, raw_dir))


def average_precision(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Precision weighted by each step's gain in churn recall."""
    return metrics.average_precision(stand_in_scores(spark, raw_dir))


def metric_intervals(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each quality metric at the best threshold with a 95% interval."""
    scored = stand_in_scores(spark, raw_dir)
    return intervals.metric_intervals(scored, metrics.best_threshold_value(scored))
