"""Registry, decision and sampling jobs.

The registry jobs read the model history table as delivered. Decisions use
the newest registered threshold with the model-free stand-in churn score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chairlift.functions.columns import stand_in_churn_score
from chairlift.operators import registry, scoring
from chairlift.plans.warehouse import customer_features
from chairlift.sources import raw as raw_src


def registry_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    return raw_src.read_raw_dir(spark, raw_dir, raw_src.ML_MODELS)


def registry_latest(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The newest registered model (newest, not best); an empty registry raises."""
    table = registry_table(spark, raw_dir)
    registry.newest_entry(table)
    return registry.newest(table)


def registry_metrics(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Model history with stored holdout metrics unpacked from JSON."""
    return registry.registry_metrics(registry_table(spark, raw_dir))


def churn_decisions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Churn decisions for every feature row at the newest registered threshold."""
    threshold = registry.newest_entry(registry_table(spark, raw_dir))["threshold"]
    scored = customer_features(spark, raw_dir).select(
        "customer_key", stand_in_churn_score("age").alias("churn_score"))
    return scoring.churn_decisions(scored, threshold)


def sample_flag(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The reproducible dashboard sample flag for every feature row."""
    return customer_features(spark, raw_dir).select(
        "customer_key", scoring.sample_flag().alias("streamlit_flag"))
