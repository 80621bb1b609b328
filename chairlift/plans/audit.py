"""Audit jobs over the gold feature table.

Each job builds the feature table from the raw tables and reports on it.
Jobs that read the table more than once checkpoint it first (to the shared
checkpoint folder), so the joins and windows behind it run once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chairlift.operators import quality
from chairlift.plans.warehouse import customer_features, silver_from_raw
from chairlift.session import shared_root


def materialised_features(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The feature table, computed once and checkpointed for repeated reads."""
    shared_root(spark)
    return customer_features(spark, raw_dir).checkpoint(eager=True)


def preview(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The first 100 feature rows by customer key."""
    return quality.preview(customer_features(spark, raw_dir))


def null_profile(spark: SparkSession, raw_dir: str, strict: bool = False) -> DataFrame:
    """Share of NULLs per feature column; flags above 5% and a label above 10%."""
    return quality.null_profile(customer_features(spark, raw_dir), strict=strict)


def target_distribution(spark: SparkSession, raw_dir: str, strict: bool = False) -> DataFrame:
    """Class counts and shares of the renewal label, NULL its own class."""
    return quality.target_distribution(materialised_features(spark, raw_dir), strict=strict)


def join_coverage(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Feature rows, rows without demographics and rows without purchases."""
    return quality.join_coverage(customer_features(spark, raw_dir))


def category_health(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Frequency of each guest_state value with rare values flagged."""
    return quality.category_health(materialised_features(spark, raw_dir))


def churn_by_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Churn by home state, resort and product, and whether one of them gives the label away."""
    silver = silver_from_raw(spark, raw_dir)
    return quality.churn_by_category(materialised_features(spark, raw_dir), silver.visits, silver.resorts, silver.transactions)


def top_categories(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The ten most frequent guest_state values."""
    return quality.top_categories(materialised_features(spark, raw_dir))


def quartiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Exact first and third quartiles of each numeric feature."""
    return quality.quartiles(materialised_features(spark, raw_dir))


def quartiles_approx(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate quartiles of each numeric feature (rank error at most n/10000)."""
    return quality.quartiles_approx(customer_features(spark, raw_dir))


def numeric_feature_stats(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Label correlation, IQR outlier share (exact quartiles) and zero share."""
    features = materialised_features(spark, raw_dir)
    return quality.numeric_feature_stats(features, quality.quartiles(features))


def numeric_feature_stats_approx(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The same table with fences from approximate quartiles."""
    features = materialised_features(spark, raw_dir)
    return quality.numeric_feature_stats(features, quality.quartiles_approx(features))


def leakage_check(spark: SparkSession, raw_dir: str, strict: bool = False) -> DataFrame:
    """Numeric features whose absolute label correlation exceeds 0.9."""
    return quality.leakage_check(quality.label_correlations(customer_features(spark, raw_dir)), strict=strict)


def data_audit(spark: SparkSession, raw_dir: str, strict: bool = False) -> DataFrame:
    """Schema, key, label, balance, category and leakage gates in one report."""
    return quality.data_audit(materialised_features(spark, raw_dir), strict=strict)
