"""Training, tuning, evaluation and scoring jobs.

A deployment folder per raw-data folder (below the shared root) holds the
model registry, the saved models and the predictions table, so that scoring
and evaluation find the model that training registered. A new deployment
registry starts with the delivered model history (``ml_models``).
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairlift.operators import calibration, metrics, model, prep, registry, scoring
from chairlift.operators.quality import KEY, LABEL, numeric_columns
from chairlift.plans.warehouse import customer_features, warehouse_refresh
from chairlift.session import shared_root
from chairlift.sources import raw as raw_src
from chairlift.sources.tables import TableStore, path_exists

log = logging.getLogger(__name__)

MODEL_NAME = "churn_gbt"


@dataclass
class Deployment:
    """Registry, model folder and predictions store for one data set."""
    spark: SparkSession
    root: str

    @classmethod
    def for_data(cls, spark: SparkSession, raw_dir: str) -> "Deployment":
        tag = hashlib.sha1(raw_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
        dep = cls(spark, f"{shared_root(spark)}/chairlift/deployments/{tag}")
        if not path_exists(spark, dep.registry.path) or dep.registry.read().isEmpty():
            dep.registry.import_rows(raw_src.read_raw_dir(spark, raw_dir, raw_src.ML_MODELS))
        return dep

    @property
    def registry(self) -> registry.ModelRegistry:
        return registry.ModelRegistry(self.spark, f"{self.root}/ml_models")

    @property
    def store(self) -> TableStore:
        return TableStore(self.spark, f"{self.root}/tables")

    def model_path(self, model_id: str) -> str:
        return f"{self.root}/models/{model_id}"


def labelled_features(features: DataFrame) -> DataFrame:
    """Rows with a label, checkpointed: every candidate fit reads them."""
    shared_root(features.sparkSession)
    return features.where(F.col(LABEL).isNotNull()).checkpoint(eager=True)


@dataclass
class PreparedSplit:
    train: DataFrame
    holdout: DataFrame
    churn_weight: float | None
    preparation: prep.Preparation


def prepare_split(features: DataFrame, seed: int = model.SEED) -> PreparedSplit:
    """Stratified 80/20 split, churn weight and preparation fitted on training rows."""
    split = prep.stratified_split(labelled_features(features), seed=seed).checkpoint(eager=True)
    train = split.where(F.col("split") == "train").drop("split")
    holdout = split.where(F.col("split") == "test").drop("split")
    weight = prep.class_weights(split).first()["churn_weight"]
    return PreparedSplit(train, holdout, weight, prep.fit_preparation(train))


def train_and_register(spark: SparkSession, features: DataFrame, deployment: Deployment,
                       model_name: str = MODEL_NAME, n_trials: int = model.N_TRIALS,
                       space: dict | None = None,
                       trained_at: dt.datetime | None = None, seed: int = model.SEED) -> DataFrame:
    """Split, tune, threshold, measure, store and register one model.

    The winning candidate was fitted on the training split with the same seed
    a refit would use, so its fitted pipeline is the refit model and is stored
    as is. Returns the appended registry row.
    """
    data = prepare_split(features, seed)
    trials = model.tune(data.train, data.holdout, data.preparation, data.churn_weight,
                        n_trials=n_trials, seed=seed, space=space)
    best = model.best_trial(trials)
    scored = scoring.churn_scores(best.model, data.holdout)
    bundle = model.metric_bundle(scored, best.threshold)
    trained_at = trained_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    model_id = registry.model_id(model_name, trained_at)
    if deployment.registry.contains(model_id):
        raise registry.DuplicateModelIdError(f"model_id {model_id} is already registered")
    path = deployment.model_path(model_id)
    best.model.save(path, spark)
    entry = model.registry_entry(model_name, trained_at, best.threshold, bundle, best.params, path, model_id)
    deployment.registry.append(entry)
    log.info("registered %s with holdout F2 %.4f at threshold %.4f", model_id, bundle["f2_score"], best.threshold)
    return deployment.registry.read().where(F.col("model_id") == model_id)


def train_churn_model(spark: SparkSession, raw_dir: str, n_trials: int = model.N_TRIALS,
                      space: dict | None = None) -> DataFrame:
    """Train, threshold and register a churn model on the feature table."""
    return train_and_register(spark, customer_features(spark, raw_dir), Deployment.for_data(spark, raw_dir),
                              n_trials=n_trials, space=space)


def tune_model(spark: SparkSession, raw_dir: str, n_trials: int = model.N_TRIALS,
               space: dict | None = None) -> DataFrame:
    """Every candidate of the seeded search with its holdout threshold and F2."""
    data = prepare_split(customer_features(spark, raw_dir))
    trials = model.tune(data.train, data.holdout, data.preparation, data.churn_weight,
                        n_trials=n_trials, space=space)
    return model.trials_frame(spark, trials)


def fit_classifier(spark: SparkSession, raw_dir: str, params: model.TreeParams | None = None) -> DataFrame:
    """Fit one weighted, seeded classifier on the training split; report its holdout fit.

    Without parameters the first candidate of the seeded search is used.
    """
    data = prepare_split(customer_features(spark, raw_dir))
    params = params or model.draw_candidates(1)[0]
    fitted = model.fit_candidates(data.train, data.preparation, [params], data.churn_weight)[0]
    threshold, f2 = model.best_thresholds([fitted], data.holdout)[0]
    auc = metrics.roc_auc(scoring.churn_scores(fitted, data.holdout)).first()["roc_auc"]
    n_trees = len(fitted.trees.roots)
    return spark.createDataFrame(
        [(params.max_iter, params.step_size, params.max_depth, params.min_instances,
          params.subsampling_rate, params.feature_fraction, n_trees, data.churn_weight, threshold, f2, auc)],
        "max_iter int, step_size double, max_depth int, min_instances int, subsampling_rate double, "
        "feature_fraction double, n_trees int, churn_weight double, threshold double, f2 double, roc_auc double")


def newest_model(deployment: Deployment):
    """The newest registry entry and its loaded model."""
    entry = registry.newest_entry(deployment.registry.read())
    return entry, model.ChurnModel.load(entry["model_path"], deployment.spark)


def ensure_model(spark: SparkSession, raw_dir: str, deployment: Deployment, **train_args) -> None:
    """Train and register a model unless the newest entry already has a stored model."""
    entry = registry.newest_entry(deployment.registry.read())
    if not path_exists(spark, entry["model_path"]):
        train_and_register(spark, customer_features(spark, raw_dir), deployment, **train_args)


def evaluation_report(model_pipeline, threshold: float, features: DataFrame) -> DataFrame:
    """Quality of a model at its threshold over labelled rows, churn positive."""
    scored = scoring.churn_scores(model_pipeline, features.where(F.col(LABEL).isNotNull()))
    row = metrics.classification_metrics(scored, threshold)
    return row.select(
        F.col("cm_00").alias("tp"), F.col("cm_10").alias("fp"), F.col("cm_01").alias("fn"),
        F.col("cm_11").alias("tn"), F.col("churn_precision").alias("precision"),
        F.col("churn_recall").alias("recall"), F.col("f2_score").alias("f2"), "roc_auc", "avg_precision")


def evaluate_latest_model(spark: SparkSession, raw_dir: str, **train_args) -> DataFrame:
    """Score labelled customers with the newest model and its stored threshold."""
    deployment = Deployment.for_data(spark, raw_dir)
    ensure_model(spark, raw_dir, deployment, **train_args)
    entry, pipeline = newest_model(deployment)
    return evaluation_report(pipeline, entry["threshold"], customer_features(spark, raw_dir))


def score_and_replace(deployment: Deployment, features: DataFrame,
                      scored_at: dt.datetime | None = None) -> DataFrame:
    """Score every feature row with the newest model and replace the predictions."""
    entry, pipeline = newest_model(deployment)
    scored = scoring.churn_scores(pipeline, features)
    scored_at = scored_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = scoring.prediction_rows(scored.select(KEY, "churn_score"), entry["threshold"], scored_at)
    return scoring.replace_predictions(deployment.store, rows)


def score_customers(spark: SparkSession, raw_dir: str, **train_args) -> DataFrame:
    """Score every customer with the newest model and replace the predictions table."""
    deployment = Deployment.for_data(spark, raw_dir)
    ensure_model(spark, raw_dir, deployment, **train_args)
    return score_and_replace(deployment, customer_features(spark, raw_dir))


def calibrated_churn(spark: SparkSession, raw_dir: str, **train_args) -> DataFrame:
    """The newest model's score of every customer, and the churn probability it stands for.

    Probabilities are fitted on the holdout rows of the model's own split, which it
    was not trained on.
    """
    deployment = Deployment.for_data(spark, raw_dir)
    ensure_model(spark, raw_dir, deployment, **train_args)
    _, newest = newest_model(deployment)
    features = materialised_features(spark, raw_dir)
    split = prep.stratified_split(features).withColumn("holdout", F.col("split") == "test").drop("split")
    rows = split.unionByName(features.where(F.col(LABEL).isNull()).withColumn("holdout", F.lit(False)))
    scored = scoring.churn_scores(newest, rows, "predicted_churn").select(KEY, LABEL, "holdout", "predicted_churn").checkpoint()
    return calibration.calibrate(scored, score="predicted_churn")


def refresh_train_score(spark: SparkSession, raw_dir: str, n_trials: int = model.N_TRIALS,
                        space: dict | None = None) -> DataFrame:
    """Rebuild the warehouse, train and register one model, then score everyone.

    Each step starts only after the previous one succeeded; the stored gold
    features feed both training and scoring.
    """
    deployment = Deployment.for_data(spark, raw_dir)
    features = warehouse_refresh(spark, raw_dir)
    train_and_register(spark, features, deployment, n_trials=n_trials, space=space)
    return score_and_replace(deployment, features)


def stratified_split(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Seeded 80/20 split of labelled feature rows that keeps class shares."""
    split = prep.stratified_split(materialised_features(spark, raw_dir))
    return split.select(KEY, prep.class_label(LABEL).alias("label"), "split")


def class_weights(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Renewers / churners in the training split: the churn class weight."""
    return prep.class_weights(prep.stratified_split(materialised_features(spark, raw_dir)))


def materialised_features(spark: SparkSession, raw_dir: str) -> DataFrame:
    """All feature rows, checkpointed: fitting reads them several times."""
    shared_root(spark)
    return customer_features(spark, raw_dir).checkpoint(eager=True)


def impute_median(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Median fill value of each numeric feature, fitted on all feature rows."""
    features = materialised_features(spark, raw_dir)
    return prep.median_fills(features, numeric_columns(features))


def impute_mode(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Most frequent guest_state, fitted on all feature rows."""
    return prep.mode_fill(customer_features(spark, raw_dir))


def one_hot(spark: SparkSession, raw_dir: str) -> DataFrame:
    """guest_state filled with its mode and indexed among the fitted categories."""
    features = materialised_features(spark, raw_dir)
    return prep.one_hot(features, prep.fit_preparation(features))


def feature_matrix(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Labelled rows as (key, label, dense features): imputed numerics, one-hot state."""
    features = materialised_features(spark, raw_dir)
    return prep.feature_matrix(features, prep.fit_preparation(features))
