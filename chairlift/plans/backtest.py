"""How well churn models would have predicted each season, and what drives the newest one."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairlift.functions.columns import timestamp_ntz_literal
from chairlift.operators import explain, model, registry
from chairlift.operators.quality import LABEL, numeric_columns
from chairlift.plans import training
from chairlift.plans.seasons import END_MONTH, season_features
from chairlift.plans.warehouse import customer_features
from chairlift.session import new_work_dir
from chairlift.sources import raw as raw_src

LEAST_OF_A_CLASS = 2  # training rows
REPORT = ("season int, train_rows long, test_rows long, churners long, threshold double, tp long, fp long, fn long, tn long, "
          "precision double, recall double, f2 double, roc_auc double, avg_precision double")


def backtest_season(rows: DataFrame, season: int, params: model.TreeParams) -> tuple | None:
    """A model of what was known when `season` ended, tested on that season; None without two rows of each class."""
    known = rows.where((F.col("season") < season) & (F.col("outcome_at") < timestamp_ntz_literal(dt.datetime(season + 1, END_MONTH, 1))))
    sizes = {r[0]: r[1] for r in known.groupBy(LABEL).count().collect()}
    if min(sizes.get(True, 0), sizes.get(False, 0)) < LEAST_OF_A_CLASS:
        return None
    data = training.prepare_split(known.drop("season", "outcome_at"))
    fitted = model.fit_candidates(data.train, data.preparation, [params], data.churn_weight)[0]
    threshold, _ = model.best_thresholds([fitted], data.holdout)[0]
    found = training.evaluation_report(fitted, threshold, rows.where(F.col("season") == season)).first()
    return (season, sum(sizes.values()), found.tp + found.fp + found.fn + found.tn, found.tp + found.fn, threshold, *found)


def season_backtest(spark: SparkSession, raw_dir: str, params: model.TreeParams | None = None) -> DataFrame:
    """One row per season: a model trained on earlier seasons' outcomes predicts its renewals.

    Each model has the parameters of the newest registered one, unless others are
    given. Preparation, fit and threshold see only outcomes known when the
    season ended. The seasons' jobs run side by side.
    """
    if params is None:
        history = raw_src.read_raw_dir(spark, raw_dir, raw_src.ML_MODELS)
        params = model.stored_params(registry.newest(history, "hyperparameters").first()["hyperparameters"])
    folder = new_work_dir(spark, "season-features")
    season_features(spark, raw_dir).where(F.col(LABEL).isNotNull()).write.parquet(folder)
    rows = spark.read.parquet(folder)
    seasons = sorted(r[0] for r in rows.select("season").distinct().collect())
    with ThreadPoolExecutor(max(1, len(seasons))) as pool:
        found = list(pool.map(lambda season: backtest_season(rows, season, params), seasons))
    return spark.createDataFrame([row for row in found if row], REPORT)


def churn_drivers(spark: SparkSession, raw_dir: str, **train_args) -> DataFrame:
    """How much each feature moves the newest model's predictions over all customers."""
    deployment = training.Deployment.for_data(spark, raw_dir)
    training.ensure_model(spark, raw_dir, deployment, **train_args)
    _, newest = training.newest_model(deployment)
    features = customer_features(spark, raw_dir)
    return explain.churn_drivers(newest, features, [*numeric_columns(features), "guest_state"])
