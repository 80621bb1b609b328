"""Bootstrap intervals for the quality metrics of churn scores.

A resample draws as many rows as there are, with replacement. Only how often each
score and class is drawn matters, so rows are first counted per score and a
resample is one multinomial draw over these counts. The draw is made in two steps:
first how many rows of each class fall into each range of scores, then, range by
range in parallel, how they spread over the range's scores. Since the first step
already tells how many rows score higher, each range adds its part of every metric
on its own, and nothing but the totals of the ranges passes through the driver.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chairlift.operators import metrics
from chairlift.operators.ordering import stack_rows

RESAMPLES = 2000
RANGES = 256  # of equal width between scores 0 and 1; the outermost take what lies beyond
SEED = 42
TAIL = 0.025
BLOCK = 1 << 20  # scores times resamples that are drawn together
UNIT = 2.0 ** 50  # parts of ranking metrics are added as whole numbers, so that their order does not matter
METRICS = ("accuracy", "churn_recall", "churn_precision", "roc_auc", "avg_precision", "f2_score")
PARTS = "resample int, tp long, fn long, fp long, tn long, auc long, ap long"


def draw_ranges(churners: np.ndarray, renewers: np.ndarray, resamples: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Resampled churners and renewers of each range, one row per resample."""
    cells = np.concatenate([churners, renewers])
    drawn = np.random.default_rng(seed).multinomial(cells.sum(), cells / cells.sum(), size=resamples)
    return drawn[:, :len(churners)], drawn[:, len(churners):]


def range_parts(ranges: list[int], churners: np.ndarray, renewers: np.ndarray, threshold: float, seed: int) -> Callable:
    """A function from one range's score counts to its parts of all resamples' metrics.

    `ranges` go from high scores to low; `churners` and `renewers` are their resampled totals.
    """
    def parts(key: tuple, scores: pd.DataFrame) -> pd.DataFrame:
        at = ranges.index(key[0])
        scores = scores.sort_values("threshold", ascending=False)
        counts = scores["churners"].to_numpy(), scores["renewers"].to_numpy()
        flagged = scores["threshold"].to_numpy() >= threshold
        rng = np.random.default_rng([seed, key[0]])
        shares = [k / max(k.sum(), 1) for k in counts]
        step = max(1, BLOCK // len(scores))
        found = []
        for i in range(0, len(churners), step):
            classes = [n[i:i + step] for n in (churners, renewers)]
            c, r = (rng.multinomial(n[:, at], p) if p.any() else np.zeros((len(n), len(p)), np.int64) for n, p in zip(classes, shares))
            tp, fp = (n[:, :at].sum(axis=1, keepdims=True) + np.cumsum(x, axis=1) for n, x in zip(classes, (c, r)))
            all_churners, all_renewers = (n.sum(axis=1) for n in classes)
            outscored = (c * (all_renewers[:, None] - fp + 0.5 * r)).sum(axis=1) / np.maximum(all_churners, 1) / np.maximum(all_renewers, 1)
            precise = (c * (tp / np.maximum(tp + fp, 1))).sum(axis=1) / np.maximum(all_churners, 1)
            both = (all_churners > 0) & (all_renewers > 0)
            found.append(pd.DataFrame({
                "resample": np.arange(i, i + len(c)), "tp": c[:, flagged].sum(axis=1), "fn": c[:, ~flagged].sum(axis=1),
                "fp": r[:, flagged].sum(axis=1), "tn": r[:, ~flagged].sum(axis=1),
                "auc": np.rint(outscored * UNIT).astype(np.int64), "ap": np.rint(precise * UNIT).astype(np.int64)})[both])
        return pd.concat(found)
    return parts


def resampled_metrics(scored: DataFrame, threshold: float, label: str = metrics.LABEL, score: str = metrics.SCORE,
                      resamples: int = RESAMPLES, seed: int = SEED) -> DataFrame:
    """``resample`` and the six metrics at `threshold`, one row per resample that holds both classes."""
    spark = scored.sparkSession
    place = F.least(F.greatest(F.floor(F.col("threshold") * RANGES), F.lit(0)), F.lit(RANGES - 1)).cast("int")
    groups = metrics.score_groups(scored, label, score).withColumn("range", place)
    totals = groups.groupBy("range").agg(F.sum("churners"), F.sum("renewers")).orderBy(F.desc("range")).collect()
    if not sum(t[1] for t in totals) or not sum(t[2] for t in totals):
        return spark.createDataFrame([], "resample int, " + ", ".join(f"{m} double" for m in METRICS))
    drawn = draw_ranges(np.array([t[1] for t in totals]), np.array([t[2] for t in totals]), resamples, seed)
    parts = groups.groupBy("range").applyInPandas(range_parts([t[0] for t in totals], *drawn, threshold, seed), PARTS)
    sums = parts.groupBy("resample").agg(*[F.sum(c).alias(c) for c in ("tp", "fn", "fp", "tn", "auc", "ap")])
    tp, fn, fp, tn = (F.col(c) for c in ("tp", "fn", "fp", "tn"))
    share = lambda part, whole: F.coalesce(F.try_divide(part.cast("double"), whole.cast("double")), F.lit(0.0))
    return sums.select(
        "resample", share(tp + tn, tp + fn + fp + tn).alias("accuracy"), share(tp, tp + fn).alias("churn_recall"),
        share(tp, tp + fp).alias("churn_precision"), F.least(F.col("auc") / UNIT, F.lit(1.0)).alias("roc_auc"),
        F.least(F.col("ap") / UNIT, F.lit(1.0)).alias("avg_precision"), share(5 * tp, 5 * tp + 4 * fn + fp).alias("f2_score"))


def metric_intervals(scored: DataFrame, threshold: float, label: str = metrics.LABEL, score: str = metrics.SCORE,
                     resamples: int = RESAMPLES, seed: int = SEED) -> DataFrame:
    """``metric, estimate, lower, upper``: each metric at `threshold` with its 95% bootstrap interval.

    The bounds are values that resamples took. They are NULL when the labelled rows
    hold one class only. The same rows and seed give the same bounds.
    """
    bounds = resampled_metrics(scored, threshold, label, score, resamples, seed).unpivot(["resample"], list(METRICS), "metric", "value")
    bounds = bounds.groupBy("metric").agg(*[F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY value)").alias(name)
                                            for name, p in (("lower", TAIL), ("upper", 1 - TAIL))])
    estimates = stack_rows(metrics.classification_metrics(scored, threshold, label, score),
                           [{"metric": F.lit(m), "estimate": F.col(m)} for m in METRICS])
    return estimates.join(F.broadcast(bounds), "metric", "left")
