"""Classification metrics for churn scores, with churn as the positive class.

Input is any DataFrame with a renewal label (true/1 renewed, false/0 churned)
and a churn score. Rows are first reduced to one row per distinct score with
its churner and renewer counts; cumulative counts over scores come from the
distributed running totals, so no step needs all scores in one task.

`polarity='reference'` gives the numbers of the older convention found in the
stored model history: a churn flag (1 = churn) compared with the renewal label
(1 = renewed) as if both meant the same class. It exists so that new models
can be compared with stored metrics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chairlift.operators.ordering import running_totals, stack_rows

LABEL = "renewal_in_subsequent_season"
SCORE = "churn_score"
F2_EPSILON = 1e-9  # keeps the threshold search's F2 defined when P + R = 0


def _renewed(label: str):
    return F.col(label).cast("int") == F.lit(1)


def score_groups(scored: DataFrame, label: str = LABEL, score: str = SCORE) -> DataFrame:
    """One row per distinct score: churners and renewers with that score."""
    renewed = _renewed(label)
    return scored.groupBy(F.col(score).alias("threshold")).agg(
        F.count_if(~renewed).alias("churners"), F.count_if(renewed).alias("renewers"))


def class_totals(groups: DataFrame) -> tuple[int, int]:
    row = groups.agg(F.sum("churners"), F.sum("renewers")).first()
    return int(row[0] or 0), int(row[1] or 0)


def cumulative_groups(groups: DataFrame) -> DataFrame:
    """Adds tp and fp: churners and renewers scoring at or above each threshold."""
    return (running_totals(groups, "threshold", ["churners", "renewers"], descending=True)
            .withColumnRenamed("cum_churners", "tp").withColumnRenamed("cum_renewers", "fp"))


def _f2(precision, recall):
    denom = F.lit(4.0) * precision + recall
    return F.when(denom == 0, F.lit(0.0)).otherwise(F.lit(5.0) * precision * recall / denom)


def pr_curve(scored: DataFrame, label: str = LABEL, score: str = SCORE) -> DataFrame:
    """Precision, recall and F2 when predicting churn for scores >= each distinct score."""
    groups = score_groups(scored, label, score)
    churners, _ = class_totals(groups)
    cum = cumulative_groups(groups)
    precision = F.col("tp").cast("double") / (F.col("tp") + F.col("fp")).cast("double")
    recall = (F.col("tp").cast("double") / F.lit(float(churners))) if churners else F.lit(0.0)
    return (cum.select("threshold", "tp", "fp", precision.alias("precision"), recall.alias("recall"))
            .withColumn("f2", _f2(F.col("precision"), F.col("recall"))))


def best_threshold(curve: DataFrame) -> DataFrame:
    """The threshold with the highest F2 (with a 1e-9 guard); lowest threshold on ties."""
    p, r = F.col("precision"), F.col("recall")
    guarded = F.lit(5.0) * p * r / (F.lit(4.0) * p + r + F.lit(F2_EPSILON))
    return (curve.select("threshold", "precision", "recall", guarded.alias("f2"))
            .orderBy(F.desc("f2"), F.asc("threshold")).limit(1))


def best_threshold_value(scored: DataFrame, label: str = LABEL, score: str = SCORE) -> float:
    row = best_threshold(pr_curve(scored, label, score)).first()
    if row is None:
        raise ValueError("no scored rows to choose a threshold from")
    return float(row["threshold"])


def apply_threshold(score: str | Column, threshold: float) -> Column:
    """1 (churn) when the score is at or above the threshold, else 0."""
    s = F.col(score) if isinstance(score, str) else score
    return (s >= F.lit(float(threshold))).cast("int")


def _cells(groups: DataFrame, threshold: float) -> list:
    """Aggregates for the four (actual, predicted) counts; 0 is churn for both."""
    at_or_above = F.col("threshold") >= F.lit(float(threshold))
    return [
        F.sum(F.when(at_or_above, F.col("churners")).otherwise(0)).alias("cm_00"),
        F.sum(F.when(at_or_above, F.lit(0)).otherwise(F.col("churners"))).alias("cm_01"),
        F.sum(F.when(at_or_above, F.col("renewers")).otherwise(0)).alias("cm_10"),
        F.sum(F.when(at_or_above, F.lit(0)).otherwise(F.col("renewers"))).alias("cm_11"),
    ]


def confusion_matrix(scored: DataFrame, threshold: float, label: str = LABEL,
                     score: str = SCORE) -> DataFrame:
    """Four rows (actual, predicted, count); empty cells count 0."""
    groups = score_groups(scored, label, score)
    cells = groups.agg(*_cells(groups, threshold))
    return stack_rows(cells, [{"actual": F.lit(i), "predicted": F.lit(j),
                               "count": F.coalesce(F.col(f"cm_{i}{j}"), F.lit(0)).cast("long")}
                              for i in (0, 1) for j in (0, 1)])


def ranking_metrics(groups: DataFrame, threshold: float | None = None) -> DataFrame:
    """One row: class counts, ROC AUC both ways, average precision (and cells).

    roc_auc: chance a churner outscores a renewer, ties counting one half.
    roc_auc_renewal: the same with renewers as the positive class.
    avg_precision: sum over scores of churners there times precision there,
    divided by all churners. With a threshold, the four confusion cells too.
    All of it is one aggregate over the per-score rows.
    """
    cum = cumulative_groups(groups)
    # Products of counts outgrow a long at a few billion rows.
    c, r = F.col("churners").cast("decimal(19,0)"), F.col("renewers").cast("decimal(19,0)")
    aggs = [
        F.sum("churners").alias("C"), F.sum("renewers").alias("R"),
        # renewers scoring strictly above each churner, and the reverse
        F.sum(c * (F.col("fp") - r)).cast("double").alias("renewers_above_churners"),
        F.sum(r * (F.col("tp") - c)).cast("double").alias("churners_above_renewers"),
        F.sum(c * r).cast("double").alias("tied_pairs"),
        F.sum(c.cast("double") * F.col("tp").cast("double")
              / (F.col("tp") + F.col("fp")).cast("double")).alias("ap_sum"),
    ]
    if threshold is not None:
        aggs += _cells(cum, threshold)
    sums = cum.agg(*aggs)
    pairs = F.col("C").cast("double") * F.col("R").cast("double")
    half_ties = F.lit(0.5) * F.col("tied_pairs")
    churner_wins = pairs - F.col("renewers_above_churners") - F.col("tied_pairs")
    renewer_wins = pairs - F.col("churners_above_renewers") - F.col("tied_pairs")
    defined = (F.col("C") > 0) & (F.col("R") > 0)
    extra = [F.coalesce(F.col(f"cm_{i}{j}"), F.lit(0)).cast("long").alias(f"cm_{i}{j}")
             for i in (0, 1) for j in (0, 1)] if threshold is not None else []
    return sums.select(
        F.coalesce(F.col("C"), F.lit(0)).cast("long").alias("churners"),
        F.coalesce(F.col("R"), F.lit(0)).cast("long").alias("renewers"),
        F.when(defined, (churner_wins + half_ties) / pairs).alias("roc_auc"),
        F.when(defined, (renewer_wins + half_ties) / pairs).alias("roc_auc_renewal"),
        F.when(F.col("C") > 0, F.col("ap_sum") / F.col("C").cast("double")).alias("avg_precision"),
        *extra)


def roc_auc(scored: DataFrame, label: str = LABEL, score: str = SCORE) -> DataFrame:
    return ranking_metrics(score_groups(scored, label, score)).select("churners", "renewers", "roc_auc")


def average_precision(scored: DataFrame, label: str = LABEL, score: str = SCORE) -> DataFrame:
    return ranking_metrics(score_groups(scored, label, score)).select("avg_precision")


def _ratio(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def classification_metrics(scored: DataFrame, threshold: float, label: str = LABEL,
                           score: str = SCORE, polarity: str = "churn") -> DataFrame:
    """The metric bundle at one threshold, as one row.

    polarity 'churn' treats churn as positive throughout. 'reference' compares
    the churn flag (1 = churn) with the renewal label (1 = renewed) directly,
    the stored history's convention; its average precision keeps churn positive.
    """
    both = ranking_metrics(score_groups(scored, label, score), threshold)
    n = F.col("churners") + F.col("renewers")
    if polarity == "churn":
        tp, fn, fp, tn = F.col("cm_00"), F.col("cm_01"), F.col("cm_10"), F.col("cm_11")
        cm = [F.col("cm_00"), F.col("cm_01"), F.col("cm_10"), F.col("cm_11")]
        auc = F.col("roc_auc")
    elif polarity == "reference":
        # pred = 1 - predicted: rows with y = i and pred = j are cm_{i,1-j} above.
        tp, fn, fp, tn = F.col("cm_01"), F.col("cm_00"), F.col("cm_11"), F.col("cm_10")
        cm = [F.col("cm_01"), F.col("cm_00"), F.col("cm_11"), F.col("cm_10")]
        auc = F.col("roc_auc_renewal")
    else:
        raise ValueError(f"unknown polarity {polarity!r}")
    f2 = _ratio(F.lit(5) * tp, F.lit(5) * tp + F.lit(4) * fn + fp)
    return both.select(
        F.lit(float(threshold)).alias("threshold"),
        _ratio(tp + tn, n).alias("accuracy"),
        _ratio(tp, tp + fn).alias("churn_recall"),
        _ratio(tp, tp + fp).alias("churn_precision"),
        auc.alias("roc_auc"),
        F.col("avg_precision"),
        f2.alias("f2_score"),
        cm[0].alias("cm_00"), cm[1].alias("cm_01"), cm[2].alias("cm_10"), cm[3].alias("cm_11"))
