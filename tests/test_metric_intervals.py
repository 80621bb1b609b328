import numpy as np
import pytest

from chairlift.operators import intervals, metrics
from chairlift.plans import evaluation

ROWS = "renewal_in_subsequent_season boolean, churn_score double"


def plain(churned: np.ndarray, score: np.ndarray, threshold: float) -> dict[str, float]:
    """The six metrics by their definitions, comparing every churner with every renewer."""
    flagged = score >= threshold
    tp, fp, fn = (churned & flagged).sum(), (~churned & flagged).sum(), (churned & ~flagged).sum()
    ahead = score[churned][:, None] - score[~churned]
    precision = [churned[score >= s].mean() for s in score[churned]]
    return {"accuracy": (churned == flagged).mean(), "churn_recall": tp / (tp + fn), "churn_precision": tp / max(tp + fp, 1),
            "roc_auc": ((ahead > 0) + 0.5 * (ahead == 0)).mean(), "avg_precision": np.mean(precision), "f2_score": 5 * tp / (5 * tp + 4 * fn + fp)}


@pytest.fixture(scope="module")
def scored():
    rng = np.random.default_rng(5)
    churned = rng.random(60) < 0.4
    # Some scores are tied, some lie outside 0 to 1.
    return churned, np.round(rng.normal(0.4 + 0.3 * churned, 0.3), 2)


def test_bounds_hold_among_plain_resamples(spark, scored):
    churned, score = scored
    rows = spark.createDataFrame([(not c, float(s)) for c, s in zip(churned, score)], ROWS)
    found = {r.metric: r for r in intervals.metric_intervals(rows, 0.5).collect()}
    exact = plain(churned, score, 0.5)
    rng = np.random.default_rng(6)
    draws = []
    while len(draws) < 4000:
        at = rng.integers(0, len(score), len(score))
        if 0 < churned[at].sum() < len(score):
            draws.append(plain(churned[at], score[at], 0.5))
    assert sorted(found) == sorted(exact)
    for name, r in found.items():
        values = np.array([d[name] for d in draws])
        assert r.estimate == pytest.approx(exact[name])
        assert 0 <= r.lower <= r.upper <= 1
        near = 1e-9
        assert (values < r.lower - near).mean() <= 0.04 and (values <= r.lower + near).mean() >= 0.01, name
        assert (values > r.upper + near).mean() <= 0.04 and (values >= r.upper - near).mean() >= 0.01, name


def test_same_rows_give_the_same_bounds(spark, small_dir):
    first, again = (sorted(evaluation.metric_intervals(spark, small_dir).collect()) for _ in range(2))
    assert first == again and len(first) == 6


def test_one_class_has_no_bounds(spark):
    rows = spark.createDataFrame([(True, 0.5), (True, 0.2)], ROWS)
    found = intervals.metric_intervals(rows, 0.3).collect()
    assert len(found) == 6 and all(r.lower is None and r.upper is None for r in found)
    assert {r.metric: r.estimate for r in found}["accuracy"] == metrics.classification_metrics(rows, 0.3).first().accuracy
