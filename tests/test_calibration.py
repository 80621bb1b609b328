import numpy as np
import pytest
from chairlift.plans import training
from chairlift.plans.warehouse import customer_features


def pooled(values: list[float], sizes: list[int]) -> list[float]:
    """The closest values that never fall: neighbours that do are replaced by their mean."""
    pools = []
    for v, n in zip(values, sizes):
        pools.append([v, n, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            b, a = pools.pop(), pools.pop()
            pools.append([(a[0] * a[1] + b[0] * b[1]) / (a[1] + b[1]), a[1] + b[1], a[2] + b[2]])
    return [v for v, _, k in pools for _ in range(k)]


def test_newest_model_is_calibrated_on_its_holdout_rows(spark, small_dir):
    rows = training.calibrated_churn(spark, small_dir, n_trials=1).collect()
    assert len(rows) == customer_features(spark, small_dir).count()
    held = [r for r in rows if r.holdout]
    labelled = sum(r.renewal_in_subsequent_season is not None for r in rows)
    assert labelled * 0.2 <= len(held) <= labelled * 0.2 + 2
    churned = np.array([not r.renewal_in_subsequent_season for r in held], float)
    assert np.mean([r.calibrated_churn for r in held]) == pytest.approx(churned.mean())
    ordered = sorted((r.predicted_churn, r.calibrated_churn) for r in rows)
    assert all(0 <= a[1] <= b[1] + 1e-12 and b[1] <= 1 for a, b in zip(ordered, ordered[1:]))
