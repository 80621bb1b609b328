import datetime as dt

import numpy as np
import pandas as pd
import pytest

from chairlift.operators import registry
from chairlift.plans import reference_sql, training
from chairlift.plans.warehouse import customer_features

# A small search for exercising the training code quickly.
TINY_SPACE = {"max_iter": (3, 5), "step_size": (0.05, 0.2), "max_depth": (2, 3),
              "min_instances": (1, 5), "subsampling_rate": (0.8, 1.0), "feature_fraction": (0.8, 1.0)}


def test_tuning_laws(spark, small_dir):
    trials = training.tune_model(spark, small_dir, n_trials=3, space=TINY_SPACE).collect()
    assert [t.trial for t in trials] == [0, 1, 2]
    for t in trials:
        assert 3 <= t.max_iter <= 5 and 2 <= t.max_depth <= 3 and 0.05 <= t.step_size <= 0.2
        assert 0.0 <= t.f2 <= 1.0


def made_up_table(n):
    rng = np.random.default_rng(3)
    rows = np.column_stack([rng.normal(size=n).round(1), rng.integers(0, 9, n), *(rng.integers(0, 5, n) == k for k in range(5))]).astype(float)
    return rows, (rows[:, 0] + rows[:, 4] + rng.normal(size=n) > 0).astype(float)
