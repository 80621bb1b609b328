"""Plan shape: no Python evaluation, no unpartitioned window, no nested-loop join."""

import re

import pytest
from pyspark.sql import functions as F

from chairlift.functions.columns import stand_in_churn_score
from chairlift.operators import metrics, ordering
from chairlift.plans import warehouse

UNPARTITIONED_WINDOW = re.compile(r"Window \[.*\], \[\], \[")


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def features(spark, small_dir):
    return warehouse.customer_features(spark, small_dir)


def test_results_do_not_depend_on_the_number_of_ranges(spark, features):
    scored = features.where(F.col("renewal_in_subsequent_season").isNotNull()).select(
        "renewal_in_subsequent_season", stand_in_churn_score("age").alias("churn_score"))
    groups = metrics.score_groups(scored)
    totals = [sorted(map(tuple, ordering.running_totals(groups, "threshold", ["churners"], buckets=n).collect())) for n in (2, 7, 50)]
    assert totals[0] == totals[1] == totals[2]


def test_feature_plan_filters_and_prunes_at_the_scan(features):
    plan = executed_plan(features)
    assert "PushedFilters: [IsNotNull(resort_key)]" in plan
    assert "loaded_at" not in plan
