import pytest

from chairlift.plans import audit, reference_sql

QUERIES = ["null_profile", "target_distribution", "join_coverage", "category_health", "top_categories",
           "quartiles", "numeric_feature_stats", "leakage_check", "data_audit", "churn_by_category"]


def test_approximate_quartiles_are_values_within_the_rank_error(spark, medium_dir):
    features = audit.materialised_features(spark, medium_dir)
    approx = {r.feature: (r.q1, r.q3) for r in audit.quality.quartiles_approx(features).collect()}
    pdf = features.toPandas()
    for feature, (q1, q3) in approx.items():
        values = sorted(float(v) for v in pdf[feature].dropna())
        n = len(values)
        assert q1 <= q3
        for q, p in ((q1, 0.25), (q3, 0.75)):
            assert q in values
            lo, hi = values.index(q) + 1, n - values[::-1].index(q)
            assert lo - 0.001 * n - 1 <= p * n <= hi + 0.001 * n + 1
