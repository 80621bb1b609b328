"""Audit gates at their limits, on small made-up tables."""

import pytest

from chairlift.operators import quality


def table(spark, labels, x=None):
    x = x or [float(i % 7) for i in range(len(labels))]
    rows = [(i, lab, v, "CO" if i % 3 else "UT") for i, (lab, v) in enumerate(zip(labels, x))]
    return spark.createDataFrame(rows, "customer_key long, renewal_in_subsequent_season boolean, "
                                       "x double, guest_state string")


def test_label_nulls_limit(spark):
    ok = table(spark, [None] * 10 + [True] * 45 + [False] * 45)
    bad = table(spark, [None] * 11 + [True] * 45 + [False] * 44)
    quality.null_profile(ok, strict=True).collect()
    with pytest.raises(quality.DataAuditError):
        quality.null_profile(bad, strict=True)


def test_class_balance_limit(spark):
    quality.target_distribution(table(spark, [False] * 2 + [True] * 98), strict=True)
    with pytest.raises(quality.DataAuditError):
        quality.target_distribution(table(spark, [False] * 1 + [True] * 99), strict=True)
    with pytest.raises(quality.DataAuditError):
        quality.target_distribution(table(spark, [None] + [False] * 50 + [True] * 49), strict=True)


def test_leakage_limit(spark):
    labels = [i % 2 == 0 for i in range(100)]
    constant = table(spark, labels, [1.0] * 100)
    copy = table(spark, labels, [1.0 if v else 0.0 for v in labels])
    negated = table(spark, labels, [0.0 if v else 1.0 for v in labels])
    quality.leakage_check(quality.label_correlations(constant, ["x"]), strict=True)
    for leaking in (copy, negated):
        with pytest.raises(quality.DataAuditError):
            quality.leakage_check(quality.label_correlations(leaking, ["x"]), strict=True)


def test_audit_stops_at_the_first_failed_check(spark):
    leaking = table(spark, [i % 2 == 0 for i in range(100)], [1.0 if i % 2 == 0 else 0.0 for i in range(100)])
    report = {r.check: r for r in quality.data_audit(leaking).collect()}
    assert [c for c, r in report.items() if not r.passed] == ["leakage"]
    with pytest.raises(quality.DataAuditError, match="leakage"):
        quality.data_audit(leaking, strict=True)
    missing = leaking.drop("renewal_in_subsequent_season")
    with pytest.raises(quality.DataAuditError, match="schema"):
        quality.data_audit(missing, strict=True)
