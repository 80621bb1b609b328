import pytest
from pyspark.sql import functions as F

from chairlift.operators import metrics
from chairlift.plans import reference_sql

QUERIES = ["pr_curve", "best_threshold", "confusion_matrix", "classification_metrics",
           "classification_metrics_reference", "roc_auc", "average_precision"]


@pytest.fixture(scope="module")
def eight_rows(spark):
    # (renewed, churn score): three churners, five renewers, one tied score.
    rows = [(False, 0.9), (True, 0.8), (False, 0.7), (True, 0.7), (False, 0.4),
            (True, 0.3), (True, 0.2), (True, 0.1)]
    return spark.createDataFrame(rows, "renewal_in_subsequent_season boolean, churn_score double")


def test_threshold_search(eight_rows):
    curve = {r.threshold: r for r in metrics.pr_curve(eight_rows).collect()}
    assert (curve[0.4].tp, curve[0.4].fp) == (3, 2)
    assert curve[0.4].f2 == pytest.approx(0.882353, abs=1e-6)
    assert curve[0.9].f2 == pytest.approx(0.384615, abs=1e-6)
    assert curve[0.1].f2 == pytest.approx(0.75, abs=1e-6)
    recalls = [curve[t].recall for t in sorted(curve)]
    assert recalls == sorted(recalls, reverse=True)
    assert metrics.best_threshold_value(eight_rows) == 0.4


def test_metric_bundle_churn_polarity(eight_rows):
    row = metrics.classification_metrics(eight_rows, 0.4).first()
    assert row.accuracy == pytest.approx(0.75)
    assert row.churn_precision == pytest.approx(0.6)
    assert row.churn_recall == pytest.approx(1.0)
    assert row.f2_score == pytest.approx(0.882353, abs=1e-6)
    assert row.roc_auc == pytest.approx(0.766667, abs=1e-6)
    assert row.avg_precision == pytest.approx(0.7)
    assert (row.cm_00, row.cm_01, row.cm_10, row.cm_11) == (3, 0, 2, 3)


def test_metric_bundle_reference_polarity(eight_rows):
    row = metrics.classification_metrics(eight_rows, 0.4, polarity="reference").first()
    assert row.accuracy == pytest.approx(0.25)
    assert row.churn_precision == 0.0
    assert row.churn_recall == 0.0
    assert row.f2_score == 0.0
    assert row.roc_auc == pytest.approx(0.233333, abs=1e-6)
    assert row.avg_precision == pytest.approx(0.7)
    assert (row.cm_00, row.cm_01, row.cm_10, row.cm_11) == (0, 3, 3, 2)


def test_auc_polarities_sum_to_one_and_negation(eight_rows):
    both = metrics.ranking_metrics(metrics.score_groups(eight_rows)).first()
    assert both.roc_auc + both.roc_auc_renewal == pytest.approx(1.0)
    negated = eight_rows.withColumn("churn_score", -F.col("churn_score"))
    assert metrics.roc_auc(negated).first().roc_auc == pytest.approx(1 - both.roc_auc)


def test_confusion_matrix_has_four_cells_even_when_empty(spark):
    only_renewers = spark.createDataFrame([(True, 0.5), (True, 0.2)],
                                          "renewal_in_subsequent_season boolean, churn_score double")
    cells = {(r.actual, r.predicted): r["count"] for r in metrics.confusion_matrix(only_renewers, 0.3).collect()}
    assert cells == {(0, 0): 0, (0, 1): 0, (1, 0): 1, (1, 1): 1}
    auc = metrics.roc_auc(only_renewers).first()
    assert (auc.churners, auc.renewers, auc.roc_auc) == (0, 2, None)
