import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from chairlift.operators import registry
from chairlift.plans import models, reference_sql
from chairlift.session import new_work_dir
from compare import assert_same_rows


@pytest.mark.parametrize("name", ["registry_latest", "registry_metrics", "churn_decisions"])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, name, folder):
    raw_dir = request.getfixturevalue(folder)
    df = getattr(models, name)(spark, raw_dir)
    assert assert_same_rows(df, raw_dir, reference_sql(name)) > 0


def test_newest_beats_best(spark):
    rows = [("m_1", "m", dt.datetime(2024, 1, 1), 0.3, 0.9, None, "{}", "p1"),
            ("m_2", "m", dt.datetime(2024, 2, 1), 0.5, 0.1, None, "{}", "p2")]
    table = spark.createDataFrame(rows, registry.REGISTRY_SCHEMA)
    assert registry.newest_entry(table)["model_id"] == "m_2"


def test_empty_registry_is_an_error(spark):
    with pytest.raises(registry.RegistryEmptyError):
        registry.newest_entry(spark.createDataFrame([], registry.REGISTRY_SCHEMA))


def test_append_creates_and_rejects_duplicates(spark):
    reg = registry.ModelRegistry(spark, new_work_dir(spark, "test-registry") + "/ml_models")
    assert reg.read().count() == 0
    at = dt.datetime(2025, 6, 1, 12, 34, 56)
    entry = {"model_id": registry.model_id("churn_gbt", at), "model_name": "churn_gbt", "trained_at": at,
             "threshold": 0.4, "f2_score": 0.8, "metrics": "{}", "hyperparameters": "{}", "model_path": "x"}
    reg.append(entry)
    assert [r.model_id for r in reg.read().collect()] == ["churn_gbt_20250601_123456"]
    with pytest.raises(registry.DuplicateModelIdError):
        reg.append(entry)
    assert reg.read().count() == 1


def test_metrics_json_unpacking(spark):
    # Made-up registry rows: a complete, a partial, a truncated and a missing metrics text.
    texts = ['{"accuracy": 0.5, "confusion_matrix": [[1, 2], [3, 4]]}', '{"roc_auc": 0.7}',
             '{"accuracy": 0.71, "f2_score": ', None]
    rows = [(f"m_{i}", "m", dt.datetime(2024, 1, i + 1), 0.5, 0.5, t, "{}", "p") for i, t in enumerate(texts)]
    out = {r.model_id: r for r in registry.registry_metrics(
        spark.createDataFrame(rows, registry.REGISTRY_SCHEMA)).collect()}
    assert (out["m_0"].accuracy, out["m_0"].tn, out["m_0"].fp, out["m_0"].fn, out["m_0"].tp) == (0.5, 1, 2, 3, 4)
    assert out["m_1"].roc_auc == 0.7 and out["m_1"].accuracy is None and out["m_1"].tp is None
    assert out["m_2"].accuracy is None and out["m_3"].accuracy is None


def test_sample_flag_is_keyed_and_near_a_fifth(spark, medium_dir):
    flags = models.sample_flag(spark, medium_dir)
    per_key = flags.groupBy("customer_key").agg(F.countDistinct("streamlit_flag").alias("k"),
                                                F.max(F.col("streamlit_flag").cast("int")).alias("f"))
    assert per_key.where("k > 1").count() == 0
    n = per_key.count()
    share = per_key.agg(F.avg("f")).first()[0]
    assert abs(share - 0.2) <= 4 * math.sqrt(0.16 / n)
    again = flags.repartition(7).groupBy("customer_key").agg(F.max(F.col("streamlit_flag").cast("int")).alias("f2"))
    assert per_key.join(again, "customer_key").where("f != f2").count() == 0
