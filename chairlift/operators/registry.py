"""The model registry: an append-only table of trained models.

One row per stored model: id, name, training time, decision threshold, holdout
F2, holdout metrics and tuned parameters as JSON, and the folder of the saved
Spark ML pipeline. Rows are only ever appended. Scoring and evaluation use the
newest row, not the best one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chairlift.sources.raw import RAW_SCHEMAS, ML_MODELS
from chairlift.sources.tables import path_exists

REGISTRY_SCHEMA: T.StructType = RAW_SCHEMAS[ML_MODELS]

METRICS_SCHEMA = T.StructType([
    T.StructField("accuracy", T.DoubleType()),
    T.StructField("churn_recall", T.DoubleType()),
    T.StructField("churn_precision", T.DoubleType()),
    T.StructField("roc_auc", T.DoubleType()),
    T.StructField("avg_precision", T.DoubleType()),
    T.StructField("f2_score", T.DoubleType()),
    T.StructField("confusion_matrix", T.ArrayType(T.ArrayType(T.LongType()))),
])


class RegistryEmptyError(LookupError):
    """No model has been registered yet."""


class DuplicateModelIdError(ValueError):
    """A model with this id is already registered."""


def model_id(model_name: str, trained_at: dt.datetime) -> str:
    """Registry id: the model name and the training time to the second."""
    return f"{model_name}_{trained_at:%Y%m%d_%H%M%S}"


class ModelRegistry:
    """An append-only Parquet table of registered models."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def ensure(self) -> "ModelRegistry":
        """Create the empty eight-column table if it does not exist yet."""
        if not path_exists(self.spark, self.path):
            self.spark.createDataFrame([], REGISTRY_SCHEMA).write.mode("ignore").parquet(self.path)
        return self

    def read(self) -> DataFrame:
        self.ensure()
        return self.spark.read.schema(REGISTRY_SCHEMA).parquet(self.path)

    def contains(self, model_id_value: str) -> bool:
        return self.read().where(F.col("model_id") == model_id_value).limit(1).count() > 0

    def append(self, entry: dict) -> None:
        """Append one entry; an id already present is rejected and nothing is written."""
        self.ensure()
        if self.contains(entry["model_id"]):
            raise DuplicateModelIdError(f"model_id {entry['model_id']} is already registered")
        row = tuple(entry.get(f.name) for f in REGISTRY_SCHEMA.fields)
        self.spark.createDataFrame([row], REGISTRY_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)

    def import_rows(self, rows: DataFrame) -> None:
        """Append existing registry rows as they are (for moving a registry)."""
        self.ensure()
        rows.select(*[F.col(f.name).cast(f.dataType) for f in REGISTRY_SCHEMA.fields]) \
            .write.mode("append").parquet(self.path)


def newest(registry: DataFrame, *more: str) -> DataFrame:
    """The newest entry: latest trained_at, then greatest model_id; `more` names further columns."""
    return (registry.orderBy(F.desc_nulls_last("trained_at"), F.desc_nulls_last("model_id")).limit(1)
            .select("model_id", "model_name", "trained_at", "threshold", "model_path", *more))


def newest_entry(registry: DataFrame) -> Row:
    """The newest entry as a row; an empty registry is an error."""
    row = newest(registry).first()
    if row is None:
        raise RegistryEmptyError("the model registry has no entries")
    return row


def registry_metrics(registry: DataFrame) -> DataFrame:
    """One row per entry with its stored holdout metrics unpacked.

    Text that is NULL or not valid JSON yields NULL for every metric; a valid
    object lacking a field yields NULL for that field.
    """
    m = F.from_json(F.col("metrics"), METRICS_SCHEMA)
    cm = m["confusion_matrix"]
    return registry.select(
        "model_id", "model_name", "trained_at", "threshold", "f2_score",
        m["accuracy"].alias("accuracy"), m["churn_recall"].alias("churn_recall"),
        m["churn_precision"].alias("churn_precision"), m["roc_auc"].alias("roc_auc"),
        m["avg_precision"].alias("avg_precision"),
        F.try_element_at(F.try_element_at(cm, F.lit(1)), F.lit(1)).alias("tn"),
        F.try_element_at(F.try_element_at(cm, F.lit(1)), F.lit(2)).alias("fp"),
        F.try_element_at(F.try_element_at(cm, F.lit(2)), F.lit(1)).alias("fn"),
        F.try_element_at(F.try_element_at(cm, F.lit(2)), F.lit(2)).alias("tp"),
    )
