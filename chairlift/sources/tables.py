"""Named Parquet tables that are replaced atomically.

A table is a folder of immutable versions plus an append-only commit log. A
write puts the new rows in full into a new version folder and only then
appends one commit row; readers take the newest committed version. So a
replacement never leaves a table empty or mixed between two writes, and a job
that dies part-way leaves the previous version readable. Superseded versions
stay on disk for audit and rollback.

Each commit row also carries the id of the run that wrote it, so a multi-table
job restarted with the same run id can skip the tables it already committed.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chairlift.session import new_work_dir

COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.StringType(), False),
    T.StructField("run_id", T.StringType(), True),
    T.StructField("committed_at", T.TimestampNTZType(), False),
])


def new_version_id() -> str:
    """Version ids sort by creation time; the suffix separates equal times."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder (empty if it does not exist)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def read_if_exists(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """Read a Parquet folder, or None when nothing has been written there."""
    if not path_exists(spark, path):
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


class TableStore:
    """A folder of named, atomically replaced tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str = "warehouse") -> "TableStore":
        """A new store below the session's shared folder."""
        return cls(spark, new_work_dir(spark, purpose))

    def _commits_path(self, name: str) -> str:
        return f"{self.root}/{name}/_commits"

    def _version_path(self, name: str, version: str) -> str:
        return f"{self.root}/{name}/v-{version}"

    def commits(self, name: str) -> DataFrame | None:
        return read_if_exists(self.spark, self._commits_path(name), COMMIT_SCHEMA)

    def current_version(self, name: str) -> str | None:
        commits = self.commits(name)
        if commits is None:
            return None
        return commits.agg(F.max("version")).first()[0]

    def committed_in_run(self, name: str, run_id: str) -> bool:
        commits = self.commits(name)
        if commits is None:
            return False
        return commits.where(F.col("run_id") == run_id).limit(1).count() > 0

    def exists(self, name: str) -> bool:
        return self.current_version(name) is not None

    def publish(self, name: str, df: DataFrame, run_id: str | None = None,
                partition_by: list[str] | None = None) -> str:
        """Write all rows of df as the new content of table `name`."""
        version = new_version_id()
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self._version_path(name, version))
        commit = self.spark.createDataFrame(
            [(version, run_id, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))],
            COMMIT_SCHEMA)
        commit.coalesce(1).write.mode("append").parquet(self._commits_path(name))
        return version

    def read(self, name: str) -> DataFrame:
        version = self.current_version(name)
        if version is None:
            raise LookupError(f"table {name} has no committed version in {self.root}")
        return self.spark.read.parquet(self._version_path(name, version))

    def register_views(self, names: list[str] | None = None) -> list[str]:
        """Name the current version of each table as a temporary view for SQL.

        Views are bound to the version current now; call again after a refresh.
        """
        names = names if names is not None else [n for n in child_names(self.spark, self.root) if self.exists(n)]
        for name in names:
            self.read(name).createOrReplaceTempView(name)
        return names

    def ensure(self, name: str, schema: T.StructType) -> None:
        """Create an empty table with this layout if it has never been written."""
        if not self.exists(name):
            self.publish(name, self.spark.createDataFrame([], schema))
