"""Parquet tables with one current row per key, to which batches are appended.

Each batch is written as a folder of its own and committed by one row in the
manifest, so a batch costs what it holds, whatever the size of the table. Readers
take the committed folders and keep the winning row per key. A batch id that is
in the manifest is skipped, so a restarted job resumes after the last committed
batch. `compact` folds all folders into one from time to time.

Which row wins is decided by an ordering the caller supplies (for example
landing time, then content); because "keep the greatest" is associative and
commutative, the table does not depend on batch order or batch size, and
applying the same rows twice changes nothing.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chairlift.sources.tables import new_version_id, read_if_exists

MANIFEST_SCHEMA = T.StructType([
    T.StructField("version", T.StringType(), False),
    T.StructField("batch_id", T.StringType(), True),  # NULL for a compaction, which replaces all earlier versions
    T.StructField("committed_at", T.TimestampNTZType(), False),
])


@dataclass
class KeyedTable:
    """Latest row per key over all appended batches."""
    spark: SparkSession
    root: str
    schema: T.StructType
    key: list[str]
    order: list[str]

    def __post_init__(self) -> None:
        self._entries: list | None = None

    def entries(self) -> list:
        """Manifest rows (version, batch id) in order of commit.

        One small row per batch, read once per table object and kept current by
        its commits; this object is the table's only writer while it merges.
        """
        if self._entries is None:
            manifest = read_if_exists(self.spark, f"{self.root}/_manifest", MANIFEST_SCHEMA)
            self._entries = [] if manifest is None else sorted(tuple(r) for r in manifest.select("version", "batch_id").collect())
        return self._entries

    def committed_batches(self) -> set[str]:
        return {batch_id for _, batch_id in self.entries() if batch_id is not None}

    def rows(self) -> DataFrame:
        """Every row appended since the last compaction, and those it kept."""
        versions: list[str] = []
        for version, batch_id in self.entries():
            versions = [*versions, version] if batch_id is not None else [version]
        if not versions:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.root}/data/v-{v}" for v in versions])

    def latest_per_key(self, rows: DataFrame) -> DataFrame:
        """The winning row per key: greatest by the ordering columns, NULL lowest.

        A partial-then-final aggregation, so a key with many rows is combined
        map-side before the shuffle.
        """
        rest = [f.name for f in self.schema.fields if f.name not in self.key and f.name not in self.order]
        if not self.order and not rest:
            return rows.select(*self.key).distinct()
        best = F.max(F.struct(*self.order, *rest)).alias("_best")
        return rows.groupBy(*self.key).agg(best).select(*self.key, "_best.*").select(*self.schema.names)

    def read(self) -> DataFrame:
        """All current rows."""
        return self.latest_per_key(self.rows())

    def read_for(self, owners: DataFrame) -> DataFrame:
        """Current rows that belong to `owners`, a table of distinct values of one column.

        Only keys that were theirs at some time are looked at.
        """
        column = owners.columns[0]
        keys = self.rows().join(owners, column, "left_semi").select(*self.key).distinct()
        return self.latest_per_key(self.rows().join(keys, self.key, "left_semi")).join(owners, column, "left_semi")

    def append(self, rows: DataFrame, batch_id: str | None, version: str | None = None) -> None:
        """Write rows as a version of their own and commit it."""
        version = version or new_version_id()
        rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]).write.parquet(f"{self.root}/data/v-{version}")
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        self.spark.createDataFrame([(version, batch_id, now)], MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{self.root}/_manifest")
        self.entries()
        if (version, batch_id) not in self._entries:
            self._entries.append((version, batch_id))

    def merge(self, batch: DataFrame, batch_id: str) -> bool:
        """Add a batch; False when this batch id was committed before."""
        if batch_id in self.committed_batches():
            return False
        self.append(batch, batch_id)
        return True

    def compact(self) -> None:
        """Rewrite the current rows as one version, from which readers start."""
        self.append(self.read(), None)


class DerivedTable(KeyedTable):
    """A keyed table computed from others, whose rows are replaced or removed for a set of keys at a time."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: list[str]):
        stored = T.StructType([*schema.fields, T.StructField("_version", T.StringType()), T.StructField("_gone", T.BooleanType())])
        super().__init__(spark, root, stored, key, ["_version"])

    def read(self) -> DataFrame:
        return super().read().where("not _gone").drop("_version", "_gone")

    def replace_keys(self, keys: DataFrame, rows: DataFrame, batch_id: str) -> bool:
        """Let `rows` (at most one per key) stand for all of `keys`; keys without a row are marked as gone."""
        if batch_id in self.committed_batches():
            return False
        version = new_version_id()
        new = keys.select(*self.key).distinct().join(rows.withColumn("_gone", F.lit(False)), self.key, "left")
        self.append(new.withColumns({"_version": F.lit(version), "_gone": F.coalesce("_gone", F.lit(True))}), batch_id, version)
        return True

    def compact(self) -> None:
        version = new_version_id()
        self.append(self.read().withColumns({"_version": F.lit(version), "_gone": F.lit(False)}), None, version)
