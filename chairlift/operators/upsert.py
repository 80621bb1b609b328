"""Keep silver tables and gold features current as raw deliveries land.

Silver keeps the latest delivery of each key: the row with the greatest
landing time, ties broken by content (NULL lowest). The stored rows are the
raw rows themselves, so later ties can still compare the raw text; silver
values are staged from them on read.

The feature table is maintained incrementally: a batch names the customers it
can affect (its own customer keys, plus the previous customers of any visit or
purchase it re-delivers), and only those customers' feature rows are
recomputed, with the same definitions as the full build.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairlift.operators import features as feat
from chairlift.operators import staging
from chairlift.operators.ordering import union_all
from chairlift.sources import raw as raw_src
from chairlift.sources.keyed import DerivedTable, KeyedTable
from chairlift.sources.tables import child_names, new_version_id, path_exists

# Which delivery of a key wins: latest landing time, then these columns.
GUEST_ORDER = ["loaded_at", "age", "renewal_in_subsequent_season", "state"]
VISIT_ORDER = ["loaded_at", "visit_start_date", "visit_end_date", "resort_key", "customer_key"]
TRANSACTION_ORDER = ["loaded_at", "purchase_date", "visit_key", "customer_key", "purchase_product"]


def guest_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, root, raw_src.RAW_SCHEMAS[raw_src.GUEST_DEMOGRAPHICS],
                      ["customer_key"], GUEST_ORDER)


def visit_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, root, raw_src.RAW_SCHEMAS[raw_src.GUEST_VISITATION],
                      ["visit_key"], VISIT_ORDER)


def transaction_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, root, raw_src.RAW_SCHEMAS[raw_src.GUEST_TRANSACTIONS],
                      ["purchase_key"], TRANSACTION_ORDER)


def silver_guests(latest_raw: DataFrame) -> DataFrame:
    """Staged guest values of the latest deliveries, with their landing time."""
    return latest_raw.select(*staging.guest_values(latest_raw), "loaded_at")


def silver_visits(latest_raw: DataFrame) -> DataFrame:
    return latest_raw.select(*staging.visit_values(latest_raw), "loaded_at")


def silver_transactions(latest_raw: DataFrame) -> DataFrame:
    return latest_raw.select(*staging.transaction_values(latest_raw), "loaded_at")


def feature_schema(spark: SparkSession, resorts: DataFrame):
    """The gold feature layout, found by planning the build over empty inputs."""
    def empty(table: str) -> DataFrame:
        return spark.createDataFrame([], raw_src.RAW_SCHEMAS[table])
    plan = feat.customer_features_from_silver(
        staging.stage_guests(empty(raw_src.GUEST_DEMOGRAPHICS)),
        staging.stage_visits(empty(raw_src.GUEST_VISITATION)), resorts,
        staging.stage_transactions(empty(raw_src.GUEST_TRANSACTIONS)))
    return plan.schema


@dataclass
class Batch:
    """One landed delivery: raw rows of each table (any may be empty)."""
    batch_id: str
    guests: DataFrame
    visits: DataFrame
    transactions: DataFrame


class IncrementalFeatures:
    """Silver upserts plus a gold feature table kept current batch by batch."""

    def __init__(self, spark: SparkSession, root: str, resorts: DataFrame):
        self.spark = spark
        self.resorts = resorts
        self.guests = guest_table(spark, f"{root}/silver_guests")
        self.visits = visit_table(spark, f"{root}/silver_visits")
        self.transactions = transaction_table(spark, f"{root}/silver_transactions")
        self.features = DerivedTable(spark, f"{root}/gold_features", feature_schema(spark, resorts), ["customer_key"])
        self.affected_root = f"{root}/affected"

    def _previous_customers(self, table: KeyedTable, rows: DataFrame, key: str) -> DataFrame:
        """Customers ever on file for the keys a batch re-delivers."""
        return table.rows().join(rows.select(key).distinct(), key, "left_semi").select("customer_key")

    def affected_customers(self, batch: Batch) -> DataFrame:
        """Customers whose feature row a batch can change; written before any merge.

        Each attempt writes to a folder of its own; the first attempt that
        finished (its _SUCCESS marker present) is reused, so a restart after
        some merges still knows the customers of the stopped batch.
        """
        folder = f"{self.affected_root}/{batch.batch_id}"
        finished = sorted(a for a in child_names(self.spark, folder)
                          if path_exists(self.spark, f"{folder}/{a}/_SUCCESS"))
        if finished:
            path = f"{folder}/{finished[0]}"
        else:
            path = f"{folder}/attempt-{new_version_id()}"
            parts = [batch.guests.select("customer_key"), batch.visits.select("customer_key"),
                     batch.transactions.select("customer_key"),
                     self._previous_customers(self.visits, batch.visits, "visit_key"),
                     self._previous_customers(self.transactions, batch.transactions, "purchase_key")]
            union_all(parts).where(F.col("customer_key").isNotNull()).distinct().write.parquet(path)
        return self.spark.read.schema("customer_key long").parquet(path)

    def apply(self, batch: Batch) -> bool:
        """Merge a batch into silver and refresh the affected feature rows.

        Every step is keyed by the batch id, so a restart redoes only what
        the stopped run did not commit. False if the batch was fully applied.
        """
        if batch.batch_id in self.features.committed_batches():
            return False
        affected = self.affected_customers(batch)
        self.guests.merge(batch.guests, batch.batch_id)
        self.visits.merge(batch.visits, batch.batch_id)
        self.transactions.merge(batch.transactions, batch.batch_id)

        rows = feat.customer_features_from_silver(
            silver_guests(self.guests.read_for(affected)), silver_visits(self.visits.read_for(affected)), self.resorts,
            silver_transactions(self.transactions.read_for(affected)))
        self.features.replace_keys(affected, rows, batch.batch_id)
        return True

    def silver(self) -> dict[str, DataFrame]:
        return {"guests": silver_guests(self.guests.read()), "visits": silver_visits(self.visits.read()),
                "transactions": silver_transactions(self.transactions.read())}
