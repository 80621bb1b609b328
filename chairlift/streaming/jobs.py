"""Streaming jobs: raw delivery files in, keyed silver tables out.

Each job reads a landing folder of raw Parquet files as a stream and writes
through ``foreachBatch`` into a keyed table. The streaming checkpoint records
source progress; the keyed table records each committed micro-batch id, so a
micro-batch replayed after a failure is recognised and skipped. Together they
give exactly-once results: no row is lost and none is applied twice.

No watermark is used: late deliveries must never be dropped, and none of these
jobs needs to expire state by event time. Per-customer running counts live in
the streaming state store, which grows with the number of customers, not with
the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chairlift.operators import staging, upsert
from chairlift.sources import raw as raw_src
from chairlift.sources.keyed import KeyedTable

PURCHASE_COUNT_SCHEMA = T.StructType([
    T.StructField("customer_key", T.LongType()),
    T.StructField("total_rentals", T.LongType()),
    T.StructField("total_lessons", T.LongType()),
    T.StructField("_epoch", T.LongType()),
])


def raw_stream(spark: SparkSession, landing_dir: str, table: str, max_files_per_trigger: int | None = None):
    """A stream of raw rows from the Parquet files landing in a folder."""
    reader = spark.readStream.schema(raw_src.RAW_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def run_to_end(stream: DataFrame, write_batch, checkpoint_dir: str, output_mode: str = "append") -> None:
    """Process everything available now in micro-batches, then stop."""
    query = (stream.writeStream.outputMode(output_mode).foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()


def _merge_into(table: KeyedTable, prefix: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        table.merge(batch, batch_id=f"{prefix}-{epoch_id}")
    return write


def stream_stage_transactions(spark: SparkSession, landing_dir: str, sink_root: str, checkpoint_dir: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Silver purchases from a stream of deliveries, exact re-deliveries dropped.

    Rows are the same only when all six raw columns are equal (NULLs equal);
    a reused purchase key with other content stays a separate row. The streaming
    state remembers the rows seen, so each is appended once and none is rewritten.
    """
    schema = raw_src.RAW_SCHEMAS[raw_src.GUEST_TRANSACTIONS]
    table = KeyedTable(spark, sink_root, schema, [f.name for f in schema.fields], [])
    fresh = raw_stream(spark, landing_dir, raw_src.GUEST_TRANSACTIONS, max_files_per_trigger).dropDuplicates(schema.names)
    run_to_end(fresh, _merge_into(table, "transactions"), checkpoint_dir)
    rows = table.rows()
    return rows.select(*staging.transaction_values(rows), "loaded_at")


def stream_customer_purchases(spark: SparkSession, landing_dir: str, sink_root: str, checkpoint_dir: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Running rental and lesson counts per customer over the purchase stream.

    The counts are a stateful streaming aggregation (update mode); each
    micro-batch's changed counts replace the stored ones, newest batch wins.
    """
    table = KeyedTable(spark, sink_root, PURCHASE_COUNT_SCHEMA, ["customer_key"], ["_epoch"])
    product = F.lower(F.upper(F.col("purchase_product")))
    counts = (raw_stream(spark, landing_dir, raw_src.GUEST_TRANSACTIONS, max_files_per_trigger)
              .groupBy("customer_key")
              .agg(F.count_if(product == F.lit("rental")).alias("total_rentals"),
                   F.count_if(product == F.lit("lesson")).alias("total_lessons")))

    def write(batch: DataFrame, epoch_id: int) -> None:
        table.merge(batch.withColumn("_epoch", F.lit(epoch_id).cast("long")), batch_id=f"counts-{epoch_id}")

    run_to_end(counts, write, checkpoint_dir, output_mode="update")
    return table.read().drop("_epoch")


def stream_upsert_visits(spark: SparkSession, landing_dir: str, sink_root: str, checkpoint_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Silver visits kept at the latest delivery of each visit as files land."""
    table = upsert.visit_table(spark, sink_root)
    run_to_end(raw_stream(spark, landing_dir, raw_src.GUEST_VISITATION, max_files_per_trigger),
               _merge_into(table, "visits"), checkpoint_dir)
    return upsert.silver_visits(table.read())


def stream_upsert_guests(spark: SparkSession, landing_dir: str, sink_root: str, checkpoint_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Silver guests kept at the latest delivery of each customer as files land."""
    table = upsert.guest_table(spark, sink_root)
    run_to_end(raw_stream(spark, landing_dir, raw_src.GUEST_DEMOGRAPHICS, max_files_per_trigger),
               _merge_into(table, "guests"), checkpoint_dir)
    return upsert.silver_guests(table.read())
