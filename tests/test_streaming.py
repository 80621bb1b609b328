import pytest
from pyspark.sql import functions as F

from chairlift.operators import features as feat
from chairlift.operators import staging
from chairlift.plans import incremental
from chairlift.session import new_work_dir
from chairlift.sources import raw as raw_src
from chairlift.streaming import jobs


def land(spark, raw, files):
    """Write rows into a new landing folder as several files, in no time order."""
    folder = new_work_dir(spark, "test-landing")
    raw.repartition(files, F.xxhash64(*raw.columns)).write.parquet(folder)
    return folder


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def raw_tables(spark, odd_dir):
    return {t: raw_src.read_raw_dir(spark, odd_dir, t) for t in
            (raw_src.GUEST_TRANSACTIONS, raw_src.GUEST_VISITATION, raw_src.GUEST_DEMOGRAPHICS)}


def test_stream_upsert_visits_equals_batch_upsert(spark, odd_dir, raw_tables):
    work = new_work_dir(spark, "test-stream")
    landing = land(spark, raw_tables[raw_src.GUEST_VISITATION], 6)
    streamed = jobs.stream_upsert_visits(spark, landing, f"{work}/sink", f"{work}/ck", max_files_per_trigger=2)
    assert same_rows(streamed, incremental.upsert_silver_visits(spark, odd_dir))


def test_stream_upsert_guests_equals_batch_upsert(spark, odd_dir, raw_tables):
    work = new_work_dir(spark, "test-stream")
    landing = land(spark, raw_tables[raw_src.GUEST_DEMOGRAPHICS], 5)
    streamed = jobs.stream_upsert_guests(spark, landing, f"{work}/sink", f"{work}/ck", max_files_per_trigger=2)
    assert same_rows(streamed, incremental.upsert_silver_guests(spark, odd_dir))


def test_stream_purchase_counts_resume_after_restart(spark, raw_tables):
    raw = raw_tables[raw_src.GUEST_TRANSACTIONS]
    first, second = raw.randomSplit([0.5, 0.5], seed=3)
    work = new_work_dir(spark, "test-stream")
    landing = land(spark, first, 3)
    jobs.stream_customer_purchases(spark, landing, f"{work}/sink", f"{work}/ck", max_files_per_trigger=1)
    second.repartition(2).write.mode("append").parquet(landing)
    counts = jobs.stream_customer_purchases(spark, landing, f"{work}/sink", f"{work}/ck", max_files_per_trigger=1)
    expected = feat.customer_purchases(staging.stage_transactions(raw))
    assert same_rows(counts, expected)


def test_stream_stage_transactions_drops_exact_repeats_only(spark, raw_tables):
    raw = raw_tables[raw_src.GUEST_TRANSACTIONS]
    work = new_work_dir(spark, "test-stream")
    landing = land(spark, raw.unionByName(raw.limit(50)), 4)
    staged = jobs.stream_stage_transactions(spark, landing, f"{work}/sink", f"{work}/ck", max_files_per_trigger=2)
    expected = staging.stage_transactions(raw.distinct()).withColumn(
        "loaded_at", F.lit(None).cast("timestamp_ntz"))
    assert staged.count() == raw.distinct().count()
    assert same_rows(staged.drop("loaded_at"), expected.drop("loaded_at"))
