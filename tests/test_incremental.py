import pytest
from pyspark.sql import functions as F

from chairlift.operators import features as feat
from chairlift.operators import staging, upsert
from chairlift.plans import incremental, reference_sql
from chairlift.session import new_work_dir
from chairlift.sources import raw as raw_src
from chairlift.sources.keyed import DerivedTable
from compare import assert_same_rows

UPSERTS = ["upsert_silver_guests", "upsert_silver_visits", "upsert_silver_transactions"]


@pytest.mark.parametrize("name", UPSERTS + ["incremental_customer_features"])
def test_matches_reference_sql(spark, odd_dir, name):
    df = getattr(incremental, name)(spark, odd_dir)
    assert assert_same_rows(df, odd_dir, reference_sql(name)) > 0


def _rows(table):
    return sorted(tuple(r) for r in table.read().collect())


def test_batch_order_size_and_repeats_do_not_matter(spark, odd_dir):
    raw = raw_src.read_raw_dir(spark, odd_dir, raw_src.GUEST_VISITATION)
    periods = incremental.landing_periods(raw)
    forward = upsert.visit_table(spark, new_work_dir(spark, "t-forward"))
    for p in periods:
        forward.merge(incremental.in_period(raw, p), f"b{p}")
    backward = upsert.visit_table(spark, new_work_dir(spark, "t-backward"))
    for p in reversed(periods):
        backward.merge(incremental.in_period(raw, p), f"b{p}")
    backward.merge(raw, "everything-again")
    one = upsert.visit_table(spark, new_work_dir(spark, "t-one"))
    one.merge(raw, "all")
    assert _rows(forward) == _rows(backward) == _rows(one)
    assert not forward.merge(incremental.in_period(raw, periods[0]), f"b{periods[0]}")
    keys = raw.select("visit_key").distinct().count()
    assert one.read().count() == keys


def test_older_delivery_never_replaces_newer(spark):
    schema = raw_src.RAW_SCHEMAS[raw_src.GUEST_DEMOGRAPHICS]
    import datetime as dt
    new = [(1, 40, "yes", "CO", dt.datetime(2024, 1, 2))]
    old = [(1, 30, "no", "UT", dt.datetime(2024, 1, 1))]
    table = upsert.guest_table(spark, new_work_dir(spark, "t-late"))
    table.merge(spark.createDataFrame(new, schema), "new")
    table.merge(spark.createDataFrame(old, schema), "old")
    assert [(r.age, r.state) for r in table.read().collect()] == [(40, "CO")]


def test_features_after_every_batch_equal_a_full_rebuild(spark, small_dir):
    guests = raw_src.read_raw_dir(spark, small_dir, raw_src.GUEST_DEMOGRAPHICS)
    visits = raw_src.read_raw_dir(spark, small_dir, raw_src.GUEST_VISITATION)
    transactions = raw_src.read_raw_dir(spark, small_dir, raw_src.GUEST_TRANSACTIONS)
    resorts = staging.stage_resorts(raw_src.read_raw_dir(spark, small_dir, raw_src.RESORT_DIMENSIONS))
    state = upsert.IncrementalFeatures(spark, new_work_dir(spark, "t-incremental"), resorts)
    for p in incremental.landing_periods(guests, visits, transactions):
        state.apply(upsert.Batch(p, incremental.in_period(guests, p), incremental.in_period(visits, p),
                                 incremental.in_period(transactions, p)))
        s = state.silver()
        full = feat.customer_features_from_silver(s["guests"], s["visits"], resorts, s["transactions"])
        got = state.features.read()
        assert got.exceptAll(full).count() == 0 and full.exceptAll(got).count() == 0
    assert got.groupBy("customer_key").count().where("count > 1").count() == 0


def test_a_batch_stopped_after_some_merges_is_finished_on_restart(spark, small_dir):
    guests = raw_src.read_raw_dir(spark, small_dir, raw_src.GUEST_DEMOGRAPHICS)
    visits = raw_src.read_raw_dir(spark, small_dir, raw_src.GUEST_VISITATION)
    transactions = raw_src.read_raw_dir(spark, small_dir, raw_src.GUEST_TRANSACTIONS)
    resorts = staging.stage_resorts(raw_src.read_raw_dir(spark, small_dir, raw_src.RESORT_DIMENSIONS))
    root = new_work_dir(spark, "t-restart")
    first = upsert.IncrementalFeatures(spark, root, resorts)
    batch = upsert.Batch("all", guests, visits, transactions)
    first.affected_customers(batch)
    first.guests.merge(batch.guests, batch.batch_id)  # the run stops here
    again = upsert.IncrementalFeatures(spark, root, resorts)
    assert again.apply(batch)
    assert not again.apply(batch)
    s = again.silver()
    full = feat.customer_features_from_silver(s["guests"], s["visits"], resorts, s["transactions"])
    got = again.features.read()
    assert got.exceptAll(full).count() == 0 and full.exceptAll(got).count() == 0


def test_batches_append_only_their_own_rows_and_compaction_keeps_the_table(spark):
    schema = raw_src.RAW_SCHEMAS[raw_src.RESORT_DIMENSIONS]
    table = DerivedTable(spark, new_work_dir(spark, "t-derived"), schema, ["resort_key"])
    rows = spark.createDataFrame([(1, "a", "CO"), (2, "b", "UT"), (3, "c", "NV"), (4, "d", "CA")], schema)
    table.replace_keys(rows, rows, "load")
    keys = spark.createDataFrame([(2,), (3,)], "resort_key long")
    table.replace_keys(keys, rows.where("resort_key = 2").withColumn("resort", F.lit("new")), "change")
    written = spark.read.parquet(f"{table.root}/data/v-{table.entries()[-1][0]}")
    assert sorted(r.resort_key for r in written.collect()) == [2, 3]
    expected = [(1, "a", "CO"), (2, "new", "UT"), (4, "d", "CA")]
    assert _rows(table) == expected
    table.compact()
    assert table.rows().count() == 3 and _rows(table) == expected
    again = DerivedTable(spark, table.root, schema, ["resort_key"])
    assert _rows(again) == expected and not again.replace_keys(keys, rows, "change")
