import pytest

from chairlift.plans import reference_sql, warehouse
from compare import assert_same_rows

LAZY_QUERIES = ["customer_trips", "trip_gaps", "customer_purchases", "customer_features",
                "visit_detail", "guest_label_rejects"]


@pytest.mark.parametrize("name", LAZY_QUERIES)
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, name, folder):
    raw_dir = request.getfixturevalue(folder)
    df = getattr(warehouse, name)(spark, raw_dir)
    n = assert_same_rows(df, raw_dir, reference_sql(name))
    if name != "guest_label_rejects":
        assert n > 0


def test_refresh_resumes_after_a_stop_and_reruns_identically(spark, small_dir):
    from chairlift.sources import raw as raw_src
    from chairlift.sources.tables import TableStore

    store = TableStore.fresh(spark, "test-refresh")
    # A run that stopped once the silver tables were committed.
    for name, table, stage in warehouse.SILVER_STEPS:
        store.publish(name, stage(raw_src.read_raw_dir(spark, small_dir, table)), run_id="stopped")
    warehouse.refresh(spark, small_dir, store, run_id="stopped")
    assert store.commits("silver_guests").count() == 1
    first = store.read("gold_features")
    expected = warehouse.customer_features(spark, small_dir)
    assert first.exceptAll(expected).count() == 0 and expected.exceptAll(first).count() == 0
    warehouse.refresh(spark, small_dir, store)
    second = store.read("gold_features")
    assert second.exceptAll(first).count() == 0 and first.exceptAll(second).count() == 0
    assert store.commits("gold_features").count() == 2
