import datetime as dt

from chairlift.operators import history, upsert
from chairlift.plans import incremental, reference_sql
from chairlift.session import new_work_dir
from chairlift.sources import raw as raw_src
from compare import assert_same_rows

SCHEMA = raw_src.RAW_SCHEMAS[raw_src.GUEST_DEMOGRAPHICS]


def day(n: int) -> dt.datetime:
    return dt.datetime(2024, 1, n)


def test_matches_reference_sql(spark, odd_dir, small_dir):
    for folder in (odd_dir, small_dir):
        assert assert_same_rows(incremental.guest_history(spark, folder), folder, reference_sql("guest_history")) > 0


def test_late_rows_split_versions_and_repeats_change_nothing(spark):
    table = history.guest_deliveries(spark, new_work_dir(spark, "t-history"))
    table.merge(spark.createDataFrame([(1, 40, "yes", "CO", day(1)), (1, 40, "Y", "CO", day(5)), (2, None, None, None, day(2))], SCHEMA), "first")
    versions = lambda: sorted((r.customer_key, r.version, r.age, r.valid_from, r.valid_to) for r in history.guest_versions(table.read()).collect())
    assert versions() == [(1, 1, 40, day(1), None), (2, 1, None, day(2), None)]
    late = spark.createDataFrame([(1, 41, "yes", "CO", day(3)), (2, None, "unknown", None, day(9))], SCHEMA)
    table.merge(late, "late")
    split = [(1, 1, 40, day(1), day(3)), (1, 2, 41, day(3), day(5)), (1, 3, 40, day(5), None), (2, 1, None, day(2), None)]
    assert versions() == split
    assert not table.merge(late, "late")
    table.merge(late, "the same rows under another name")
    assert versions() == split


def test_newest_versions_hold_the_latest_deliveries(spark, small_dir):
    raw = raw_src.read_raw_dir(spark, small_dir, raw_src.GUEST_DEMOGRAPHICS)
    table = upsert.guest_table(spark, new_work_dir(spark, "t-latest"))
    table.merge(raw, "all")
    columns = ["customer_key", *history.TRACKED]
    latest = upsert.silver_guests(table.read()).select(*columns)
    versions = incremental.guest_history(spark, small_dir)
    newest = versions.where("valid_to IS NULL").select(*columns)
    assert newest.exceptAll(latest).isEmpty() and latest.exceptAll(newest).isEmpty()
