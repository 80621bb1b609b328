import datetime as dt

import pytest
from pyspark.sql import functions as F

from chairlift.plans import warehouse
from chairlift.session import new_work_dir
from chairlift.sources import raw as raw_src
from chairlift.sources.tables import TableStore


def _as_delimited_text(spark, df, folder, parts=2):
    """Write rows as files of CRLF text, text quoted, with header names spelled with spaces and capitals."""
    header = ",".join(c.replace("_", " ").title() for c in df.columns)
    quoted = lambda c: F.concat(F.lit('"'), F.replace(F.col(c), F.lit('"'), F.lit('""')), F.lit('"'))
    cells = [F.coalesce(quoted(c) if kind == "string" else F.col(c).cast("string"), F.lit("")) for c, kind in df.dtypes]
    body = df.select(F.concat_ws(",", *cells).alias("value"))
    for part, rows in enumerate(body.randomSplit([1.0] * parts, 5)):
        lines = spark.createDataFrame([(header,)], "value string").unionByName(rows).coalesce(1)
        lines.write.mode("append" if part else "error").option("lineSep", "\r\n").text(folder)


def test_text_deliveries_give_the_same_warehouse(spark, odd_dir):
    text_dir = new_work_dir(spark, "test-csv")
    for t in (raw_src.RESORT_DIMENSIONS, raw_src.GUEST_DEMOGRAPHICS, raw_src.GUEST_VISITATION, raw_src.GUEST_TRANSACTIONS):
        _as_delimited_text(spark, raw_src.read_raw_dir(spark, odd_dir, t), f"{text_dir}/{t}.csv")
    stores = [TableStore.fresh(spark, "test-warehouse") for _ in range(2)]
    features = warehouse.refresh_from_text(spark, text_dir, stores[0])
    assert features.count() > 0
    warehouse.warehouse_refresh(spark, odd_dir, stores[1])
    for table in [name for name, *_ in warehouse.SILVER_STEPS] + ["gold_features"]:
        a, b = (store.read(table) for store in stores)
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_text_fields_survive(spark):
    names = ["plain", "", None, " both ends ", "a,b", 'say "hi"', '"', "two\nlines", "two\r\nlines", "end\r", "\n", "\\", "back\\", "Zürich 日本", "#x", "null", "a\tb", " "]
    rows = [(i, name, None if i % 2 else "") for i, name in enumerate(names)]
    folder = new_work_dir(spark, "test-fields")
    _as_delimited_text(spark, spark.createDataFrame(rows, "resort_key long, resort string, state string").select("state", "resort", "resort_key"), folder)
    assert sorted(tuple(r) for r in raw_src.read_delimited(spark, folder, raw_src.RESORT_DIMENSIONS).collect()) == rows


def test_files_with_other_columns_fail_the_load(spark):
    folder = new_work_dir(spark, "test-headers")
    rows = spark.createDataFrame([(1, "x", "y")], "resort_key long, resort string, state string")
    _as_delimited_text(spark, rows, folder, 1)
    rows.select("state", "resort", "resort_key").select(F.lit("State,Resort,Resort Key\r\ny,x,1").alias("value")).write.mode("append").text(folder)
    with pytest.raises(Exception, match="(?i)header"):
        raw_src.read_delimited(spark, folder, raw_src.RESORT_DIMENSIONS).collect()


def test_table_store_replaces_atomically_and_resumes(spark):
    store = TableStore.fresh(spark, "test-store")
    assert not store.exists("t")
    store.publish("t", spark.createDataFrame([(1,)], "x int"), run_id="r1")
    store.publish("t", spark.createDataFrame([(2,), (3,)], "x int"), run_id="r2")
    assert sorted(r.x for r in store.read("t").collect()) == [2, 3]
    assert store.committed_in_run("t", "r1") and not store.committed_in_run("t", "r3")
    assert store.register_views() == ["t"]
    assert spark.sql("SELECT sum(x) AS s FROM t").first().s == 5


def test_raw_reader_rejects_a_missing_column(spark):
    folder = new_work_dir(spark, "test-raw")
    spark.createDataFrame([(1, "x")], "resort_key long, resort string").write.parquet(folder)
    try:
        raw_src.read_raw(spark, folder, raw_src.RESORT_DIMENSIONS)
    except ValueError as exc:
        assert "state" in str(exc)
    else:
        raise AssertionError("a missing column must be reported")


def test_timestamp_literal_ignores_session_zone(spark):
    from chairlift.functions.columns import timestamp_ntz_literal
    spark.conf.set("spark.sql.session.timeZone", "America/Denver")
    try:
        value = spark.range(1).select(timestamp_ntz_literal(dt.datetime(2024, 5, 1, 8, 30)).alias("t")).first().t
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert value == dt.datetime(2024, 5, 1, 8, 30)
