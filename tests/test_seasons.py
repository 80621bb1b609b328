import datetime as dt

import duckdb
import pandas as pd
import pytest

from chairlift.plans import incremental, reference_sql, seasons
from chairlift.session import new_work_dir
from chairlift.sources import raw as raw_src
from compare import RAW_TABLES, assert_same_rows


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_cohort_retention(spark, data_root, folder):
    found = seasons.cohort_retention(spark, f"{data_root}/{folder}")
    assert assert_same_rows(found, f"{data_root}/{folder}", reference_sql("cohort_retention")) > 0


def test_season_features_equal_a_build_from_what_had_landed(spark, odd_dir, tmp_path):
    found = seasons.season_features(spark, odd_dir).cache()
    for season in (2021, 2023):
        folder = tmp_path / str(season)
        folder.mkdir()
        for table in RAW_TABLES:
            dated = table.startswith("guest")
            duckdb.sql(f"COPY (SELECT * FROM read_parquet('{odd_dir}/{table}.parquet') "
                       + (f"WHERE loaded_at < TIMESTAMP '{season + 1}-05-01'" if dated else "") + f") TO '{folder}/{table}.parquet'")
        expected = f"""
            SELECT season, customer_key, renewed AS renewal_in_subsequent_season, outcome_at,
                   f.* EXCLUDE (customer_key, renewal_in_subsequent_season)
            FROM ({reference_sql("incremental_customer_features")}) f JOIN (
                SELECT *, row_number() OVER (PARTITION BY customer_key ORDER BY loaded_at DESC NULLS LAST,
                    outcome_at DESC NULLS LAST, renewed DESC NULLS LAST) AS rn
                FROM season_renewals WHERE season = {season}) o USING (customer_key) WHERE rn = 1"""
        assert assert_same_rows(found.where(f"season = {season}"), str(folder), expected) > 0


def test_feature_drift_matches_a_plain_computation(spark, odd_dir):
    rows = seasons.season_features(spark, odd_dir).toPandas()
    found = {(r.season, r.feature): r for r in seasons.feature_drift(spark, odd_dir).collect()}
    names = [c for c in rows.columns if c not in ("season", "customer_key", "renewal_in_subsequent_season", "outcome_at")]
    years = sorted(rows.season.unique())
    assert len(names) == 25 and len(found) == 25 * (len(years) - 1)
    for before, now in zip(years, years[1:]):
        for name in names:
            a, b = (rows.loc[rows.season == s, name] for s in (before, now))
            shares = pd.concat([x.value_counts(normalize=True) for x in (a, b)], axis=1).fillna(0).sort_index()
            gaps = shares.iloc[:, 0] - shares.iloc[:, 1]
            distance = gaps.abs().sum() / 2 if name == "guest_state" else gaps.cumsum().abs().max()
            row = found[now, name]
            assert row.previous_season == before and row.distance == pytest.approx(distance)
            assert row.null_change == pytest.approx(b.isna().mean() - a.isna().mean())


def test_upserts_continue_from_the_next_period(spark):
    root, folder = new_work_dir(spark, "t-resume"), new_work_dir(spark, "t-deliveries")
    path = f"{folder}/{raw_src.GUEST_DEMOGRAPHICS}.parquet"
    schema = raw_src.RAW_SCHEMAS[raw_src.GUEST_DEMOGRAPHICS]
    spark.createDataFrame([(1, 40, "yes", "CO", dt.datetime(2023, 1, 2)), (2, 30, "no", "UT", None)], schema).write.parquet(path)
    assert incremental.upsert_silver_guests(spark, folder, root=root).count() == 2
    # A row added to a period that was already merged shows that the period is not read again.
    spark.createDataFrame([(3, 50, "yes", "CO", dt.datetime(2023, 5, 2)), (1, 41, "no", "NV", dt.datetime(2024, 1, 2))],
                          schema).write.mode("append").parquet(path)
    found = incremental.upsert_silver_guests(spark, folder, root=root).collect()
    assert sorted((r.customer_key, r.age) for r in found) == [(1, 41), (2, 30)]
