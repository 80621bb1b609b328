"""Incremental jobs: apply the raw deliveries batch by batch, in landing order.

A batch is every row that landed in one landing period (by default a calendar
year of ``loaded_at``), so late rows arrive in a later batch than the events
they describe. The final tables do not depend on how the deliveries are cut.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairlift.functions.columns import timestamp_ntz_literal
from chairlift.operators import history, running_audit, staging, upsert
from chairlift.session import new_work_dir
from chairlift.sources import raw as raw_src

LANDING_PERIOD = "year"
UNDATED = "undated"
STAMP = "%Y%m%dT%H%M%S"
AUDITED = (raw_src.GUEST_DEMOGRAPHICS, raw_src.GUEST_VISITATION, raw_src.GUEST_TRANSACTIONS, raw_src.SEASON_RENEWALS)


def _period_of(period: str):
    """Start of a row's landing period, as text that is safe in a folder name; rows without a time form one of their own."""
    return F.coalesce(F.date_format(F.date_trunc(period, "loaded_at"), "yyyyMMdd'T'HHmmss"), F.lit(UNDATED))


def landing_periods(*tables: DataFrame, period: str = LANDING_PERIOD) -> list[str]:
    """Distinct landing periods over the given raw tables, oldest first."""
    found: set[str] = set()
    for t in tables:
        found |= {r[0] for r in t.select(_period_of(period)).distinct().collect()}
    return sorted(found)


def in_period(raw: DataFrame, start: str, period: str = LANDING_PERIOD) -> DataFrame:
    """The rows that landed in one period; a plain range of times, so that Parquet files outside it are skipped."""
    if start == UNDATED:
        return raw.where(F.col("loaded_at").isNull())
    first = timestamp_ntz_literal(dt.datetime.strptime(start, STAMP))
    return raw.where((F.col("loaded_at") >= first) & (F.col("loaded_at") < F.timestamp_add(period.upper(), F.lit(1), first)))


def _upsert(spark: SparkSession, raw_dir: str, table: str, make, silver, period: str,
            root: str | None) -> DataFrame:
    """Merge every landing period into the table kept in `root`; periods it holds already are skipped."""
    raw = raw_src.read_raw_dir(spark, raw_dir, table)
    keyed = make(spark, root or new_work_dir(spark, f"upsert-{table}"))
    for start in landing_periods(raw, period=period):
        keyed.merge(in_period(raw, start, period), batch_id=f"{table}-{start}")
    return silver(keyed.read())


def upsert_silver_guests(spark: SparkSession, raw_dir: str, period: str = LANDING_PERIOD,
                          root: str | None = None) -> DataFrame:
    """Silver guests after merging every delivery: the latest version of each customer."""
    return _upsert(spark, raw_dir, raw_src.GUEST_DEMOGRAPHICS, upsert.guest_table, upsert.silver_guests, period, root)


def upsert_silver_visits(spark: SparkSession, raw_dir: str, period: str = LANDING_PERIOD,
                          root: str | None = None) -> DataFrame:
    """Silver visits after merging every delivery: the latest version of each visit."""
    return _upsert(spark, raw_dir, raw_src.GUEST_VISITATION, upsert.visit_table, upsert.silver_visits, period, root)


def upsert_silver_transactions(spark: SparkSession, raw_dir: str, period: str = LANDING_PERIOD,
                                root: str | None = None) -> DataFrame:
    """Silver purchases after merging every delivery: the latest version of each purchase."""
    return _upsert(spark, raw_dir, raw_src.GUEST_TRANSACTIONS, upsert.transaction_table,
                   upsert.silver_transactions, period, root)


def guest_history(spark: SparkSession, raw_dir: str, period: str = LANDING_PERIOD, root: str | None = None) -> DataFrame:
    """Every version of each customer's age, state and label, after merging every delivery."""
    return _upsert(spark, raw_dir, raw_src.GUEST_DEMOGRAPHICS, history.guest_deliveries, history.guest_versions, period, root)


def incremental_customer_features(spark: SparkSession, raw_dir: str, period: str = LANDING_PERIOD,
                                  root: str | None = None) -> DataFrame:
    """Feature table kept current through every landing period's deliveries."""
    guests = raw_src.read_raw_dir(spark, raw_dir, raw_src.GUEST_DEMOGRAPHICS)
    visits = raw_src.read_raw_dir(spark, raw_dir, raw_src.GUEST_VISITATION)
    transactions = raw_src.read_raw_dir(spark, raw_dir, raw_src.GUEST_TRANSACTIONS)
    resorts = staging.stage_resorts(raw_src.read_raw_dir(spark, raw_dir, raw_src.RESORT_DIMENSIONS))
    state = upsert.IncrementalFeatures(spark, root or new_work_dir(spark, "incremental"), resorts)
    for start in landing_periods(guests, visits, transactions, period=period):
        state.apply(upsert.Batch(f"landed-{start}", in_period(guests, start, period),
                                 in_period(visits, start, period), in_period(transactions, start, period)))
    return state.features.read()


def delivery_audit(spark: SparkSession, raw_dir: str, period: str = LANDING_PERIOD, root: str | None = None) -> DataFrame:
    """The health of every raw column after each monthly delivery.

    Landing periods of one or more whole months are audited one after the other; with a
    `root` of earlier runs, only those that are new.
    """
    tables = {t: raw_src.read_raw_dir(spark, raw_dir, t) for t in AUDITED}
    summaries = running_audit.summary_table(spark, root or new_work_dir(spark, "delivery-audit"))
    for start in landing_periods(*tables.values(), period=period):
        running_audit.audit_delivery(summaries, {t: in_period(raw, start, period) for t, raw in tables.items()}, f"landed-{start}")
    return running_audit.running_audit(summaries.read())
