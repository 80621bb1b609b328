"""Warehouse jobs: raw deliveries to silver tables to gold customer features.

Every job takes the folder that holds the raw tables (``<name>.parquet``).
Gold tables are lazy DataFrames over the staged raw tables, like views; the
refresh job stores silver and gold as replaceable tables and can resume a
stopped run.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from chairlift.operators import features as feat
from chairlift.operators import quality, staging
from chairlift.sources import raw as raw_src
from chairlift.sources.tables import TableStore

log = logging.getLogger(__name__)


@dataclass
class Silver:
    """The four staged tables, one row per raw row."""
    resorts: DataFrame
    guests: DataFrame
    visits: DataFrame
    transactions: DataFrame


def read_raw_tables(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    return {t: raw_src.read_raw_dir(spark, raw_dir, t) for t in (
        raw_src.RESORT_DIMENSIONS, raw_src.GUEST_DEMOGRAPHICS,
        raw_src.GUEST_VISITATION, raw_src.GUEST_TRANSACTIONS)}


def silver_from_raw(spark: SparkSession, raw_dir: str) -> Silver:
    raw = read_raw_tables(spark, raw_dir)
    return Silver(
        resorts=staging.stage_resorts(raw[raw_src.RESORT_DIMENSIONS]),
        guests=staging.stage_guests(raw[raw_src.GUEST_DEMOGRAPHICS]),
        visits=staging.stage_visits(raw[raw_src.GUEST_VISITATION]),
        transactions=staging.stage_transactions(raw[raw_src.GUEST_TRANSACTIONS]),
    )


def _stage(spark: SparkSession, raw_dir: str, table: str, silver_name: str, stage,
           store: TableStore | None, strict: bool) -> DataFrame:
    """Stage one raw table, replace its silver table and run its declared tests."""
    store = store or TableStore.fresh(spark, "warehouse")
    store.publish(silver_name, stage(raw_src.read_raw_dir(spark, raw_dir, table)))
    written = store.read(silver_name)
    report = quality.declared_tests({silver_name: written})
    failed = report.where("NOT passed").collect()
    for row in failed:
        log.warning("%s.%s %s: %d failures", row.model, row.column_name, row.test, row.failures)
    if strict and failed:
        raise quality.DataAuditError(f"{silver_name}: {len(failed)} declared tests failed")
    return written


def stage_resorts(spark: SparkSession, raw_dir: str, store: TableStore | None = None,
                  strict: bool = False) -> DataFrame:
    """Typed silver resort table: key, upper-cased name, state."""
    return _stage(spark, raw_dir, raw_src.RESORT_DIMENSIONS, "silver_resorts",
                  staging.stage_resorts, store, strict)


def stage_guests(spark: SparkSession, raw_dir: str, store: TableStore | None = None,
                 strict: bool = False) -> DataFrame:
    """Typed silver guest table with a boolean renewal label.

    Raw rows whose label text is not a known spelling are logged as rejects;
    they stay in silver with a NULL label.
    """
    rejects = staging.guest_label_rejects(raw_src.read_raw_dir(spark, raw_dir, raw_src.GUEST_DEMOGRAPHICS))
    n_rejects = rejects.count()
    if n_rejects:
        log.warning("silver_guests: %d raw rows have an unrecognised renewal label", n_rejects)
    return _stage(spark, raw_dir, raw_src.GUEST_DEMOGRAPHICS, "silver_guests",
                  staging.stage_guests, store, strict)


def stage_visits(spark: SparkSession, raw_dir: str, store: TableStore | None = None,
                 strict: bool = False) -> DataFrame:
    """Typed silver visit table."""
    return _stage(spark, raw_dir, raw_src.GUEST_VISITATION, "silver_visits",
                  staging.stage_visits, store, strict)


def stage_transactions(spark: SparkSession, raw_dir: str, store: TableStore | None = None,
                       strict: bool = False) -> DataFrame:
    """Typed silver transaction table with upper-cased product names."""
    return _stage(spark, raw_dir, raw_src.GUEST_TRANSACTIONS, "silver_transactions",
                  staging.stage_transactions, store, strict)


def guest_label_rejects(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw guest rows whose label text is not a recognised true/false spelling."""
    return staging.guest_label_rejects(raw_src.read_raw_dir(spark, raw_dir, raw_src.GUEST_DEMOGRAPHICS))


def customer_trips(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per-customer trip lengths, days and trips in and out of state, and gaps."""
    s = silver_from_raw(spark, raw_dir)
    return feat.customer_trips_from_silver(s.guests, s.visits, s.resorts)


def trip_gaps(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per-trip flags and the days since the customer's previous trip ended."""
    s = silver_from_raw(spark, raw_dir)
    return feat.trip_gaps_from_silver(s.guests, s.visits, s.resorts)


def customer_purchases(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per-customer rental and lesson counts over all purchases."""
    return feat.customer_purchases(silver_from_raw(spark, raw_dir).transactions)


def customer_features(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The gold feature table, one row per customer (per guest row)."""
    s = silver_from_raw(spark, raw_dir)
    return feat.customer_features_from_silver(s.guests, s.visits, s.resorts, s.transactions)


def visit_detail(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Purchase-level detail of each known-resort visit of a known guest."""
    s = silver_from_raw(spark, raw_dir)
    return feat.visit_detail(s.guests, s.visits, s.resorts, s.transactions)


SILVER_STEPS = (
    ("silver_resorts", raw_src.RESORT_DIMENSIONS, staging.stage_resorts),
    ("silver_guests", raw_src.GUEST_DEMOGRAPHICS, staging.stage_guests),
    ("silver_visits", raw_src.GUEST_VISITATION, staging.stage_visits),
    ("silver_transactions", raw_src.GUEST_TRANSACTIONS, staging.stage_transactions),
)


def refresh(spark: SparkSession, raw_dir: str, store: TableStore, run_id: str | None = None,
            strict: bool = False, read=raw_src.read_raw_dir) -> str:
    """Rebuild the four silver tables, then gold trips, purchases and features.

    `read` gives a raw table of the folder: from Parquet by default, from
    delimited text with ``raw.read_delimited_dir``.

    Each table is replaced atomically and tagged with run_id; calling again
    with the same run_id resumes at the first table that run did not commit.
    Gold tables are computed from the stored silver tables, so each step
    reads finished tables rather than recomputing its inputs. The declared
    tests run at the end and are stored as table ``declared_tests``.
    Returns the run id.
    """
    run_id = run_id or uuid.uuid4().hex

    def step(name: str, build) -> None:
        if store.committed_in_run(name, run_id):
            log.info("%s already committed by run %s", name, run_id)
            return
        store.publish(name, build(), run_id=run_id)

    for name, table, stage in SILVER_STEPS:
        step(name, lambda t=table, s=stage: s(read(spark, raw_dir, t)))
    step("gold_trips", lambda: feat.customer_trips_from_silver(
        store.read("silver_guests"), store.read("silver_visits"), store.read("silver_resorts")))
    step("gold_purchases", lambda: feat.customer_purchases(store.read("silver_transactions")))
    step("gold_features", lambda: feat.customer_features(
        store.read("gold_trips"), store.read("gold_purchases"), store.read("silver_guests")))
    step("declared_tests", lambda: quality.declared_tests(
        {name: store.read(name) for name in quality.DECLARED_TESTS}))

    failed = store.read("declared_tests").where("NOT passed").collect()
    for row in failed:
        log.warning("%s.%s %s: %d failures", row.model, row.column_name, row.test, row.failures)
    if strict and failed:
        raise quality.DataAuditError(f"{len(failed)} declared tests failed")
    return run_id


def warehouse_refresh(spark: SparkSession, raw_dir: str, store: TableStore | None = None,
                      run_id: str | None = None, strict: bool = False) -> DataFrame:
    """Run the refresh and return the stored gold feature table."""
    store = store or TableStore.fresh(spark, "warehouse")
    refresh(spark, raw_dir, store, run_id=run_id, strict=strict)
    return store.read("gold_features")


def refresh_from_text(spark: SparkSession, text_dir: str, store: TableStore | None = None,
                      run_id: str | None = None, strict: bool = False) -> DataFrame:
    """Run the refresh on deliveries of delimited text (``<table>.csv``) and return the gold feature table."""
    store = store or TableStore.fresh(spark, "warehouse")
    refresh(spark, text_dir, store, run_id=run_id, strict=strict, read=raw_src.read_delimited_dir)
    return store.read("gold_features")


def declared_tests(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The 22 declared not-NULL and unique assertions on silver and gold tables."""
    store = TableStore.fresh(spark, "warehouse")
    refresh(spark, raw_dir, store)
    return store.read("declared_tests")


def referential_coverage(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows the feature joins drop or cannot attach: unknown guests, resorts, visits."""
    s = silver_from_raw(spark, raw_dir)
    return quality.referential_coverage(s.guests, s.visits, s.resorts, s.transactions)


def primary_key_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Key health of each silver table and of the feature table."""
    s = silver_from_raw(spark, raw_dir)
    features = feat.customer_features_from_silver(s.guests, s.visits, s.resorts, s.transactions)
    return quality.primary_key_check([
        ("silver_resorts", s.resorts, "resort_key"),
        ("silver_guests", s.guests, "customer_key"),
        ("silver_visits", s.visits, "visit_key"),
        ("silver_transactions", s.transactions, "purchase_key"),
        ("customer_features", features, "customer_key"),
    ])
