"""Raw to silver: typed, renamed columns, one silver row per raw row.

Staging never filters, trims or de-duplicates; repeated deliveries are kept so
that the declared key tests can see them. Each function is a narrow
projection, so staging a table is a single scan with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chairlift.functions.columns import parse_label

SILVER_RESORT_COLUMNS = ("resort_key", "resort", "resort_state")
SILVER_GUEST_COLUMNS = ("customer_key", "age", "renewal_in_subsequent_season", "guest_state")
SILVER_VISIT_COLUMNS = ("visit_key", "resort_key", "customer_key", "visit_start_date", "visit_end_date")
SILVER_TRANSACTION_COLUMNS = ("purchase_key", "visit_key", "customer_key", "purchase_date",
                              "purchase_product")


def stage_resorts(raw: DataFrame) -> DataFrame:
    """Resort key, upper-cased name (full Unicode rules, blanks kept), state as given."""
    return raw.select(
        F.col("resort_key").cast("long").alias("resort_key"),
        F.upper(F.col("resort")).alias("resort"),
        F.col("state").alias("resort_state"),
    )


def guest_values(raw: DataFrame) -> list:
    return [
        F.col("customer_key").cast("long").alias("customer_key"),
        F.col("age").cast("int").alias("age"),
        parse_label("renewal_in_subsequent_season").alias("renewal_in_subsequent_season"),
        F.col("state").alias("guest_state"),
    ]


def stage_guests(raw: DataFrame) -> DataFrame:
    """Customer key and age as given, boolean renewal label, home state as given."""
    return raw.select(*guest_values(raw))


def visit_values(raw: DataFrame) -> list:
    return [
        F.col("visit_key").cast("long").alias("visit_key"),
        F.col("resort_key").cast("long").alias("resort_key"),
        F.col("customer_key").cast("long").alias("customer_key"),
        F.col("visit_start_date").cast("timestamp_ntz").alias("visit_start_date"),
        F.col("visit_end_date").cast("timestamp_ntz").alias("visit_end_date"),
    ]


def stage_visits(raw: DataFrame) -> DataFrame:
    """Visit keys and dates, copied unchanged; reversed dates are kept."""
    return raw.select(*visit_values(raw))


def transaction_values(raw: DataFrame) -> list:
    return [
        F.col("purchase_key").cast("long").alias("purchase_key"),
        F.col("visit_key").cast("long").alias("visit_key"),
        F.col("customer_key").cast("long").alias("customer_key"),
        F.col("purchase_date").cast("timestamp_ntz").alias("purchase_date"),
        F.upper(F.col("purchase_product")).alias("purchase_product"),
    ]


def stage_transactions(raw: DataFrame) -> DataFrame:
    """Purchase keys and date as given, product upper-cased but not trimmed."""
    return raw.select(*transaction_values(raw))


def guest_label_rejects(raw: DataFrame) -> DataFrame:
    """Raw guest rows whose non-NULL label text is no known true/false spelling.

    These are exactly the rows whose staged label is NULL although the raw text
    is not; they are reported for quarantine, not removed from silver.
    """
    label = F.col("renewal_in_subsequent_season")
    return (raw.where(label.isNotNull() & parse_label(label).isNull())
            .select("customer_key", "renewal_in_subsequent_season", "loaded_at"))
