"""Every version of each customer's attributes, with the time it held.

The stored history has one row per customer and landing time, merged batch by batch.
Versions are derived from it on read, so a late delivery that splits or joins
versions needs no stored row to change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chairlift.operators import staging
from chairlift.operators.upsert import GUEST_ORDER
from chairlift.sources import raw as raw_src
from chairlift.sources.keyed import KeyedTable

TRACKED = ["age", "renewal_in_subsequent_season", "guest_state"]


def guest_deliveries(spark: SparkSession, root: str) -> KeyedTable:
    """The delivery that counts per customer and landing time; ties go to the greatest content."""
    return KeyedTable(spark, root, raw_src.RAW_SCHEMAS[raw_src.GUEST_DEMOGRAPHICS], ["customer_key", "loaded_at"],
                      [c for c in GUEST_ORDER if c != "loaded_at"])


def guest_versions(deliveries: DataFrame) -> DataFrame:
    """Runs of deliveries with equal values as versions, numbered from 1 per customer.

    `deliveries` has one raw row per customer and landing time. A version holds from its
    first delivery to the next version's; the last has no end. Two NULLs are equal.
    """
    by_time = Window.partitionBy("customer_key").orderBy("loaded_at")
    values = deliveries.select(*staging.guest_values(deliveries), "loaded_at").withColumn("now", F.struct(*TRACKED))
    changes = values.withColumn("before", F.lag("now").over(by_time)).where(~F.col("now").eqNullSafe(F.col("before")))
    return changes.select(
        "customer_key", F.row_number().over(by_time).alias("version"), *TRACKED,
        F.col("loaded_at").alias("valid_from"), F.lead("loaded_at").over(by_time).alias("valid_to"))


def as_of(versions: DataFrame, time) -> DataFrame:
    """The version of each customer that held at `time`, a column or literal; none before its first delivery."""
    return versions.where((F.col("valid_from") <= time) & (F.col("valid_to").isNull() | (F.col("valid_to") > time)))
