"""An audit of raw columns that adds up over deliveries.

Each delivery of a table leaves one small row per column: exact counts, a sketch of
its distinct values (HyperLogLog) and one of its distribution (KLL). Sketches merge,
so the state of a column after any delivery is found from these rows alone, and a new
delivery is audited without reading earlier ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chairlift.operators.ordering import union_all
from chairlift.operators.quality import NULL_WARN_SHARE
from chairlift.sources.keyed import KeyedTable

DISTINCT_BITS = 14  # standard error 0.8%
QUANTILE_SIZE = 1000  # rank error below 0.4%
LANDED = "loaded_at"
MEASURED = ("age", "season")  # integers that are amounts, not identifiers

SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("column_name", T.StringType()), T.StructField("month", T.DateType()),
    T.StructField("rows", T.LongType()), T.StructField("nulls", T.LongType()),
    T.StructField("distinct_sketch", T.BinaryType()), T.StructField("value_sketch", T.BinaryType())])


def summary_table(spark: SparkSession, root: str) -> KeyedTable:
    """Where the summaries of all deliveries are kept."""
    return KeyedTable(spark, root, SCHEMA, ["table_name", "column_name", "month"], ["rows"])


def landing_month() -> Column:
    return F.trunc(LANDED, "month")


def day_share(time: str) -> Column:
    """How much of its day has passed at a time, from 0 to 1."""
    return (F.hour(time) * 3600 + F.minute(time) * 60 + F.expr(f"extract(SECOND FROM `{time}`)").cast("double")) / 86400


def amount(field: T.StructField) -> Column:
    """The number whose quartiles are followed: a measured value, or the days from a time to its landing; else NULL."""
    if field.name in MEASURED:
        return F.col(field.name).cast("double")
    if isinstance(field.dataType, (T.TimestampNTZType, T.TimestampType)):
        return F.datediff(F.to_date(LANDED), F.to_date(field.name)) + day_share(LANDED) - day_share(field.name)
    return F.lit(None).cast("double")


def summarise(raw: DataFrame, table: str) -> DataFrame:
    """One summary per column and landing month of `raw`; rows without a landing time belong to no delivery.

    All columns are summarised in one pass, and tasks send sketches instead of rows.
    """
    fields = [f for f in raw.schema.fields if f.name != LANDED]
    aggregates = [F.count(F.lit(1)).alias("rows")]
    for i, f in enumerate(fields):
        # Hashed, since sketches pass over empty text.
        value = F.when(F.col(f.name).isNotNull(), F.xxhash64(f.name))
        aggregates += [F.count_if(F.col(f.name).isNull()).alias(f"nulls{i}"), F.hll_sketch_agg(value, F.lit(DISTINCT_BITS)).alias(f"distinct{i}"),
                       F.kll_sketch_agg_double(amount(f), F.lit(QUANTILE_SIZE)).alias(f"values{i}")]
    wide = raw.where(F.col(LANDED).isNotNull()).groupBy(landing_month().alias("month")).agg(*aggregates)
    columns = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"nulls{i}").alias("nulls"), F.col(f"distinct{i}").alias("distinct_sketch"),
                                 F.col(f"values{i}").alias("value_sketch")) for i, f in enumerate(fields)])
    return wide.select(F.lit(table).alias("table_name"), "month", "rows", F.explode(columns).alias("c")).select("table_name", "month", "rows", "c.*")


def audit_delivery(summaries: KeyedTable, landed: dict[str, DataFrame], batch_id: str) -> bool:
    """Add the summaries of newly landed rows, given by table; False, without reading them, if this batch was added before.

    A batch holds whole deliveries: all rows of these tables that landed in one or more months.
    """
    return summaries.merge(union_all([summarise(raw, table) for table, raw in landed.items()]), batch_id)


def running_audit(summaries: DataFrame) -> DataFrame:
    """The state of every column after each delivery, over all rows landed until then."""
    so_far = Window.partitionBy("table_name", "column_name").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = summaries.select(
        "table_name", "column_name", "month", F.sum("rows").over(so_far).alias("rows"), F.sum("nulls").over(so_far).alias("nulls"),
        F.hll_union_agg("distinct_sketch").over(so_far).alias("distinct"), F.kll_merge_agg_double("value_sketch").over(so_far).alias("values"))
    quartile = lambda p: F.when(F.kll_sketch_get_n_double("values") > 0, F.kll_sketch_get_quantile_double("values", F.lit(p)))
    return state.select(
        "table_name", "column_name", "month", "rows", "nulls",
        F.when(F.col("nulls") / F.col("rows") > NULL_WARN_SHARE, "High").otherwise("OK").alias("status"),
        F.hll_sketch_estimate("distinct").alias("distinct_values"), quartile(0.25).alias("q1"), quartile(0.75).alias("q3"))
