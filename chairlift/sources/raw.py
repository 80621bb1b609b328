"""Readers for the raw (bronze) deliveries.

Raw tables arrive as Parquet files or as delimited text with a header. Either
way they are read by column name against a declared schema, never by position
and never with type inference, so a reordered or widened file still loads.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RESORT_DIMENSIONS = "resort_dimensions"
GUEST_DEMOGRAPHICS = "guest_demographics"
GUEST_VISITATION = "guest_visitation"
GUEST_TRANSACTIONS = "guest_transactions"
SEASON_RENEWALS = "season_renewals"
ML_MODELS = "ml_models"

RAW_SCHEMAS: dict[str, T.StructType] = {
    RESORT_DIMENSIONS: T.StructType([
        T.StructField("resort_key", T.LongType()),
        T.StructField("resort", T.StringType()),
        T.StructField("state", T.StringType()),
    ]),
    GUEST_DEMOGRAPHICS: T.StructType([
        T.StructField("customer_key", T.LongType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("renewal_in_subsequent_season", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]),
    GUEST_VISITATION: T.StructType([
        T.StructField("visit_key", T.LongType()),
        T.StructField("resort_key", T.LongType()),
        T.StructField("customer_key", T.LongType()),
        T.StructField("visit_start_date", T.TimestampNTZType()),
        T.StructField("visit_end_date", T.TimestampNTZType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]),
    GUEST_TRANSACTIONS: T.StructType([
        T.StructField("purchase_key", T.LongType()),
        T.StructField("visit_key", T.LongType()),
        T.StructField("customer_key", T.LongType()),
        T.StructField("purchase_date", T.TimestampNTZType()),
        T.StructField("purchase_product", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]),
    SEASON_RENEWALS: T.StructType([
        T.StructField("customer_key", T.LongType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("renewed", T.BooleanType()),
        T.StructField("outcome_at", T.TimestampNTZType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]),
    ML_MODELS: T.StructType([
        T.StructField("model_id", T.StringType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("trained_at", T.TimestampNTZType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("f2_score", T.DoubleType()),
        T.StructField("metrics", T.StringType()),
        T.StructField("hyperparameters", T.StringType()),
        T.StructField("model_path", T.StringType()),
    ]),
}


def raw_path(raw_dir: str, table: str) -> str:
    return f"{raw_dir.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a raw Parquet table by column name with its declared schema.

    Parquet binds columns by name, so the declared schema only has to agree
    on names and types; a missing column is reported instead of read as NULL.
    """
    schema = RAW_SCHEMAS[table]
    present = {c.lower() for c in spark.read.parquet(path).columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise ValueError(f"{path} lacks columns {missing} of {table}")
    return spark.read.schema(schema).parquet(path)


def read_raw_dir(spark: SparkSession, raw_dir: str, table: str) -> DataFrame:
    return read_raw(spark, raw_path(raw_dir, table), table)


# What Spark puts for a field without a value; with its default, quoted empty text would be NULL too.
NO_VALUE = "\x01NULL\x01"


def _header_token(name: str) -> str:
    """Header names match ignoring case, blanks and punctuation."""
    return re.sub(r"[^0-9a-z]", "", name.lower())


def read_delimited(spark: SparkSession, path: str, table: str, sep: str = ",",
                   timestamp_format: str | None = None) -> DataFrame:
    """Read delimited text with a header into the declared raw schema.

    Every field is read as text first (an explicit CSV schema would bind by
    position), matched to the declared column by header name, then cast with
    ANSI casts so a malformed value fails the load instead of turning NULL.
    Windows line ends and spaces in header names are accepted. Quoted fields
    keep separators, doubled quotes, line breaks and outer blanks; an empty field
    is NULL unless it is quoted.

    Since a field may hold line breaks, Spark cannot split a file: one task
    streams through it, so a large delivery should come as many files. All files
    below `path` need the same header; another one fails the load.
    """
    schema = RAW_SCHEMAS[table]
    # Spark's own detection of line ends would also change those inside quoted fields.
    header = spark.read.option("lineSep", "\n").text(path).first()
    line_end = "\r\n" if header and header[0].endswith("\r") else "\n"
    text = (spark.read.option("header", True).option("lineSep", line_end).option("enforceSchema", False).option("sep", sep)
            .option("multiLine", True).option("quote", '"').option("escape", '"')
            .option("nullValue", NO_VALUE).option("emptyValue", "").option("mode", "FAILFAST").csv(path))
    by_token = {_header_token(c): c for c in text.columns}
    cols = []
    for field in schema.fields:
        source = by_token.get(_header_token(field.name))
        if source is None:
            if field.name == "loaded_at":
                cols.append(F.lit(None).cast(field.dataType).alias(field.name))
                continue
            raise ValueError(f"{path} has no column for {field.name}")
        value = F.col(f"`{source}`")
        if isinstance(field.dataType, T.TimestampNTZType) and timestamp_format:
            cols.append(F.to_timestamp_ntz(value, F.lit(timestamp_format)).alias(field.name))
        else:
            cols.append(value.cast(field.dataType).alias(field.name))
    return text.select(*cols)


def read_delimited_dir(spark: SparkSession, text_dir: str, table: str) -> DataFrame:
    """A table's delivery as ``<table>.csv``, a file or a folder of files."""
    return read_delimited(spark, f"{text_dir.rstrip('/')}/{table}.csv", table)
