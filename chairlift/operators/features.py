"""Silver to gold: one behaviour row per customer.

The gold tables answer: for each customer, how many trips, how long, how far
apart, how many out of their home state, and what they bought.

Partitioning. Trips are clustered on (customer_key, time bucket) rather than on
customer_key alone. One customer (a group-sales account, say) may own a large
share of all visits; clustering on the customer would put all of its trips in
one task for the de-duplication and the gap window. With a time bucket in the
key those steps are split across many tasks, and the gap across a bucket edge
is completed from a small per-bucket summary. The per-customer aggregates that
follow are partial-then-final aggregations, which absorb a hot key map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chairlift.functions.columns import (calendar_days, is_weekend, out_of_state,
                                         positive_flag, trip_length)

# Width of the time buckets that split one customer's trips across tasks.
GAP_BUCKET_DAYS = 28
# Trips without a start date sort last; they are bucketed by visit key ranges.
NULL_START_BUCKET_BASE = 10 ** 15
NULL_START_KEYS_PER_BUCKET = 1 << 16

TRIP_COLUMNS = ("customer_key", "visit_key", "visit_start_date", "visit_end_date",
                "out_of_state", "trip_length_days", "is_weekend")

CUSTOMER_TRIP_COLUMNS = (
    "customer_key", "min_trip_length", "max_trip_length", "avg_trip_length",
    "total_days_on_mountain", "total_days_in_state", "total_days_out_of_state",
    "total_trips", "total_trips_in_state", "total_trips_out_of_state",
    "pct_trips_out_of_state", "biggest_gap_days", "smallest_gap_days", "avg_gap_days",
)

CUSTOMER_FEATURE_COLUMNS = (
    "customer_key", "renewal_in_subsequent_season", "age", "guest_state",
    "min_trip_length", "max_trip_length", "avg_trip_length",
    "total_days_on_mountain", "total_days_in_state", "total_days_out_of_state",
    "total_trips", "total_trips_in_state", "total_trips_out_of_state",
    "pct_trips_out_of_state", "biggest_gap_days", "smallest_gap_days", "avg_gap_days",
    "total_rentals", "total_lessons", "is_single_trip_customer",
    "total_trips_out_of_state_nonzero", "total_days_out_of_state_nonzero",
    "pct_trips_out_of_state_nonzero", "total_lessons_nonzero",
    "biggest_gap_days_filled", "smallest_gap_days_filled", "avg_gap_days_filled",
)


def known_visits(guests: DataFrame, visits: DataFrame, resorts: DataFrame,
                 guest_columns=("guest_state",)) -> DataFrame:
    """Visits of known guests to known resorts (inner joins).

    Each visit row meets every guest row and every resort row with its key,
    so repeated dimension rows repeat the visit. Spark broadcasts the resort
    lookup by its statistics while it is small; guests are joined on
    customer_key with a shuffle, where adaptive execution splits a hot key.
    """
    resort_side = resorts.select("resort_key", "resort_state")
    guest_side = guests.select("customer_key", *guest_columns)
    return visits.join(resort_side, "resort_key").join(guest_side, "customer_key")


def flag_trips(visit_rows: DataFrame) -> DataFrame:
    start, end = F.col("visit_start_date"), F.col("visit_end_date")
    return visit_rows.select(
        "customer_key", "visit_key", "visit_start_date", "visit_end_date",
        out_of_state("guest_state", "resort_state").alias("out_of_state"),
        trip_length(start, end).alias("trip_length_days"),
        is_weekend(start).alias("is_weekend"),
    )


def _gap_bucket(bucket_days: int):
    start = F.col("visit_start_date")
    days = F.datediff(F.to_date(start), F.lit("1970-01-01").cast("date"))
    bucket = (F.when(start.isNotNull(), F.floor(days / F.lit(bucket_days)))
              .otherwise(F.lit(NULL_START_BUCKET_BASE)
                         + F.floor(F.col("visit_key") / F.lit(NULL_START_KEYS_PER_BUCKET)))
              .cast("long"))
    # Never NULL in fact; saying so lets the optimizer keep both uses of the
    # shuffled trips identical, so the shuffle is computed once and reused.
    return F.coalesce(bucket, F.lit(NULL_START_BUCKET_BASE - 1))


def _trip_order():
    """Trip order within a customer: start (NULL last), visit_key, end (NULL last), flag."""
    start, end = F.col("visit_start_date"), F.col("visit_end_date")
    return [start.isNull().alias("o1"), start.alias("o2"), F.col("visit_key").alias("o3"),
            end.isNull().alias("o4"), end.alias("o5"), F.col("out_of_state").alias("o6")]


def unique_trips(trips: DataFrame, bucket_days: int = GAP_BUCKET_DAYS) -> DataFrame:
    """Distinct trips, clustered on (customer_key, time bucket).

    A trip is identified by customer, visit, flag and both dates; repeated
    visit or guest rows collapse here. The repartition is the only shuffle
    for both this de-duplication and the gap window that follows.
    """
    return (trips.select(*TRIP_COLUMNS)
            .withColumn("_bucket", _gap_bucket(bucket_days))
            .repartition("customer_key", "_bucket")
            .distinct())


def trip_gaps(unique: DataFrame) -> DataFrame:
    """Days from the previous trip's end to each trip's start, per customer.

    The previous trip is found within the trip's time bucket by a window; for
    the first trip of a bucket it is the last trip of the customer's nearest
    earlier bucket, taken from one summary row per (customer, bucket). NULL for
    a customer's first trip or when either date is NULL; negative on overlap.
    """
    in_bucket = Window.partitionBy("customer_key", "_bucket").orderBy(*_trip_order())
    end_struct = F.struct(F.col("visit_end_date").alias("end"))
    windowed = (unique
                .withColumn("_prev", F.lag(end_struct, 1).over(in_bucket))
                .withColumn("_is_last", F.lead(F.lit(1), 1).over(in_bucket).isNull()))

    # One row per (customer, bucket): the end of the bucket's last trip, carried
    # to the customer's next non-empty bucket. Both branches read the same
    # shuffled rows, so the shuffle runs once.
    by_bucket = Window.partitionBy("customer_key").orderBy("_bucket")
    carried = (windowed.where("_is_last")
               .select("customer_key", "_bucket", end_struct.alias("_last"))
               .select("customer_key", "_bucket", F.lag("_last", 1).over(by_bucket).alias("_carry")))

    joined = windowed.join(carried, ["customer_key", "_bucket"])
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    return joined.select(
        *TRIP_COLUMNS,
        calendar_days(prev["end"], F.col("visit_start_date")).alias("gap_days"),
        "_bucket",
    )


def customer_trips(gaps: DataFrame) -> DataFrame:
    """Per-customer trip measures from trips with their gaps."""
    length, flag, gap = F.col("trip_length_days"), F.col("out_of_state"), F.col("gap_days")
    return gaps.groupBy("customer_key").agg(
        F.min(length).alias("min_trip_length"),
        F.max(length).alias("max_trip_length"),
        F.avg(length).alias("avg_trip_length"),
        F.sum(length).alias("total_days_on_mountain"),
        F.sum(F.when(flag == 0, length).otherwise(F.lit(0))).alias("total_days_in_state"),
        F.sum(F.when(flag == 1, length).otherwise(F.lit(0))).alias("total_days_out_of_state"),
        F.count("visit_key").alias("total_trips"),
        F.sum(F.when(flag == 0, F.lit(1)).otherwise(F.lit(0))).cast("long").alias("total_trips_in_state"),
        F.sum(F.when(flag == 1, F.lit(1)).otherwise(F.lit(0))).cast("long").alias("total_trips_out_of_state"),
        F.avg(flag).alias("pct_trips_out_of_state"),
        F.max(gap).alias("biggest_gap_days"),
        F.min(gap).alias("smallest_gap_days"),
        F.avg(gap).alias("avg_gap_days"),
    )


def customer_trips_from_silver(guests: DataFrame, visits: DataFrame, resorts: DataFrame,
                               bucket_days: int = GAP_BUCKET_DAYS) -> DataFrame:
    trips = flag_trips(known_visits(guests, visits, resorts))
    return customer_trips(trip_gaps(unique_trips(trips, bucket_days)))


def trip_gaps_from_silver(guests: DataFrame, visits: DataFrame, resorts: DataFrame,
                          bucket_days: int = GAP_BUCKET_DAYS) -> DataFrame:
    trips = flag_trips(known_visits(guests, visits, resorts))
    return trip_gaps(unique_trips(trips, bucket_days)).drop("_bucket")


def customer_purchases(transactions: DataFrame) -> DataFrame:
    """Rental and lesson counts per customer over all purchases.

    A product counts when its lower-cased text is exactly 'rental' or 'lesson';
    there is no trimming, so padded or plural spellings count as neither.
    The partial aggregation combines a hot customer's rows before the shuffle.
    """
    product = F.lower(F.col("purchase_product"))
    return transactions.groupBy("customer_key").agg(
        F.count_if(product == F.lit("rental")).alias("total_rentals"),
        F.count_if(product == F.lit("lesson")).alias("total_lessons"),
    )


def customer_features(trips: DataFrame, purchases: DataFrame, guests: DataFrame) -> DataFrame:
    """The gold feature table: trips, purchases, demographics and indicators.

    Starts from customers with a trip, so only customers with a visit to a
    known resort appear. Every guest row with the key is attached, so a
    repeated guest key repeats the feature row. All three inputs are keyed by
    customer_key and the joins are co-partitioned on it.
    """
    demographics = guests.select("customer_key", "renewal_in_subsequent_season", "age", "guest_state")
    joined = trips.join(purchases, "customer_key", "left").join(demographics, "customer_key", "left")
    rentals = F.coalesce(F.col("total_rentals"), F.lit(0)).cast("long")
    lessons = F.coalesce(F.col("total_lessons"), F.lit(0)).cast("long")
    return joined.select(
        "customer_key", "renewal_in_subsequent_season", "age", "guest_state",
        *CUSTOMER_TRIP_COLUMNS[1:],
        rentals.alias("total_rentals"),
        lessons.alias("total_lessons"),
        F.when(F.col("total_trips") == 1, F.lit(1)).otherwise(F.lit(0)).alias("is_single_trip_customer"),
        positive_flag("total_trips_out_of_state").alias("total_trips_out_of_state_nonzero"),
        positive_flag("total_days_out_of_state").alias("total_days_out_of_state_nonzero"),
        positive_flag("pct_trips_out_of_state").alias("pct_trips_out_of_state_nonzero"),
        positive_flag(lessons).alias("total_lessons_nonzero"),
        F.coalesce(F.col("biggest_gap_days"), F.lit(0).cast("long")).alias("biggest_gap_days_filled"),
        F.coalesce(F.col("smallest_gap_days"), F.lit(0).cast("long")).alias("smallest_gap_days_filled"),
        F.coalesce(F.col("avg_gap_days"), F.lit(0.0)).alias("avg_gap_days_filled"),
    )


def customer_features_from_silver(guests: DataFrame, visits: DataFrame, resorts: DataFrame,
                                  transactions: DataFrame,
                                  bucket_days: int = GAP_BUCKET_DAYS) -> DataFrame:
    trips = customer_trips_from_silver(guests, visits, resorts, bucket_days)
    return customer_features(trips, customer_purchases(transactions), guests)


def visit_detail(guests: DataFrame, visits: DataFrame, resorts: DataFrame,
                 transactions: DataFrame) -> DataFrame:
    """Purchase-level detail of each known-resort visit of a known guest.

    A visit with no purchase keeps one row with NULL purchase columns; a
    purchase attaches only when both its visit and its customer match.
    """
    base = known_visits(guests, visits, resorts,
                        guest_columns=("age", "renewal_in_subsequent_season", "guest_state"))
    purchases = transactions.select("customer_key", "visit_key", "purchase_key", "purchase_product")
    return base.join(purchases, ["customer_key", "visit_key"], "left").select(
        "customer_key", "visit_key", "resort_key", "visit_start_date", "visit_end_date",
        "age", "renewal_in_subsequent_season", "guest_state", "resort_state",
        "purchase_key", "purchase_product",
    )
