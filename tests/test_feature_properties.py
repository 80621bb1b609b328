from pyspark.sql import functions as F

from chairlift.functions.columns import is_weekend, out_of_state, trip_length
from chairlift.operators import features as feat
from chairlift.plans import warehouse


def test_in_and_out_of_state_add_up(spark, odd_dir):
    trips = warehouse.customer_trips(spark, odd_dir)
    assert trips.where(F.col("total_trips_in_state") + F.col("total_trips_out_of_state")
                       != F.col("total_trips")).count() == 0
    complete = trips.where(F.col("total_days_in_state").isNotNull() & F.col("total_days_out_of_state").isNotNull()
                           & F.col("total_days_on_mountain").isNotNull())
    assert complete.where(F.col("total_days_in_state") + F.col("total_days_out_of_state")
                          != F.col("total_days_on_mountain")).count() == 0
    assert trips.where((F.col("pct_trips_out_of_state") < 0) | (F.col("pct_trips_out_of_state") > 1)).count() == 0


def test_trips_are_the_same_built_from_purchase_detail(spark, odd_dir):
    s = warehouse.silver_from_raw(spark, odd_dir)
    detail = feat.visit_detail(s.guests, s.visits, s.resorts, s.transactions)
    from_detail = detail.select(
        "customer_key", "visit_key", "visit_start_date", "visit_end_date",
        out_of_state("guest_state", "resort_state").alias("out_of_state"),
        trip_length("visit_start_date", "visit_end_date").alias("trip_length_days"),
        is_weekend("visit_start_date").alias("is_weekend"))
    via_detail = feat.customer_trips(feat.trip_gaps(feat.unique_trips(from_detail)))
    direct = warehouse.customer_trips(spark, odd_dir)
    assert via_detail.exceptAll(direct).count() == 0 and direct.exceptAll(via_detail).count() == 0


def test_a_hot_customer_split_over_many_buckets_keeps_its_gaps(spark, odd_dir):
    s = warehouse.silver_from_raw(spark, odd_dir)
    narrow = feat.customer_trips_from_silver(s.guests, s.visits, s.resorts, bucket_days=3)
    wide = feat.customer_trips_from_silver(s.guests, s.visits, s.resorts, bucket_days=100_000)
    assert narrow.exceptAll(wide).count() == 0 and wide.exceptAll(narrow).count() == 0
