-- needs: silver_tables, gold_tables
SELECT customer_key, visit_key, visit_start_date, visit_end_date,
       out_of_state, trip_length_days, is_weekend, gap_days
FROM trips_with_gaps
