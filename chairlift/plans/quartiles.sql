-- needs: silver_tables, gold_tables
, quartile_values AS (
    SELECT
           CAST(quantile_cont(age, 0.25) AS DOUBLE) AS q1_0, CAST(quantile_cont(age, 0.75) AS DOUBLE) AS q3_0,
           CAST(quantile_cont(min_trip_length, 0.25) AS DOUBLE) AS q1_1, CAST(quantile_cont(min_trip_length, 0.75) AS DOUBLE) AS q3_1,
           CAST(quantile_cont(max_trip_length, 0.25) AS DOUBLE) AS q1_2, CAST(quantile_cont(max_trip_length, 0.75) AS DOUBLE) AS q3_2,
           CAST(quantile_cont(avg_trip_length, 0.25) AS DOUBLE) AS q1_3, CAST(quantile_cont(avg_trip_length, 0.75) AS DOUBLE) AS q3_3,
           CAST(quantile_cont(total_days_on_mountain, 0.25) AS DOUBLE) AS q1_4, CAST(quantile_cont(total_days_on_mountain, 0.75) AS DOUBLE) AS q3_4,
           CAST(quantile_cont(total_days_in_state, 0.25) AS DOUBLE) AS q1_5, CAST(quantile_cont(total_days_in_state, 0.75) AS DOUBLE) AS q3_5,
           CAST(quantile_cont(total_days_out_of_state, 0.25) AS DOUBLE) AS q1_6, CAST(quantile_cont(total_days_out_of_state, 0.75) AS DOUBLE) AS q3_6,
           CAST(quantile_cont(total_trips, 0.25) AS DOUBLE) AS q1_7, CAST(quantile_cont(total_trips, 0.75) AS DOUBLE) AS q3_7,
           CAST(quantile_cont(total_trips_in_state, 0.25) AS DOUBLE) AS q1_8, CAST(quantile_cont(total_trips_in_state, 0.75) AS DOUBLE) AS q3_8,
           CAST(quantile_cont(total_trips_out_of_state, 0.25) AS DOUBLE) AS q1_9, CAST(quantile_cont(total_trips_out_of_state, 0.75) AS DOUBLE) AS q3_9,
           CAST(quantile_cont(pct_trips_out_of_state, 0.25) AS DOUBLE) AS q1_10, CAST(quantile_cont(pct_trips_out_of_state, 0.75) AS DOUBLE) AS q3_10,
           CAST(quantile_cont(biggest_gap_days, 0.25) AS DOUBLE) AS q1_11, CAST(quantile_cont(biggest_gap_days, 0.75) AS DOUBLE) AS q3_11,
           CAST(quantile_cont(smallest_gap_days, 0.25) AS DOUBLE) AS q1_12, CAST(quantile_cont(smallest_gap_days, 0.75) AS DOUBLE) AS q3_12,
           CAST(quantile_cont(avg_gap_days, 0.25) AS DOUBLE) AS q1_13, CAST(quantile_cont(avg_gap_days, 0.75) AS DOUBLE) AS q3_13,
           CAST(quantile_cont(total_rentals, 0.25) AS DOUBLE) AS q1_14, CAST(quantile_cont(total_rentals, 0.75) AS DOUBLE) AS q3_14,
           CAST(quantile_cont(total_lessons, 0.25) AS DOUBLE) AS q1_15, CAST(quantile_cont(total_lessons, 0.75) AS DOUBLE) AS q3_15,
           CAST(quantile_cont(is_single_trip_customer, 0.25) AS DOUBLE) AS q1_16, CAST(quantile_cont(is_single_trip_customer, 0.75) AS DOUBLE) AS q3_16,
           CAST(quantile_cont(total_trips_out_of_state_nonzero, 0.25) AS DOUBLE) AS q1_17, CAST(quantile_cont(total_trips_out_of_state_nonzero, 0.75) AS DOUBLE) AS q3_17,
           CAST(quantile_cont(total_days_out_of_state_nonzero, 0.25) AS DOUBLE) AS q1_18, CAST(quantile_cont(total_days_out_of_state_nonzero, 0.75) AS DOUBLE) AS q3_18,
           CAST(quantile_cont(pct_trips_out_of_state_nonzero, 0.25) AS DOUBLE) AS q1_19, CAST(quantile_cont(pct_trips_out_of_state_nonzero, 0.75) AS DOUBLE) AS q3_19,
           CAST(quantile_cont(total_lessons_nonzero, 0.25) AS DOUBLE) AS q1_20, CAST(quantile_cont(total_lessons_nonzero, 0.75) AS DOUBLE) AS q3_20,
           CAST(quantile_cont(biggest_gap_days_filled, 0.25) AS DOUBLE) AS q1_21, CAST(quantile_cont(biggest_gap_days_filled, 0.75) AS DOUBLE) AS q3_21,
           CAST(quantile_cont(smallest_gap_days_filled, 0.25) AS DOUBLE) AS q1_22, CAST(quantile_cont(smallest_gap_days_filled, 0.75) AS DOUBLE) AS q3_22,
           CAST(quantile_cont(avg_gap_days_filled, 0.25) AS DOUBLE) AS q1_23, CAST(quantile_cont(avg_gap_days_filled, 0.75) AS DOUBLE) AS q3_23
    FROM gold_features
)
SELECT 'age' AS feature, q1_0 AS q1, q3_0 AS q3 FROM quartile_values
UNION ALL SELECT 'min_trip_length' AS feature, q1_1 AS q1, q3_1 AS q3 FROM quartile_values
UNION ALL SELECT 'max_trip_length' AS feature, q1_2 AS q1, q3_2 AS q3 FROM quartile_values
UNION ALL SELECT 'avg_trip_length' AS feature, q1_3 AS q1, q3_3 AS q3 FROM quartile_values
UNION ALL SELECT 'total_days_on_mountain' AS feature, q1_4 AS q1, q3_4 AS q3 FROM quartile_values
UNION ALL SELECT 'total_days_in_state' AS feature, q1_5 AS q1, q3_5 AS q3 FROM quartile_values
UNION ALL SELECT 'total_days_out_of_state' AS feature, q1_6 AS q1, q3_6 AS q3 FROM quartile_values
UNION ALL SELECT 'total_trips' AS feature, q1_7 AS q1, q3_7 AS q3 FROM quartile_values
UNION ALL SELECT 'total_trips_in_state' AS feature, q1_8 AS q1, q3_8 AS q3 FROM quartile_values
UNION ALL SELECT 'total_trips_out_of_state' AS feature, q1_9 AS q1, q3_9 AS q3 FROM quartile_values
UNION ALL SELECT 'pct_trips_out_of_state' AS feature, q1_10 AS q1, q3_10 AS q3 FROM quartile_values
UNION ALL SELECT 'biggest_gap_days' AS feature, q1_11 AS q1, q3_11 AS q3 FROM quartile_values
UNION ALL SELECT 'smallest_gap_days' AS feature, q1_12 AS q1, q3_12 AS q3 FROM quartile_values
UNION ALL SELECT 'avg_gap_days' AS feature, q1_13 AS q1, q3_13 AS q3 FROM quartile_values
UNION ALL SELECT 'total_rentals' AS feature, q1_14 AS q1, q3_14 AS q3 FROM quartile_values
UNION ALL SELECT 'total_lessons' AS feature, q1_15 AS q1, q3_15 AS q3 FROM quartile_values
UNION ALL SELECT 'is_single_trip_customer' AS feature, q1_16 AS q1, q3_16 AS q3 FROM quartile_values
UNION ALL SELECT 'total_trips_out_of_state_nonzero' AS feature, q1_17 AS q1, q3_17 AS q3 FROM quartile_values
UNION ALL SELECT 'total_days_out_of_state_nonzero' AS feature, q1_18 AS q1, q3_18 AS q3 FROM quartile_values
UNION ALL SELECT 'pct_trips_out_of_state_nonzero' AS feature, q1_19 AS q1, q3_19 AS q3 FROM quartile_values
UNION ALL SELECT 'total_lessons_nonzero' AS feature, q1_20 AS q1, q3_20 AS q3 FROM quartile_values
UNION ALL SELECT 'biggest_gap_days_filled' AS feature, q1_21 AS q1, q3_21 AS q3 FROM quartile_values
UNION ALL SELECT 'smallest_gap_days_filled' AS feature, q1_22 AS q1, q3_22 AS q3 FROM quartile_values
UNION ALL SELECT 'avg_gap_days_filled' AS feature, q1_23 AS q1, q3_23 AS q3 FROM quartile_values
