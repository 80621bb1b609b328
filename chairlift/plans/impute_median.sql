-- needs: silver_tables, gold_tables
, medians AS (
    SELECT
           CAST(quantile_cont(age, 0.5) AS DOUBLE) AS m0,
           CAST(quantile_cont(min_trip_length, 0.5) AS DOUBLE) AS m1,
           CAST(quantile_cont(max_trip_length, 0.5) AS DOUBLE) AS m2,
           CAST(quantile_cont(avg_trip_length, 0.5) AS DOUBLE) AS m3,
           CAST(quantile_cont(total_days_on_mountain, 0.5) AS DOUBLE) AS m4,
           CAST(quantile_cont(total_days_in_state, 0.5) AS DOUBLE) AS m5,
           CAST(quantile_cont(total_days_out_of_state, 0.5) AS DOUBLE) AS m6,
           CAST(quantile_cont(total_trips, 0.5) AS DOUBLE) AS m7,
           CAST(quantile_cont(total_trips_in_state, 0.5) AS DOUBLE) AS m8,
           CAST(quantile_cont(total_trips_out_of_state, 0.5) AS DOUBLE) AS m9,
           CAST(quantile_cont(pct_trips_out_of_state, 0.5) AS DOUBLE) AS m10,
           CAST(quantile_cont(biggest_gap_days, 0.5) AS DOUBLE) AS m11,
           CAST(quantile_cont(smallest_gap_days, 0.5) AS DOUBLE) AS m12,
           CAST(quantile_cont(avg_gap_days, 0.5) AS DOUBLE) AS m13,
           CAST(quantile_cont(total_rentals, 0.5) AS DOUBLE) AS m14,
           CAST(quantile_cont(total_lessons, 0.5) AS DOUBLE) AS m15,
           CAST(quantile_cont(is_single_trip_customer, 0.5) AS DOUBLE) AS m16,
           CAST(quantile_cont(total_trips_out_of_state_nonzero, 0.5) AS DOUBLE) AS m17,
           CAST(quantile_cont(total_days_out_of_state_nonzero, 0.5) AS DOUBLE) AS m18,
           CAST(quantile_cont(pct_trips_out_of_state_nonzero, 0.5) AS DOUBLE) AS m19,
           CAST(quantile_cont(total_lessons_nonzero, 0.5) AS DOUBLE) AS m20,
           CAST(quantile_cont(biggest_gap_days_filled, 0.5) AS DOUBLE) AS m21,
           CAST(quantile_cont(smallest_gap_days_filled, 0.5) AS DOUBLE) AS m22,
           CAST(quantile_cont(avg_gap_days_filled, 0.5) AS DOUBLE) AS m23
    FROM gold_features
)
, per_column AS (
SELECT 0 AS pos, 'age' AS feature, m0 AS fill_value FROM medians
UNION ALL SELECT 1 AS pos, 'min_trip_length' AS feature, m1 AS fill_value FROM medians
UNION ALL SELECT 2 AS pos, 'max_trip_length' AS feature, m2 AS fill_value FROM medians
UNION ALL SELECT 3 AS pos, 'avg_trip_length' AS feature, m3 AS fill_value FROM medians
UNION ALL SELECT 4 AS pos, 'total_days_on_mountain' AS feature, m4 AS fill_value FROM medians
UNION ALL SELECT 5 AS pos, 'total_days_in_state' AS feature, m5 AS fill_value FROM medians
UNION ALL SELECT 6 AS pos, 'total_days_out_of_state' AS feature, m6 AS fill_value FROM medians
UNION ALL SELECT 7 AS pos, 'total_trips' AS feature, m7 AS fill_value FROM medians
UNION ALL SELECT 8 AS pos, 'total_trips_in_state' AS feature, m8 AS fill_value FROM medians
UNION ALL SELECT 9 AS pos, 'total_trips_out_of_state' AS feature, m9 AS fill_value FROM medians
UNION ALL SELECT 10 AS pos, 'pct_trips_out_of_state' AS feature, m10 AS fill_value FROM medians
UNION ALL SELECT 11 AS pos, 'biggest_gap_days' AS feature, m11 AS fill_value FROM medians
UNION ALL SELECT 12 AS pos, 'smallest_gap_days' AS feature, m12 AS fill_value FROM medians
UNION ALL SELECT 13 AS pos, 'avg_gap_days' AS feature, m13 AS fill_value FROM medians
UNION ALL SELECT 14 AS pos, 'total_rentals' AS feature, m14 AS fill_value FROM medians
UNION ALL SELECT 15 AS pos, 'total_lessons' AS feature, m15 AS fill_value FROM medians
UNION ALL SELECT 16 AS pos, 'is_single_trip_customer' AS feature, m16 AS fill_value FROM medians
UNION ALL SELECT 17 AS pos, 'total_trips_out_of_state_nonzero' AS feature, m17 AS fill_value FROM medians
UNION ALL SELECT 18 AS pos, 'total_days_out_of_state_nonzero' AS feature, m18 AS fill_value FROM medians
UNION ALL SELECT 19 AS pos, 'pct_trips_out_of_state_nonzero' AS feature, m19 AS fill_value FROM medians
UNION ALL SELECT 20 AS pos, 'total_lessons_nonzero' AS feature, m20 AS fill_value FROM medians
UNION ALL SELECT 21 AS pos, 'biggest_gap_days_filled' AS feature, m21 AS fill_value FROM medians
UNION ALL SELECT 22 AS pos, 'smallest_gap_days_filled' AS feature, m22 AS fill_value FROM medians
UNION ALL SELECT 23 AS pos, 'avg_gap_days_filled' AS feature, m23 AS fill_value FROM medians
)
SELECT feature, fill_value FROM per_column WHERE fill_value IS NOT NULL
