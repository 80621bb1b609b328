-- needs: silver_tables, gold_tables
, null_counts AS (
    SELECT count(*) AS n,
           count(*) FILTER (WHERE customer_key IS NULL) AS z0,
           count(*) FILTER (WHERE renewal_in_subsequent_season IS NULL) AS z1,
           count(*) FILTER (WHERE age IS NULL) AS z2,
           count(*) FILTER (WHERE guest_state IS NULL) AS z3,
           count(*) FILTER (WHERE min_trip_length IS NULL) AS z4,
           count(*) FILTER (WHERE max_trip_length IS NULL) AS z5,
           count(*) FILTER (WHERE avg_trip_length IS NULL) AS z6,
           count(*) FILTER (WHERE total_days_on_mountain IS NULL) AS z7,
           count(*) FILTER (WHERE total_days_in_state IS NULL) AS z8,
           count(*) FILTER (WHERE total_days_out_of_state IS NULL) AS z9,
           count(*) FILTER (WHERE total_trips IS NULL) AS z10,
           count(*) FILTER (WHERE total_trips_in_state IS NULL) AS z11,
           count(*) FILTER (WHERE total_trips_out_of_state IS NULL) AS z12,
           count(*) FILTER (WHERE pct_trips_out_of_state IS NULL) AS z13,
           count(*) FILTER (WHERE biggest_gap_days IS NULL) AS z14,
           count(*) FILTER (WHERE smallest_gap_days IS NULL) AS z15,
           count(*) FILTER (WHERE avg_gap_days IS NULL) AS z16,
           count(*) FILTER (WHERE total_rentals IS NULL) AS z17,
           count(*) FILTER (WHERE total_lessons IS NULL) AS z18,
           count(*) FILTER (WHERE is_single_trip_customer IS NULL) AS z19,
           count(*) FILTER (WHERE total_trips_out_of_state_nonzero IS NULL) AS z20,
           count(*) FILTER (WHERE total_days_out_of_state_nonzero IS NULL) AS z21,
           count(*) FILTER (WHERE pct_trips_out_of_state_nonzero IS NULL) AS z22,
           count(*) FILTER (WHERE total_lessons_nonzero IS NULL) AS z23,
           count(*) FILTER (WHERE biggest_gap_days_filled IS NULL) AS z24,
           count(*) FILTER (WHERE smallest_gap_days_filled IS NULL) AS z25,
           count(*) FILTER (WHERE avg_gap_days_filled IS NULL) AS z26
    FROM gold_features
),
per_column AS (
    SELECT 'customer_key' AS column_name, z0 AS nulls, n FROM null_counts
    UNION ALL SELECT 'renewal_in_subsequent_season' AS column_name, z1 AS nulls, n FROM null_counts
    UNION ALL SELECT 'age' AS column_name, z2 AS nulls, n FROM null_counts
    UNION ALL SELECT 'guest_state' AS column_name, z3 AS nulls, n FROM null_counts
    UNION ALL SELECT 'min_trip_length' AS column_name, z4 AS nulls, n FROM null_counts
    UNION ALL SELECT 'max_trip_length' AS column_name, z5 AS nulls, n FROM null_counts
    UNION ALL SELECT 'avg_trip_length' AS column_name, z6 AS nulls, n FROM null_counts
    UNION ALL SELECT 'total_days_on_mountain' AS column_name, z7 AS nulls, n FROM null_counts
    UNION ALL SELECT 'total_days_in_state' AS column_name, z8 AS nulls, n FROM null_counts
    UNION ALL SELECT 'total_days_out_of_state' AS column_name, z9 AS nulls, n FROM null_counts
    UNION ALL SELECT 'total_trips' AS column_name, z10 AS nulls, n FROM null_counts
    UNION ALL SELECT 'total_trips_in_state' AS column_name, z11 AS nulls, n FROM null_counts
    UNION ALL SELECT 'total_trips_out_of_state' AS column_name, z12 AS nulls, n FROM null_counts
    UNION ALL SELECT 'pct_trips_out_of_state' AS column_name, z13 AS nulls, n FROM null_counts
    UNION ALL SELECT 'biggest_gap_days' AS column_name, z14 AS nulls, n FROM null_counts
    UNION ALL SELECT 'smallest_gap_days' AS column_name, z15 AS nulls, n FROM null_counts
    UNION ALL SELECT 'avg_gap_days' AS column_name, z16 AS nulls, n FROM null_counts
    UNION ALL SELECT 'total_rentals' AS column_name, z17 AS nulls, n FROM null_counts
    UNION ALL SELECT 'total_lessons' AS column_name, z18 AS nulls, n FROM null_counts
    UNION ALL SELECT 'is_single_trip_customer' AS column_name, z19 AS nulls, n FROM null_counts
    UNION ALL SELECT 'total_trips_out_of_state_nonzero' AS column_name, z20 AS nulls, n FROM null_counts
    UNION ALL SELECT 'total_days_out_of_state_nonzero' AS column_name, z21 AS nulls, n FROM null_counts
    UNION ALL SELECT 'pct_trips_out_of_state_nonzero' AS column_name, z22 AS nulls, n FROM null_counts
    UNION ALL SELECT 'total_lessons_nonzero' AS column_name, z23 AS nulls, n FROM null_counts
    UNION ALL SELECT 'biggest_gap_days_filled' AS column_name, z24 AS nulls, n FROM null_counts
    UNION ALL SELECT 'smallest_gap_days_filled' AS column_name, z25 AS nulls, n FROM null_counts
    UNION ALL SELECT 'avg_gap_days_filled' AS column_name, z26 AS nulls, n FROM null_counts
)
SELECT column_name,
       floor((CAST(100.0 AS DOUBLE) * (nulls) / (n)) * 100 + 0.5) / 100 AS null_pct,
       CASE WHEN CAST(nulls AS DOUBLE) / n > 0.05 THEN 'High' ELSE 'OK' END AS status,
       coalesce(column_name = 'renewal_in_subsequent_season' AND floor((CAST(100.0 AS DOUBLE) * (nulls) / (n)) * 100 + 0.5) / 100 > 10, false) AS label_fail
FROM per_column
