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
, feature_stats AS (
    SELECT count(*) AS n,
           coalesce(CASE WHEN isnan(corr(CAST(age AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE))) THEN NULL ELSE corr(CAST(age AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE)) END, 0) AS c0,
           count(*) FILTER (WHERE age < (SELECT q1_0 - 1.5 * (q3_0 - q1_0) FROM quartile_values)
                             OR age > (SELECT q3_0 + 1.5 * (q3_0 - q1_0) FROM quartile_values)) AS o0,
           count(*) FILTER (WHERE age = 0) AS z0,
           coalesce(CASE WHEN isnan(corr(CAST(min_trip_length AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE))) THEN NULL ELSE corr(CAST(min_trip_length AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE)) END, 0) AS c1,
           count(*) FILTER (WHERE min_trip_length < (SELECT q1_1 - 1.5 * (q3_1 - q1_1) FROM quartile_values)
                             OR min_trip_length > (SELECT q3_1 + 1.5 * (q3_1 - q1_1) FROM quartile_values)) AS o1,
           count(*) FILTER (WHERE min_trip_length = 0) AS z1,
           coalesce(CASE WHEN isnan(corr(CAST(max_trip_length AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE))) THEN NULL ELSE corr(CAST(max_trip_length AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE)) END, 0) AS c2,
           count(*) FILTER (WHERE max_trip_length < (SELECT q1_2 - 1.5 * (q3_2 - q1_2) FROM quartile_values)
                             OR max_trip_length > (SELECT q3_2 + 1.5 * (q3_2 - q1_2) FROM quartile_values)) AS o2,
           count(*) FILTER (WHERE max_trip_length = 0) AS z2,
           coalesce(CASE WHEN isnan(corr(CAST(avg_trip_length AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE))) THEN NULL ELSE corr(CAST(avg_trip_length AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE)) END, 0) AS c3,
           count(*) FILTER (WHERE avg_trip_length < (SELECT q1_3 - 1.5 * (q3_3 - q1_3) FROM quartile_values)
                             OR avg_trip_length > (SELECT q3_3 + 1.5 * (q3_3 - q1_3) FROM quartile_values)) AS o3,
           count(*) FILTER (WHERE avg_trip_length = 0) AS z3,
           coalesce(CASE WHEN isnan(corr(CAST(total_days_on_mountain AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE))) THEN NULL ELSE corr(CAST(total_days_on_mountain AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE)) END, 0) AS c4,
           count(*) FILTER (WHERE total_days_on_mountain < (SELECT q1_4 - 1.5 * (q3_4 - q1_4) FROM quartile_values)
                             OR total_days_on_mountain > (SELECT q3_4 + 1.5 * (q3_4 - q1_4) FROM quartile_values)) AS o4,
           count(*) FILTER (WHERE total_days_on_mountain = 0) AS z4,
           coalesce(CASE WHEN isnan(corr(CAST(total_days_in_state AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE))) THEN NULL ELSE corr(CAST(total_days_in_state AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE)) END, 0) AS c5,
           count(*) FILTER (WHERE total_days_in_state < (SELECT q1_5 - 1.5 * (q3_5 - q1_5) FROM quartile_values)
                             OR total_days_in_state > (SELECT q3_5 + 1.5 * (q3_5 - q1_5) FROM quartile_values)) AS o5,
           count(*) FILTER (WHERE total_days_in_state = 0) AS z5,
           coalesce(CASE WHEN isnan(corr(CAST(total_days_out_of_state AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE))) THEN NULL ELSE corr(CAST(total_days_out_of_state AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE)) END, 0) AS c6,
           count(*) FILTER (WHERE total_days_out_of_state < (SELECT q1_6 - 1.5 * (q3_6 - q1_6) FROM quartile_values)
                             OR total_days_out_of_state > (SELECT q3_6 + 1.5 * (q3_6 - q1_6) FROM quartile_values)) AS o6,
           count(*) FILTER (WHERE total_days_out_of_state = 0) AS z6,
           coalesce(CASE WHEN isnan(corr(CAST(total_trips AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE))) THEN NULL ELSE corr(CAST(total_trips AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE)) END, 0) AS c7,
           count(*) FILTER (WHERE total_trips < (SELECT q1_7 - 1.5 * (q3_7 - q1_7) FROM quartile_values)
                             OR total_trips > (SELECT q3_7 + 1.5 * (q3_7 - q1_7) FROM quartile_values)) AS o7,
           count(*) FILTER (WHERE total_trips = 0) AS z7,
           coalesce(CASE WHEN isnan(corr(CAST(total_trips_in_state AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE))) THEN NULL ELSE corr(CAST(total_trips_in_state AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE)) END, 0) AS c8,
           count(*) FILTER (WHERE total_trips_in_state < (SELECT q1_8 - 1.5 * (q3_8 - q1_8) FROM quartile_values)
                             OR total_trips_in_state > (SELECT q3_8 + 1.5 * (q3_8 - q1_8) FROM quartile_values)) AS o8,
           count(*) FILTER (WHERE total_trips_in_state = 0) AS z8,
           coalesce(CASE WHEN isnan(corr(CAST(total_trips_out_of_state AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE))) THEN NULL ELSE corr(CAST(total_trips_out_of_state AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE)) END, 0) AS c9,
           count(*) FILTER (WHERE total_trips_out_of_state < (SELECT q1_9 - 1.5 * (q3_9 - q1_9) FROM quartile_values)
                             OR total_trips_out_of_state > (SELECT q3_9 + 1.5 * (q3_9 - q1_9) FROM quartile_values)) AS o9,
           count(*) FILTER (WHERE total_trips_out_of_state = 0) AS z9,
           coalesce(CASE WHEN isnan(corr(CAST(pct_trips_out_of_state AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE))) THEN NULL ELSE corr(CAST(pct_trips_out_of_state AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE)) END, 0) AS c10,
           count(*) FILTER (WHERE pct_trips_out_of_state < (SELECT q1_10 - 1.5 * (q3_10 - q1_10) FROM quartile_values)
                             OR pct_trips_out_of_state > (SELECT q3_10 + 1.5 * (q3_10 - q1_10) FROM quartile_values)) AS o10,
           count(*) FILTER (WHERE pct_trips_out_of_state = 0) AS z10,
           coalesce(CASE WHEN isnan(corr(CAST(biggest_gap_days AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE))) THEN NULL ELSE corr(CAST(biggest_gap_days AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE)) END, 0) AS c11,
           count(*) FILTER (WHERE biggest_gap_days < (SELECT q1_11 - 1.5 * (q3_11 - q1_11) FROM quartile_values)
                             OR biggest_gap_days > (SELECT q3_11 + 1.5 * (q3_11 - q1_11) FROM quartile_values)) AS o11,
           count(*) FILTER (WHERE biggest_gap_days = 0) AS z11,
           coalesce(CASE WHEN isnan(corr(CAST(smallest_gap_days AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE))) THEN NULL ELSE corr(CAST(smallest_gap_days AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE)) END, 0) AS c12,
           count(*) FILTER (WHERE smallest_gap_days < (SELECT q1_12 - 1.5 * (q3_12 - q1_12) FROM quartile_values)
                             OR smallest_gap_days > (SELECT q3_12 + 1.5 * (q3_12 - q1_12) FROM quartile_values)) AS o12,
           count(*) FILTER (WHERE smallest_gap_days = 0) AS z12,
           coalesce(CASE WHEN isnan(corr(CAST(avg_gap_days AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE))) THEN NULL ELSE corr(CAST(avg_gap_days AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE)) END, 0) AS c13,
           count(*) FILTER (WHERE avg_gap_days < (SELECT q1_13 - 1.5 * (q3_13 - q1_13) FROM quartile_values)
                             OR avg_gap_days > (SELECT q3_13 + 1.5 * (q3_13 - q1_13) FROM quartile_values)) AS o13,
           count(*) FILTER (WHERE avg_gap_days = 0) AS z13,
           coalesce(CASE WHEN isnan(corr(CAST(total_rentals AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE))) THEN NULL ELSE corr(CAST(total_rentals AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE)) END, 0) AS c14,
           count(*) FILTER (WHERE total_rentals < (SELECT q1_14 - 1.5 * (q3_14 - q1_14) FROM quartile_values)
                             OR total_rentals > (SELECT q3_14 + 1.5 * (q3_14 - q1_14) FROM quartile_values)) AS o14,
           count(*) FILTER (WHERE total_rentals = 0) AS z14,
           coalesce(CASE WHEN isnan(corr(CAST(total_lessons AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE))) THEN NULL ELSE corr(CAST(total_lessons AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE)) END, 0) AS c15,
           count(*) FILTER (WHERE total_lessons < (SELECT q1_15 - 1.5 * (q3_15 - q1_15) FROM quartile_values)
                             OR total_lessons > (SELECT q3_15 + 1.5 * (q3_15 - q1_15) FROM quartile_values)) AS o15,
           count(*) FILTER (WHERE total_lessons = 0) AS z15,
           coalesce(CASE WHEN isnan(corr(CAST(is_single_trip_customer AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE))) THEN NULL ELSE corr(CAST(is_single_trip_customer AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE)) END, 0) AS c16,
           count(*) FILTER (WHERE is_single_trip_customer < (SELECT q1_16 - 1.5 * (q3_16 - q1_16) FROM quartile_values)
                             OR is_single_trip_customer > (SELECT q3_16 + 1.5 * (q3_16 - q1_16) FROM quartile_values)) AS o16,
           count(*) FILTER (WHERE is_single_trip_customer = 0) AS z16,
           coalesce(CASE WHEN isnan(corr(CAST(total_trips_out_of_state_nonzero AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE))) THEN NULL ELSE corr(CAST(total_trips_out_of_state_nonzero AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE)) END, 0) AS c17,
           count(*) FILTER (WHERE total_trips_out_of_state_nonzero < (SELECT q1_17 - 1.5 * (q3_17 - q1_17) FROM quartile_values)
                             OR total_trips_out_of_state_nonzero > (SELECT q3_17 + 1.5 * (q3_17 - q1_17) FROM quartile_values)) AS o17,
           count(*) FILTER (WHERE total_trips_out_of_state_nonzero = 0) AS z17,
           coalesce(CASE WHEN isnan(corr(CAST(total_days_out_of_state_nonzero AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE))) THEN NULL ELSE corr(CAST(total_days_out_of_state_nonzero AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE)) END, 0) AS c18,
           count(*) FILTER (WHERE total_days_out_of_state_nonzero < (SELECT q1_18 - 1.5 * (q3_18 - q1_18) FROM quartile_values)
                             OR total_days_out_of_state_nonzero > (SELECT q3_18 + 1.5 * (q3_18 - q1_18) FROM quartile_values)) AS o18,
           count(*) FILTER (WHERE total_days_out_of_state_nonzero = 0) AS z18,
           coalesce(CASE WHEN isnan(corr(CAST(pct_trips_out_of_state_nonzero AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE))) THEN NULL ELSE corr(CAST(pct_trips_out_of_state_nonzero AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE)) END, 0) AS c19,
           count(*) FILTER (WHERE pct_trips_out_of_state_nonzero < (SELECT q1_19 - 1.5 * (q3_19 - q1_19) FROM quartile_values)
                             OR pct_trips_out_of_state_nonzero > (SELECT q3_19 + 1.5 * (q3_19 - q1_19) FROM quartile_values)) AS o19,
           count(*) FILTER (WHERE pct_trips_out_of_state_nonzero = 0) AS z19,
           coalesce(CASE WHEN isnan(corr(CAST(total_lessons_nonzero AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE))) THEN NULL ELSE corr(CAST(total_lessons_nonzero AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE)) END, 0) AS c20,
           count(*) FILTER (WHERE total_lessons_nonzero < (SELECT q1_20 - 1.5 * (q3_20 - q1_20) FROM quartile_values)
                             OR total_lessons_nonzero > (SELECT q3_20 + 1.5 * (q3_20 - q1_20) FROM quartile_values)) AS o20,
           count(*) FILTER (WHERE total_lessons_nonzero = 0) AS z20,
           coalesce(CASE WHEN isnan(corr(CAST(biggest_gap_days_filled AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE))) THEN NULL ELSE corr(CAST(biggest_gap_days_filled AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE)) END, 0) AS c21,
           count(*) FILTER (WHERE biggest_gap_days_filled < (SELECT q1_21 - 1.5 * (q3_21 - q1_21) FROM quartile_values)
                             OR biggest_gap_days_filled > (SELECT q3_21 + 1.5 * (q3_21 - q1_21) FROM quartile_values)) AS o21,
           count(*) FILTER (WHERE biggest_gap_days_filled = 0) AS z21,
           coalesce(CASE WHEN isnan(corr(CAST(smallest_gap_days_filled AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE))) THEN NULL ELSE corr(CAST(smallest_gap_days_filled AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE)) END, 0) AS c22,
           count(*) FILTER (WHERE smallest_gap_days_filled < (SELECT q1_22 - 1.5 * (q3_22 - q1_22) FROM quartile_values)
                             OR smallest_gap_days_filled > (SELECT q3_22 + 1.5 * (q3_22 - q1_22) FROM quartile_values)) AS o22,
           count(*) FILTER (WHERE smallest_gap_days_filled = 0) AS z22,
           coalesce(CASE WHEN isnan(corr(CAST(avg_gap_days_filled AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE))) THEN NULL ELSE corr(CAST(avg_gap_days_filled AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE)) END, 0) AS c23,
           count(*) FILTER (WHERE avg_gap_days_filled < (SELECT q1_23 - 1.5 * (q3_23 - q1_23) FROM quartile_values)
                             OR avg_gap_days_filled > (SELECT q3_23 + 1.5 * (q3_23 - q1_23) FROM quartile_values)) AS o23,
           count(*) FILTER (WHERE avg_gap_days_filled = 0) AS z23
    FROM gold_features
)
SELECT 'age' AS feature, floor((c0) * 10000 + 0.5) / 10000 AS corr_with_target, floor((CAST(100.0 AS DOUBLE) * (o0) / (n)) * 100 + 0.5) / 100 AS outlier_pct, floor((CAST(100.0 AS DOUBLE) * (z0) / (n)) * 100 + 0.5) / 100 AS zero_pct FROM feature_stats
UNION ALL SELECT 'min_trip_length' AS feature, floor((c1) * 10000 + 0.5) / 10000 AS corr_with_target, floor((CAST(100.0 AS DOUBLE) * (o1) / (n)) * 100 + 0.5) / 100 AS outlier_pct, floor((CAST(100.0 AS DOUBLE) * (z1) / (n)) * 100 + 0.5) / 100 AS zero_pct FROM feature_stats
UNION ALL SELECT 'max_trip_length' AS feature, floor((c2) * 10000 + 0.5) / 10000 AS corr_with_target, floor((CAST(100.0 AS DOUBLE) * (o2) / (n)) * 100 + 0.5) / 100 AS outlier_pct, floor((CAST(100.0 AS DOUBLE) * (z2) / (n)) * 100 + 0.5) / 100 AS zero_pct FROM feature_stats
UNION ALL SELECT 'avg_trip_length' AS feature, floor((c3) * 10000 + 0.5) / 10000 AS corr_with_target, floor((CAST(100.0 AS DOUBLE) * (o3) / (n)) * 100 + 0.5) / 100 AS outlier_pct, floor((CAST(100.0 AS DOUBLE) * (z3) / (n)) * 100 + 0.5) / 100 AS zero_pct FROM feature_stats
UNION ALL SELECT 'total_days_on_mountain' AS feature, floor((c4) * 10000 + 0.5) / 10000 AS corr_with_target, floor((CAST(100.0 AS DOUBLE) * (o4) / (n)) * 100 + 0.5) / 100 AS outlier_pct, floor((CAST(100.0 AS DOUBLE) * (z4) / (n)) * 100 + 0.5) / 100 AS zero_pct FROM feature_stats
UNION ALL SELECT 'total_days_in_state' AS feature, floor((c5) * 10000 + 0.5) / 10000 AS corr_with_target, floor((CAST(100.0 AS DOUBLE) * (o5) / (n)) * 100 + 0.5) / 100 AS outlier_pct, floor((CAST(100.0 AS DOUBLE) * (z5) / (n)) * 100 + 0.5) / 100 AS zero_pct FROM feature_stats
UNION ALL SELECT 'total_days_out_of_state' AS feature, floor((c6) * 10000 + 0.5) / 10000 AS corr_with_target, floor((CAST(100.0 AS DOUBLE) * (o6) / (n)) * 100 + 0.5) / 100 AS outlier_pct, floor((CAST(100.0 AS DOUBLE) * (z6) / (n)) * 100 + 0.5) / 100 AS zero_pct FROM feature_stats
UNION ALL SELECT 'total_trips' AS feature, floor((c7) * 10000 + 0.5) / 10000 AS corr_with_target, floor((CAST(100.0 AS DOUBLE) * (o7) / (n)) * 100 + 0.5) / 100 AS outlier_pct, floor((CAST(100.0 AS DOUBLE) * (z7) / (n)) * 100 + 0.5) / 100 AS zero_pct FROM feature_stats
UNION ALL SELECT 'total_trips_in_state' AS feature, floor((c8) * 10000 + 0.5) / 10000 AS corr_with_target, floor((CAST(100.0 AS DOUBLE) * (o8) / (n)) * 100 + 0.5) / 100 AS outlier_pct, floor((CAST(100.0 AS DOUBLE) * (z8) / (n)) * 100 + 0.5) / 100 AS zero_pct FROM feature_stats
UNION ALL SELECT 'total_trips_out_of_state' AS feature, floor((c9) * 10000 + 0.5) / 10000 AS corr_with_target, floor((CAST(100.0 AS DOUBLE) * (o9) / (n)) * 100 + 0.5) / 100 AS outlier_pct, floor((CAST(100.0 AS DOUBLE) * (z9) / (n)) * 100 + 0.5) / 100 AS zero_pct FROM feature_stats
UNION ALL SELECT 'pct_trips_out_of_state' AS feature, floor((c10) * 10000 + 0.5) / 10000 AS corr_with_target, floor((CAST(100.0 AS DOUBLE) * (o10) / (n)) * 100 + 0.5) / 100 AS outlier_pct, floor((CAST(100.0 AS DOUBLE) * (z10) / (n)) * 100 + 0.5) / 100 AS zero_pct FROM feature_stats
UNION ALL SELECT 'biggest_gap_days' AS feature, floor((c11) * 10000 + 0.5) / 10000 AS corr_with_target, floor((CAST(100.0 AS DOUBLE) * (o11) / (n)) * 100 + 0.5) / 100 AS outlier_pct, floor((CAST(100.0 AS DOUBLE) * (z11) / (n)) * 100 + 0.5) / 100 AS zero_pct FROM feature_stats
UNION ALL SELECT 'smallest_gap_days' AS feature, floor((c12) * 10000 + 0.5) / 10000 AS corr_with_target, floor((CAST(100.0 AS DOUBLE) * (o12) / (n)) * 100 + 0.5) / 100 AS outlier_pct, floor((CAST(100.0 AS DOUBLE) * (z12) / (n)) * 100 + 0.5) / 100 AS zero_pct FROM feature_stats
UNION ALL SELECT 'avg_gap_days' AS feature, floor((c13) * 10000 + 0.5) / 10000 AS corr_with_target, floor((CAST(100.0 AS DOUBLE) * (o13) / (n)) * 100 + 0.5) / 100 AS outlier_pct, floor((CAST(100.0 AS DOUBLE) * (z13) / (n)) * 100 + 0.5) / 100 AS zero_pct FROM feature_stats
UNION ALL SELECT 'total_rentals' AS feature, floor((c14) * 10000 + 0.5) / 10000 AS corr_with_target, floor((CAST(100.0 AS DOUBLE) * (o14) / (n)) * 100 + 0.5) / 100 AS outlier_pct, floor((CAST(100.0 AS DOUBLE) * (z14) / (n)) * 100 + 0.5) / 100 AS zero_pct FROM feature_stats
UNION ALL SELECT 'total_lessons' AS feature, floor((c15) * 10000 + 0.5) / 10000 AS corr_with_target, floor((CAST(100.0 AS DOUBLE) * (o15) / (n)) * 100 + 0.5) / 100 AS outlier_pct, floor((CAST(100.0 AS DOUBLE) * (z15) / (n)) * 100 + 0.5) / 100 AS zero_pct FROM feature_stats
UNION ALL SELECT 'is_single_trip_customer' AS feature, floor((c16) * 10000 + 0.5) / 10000 AS corr_with_target, floor((CAST(100.0 AS DOUBLE) * (o16) / (n)) * 100 + 0.5) / 100 AS outlier_pct, floor((CAST(100.0 AS DOUBLE) * (z16) / (n)) * 100 + 0.5) / 100 AS zero_pct FROM feature_stats
UNION ALL SELECT 'total_trips_out_of_state_nonzero' AS feature, floor((c17) * 10000 + 0.5) / 10000 AS corr_with_target, floor((CAST(100.0 AS DOUBLE) * (o17) / (n)) * 100 + 0.5) / 100 AS outlier_pct, floor((CAST(100.0 AS DOUBLE) * (z17) / (n)) * 100 + 0.5) / 100 AS zero_pct FROM feature_stats
UNION ALL SELECT 'total_days_out_of_state_nonzero' AS feature, floor((c18) * 10000 + 0.5) / 10000 AS corr_with_target, floor((CAST(100.0 AS DOUBLE) * (o18) / (n)) * 100 + 0.5) / 100 AS outlier_pct, floor((CAST(100.0 AS DOUBLE) * (z18) / (n)) * 100 + 0.5) / 100 AS zero_pct FROM feature_stats
UNION ALL SELECT 'pct_trips_out_of_state_nonzero' AS feature, floor((c19) * 10000 + 0.5) / 10000 AS corr_with_target, floor((CAST(100.0 AS DOUBLE) * (o19) / (n)) * 100 + 0.5) / 100 AS outlier_pct, floor((CAST(100.0 AS DOUBLE) * (z19) / (n)) * 100 + 0.5) / 100 AS zero_pct FROM feature_stats
UNION ALL SELECT 'total_lessons_nonzero' AS feature, floor((c20) * 10000 + 0.5) / 10000 AS corr_with_target, floor((CAST(100.0 AS DOUBLE) * (o20) / (n)) * 100 + 0.5) / 100 AS outlier_pct, floor((CAST(100.0 AS DOUBLE) * (z20) / (n)) * 100 + 0.5) / 100 AS zero_pct FROM feature_stats
UNION ALL SELECT 'biggest_gap_days_filled' AS feature, floor((c21) * 10000 + 0.5) / 10000 AS corr_with_target, floor((CAST(100.0 AS DOUBLE) * (o21) / (n)) * 100 + 0.5) / 100 AS outlier_pct, floor((CAST(100.0 AS DOUBLE) * (z21) / (n)) * 100 + 0.5) / 100 AS zero_pct FROM feature_stats
UNION ALL SELECT 'smallest_gap_days_filled' AS feature, floor((c22) * 10000 + 0.5) / 10000 AS corr_with_target, floor((CAST(100.0 AS DOUBLE) * (o22) / (n)) * 100 + 0.5) / 100 AS outlier_pct, floor((CAST(100.0 AS DOUBLE) * (z22) / (n)) * 100 + 0.5) / 100 AS zero_pct FROM feature_stats
UNION ALL SELECT 'avg_gap_days_filled' AS feature, floor((c23) * 10000 + 0.5) / 10000 AS corr_with_target, floor((CAST(100.0 AS DOUBLE) * (o23) / (n)) * 100 + 0.5) / 100 AS outlier_pct, floor((CAST(100.0 AS DOUBLE) * (z23) / (n)) * 100 + 0.5) / 100 AS zero_pct FROM feature_stats
