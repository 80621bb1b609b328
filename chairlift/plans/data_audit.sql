-- needs: silver_tables, gold_tables
, correlations AS (
    SELECT
           coalesce(CASE WHEN isnan(corr(CAST(age AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE))) THEN NULL ELSE corr(CAST(age AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE)) END, 0) AS c0,
           coalesce(CASE WHEN isnan(corr(CAST(min_trip_length AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE))) THEN NULL ELSE corr(CAST(min_trip_length AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE)) END, 0) AS c1,
           coalesce(CASE WHEN isnan(corr(CAST(max_trip_length AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE))) THEN NULL ELSE corr(CAST(max_trip_length AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE)) END, 0) AS c2,
           coalesce(CASE WHEN isnan(corr(CAST(avg_trip_length AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE))) THEN NULL ELSE corr(CAST(avg_trip_length AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE)) END, 0) AS c3,
           coalesce(CASE WHEN isnan(corr(CAST(total_days_on_mountain AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE))) THEN NULL ELSE corr(CAST(total_days_on_mountain AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE)) END, 0) AS c4,
           coalesce(CASE WHEN isnan(corr(CAST(total_days_in_state AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE))) THEN NULL ELSE corr(CAST(total_days_in_state AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE)) END, 0) AS c5,
           coalesce(CASE WHEN isnan(corr(CAST(total_days_out_of_state AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE))) THEN NULL ELSE corr(CAST(total_days_out_of_state AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE)) END, 0) AS c6,
           coalesce(CASE WHEN isnan(corr(CAST(total_trips AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE))) THEN NULL ELSE corr(CAST(total_trips AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE)) END, 0) AS c7,
           coalesce(CASE WHEN isnan(corr(CAST(total_trips_in_state AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE))) THEN NULL ELSE corr(CAST(total_trips_in_state AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE)) END, 0) AS c8,
           coalesce(CASE WHEN isnan(corr(CAST(total_trips_out_of_state AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE))) THEN NULL ELSE corr(CAST(total_trips_out_of_state AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE)) END, 0) AS c9,
           coalesce(CASE WHEN isnan(corr(CAST(pct_trips_out_of_state AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE))) THEN NULL ELSE corr(CAST(pct_trips_out_of_state AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE)) END, 0) AS c10,
           coalesce(CASE WHEN isnan(corr(CAST(biggest_gap_days AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE))) THEN NULL ELSE corr(CAST(biggest_gap_days AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE)) END, 0) AS c11,
           coalesce(CASE WHEN isnan(corr(CAST(smallest_gap_days AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE))) THEN NULL ELSE corr(CAST(smallest_gap_days AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE)) END, 0) AS c12,
           coalesce(CASE WHEN isnan(corr(CAST(avg_gap_days AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE))) THEN NULL ELSE corr(CAST(avg_gap_days AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE)) END, 0) AS c13,
           coalesce(CASE WHEN isnan(corr(CAST(total_rentals AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE))) THEN NULL ELSE corr(CAST(total_rentals AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE)) END, 0) AS c14,
           coalesce(CASE WHEN isnan(corr(CAST(total_lessons AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE))) THEN NULL ELSE corr(CAST(total_lessons AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE)) END, 0) AS c15,
           coalesce(CASE WHEN isnan(corr(CAST(is_single_trip_customer AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE))) THEN NULL ELSE corr(CAST(is_single_trip_customer AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE)) END, 0) AS c16,
           coalesce(CASE WHEN isnan(corr(CAST(total_trips_out_of_state_nonzero AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE))) THEN NULL ELSE corr(CAST(total_trips_out_of_state_nonzero AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE)) END, 0) AS c17,
           coalesce(CASE WHEN isnan(corr(CAST(total_days_out_of_state_nonzero AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE))) THEN NULL ELSE corr(CAST(total_days_out_of_state_nonzero AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE)) END, 0) AS c18,
           coalesce(CASE WHEN isnan(corr(CAST(pct_trips_out_of_state_nonzero AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE))) THEN NULL ELSE corr(CAST(pct_trips_out_of_state_nonzero AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE)) END, 0) AS c19,
           coalesce(CASE WHEN isnan(corr(CAST(total_lessons_nonzero AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE))) THEN NULL ELSE corr(CAST(total_lessons_nonzero AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE)) END, 0) AS c20,
           coalesce(CASE WHEN isnan(corr(CAST(biggest_gap_days_filled AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE))) THEN NULL ELSE corr(CAST(biggest_gap_days_filled AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE)) END, 0) AS c21,
           coalesce(CASE WHEN isnan(corr(CAST(smallest_gap_days_filled AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE))) THEN NULL ELSE corr(CAST(smallest_gap_days_filled AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE)) END, 0) AS c22,
           coalesce(CASE WHEN isnan(corr(CAST(avg_gap_days_filled AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE))) THEN NULL ELSE corr(CAST(avg_gap_days_filled AS DOUBLE), CAST(renewal_in_subsequent_season AS DOUBLE)) END, 0) AS c23
    FROM gold_features
),
rounded AS (
    SELECT 'age' AS feature, floor((c0) * 10000 + 0.5) / 10000 AS corr_with_target FROM correlations
    UNION ALL SELECT 'min_trip_length' AS feature, floor((c1) * 10000 + 0.5) / 10000 AS corr_with_target FROM correlations
    UNION ALL SELECT 'max_trip_length' AS feature, floor((c2) * 10000 + 0.5) / 10000 AS corr_with_target FROM correlations
    UNION ALL SELECT 'avg_trip_length' AS feature, floor((c3) * 10000 + 0.5) / 10000 AS corr_with_target FROM correlations
    UNION ALL SELECT 'total_days_on_mountain' AS feature, floor((c4) * 10000 + 0.5) / 10000 AS corr_with_target FROM correlations
    UNION ALL SELECT 'total_days_in_state' AS feature, floor((c5) * 10000 + 0.5) / 10000 AS corr_with_target FROM correlations
    UNION ALL SELECT 'total_days_out_of_state' AS feature, floor((c6) * 10000 + 0.5) / 10000 AS corr_with_target FROM correlations
    UNION ALL SELECT 'total_trips' AS feature, floor((c7) * 10000 + 0.5) / 10000 AS corr_with_target FROM correlations
    UNION ALL SELECT 'total_trips_in_state' AS feature, floor((c8) * 10000 + 0.5) / 10000 AS corr_with_target FROM correlations
    UNION ALL SELECT 'total_trips_out_of_state' AS feature, floor((c9) * 10000 + 0.5) / 10000 AS corr_with_target FROM correlations
    UNION ALL SELECT 'pct_trips_out_of_state' AS feature, floor((c10) * 10000 + 0.5) / 10000 AS corr_with_target FROM correlations
    UNION ALL SELECT 'biggest_gap_days' AS feature, floor((c11) * 10000 + 0.5) / 10000 AS corr_with_target FROM correlations
    UNION ALL SELECT 'smallest_gap_days' AS feature, floor((c12) * 10000 + 0.5) / 10000 AS corr_with_target FROM correlations
    UNION ALL SELECT 'avg_gap_days' AS feature, floor((c13) * 10000 + 0.5) / 10000 AS corr_with_target FROM correlations
    UNION ALL SELECT 'total_rentals' AS feature, floor((c14) * 10000 + 0.5) / 10000 AS corr_with_target FROM correlations
    UNION ALL SELECT 'total_lessons' AS feature, floor((c15) * 10000 + 0.5) / 10000 AS corr_with_target FROM correlations
    UNION ALL SELECT 'is_single_trip_customer' AS feature, floor((c16) * 10000 + 0.5) / 10000 AS corr_with_target FROM correlations
    UNION ALL SELECT 'total_trips_out_of_state_nonzero' AS feature, floor((c17) * 10000 + 0.5) / 10000 AS corr_with_target FROM correlations
    UNION ALL SELECT 'total_days_out_of_state_nonzero' AS feature, floor((c18) * 10000 + 0.5) / 10000 AS corr_with_target FROM correlations
    UNION ALL SELECT 'pct_trips_out_of_state_nonzero' AS feature, floor((c19) * 10000 + 0.5) / 10000 AS corr_with_target FROM correlations
    UNION ALL SELECT 'total_lessons_nonzero' AS feature, floor((c20) * 10000 + 0.5) / 10000 AS corr_with_target FROM correlations
    UNION ALL SELECT 'biggest_gap_days_filled' AS feature, floor((c21) * 10000 + 0.5) / 10000 AS corr_with_target FROM correlations
    UNION ALL SELECT 'smallest_gap_days_filled' AS feature, floor((c22) * 10000 + 0.5) / 10000 AS corr_with_target FROM correlations
    UNION ALL SELECT 'avg_gap_days_filled' AS feature, floor((c23) * 10000 + 0.5) / 10000 AS corr_with_target FROM correlations
)
, counts AS (
    SELECT renewal_in_subsequent_season, count(*) AS count FROM gold_features GROUP BY renewal_in_subsequent_season
),
total AS (SELECT CAST(sum(count) AS BIGINT) AS n FROM counts),
pcts AS (
    SELECT c.renewal_in_subsequent_season, CAST(c.count AS BIGINT) AS count, floor((CAST(100.0 AS DOUBLE) * (c.count) / (t.n)) * 100 + 0.5) / 100 AS pct
    FROM counts c, total t
)
, states AS (
    SELECT guest_state, count(*) AS count FROM gold_features GROUP BY guest_state
),
state_pcts AS (
    SELECT floor((CAST(100.0 AS DOUBLE) * (count) / ((SELECT count(*) FROM gold_features))) * 100 + 0.5) / 100 AS pct FROM states
),
checks AS (
    SELECT 'schema' AS "check", CAST(0 AS DOUBLE) AS value, CAST(0 AS DOUBLE) AS "limit", true AS passed
    UNION ALL
    SELECT 'primary_key', CAST(count(customer_key) - count(DISTINCT customer_key) AS DOUBLE), 0,
           count(customer_key) - count(DISTINCT customer_key) = 0
    FROM gold_features
    UNION ALL
    SELECT 'label_nulls', coalesce((SELECT pct FROM pcts WHERE renewal_in_subsequent_season IS NULL), 0), 10,
           coalesce((SELECT pct FROM pcts WHERE renewal_in_subsequent_season IS NULL), 0) <= 10
    UNION ALL
    SELECT 'class_balance', (SELECT min(pct) FROM pcts), 2, (SELECT min(pct) FROM pcts) >= 2
    UNION ALL
    SELECT 'rare_categories', CAST((SELECT count(*) FROM state_pcts WHERE pct < 1) AS DOUBLE), 0, true
    UNION ALL
    SELECT 'leakage', (SELECT max(abs(corr_with_target)) FROM rounded), 0.9,
           (SELECT max(abs(corr_with_target)) FROM rounded) <= 0.9
)
SELECT "check", CAST(value AS DOUBLE) AS value, CAST("limit" AS DOUBLE) AS "limit", passed FROM checks
