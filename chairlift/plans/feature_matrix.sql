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
, state_mode AS (
    SELECT guest_state FROM gold_features WHERE guest_state IS NOT NULL
    GROUP BY guest_state ORDER BY count(*) DESC, guest_state ASC LIMIT 1
),
state_categories AS (
    SELECT guest_state, CAST(row_number() OVER (ORDER BY guest_state) - 1 AS INTEGER) AS state_index
    FROM (SELECT DISTINCT guest_state FROM gold_features WHERE guest_state IS NOT NULL)
)
SELECT f.customer_key, CAST(CAST(f.renewal_in_subsequent_season AS INTEGER) AS DOUBLE) AS label,
       list_filter([
        coalesce(CAST(f.age AS DOUBLE), (SELECT m0 FROM medians)),
        coalesce(CAST(f.min_trip_length AS DOUBLE), (SELECT m1 FROM medians)),
        coalesce(CAST(f.max_trip_length AS DOUBLE), (SELECT m2 FROM medians)),
        coalesce(CAST(f.avg_trip_length AS DOUBLE), (SELECT m3 FROM medians)),
        coalesce(CAST(f.total_days_on_mountain AS DOUBLE), (SELECT m4 FROM medians)),
        coalesce(CAST(f.total_days_in_state AS DOUBLE), (SELECT m5 FROM medians)),
        coalesce(CAST(f.total_days_out_of_state AS DOUBLE), (SELECT m6 FROM medians)),
        coalesce(CAST(f.total_trips AS DOUBLE), (SELECT m7 FROM medians)),
        coalesce(CAST(f.total_trips_in_state AS DOUBLE), (SELECT m8 FROM medians)),
        coalesce(CAST(f.total_trips_out_of_state AS DOUBLE), (SELECT m9 FROM medians)),
        coalesce(CAST(f.pct_trips_out_of_state AS DOUBLE), (SELECT m10 FROM medians)),
        coalesce(CAST(f.biggest_gap_days AS DOUBLE), (SELECT m11 FROM medians)),
        coalesce(CAST(f.smallest_gap_days AS DOUBLE), (SELECT m12 FROM medians)),
        coalesce(CAST(f.avg_gap_days AS DOUBLE), (SELECT m13 FROM medians)),
        coalesce(CAST(f.total_rentals AS DOUBLE), (SELECT m14 FROM medians)),
        coalesce(CAST(f.total_lessons AS DOUBLE), (SELECT m15 FROM medians)),
        coalesce(CAST(f.is_single_trip_customer AS DOUBLE), (SELECT m16 FROM medians)),
        coalesce(CAST(f.total_trips_out_of_state_nonzero AS DOUBLE), (SELECT m17 FROM medians)),
        coalesce(CAST(f.total_days_out_of_state_nonzero AS DOUBLE), (SELECT m18 FROM medians)),
        coalesce(CAST(f.pct_trips_out_of_state_nonzero AS DOUBLE), (SELECT m19 FROM medians)),
        coalesce(CAST(f.total_lessons_nonzero AS DOUBLE), (SELECT m20 FROM medians)),
        coalesce(CAST(f.biggest_gap_days_filled AS DOUBLE), (SELECT m21 FROM medians)),
        coalesce(CAST(f.smallest_gap_days_filled AS DOUBLE), (SELECT m22 FROM medians)),
        coalesce(CAST(f.avg_gap_days_filled AS DOUBLE), (SELECT m23 FROM medians))
       ], lambda x: x IS NOT NULL)
       || list_transform(range((SELECT count(*) FROM state_categories)),
                         lambda i: CASE WHEN i = c.state_index THEN 1.0 ELSE 0.0 END) AS features
FROM gold_features f
LEFT JOIN state_categories c ON c.guest_state = coalesce(f.guest_state, (SELECT guest_state FROM state_mode))
WHERE f.renewal_in_subsequent_season IS NOT NULL
