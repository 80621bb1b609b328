-- Gold tables: distinct trips with gaps, per-customer trips and purchases, features.
flagged_trips AS (
    SELECT DISTINCT v.customer_key, v.visit_key, v.visit_start_date, v.visit_end_date,
           CASE WHEN g.guest_state IS NOT NULL AND r.resort_state IS NOT NULL
                     AND g.guest_state <> r.resort_state THEN 1 ELSE 0 END AS out_of_state,
           CAST(date_diff('day', CAST(v.visit_start_date AS DATE), CAST(v.visit_end_date AS DATE)) + 1 AS BIGINT)
               AS trip_length_days,
           CASE WHEN dayofweek(v.visit_start_date) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend
    FROM silver_visits v
    JOIN silver_guests g ON g.customer_key = v.customer_key
    JOIN silver_resorts r ON r.resort_key = v.resort_key
),
trips_with_gaps AS (
    SELECT *,
           CAST(date_diff('day', CAST(lag(visit_end_date) OVER (
                    PARTITION BY customer_key
                    ORDER BY visit_start_date ASC NULLS LAST, visit_key ASC,
                             visit_end_date ASC NULLS LAST, out_of_state ASC) AS DATE),
                CAST(visit_start_date AS DATE)) AS BIGINT) AS gap_days
    FROM flagged_trips
),
gold_trips AS (
    SELECT customer_key,
           CAST(min(trip_length_days) AS BIGINT) AS min_trip_length,
           CAST(max(trip_length_days) AS BIGINT) AS max_trip_length,
           CAST(avg(trip_length_days) AS DOUBLE) AS avg_trip_length,
           CAST(sum(trip_length_days) AS BIGINT) AS total_days_on_mountain,
           CAST(sum(CASE WHEN out_of_state = 0 THEN trip_length_days ELSE 0 END) AS BIGINT) AS total_days_in_state,
           CAST(sum(CASE WHEN out_of_state = 1 THEN trip_length_days ELSE 0 END) AS BIGINT) AS total_days_out_of_state,
           CAST(count(visit_key) AS BIGINT) AS total_trips,
           CAST(sum(CASE WHEN out_of_state = 0 THEN 1 ELSE 0 END) AS BIGINT) AS total_trips_in_state,
           CAST(sum(CASE WHEN out_of_state = 1 THEN 1 ELSE 0 END) AS BIGINT) AS total_trips_out_of_state,
           CAST(avg(out_of_state) AS DOUBLE) AS pct_trips_out_of_state,
           CAST(max(gap_days) AS BIGINT) AS biggest_gap_days,
           CAST(min(gap_days) AS BIGINT) AS smallest_gap_days,
           CAST(avg(gap_days) AS DOUBLE) AS avg_gap_days
    FROM trips_with_gaps
    GROUP BY customer_key
),
gold_purchases AS (
    SELECT customer_key,
           CAST(count(*) FILTER (WHERE lower(purchase_product) = 'rental') AS BIGINT) AS total_rentals,
           CAST(count(*) FILTER (WHERE lower(purchase_product) = 'lesson') AS BIGINT) AS total_lessons
    FROM silver_transactions
    GROUP BY customer_key
),
gold_features AS (
    SELECT t.customer_key, g.renewal_in_subsequent_season, g.age, g.guest_state,
           t.min_trip_length, t.max_trip_length, t.avg_trip_length,
           t.total_days_on_mountain, t.total_days_in_state, t.total_days_out_of_state,
           t.total_trips, t.total_trips_in_state, t.total_trips_out_of_state,
           t.pct_trips_out_of_state, t.biggest_gap_days, t.smallest_gap_days, t.avg_gap_days,
           CAST(coalesce(p.total_rentals, 0) AS BIGINT) AS total_rentals,
           CAST(coalesce(p.total_lessons, 0) AS BIGINT) AS total_lessons,
           CASE WHEN t.total_trips = 1 THEN 1 ELSE 0 END AS is_single_trip_customer,
           CASE WHEN t.total_trips_out_of_state > 0 THEN 1 ELSE 0 END AS total_trips_out_of_state_nonzero,
           CASE WHEN t.total_days_out_of_state > 0 THEN 1 ELSE 0 END AS total_days_out_of_state_nonzero,
           CASE WHEN t.pct_trips_out_of_state > 0 THEN 1 ELSE 0 END AS pct_trips_out_of_state_nonzero,
           CASE WHEN coalesce(p.total_lessons, 0) > 0 THEN 1 ELSE 0 END AS total_lessons_nonzero,
           CAST(coalesce(t.biggest_gap_days, 0) AS BIGINT) AS biggest_gap_days_filled,
           CAST(coalesce(t.smallest_gap_days, 0) AS BIGINT) AS smallest_gap_days_filled,
           CAST(coalesce(t.avg_gap_days, 0) AS DOUBLE) AS avg_gap_days_filled
    FROM gold_trips t
    LEFT JOIN gold_purchases p ON p.customer_key = t.customer_key
    LEFT JOIN silver_guests g ON g.customer_key = t.customer_key
)
