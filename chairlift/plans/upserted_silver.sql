-- Silver tables holding the latest delivery per key (resorts staged as delivered).
silver_resorts AS (
    SELECT resort_key, upper(resort) AS resort, state AS resort_state
    FROM resort_dimensions
),
latest_guests AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY customer_key
            ORDER BY loaded_at DESC NULLS LAST, age DESC NULLS LAST,
                     renewal_in_subsequent_season DESC NULLS LAST, state DESC NULLS LAST) AS rn
        FROM guest_demographics) WHERE rn = 1
),
silver_guests AS (
    SELECT customer_key, age,
           CASE WHEN lower(trim(renewal_in_subsequent_season)) IN ('true', 't', 'yes', 'y', '1') THEN true
                WHEN lower(trim(renewal_in_subsequent_season)) IN ('false', 'f', 'no', 'n', '0') THEN false
           END AS renewal_in_subsequent_season,
           state AS guest_state, loaded_at
    FROM latest_guests
),
silver_visits AS (
    SELECT visit_key, resort_key, customer_key, visit_start_date, visit_end_date, loaded_at FROM (
        SELECT *, row_number() OVER (
            PARTITION BY visit_key
            ORDER BY loaded_at DESC NULLS LAST, visit_start_date DESC NULLS LAST, visit_end_date DESC NULLS LAST,
                     resort_key DESC NULLS LAST, customer_key DESC NULLS LAST) AS rn
        FROM guest_visitation) WHERE rn = 1
),
silver_transactions AS (
    SELECT purchase_key, visit_key, customer_key, purchase_date, upper(purchase_product) AS purchase_product,
           loaded_at FROM (
        SELECT *, row_number() OVER (
            PARTITION BY purchase_key
            ORDER BY loaded_at DESC NULLS LAST, purchase_date DESC NULLS LAST, visit_key DESC NULLS LAST,
                     customer_key DESC NULLS LAST, purchase_product DESC NULLS LAST) AS rn
        FROM guest_transactions) WHERE rn = 1
)
