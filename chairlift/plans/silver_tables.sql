-- Staged (silver) tables over the raw tables, one row per raw row.
silver_resorts AS (
    SELECT resort_key, upper(resort) AS resort, state AS resort_state
    FROM resort_dimensions
),
silver_guests AS (
    SELECT customer_key, age,
           CASE WHEN lower(trim(renewal_in_subsequent_season)) IN ('true', 't', 'yes', 'y', '1') THEN true
                WHEN lower(trim(renewal_in_subsequent_season)) IN ('false', 'f', 'no', 'n', '0') THEN false
           END AS renewal_in_subsequent_season,
           state AS guest_state
    FROM guest_demographics
),
silver_visits AS (
    SELECT visit_key, resort_key, customer_key, visit_start_date, visit_end_date
    FROM guest_visitation
),
silver_transactions AS (
    SELECT purchase_key, visit_key, customer_key, purchase_date, upper(purchase_product) AS purchase_product
    FROM guest_transactions
)
