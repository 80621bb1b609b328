WITH deliveries AS (
    SELECT customer_key, age,
           CASE WHEN lower(trim(renewal_in_subsequent_season)) IN ('true', 't', 'yes', 'y', '1') THEN true
                WHEN lower(trim(renewal_in_subsequent_season)) IN ('false', 'f', 'no', 'n', '0') THEN false
           END AS label,
           state, loaded_at
    FROM guest_demographics
    QUALIFY row_number() OVER (
        PARTITION BY customer_key, loaded_at
        ORDER BY age DESC NULLS LAST, renewal_in_subsequent_season DESC NULLS LAST, state DESC NULLS LAST) = 1
),
changes AS (
    SELECT * FROM deliveries
    WINDOW w AS (PARTITION BY customer_key ORDER BY loaded_at)
    QUALIFY row_number() OVER w = 1 OR age IS DISTINCT FROM lag(age) OVER w OR label IS DISTINCT FROM lag(label) OVER w
            OR state IS DISTINCT FROM lag(state) OVER w
)
SELECT customer_key, CAST(row_number() OVER w AS INTEGER) AS version, age, label AS renewal_in_subsequent_season,
       state AS guest_state, loaded_at AS valid_from, lead(loaded_at) OVER w AS valid_to
FROM changes
WINDOW w AS (PARTITION BY customer_key ORDER BY loaded_at)
