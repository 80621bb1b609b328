-- needs: silver_tables, gold_tables
, state_mode AS (
    SELECT guest_state FROM gold_features WHERE guest_state IS NOT NULL
    GROUP BY guest_state ORDER BY count(*) DESC, guest_state ASC LIMIT 1
),
state_categories AS (
    SELECT guest_state, CAST(row_number() OVER (ORDER BY guest_state) - 1 AS INTEGER) AS state_index
    FROM (SELECT DISTINCT guest_state FROM gold_features WHERE guest_state IS NOT NULL)
)
SELECT 'guest_state' AS feature, (SELECT guest_state FROM state_mode) AS fill_value
