-- needs: silver_tables, gold_tables
, key_stats AS (
    SELECT 'silver_resorts' AS table_name, 'resort_key' AS key_column, count(*) AS rows,
           count(*) FILTER (WHERE resort_key IS NULL) AS null_keys, count(DISTINCT resort_key) AS distinct_keys
    FROM silver_resorts
    UNION ALL
    SELECT 'silver_guests', 'customer_key', count(*), count(*) FILTER (WHERE customer_key IS NULL),
           count(DISTINCT customer_key)
    FROM silver_guests
    UNION ALL
    SELECT 'silver_visits', 'visit_key', count(*), count(*) FILTER (WHERE visit_key IS NULL),
           count(DISTINCT visit_key)
    FROM silver_visits
    UNION ALL
    SELECT 'silver_transactions', 'purchase_key', count(*), count(*) FILTER (WHERE purchase_key IS NULL),
           count(DISTINCT purchase_key)
    FROM silver_transactions
    UNION ALL
    SELECT 'customer_features', 'customer_key', count(*), count(*) FILTER (WHERE customer_key IS NULL),
           count(DISTINCT customer_key)
    FROM gold_features
)
SELECT table_name, key_column, CAST(rows AS BIGINT) AS rows, CAST(null_keys AS BIGINT) AS null_keys,
       CAST(distinct_keys AS BIGINT) AS distinct_keys,
       CAST(rows - null_keys - distinct_keys AS BIGINT) AS duplicates,
       rows - null_keys - distinct_keys = 0 AS passed
FROM key_stats
