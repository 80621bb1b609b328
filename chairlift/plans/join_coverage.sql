-- needs: silver_tables, gold_tables
SELECT CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE age IS NULL) AS BIGINT) AS missing_demographics,
       CAST(count(*) FILTER (WHERE total_rentals IS NULL) AS BIGINT) AS missing_purchases
FROM gold_features
