-- needs: silver_tables, gold_tables
SELECT * FROM gold_features ORDER BY ALL ASC NULLS LAST LIMIT 100
