-- needs: upserted_silver, gold_tables
SELECT * FROM gold_features
