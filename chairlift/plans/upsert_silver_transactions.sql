-- needs: upserted_silver
SELECT * FROM silver_transactions
