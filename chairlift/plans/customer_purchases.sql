-- needs: silver_tables, gold_tables
SELECT * FROM gold_purchases
