-- needs: silver_tables
SELECT * FROM silver_guests
