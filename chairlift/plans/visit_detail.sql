-- needs: silver_tables
SELECT v.customer_key, v.visit_key, v.resort_key, v.visit_start_date, v.visit_end_date,
       g.age, g.renewal_in_subsequent_season, g.guest_state, r.resort_state,
       t.purchase_key, t.purchase_product
FROM silver_visits v
JOIN silver_guests g ON g.customer_key = v.customer_key
JOIN silver_resorts r ON r.resort_key = v.resort_key
LEFT JOIN silver_transactions t ON t.customer_key = v.customer_key AND t.visit_key = v.visit_key
