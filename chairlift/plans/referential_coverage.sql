-- needs: silver_tables
, counts AS (
    SELECT 'visit_unknown_customer' AS "check",
           (SELECT count(*) FROM silver_visits v
            WHERE NOT EXISTS (SELECT 1 FROM silver_guests g WHERE g.customer_key = v.customer_key)) AS rows,
           (SELECT count(*) FROM silver_visits) AS n
    UNION ALL
    SELECT 'visit_unknown_resort',
           (SELECT count(*) FROM silver_visits v
            WHERE NOT EXISTS (SELECT 1 FROM silver_resorts r WHERE r.resort_key = v.resort_key)),
           (SELECT count(*) FROM silver_visits)
    UNION ALL
    SELECT 'purchase_null_visit',
           (SELECT count(*) FROM silver_transactions WHERE visit_key IS NULL),
           (SELECT count(*) FROM silver_transactions)
    UNION ALL
    SELECT 'purchase_unknown_visit',
           (SELECT count(*) FROM silver_transactions t WHERE t.visit_key IS NOT NULL
              AND NOT EXISTS (SELECT 1 FROM silver_visits v WHERE v.visit_key = t.visit_key)),
           (SELECT count(*) FROM silver_transactions)
    UNION ALL
    SELECT 'purchase_customer_mismatch',
           (SELECT count(*) FROM silver_transactions t
            WHERE EXISTS (SELECT 1 FROM silver_visits v WHERE v.visit_key = t.visit_key)
              AND NOT EXISTS (SELECT 1 FROM silver_visits v
                              WHERE v.visit_key = t.visit_key AND v.customer_key = t.customer_key)),
           (SELECT count(*) FROM silver_transactions)
    UNION ALL
    SELECT 'guest_without_visit',
           (SELECT count(*) FROM silver_guests g
            WHERE NOT EXISTS (SELECT 1 FROM silver_visits v WHERE v.customer_key = g.customer_key)),
           (SELECT count(*) FROM silver_guests)
)
SELECT "check", CAST(rows AS BIGINT) AS rows, CAST(rows AS DOUBLE) / n AS share FROM counts
