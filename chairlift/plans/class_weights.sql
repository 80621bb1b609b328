-- needs: silver_tables, gold_tables
, classes AS (
    SELECT CAST(renewal_in_subsequent_season AS INTEGER) AS c, count(*) AS n
    FROM gold_features WHERE renewal_in_subsequent_season IS NOT NULL GROUP BY 1
),
total AS (SELECT sum(n) AS n_all, (2 * sum(n) + 9) // 10 AS n_test FROM classes),
base AS (
    SELECT c, n, (n_test * n) // n_all AS b, (n_test * n) % n_all AS r FROM classes, total
),
ranked AS (SELECT *, row_number() OVER (ORDER BY r DESC, c ASC) AS rk FROM base),
quotas AS (
    SELECT c, n, b + CASE WHEN rk <= (SELECT n_test FROM total) - (SELECT sum(b) FROM base) THEN 1 ELSE 0 END AS q
    FROM ranked
)
SELECT CAST(coalesce((SELECT n - q FROM quotas WHERE c = 1), 0) AS BIGINT) AS renewers,
       CAST(coalesce((SELECT n - q FROM quotas WHERE c = 0), 0) AS BIGINT) AS churners,
       CAST(coalesce((SELECT n - q FROM quotas WHERE c = 1), 0) AS DOUBLE)
           / nullif(coalesce((SELECT n - q FROM quotas WHERE c = 0), 0), 0) AS churn_weight
