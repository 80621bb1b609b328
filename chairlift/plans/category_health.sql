-- needs: silver_tables, gold_tables
, counts AS (
    SELECT guest_state, count(*) AS count FROM gold_features GROUP BY guest_state
),
total AS (SELECT CAST(sum(count) AS BIGINT) AS n FROM counts),
pcts AS (
    SELECT c.guest_state, CAST(c.count AS BIGINT) AS count, floor((CAST(100.0 AS DOUBLE) * (c.count) / (t.n)) * 100 + 0.5) / 100 AS pct
    FROM counts c, total t
)
SELECT guest_state, count, pct, pct < 1 AS rare FROM pcts
