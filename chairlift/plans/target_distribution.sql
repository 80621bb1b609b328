-- needs: silver_tables, gold_tables
, counts AS (
    SELECT renewal_in_subsequent_season, count(*) AS count FROM gold_features GROUP BY renewal_in_subsequent_season
),
total AS (SELECT CAST(sum(count) AS BIGINT) AS n FROM counts),
pcts AS (
    SELECT c.renewal_in_subsequent_season, CAST(c.count AS BIGINT) AS count, floor((CAST(100.0 AS DOUBLE) * (c.count) / (t.n)) * 100 + 0.5) / 100 AS pct
    FROM counts c, total t
)
SELECT renewal_in_subsequent_season, count, pct, (SELECT min(pct) FROM pcts) < 2 AS imbalanced FROM pcts
