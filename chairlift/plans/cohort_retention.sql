WITH passes AS (
    SELECT customer_key, season, renewed FROM (
        SELECT *, row_number() OVER (
            PARTITION BY customer_key, season
            ORDER BY loaded_at DESC NULLS LAST, outcome_at DESC NULLS LAST, renewed DESC NULLS LAST) AS rn
        FROM season_renewals) WHERE rn = 1
),
cohorts AS (SELECT customer_key, min(season) AS cohort FROM passes GROUP BY customer_key),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY cohort)
SELECT cohort, season, cohort_size, count(*) AS holders, count(*) / cohort_size AS retained_share,
       count(*) FILTER (renewed) AS renewed, count(*) FILTER (NOT renewed) AS lost,
       count(*) FILTER (renewed IS NULL) AS pending
FROM passes JOIN cohorts USING (customer_key) JOIN sizes USING (cohort)
GROUP BY cohort, season, cohort_size
