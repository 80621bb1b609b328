-- Labelled feature rows with the stand-in churn score.
scored AS (
    SELECT customer_key, renewal_in_subsequent_season AS renewed,
           CAST((100 - coalesce(age, 48)) / 100 AS DOUBLE) AS churn_score
    FROM gold_features
    WHERE renewal_in_subsequent_season IS NOT NULL
),
score_groups AS (
    SELECT churn_score AS threshold,
           count(*) FILTER (WHERE NOT renewed) AS churners,
           count(*) FILTER (WHERE renewed) AS renewers
    FROM scored
    GROUP BY churn_score
),
curve AS (
    SELECT threshold, churners, renewers,
           sum(churners) OVER (ORDER BY threshold DESC) AS tp,
           sum(renewers) OVER (ORDER BY threshold DESC) AS fp,
           sum(churners) OVER () AS all_churners
    FROM score_groups
),
curve_pr AS (
    SELECT threshold, churners, renewers, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
           CAST(tp AS DOUBLE) / CAST(tp + fp AS DOUBLE) AS precision,
           CASE WHEN all_churners > 0 THEN CAST(tp AS DOUBLE) / CAST(all_churners AS DOUBLE) ELSE 0 END AS recall
    FROM curve
),
best AS (
    SELECT threshold, precision, recall,
           5.0 * precision * recall / (4.0 * precision + recall + 1e-9) AS f2
    FROM curve_pr
    ORDER BY f2 DESC, threshold ASC
    LIMIT 1
),
cells AS (
    SELECT count(*) FILTER (WHERE NOT renewed AND churn_score >= (SELECT threshold FROM best)) AS tp,
           count(*) FILTER (WHERE NOT renewed AND churn_score < (SELECT threshold FROM best)) AS fn,
           count(*) FILTER (WHERE renewed AND churn_score >= (SELECT threshold FROM best)) AS fp,
           count(*) FILTER (WHERE renewed AND churn_score < (SELECT threshold FROM best)) AS tn,
           count(*) AS n
    FROM scored
),
pairs AS (
    SELECT sum(CASE WHEN c.churn_score > r.churn_score THEN 1.0 WHEN c.churn_score = r.churn_score THEN 0.5 ELSE 0 END)
               / count(*) AS auc_churn,
           sum(CASE WHEN r.churn_score > c.churn_score THEN 1.0 WHEN c.churn_score = r.churn_score THEN 0.5 ELSE 0 END)
               / count(*) AS auc_renewal
    FROM scored c JOIN scored r ON NOT c.renewed AND r.renewed
),
ap AS (
    SELECT CASE WHEN sum(churners) > 0
                THEN sum(churners * precision) / sum(churners) END AS avg_precision
    FROM curve_pr
)
