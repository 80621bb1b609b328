-- needs: silver_tables, gold_tables
, newest AS (
    SELECT threshold FROM ml_models
    ORDER BY trained_at DESC NULLS LAST, model_id DESC NULLS LAST LIMIT 1
)
SELECT customer_key, CAST((100 - coalesce(age, 48)) / 100 AS DOUBLE) AS churn_score,
       (SELECT threshold FROM newest) AS threshold,
       CASE WHEN CAST((100 - coalesce(age, 48)) / 100 AS DOUBLE) >= (SELECT threshold FROM newest) THEN 1 ELSE 0 END
           AS predicted_churn
FROM gold_features
