-- needs: silver_tables, gold_tables, scored_features
SELECT (SELECT threshold FROM best) AS threshold,
       CAST(tp + tn AS DOUBLE) / n AS accuracy,
       coalesce(CAST(tp AS DOUBLE) / nullif(tp + fn, 0), 0) AS churn_recall,
       coalesce(CAST(tp AS DOUBLE) / nullif(tp + fp, 0), 0) AS churn_precision,
       (SELECT auc_churn FROM pairs) AS roc_auc,
       (SELECT avg_precision FROM ap) AS avg_precision,
       coalesce(5.0 * tp / nullif(5 * tp + 4 * fn + fp, 0), 0) AS f2_score,
       CAST(tp AS BIGINT) AS cm_00, CAST(fn AS BIGINT) AS cm_01, CAST(fp AS BIGINT) AS cm_10, CAST(tn AS BIGINT) AS cm_11
FROM cells
