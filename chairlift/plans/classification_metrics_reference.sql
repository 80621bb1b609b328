-- needs: silver_tables, gold_tables, scored_features
-- pred = 1 when the churn score reaches the threshold, compared with y = renewed.
SELECT (SELECT threshold FROM best) AS threshold,
       CAST(fn + fp AS DOUBLE) / n AS accuracy,
       coalesce(CAST(fn AS DOUBLE) / nullif(fn + tp, 0), 0) AS churn_recall,
       coalesce(CAST(fn AS DOUBLE) / nullif(fn + tn, 0), 0) AS churn_precision,
       (SELECT auc_renewal FROM pairs) AS roc_auc,
       (SELECT avg_precision FROM ap) AS avg_precision,
       coalesce(5.0 * fn / nullif(5 * fn + 4 * tp + tn, 0), 0) AS f2_score,
       CAST(fn AS BIGINT) AS cm_00, CAST(tp AS BIGINT) AS cm_01, CAST(tn AS BIGINT) AS cm_10, CAST(fp AS BIGINT) AS cm_11
FROM cells
