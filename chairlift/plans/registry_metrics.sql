SELECT model_id, model_name, trained_at, threshold, f2_score,
       CASE WHEN json_valid(metrics) THEN CAST(json_extract(metrics, '$.accuracy') AS DOUBLE) END AS accuracy,
       CASE WHEN json_valid(metrics) THEN CAST(json_extract(metrics, '$.churn_recall') AS DOUBLE) END AS churn_recall,
       CASE WHEN json_valid(metrics) THEN CAST(json_extract(metrics, '$.churn_precision') AS DOUBLE) END AS churn_precision,
       CASE WHEN json_valid(metrics) THEN CAST(json_extract(metrics, '$.roc_auc') AS DOUBLE) END AS roc_auc,
       CASE WHEN json_valid(metrics) THEN CAST(json_extract(metrics, '$.avg_precision') AS DOUBLE) END AS avg_precision,
       CASE WHEN json_valid(metrics) THEN CAST(json_extract(metrics, '$.confusion_matrix[0][0]') AS BIGINT) END AS tn,
       CASE WHEN json_valid(metrics) THEN CAST(json_extract(metrics, '$.confusion_matrix[0][1]') AS BIGINT) END AS fp,
       CASE WHEN json_valid(metrics) THEN CAST(json_extract(metrics, '$.confusion_matrix[1][0]') AS BIGINT) END AS fn,
       CASE WHEN json_valid(metrics) THEN CAST(json_extract(metrics, '$.confusion_matrix[1][1]') AS BIGINT) END AS tp
FROM ml_models
