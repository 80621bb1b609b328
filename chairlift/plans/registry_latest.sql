SELECT model_id, model_name, trained_at, threshold, model_path
FROM ml_models
ORDER BY trained_at DESC NULLS LAST, model_id DESC NULLS LAST
LIMIT 1
