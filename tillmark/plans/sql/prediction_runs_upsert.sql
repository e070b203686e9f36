-- Each model's current prediction per row.
SELECT model_name, row_id, prediction, scored_ts
FROM prediction_runs
WHERE isfinite(prediction)
QUALIFY row_number() OVER (PARTITION BY model_name, row_id
                           ORDER BY scored_ts DESC, prediction DESC) = 1
