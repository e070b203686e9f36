-- Winners found, area under the ROC curve and correlation per model.
-- uses: prediction_runs_upsert, growth_ranking
WITH matched AS (
    SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY prediction DESC,
                                 category NULLS FIRST, brand, row_id) <= cutoff AS picked
    FROM prediction_runs_upsert JOIN growth_ranking USING (row_id)
), areas AS (
    SELECT model_name, avg((sign(w.prediction - o.prediction) + 1) / 2) AS auc
    FROM matched w JOIN matched o USING (model_name)
    WHERE w.actual_winner = 1 AND o.actual_winner = 0
    GROUP BY ALL
)
SELECT model_name, count(*) AS scored_brands, count(*) FILTER (picked AND actual_winner = 1) AS tp,
       tp / count(*) FILTER (picked) AS precision_rate, auc,
       if(min(prediction) < max(prediction) AND min(actual_score) < max(actual_score),
          corr(prediction, actual_score), NULL) AS correlation
FROM matched LEFT JOIN areas USING (model_name)
GROUP BY model_name, auc
