-- Each model's ten highest current predictions per category.
-- uses: prediction_runs_upsert, eligible_brands
SELECT model_name, category,
       row_number() OVER (PARTITION BY model_name, category
                          ORDER BY prediction DESC, brand, row_id)::INT AS leader_rank,
       row_id, brand, prediction
FROM prediction_runs_upsert JOIN eligible_brands USING (row_id)
WHERE category IS NOT NULL
QUALIFY leader_rank <= 10
