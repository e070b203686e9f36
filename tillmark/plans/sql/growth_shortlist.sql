-- The five most promising brands on sale in each category.
-- uses: repeat_rate_job, adjusted_penetration, eligible_brands
WITH candidates AS (
    SELECT category, brand, row_id, prediction
    FROM eligible_brands JOIN brand_predictions USING (row_id)
    WHERE isfinite(prediction)
    QUALIFY row_number() OVER (PARTITION BY category, brand ORDER BY prediction DESC, row_id) = 1
)
SELECT category,
       row_number() OVER (PARTITION BY category ORDER BY prediction DESC, brand)::INT
           AS shortlist_rank,
       brand, row_id, prediction, r.brand_hhs, brand_repeatrate_adj, penetration
FROM candidates
JOIN repeat_rate_job r USING (category, brand)
LEFT JOIN adjusted_penetration USING (category, brand, fis_quarter_id)
WHERE fis_quarter_id = (SELECT max(fis_quarter_id) FROM repeat_rate_job)
QUALIFY shortlist_rank <= 5
