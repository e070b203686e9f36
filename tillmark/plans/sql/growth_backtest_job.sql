-- Actual and predicted ranks side by side.
-- uses: growth_ranking
WITH scored AS (
    SELECT *, round(prediction, 12) AS score
    FROM growth_ranking JOIN brand_predictions USING (row_id)
    WHERE isfinite(prediction)
)
SELECT row_id, category, brand, target_sales_diff, actual_score, prediction AS predicted_score,
       cutoff, actual_rank, actual_quintile, actual_category_rank, actual_winner,
       row_number() OVER (ORDER BY score DESC, category NULLS FIRST, brand, row_id) AS pred_rank,
       (5 - len([edge FOR edge IN edges IF edge < score]))::INT AS pred_quintile,
       dense_rank() OVER (PARTITION BY category ORDER BY score DESC) AS pred_category_rank,
       (pred_rank <= cutoff)::INT AS predicted_winner
FROM scored, (SELECT quantile_cont(score, [0.2, 0.4, 0.6, 0.8]) AS edges FROM scored)
