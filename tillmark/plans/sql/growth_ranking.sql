-- The eligible brands ranked by actual growth.
-- uses: eligible_brands, standardized_growth
WITH scored AS (
    SELECT row_id, category, brand, target_sales - preperiod_sales AS target_sales_diff,
           if(round(z_growth, 12) = 0, z_gain, (z_gain + z_growth) / 2) AS actual_score,
           round(actual_score, 12) AS score
    FROM eligible_brands JOIN standardized_growth USING (row_id)
    WHERE z_gain IS NOT NULL AND z_growth IS NOT NULL
)
SELECT row_id, category, brand, target_sales_diff, actual_score,
       row_number() OVER (ORDER BY score DESC, category NULLS FIRST, brand, row_id) AS actual_rank,
       (5 - len([edge FOR edge IN edges IF edge < score]))::INT AS actual_quintile,
       dense_rank() OVER (PARTITION BY category ORDER BY score DESC) AS actual_category_rank,
       round_even(1 + (count(*) OVER () - 1) / 4, 0)::BIGINT AS cutoff,
       (actual_rank <= cutoff)::INT AS actual_winner
FROM scored, (SELECT quantile_cont(score, [0.2, 0.4, 0.6, 0.8]) AS edges FROM scored)
