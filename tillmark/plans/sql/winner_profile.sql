-- Mean growth of the actual winners.
-- uses: growth_ranking, eligible_brands
SELECT 'Top25Pctl' AS method, cutoff, count(*) AS brand_count,
       avg(actual_score) AS avg_actual_score, avg(target_cagr_sales) AS avg_target_cagr_sales,
       avg(target_sales_diff) AS avg_target_sales_diff, avg(target_sales) AS avg_target_sales
FROM growth_ranking JOIN eligible_brands USING (row_id)
WHERE actual_winner = 1
GROUP BY cutoff
