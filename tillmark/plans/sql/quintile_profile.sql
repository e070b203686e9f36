-- Mean actual growth per predicted quintile.
-- uses: classified_brands
SELECT pred_quintile, count(*) AS brand_count, avg(actual_score) AS avg_actual_score,
       avg(target_cagr_sales) AS avg_target_cagr_sales,
       avg(target_sales_diff) AS avg_target_sales_diff, avg(target_sales) AS avg_target_sales
FROM classified_brands
GROUP BY ALL
