-- Mean growth, prediction and size per confusion class.
-- uses: classified_brands
SELECT class AS classification, count(*) AS brand_count, avg(actual_score) AS avg_actual_score,
       avg(target_cagr_sales) AS avg_target_cagr_sales,
       avg(target_sales_diff) AS avg_target_sales_diff, avg(target_sales) AS avg_target_sales,
       avg(predicted_score) AS avg_predicted_score, avg(preperiod_sales) AS avg_preperiod_sales,
       avg(numstores) AS avg_numstores
FROM classified_brands
GROUP BY ALL
