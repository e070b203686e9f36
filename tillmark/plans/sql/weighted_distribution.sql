-- Stores, rate of sale and turnover-weighted availability.
-- uses: basket_rollup
WITH sales AS (
    SELECT category, brand, fis_quarter_id, fis_week_id, store_id,
           coalesce(sum(spend), 0) AS spend, sum(units) AS units
    FROM basket_rollup
    WHERE store_id IS NOT NULL AND fis_week_id IS NOT NULL
    GROUP BY ALL
)
SELECT category, brand, fis_quarter_id, count(DISTINCT store_id) AS numstores,
       count(*) AS store_weeks, sum(spend)::DOUBLE / count(DISTINCT store_id) AS sales_per_store,
       sum(units) / count(*) AS units_per_store_week,
       sum(turnover)::DOUBLE / nullif(max(total), 0)::DOUBLE AS distribution_share
FROM sales
JOIN (SELECT fis_quarter_id, fis_week_id, store_id, sum(spend) AS turnover FROM sales GROUP BY ALL)
    USING (fis_quarter_id, fis_week_id, store_id)
JOIN (SELECT fis_quarter_id, sum(spend) AS total FROM sales GROUP BY ALL) USING (fis_quarter_id)
GROUP BY ALL
