-- Sales in the same, new and lost stores.
-- uses: compared_lines
SELECT category, brand,
       count(*) FILTER (earlier > 0 AND later > 0) AS same_stores,
       count(*) FILTER (earlier <= 0) AS new_stores, count(*) FILTER (later <= 0) AS lost_stores,
       coalesce(sum(earlier) FILTER (earlier > 0 AND later > 0), 0) AS same_pre_sales,
       coalesce(sum(later) FILTER (earlier > 0 AND later > 0), 0) AS same_target_sales,
       coalesce(sum(later) FILTER (earlier <= 0), 0) AS new_sales,
       coalesce(sum(earlier) FILTER (later <= 0), 0) AS lost_sales,
       same_target_sales::DOUBLE / nullif(same_pre_sales, 0)::DOUBLE AS same_store_ratio
FROM (SELECT category, brand, store_id, sum(if(is_target, 0, spend)) AS earlier,
             sum(if(is_target, spend, 0)) AS later
      FROM compared_lines WHERE store_id IS NOT NULL GROUP BY ALL)
WHERE earlier > 0 OR later > 0
GROUP BY category, brand
