-- Where and when each brand sold.
-- uses: basket_rollup
SELECT category, brand, fis_quarter_id, fis_week_id, store_id, sum(units)::BIGINT AS units
FROM basket_rollup
GROUP BY ALL
