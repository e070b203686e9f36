-- Repeat buying with the fiscal year as the period.
-- uses: basket_rollup
SELECT category, brand, fis_year, sum(baskets)::BIGINT AS visits, count(*) AS brand_hhs,
       count(*) FILTER (baskets >= 2) AS brand_repeats,
       count(*) FILTER (baskets >= 3) AS brand_repeaters,
       count(*) FILTER (baskets >= 2) / count(*) AS repeat_rate
FROM (SELECT category, brand, fis_year, hshd_id, count(DISTINCT transaction_fid) AS baskets
      FROM basket_rollup JOIN fiscal_weeks USING (fis_week_id) GROUP BY ALL)
GROUP BY ALL
