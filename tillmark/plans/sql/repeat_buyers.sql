-- Visits, and buyers with one, two and three visits.
-- uses: basket_rollup
SELECT category, brand, fis_quarter_id, sum(baskets)::BIGINT AS visits, count(*) AS brand_hhs,
       count(*) FILTER (baskets >= 2) AS brand_repeats,
       count(*) FILTER (baskets >= 3) AS brand_repeaters
FROM (SELECT category, brand, fis_quarter_id, hshd_id, count(DISTINCT transaction_fid) AS baskets
      FROM basket_rollup GROUP BY ALL)
GROUP BY ALL
