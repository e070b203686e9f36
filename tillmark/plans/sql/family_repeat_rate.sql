-- Repeat rates with an identity group as the buyer.
-- uses: basket_rollup, household_identity_groups
SELECT category, brand, fis_quarter_id, count(*) AS brand_hhs,
       count(*) FILTER (baskets >= 2) AS brand_repeats,
       count(*) FILTER (baskets >= 3) AS brand_repeaters,
       count(*) FILTER (baskets >= 2) / count(*) AS brand_repeatrate_adj
FROM (SELECT category, brand, fis_quarter_id, group_id, count(DISTINCT transaction_fid) AS baskets
      FROM basket_rollup JOIN household_identity_groups USING (hshd_id) GROUP BY ALL)
GROUP BY ALL
