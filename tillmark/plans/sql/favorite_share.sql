-- Spend from households that rank the brand first.
-- uses: household_brand_summary, household_brand_rank
SELECT *, upc_fav_spend::DOUBLE / upc_tot_spend::DOUBLE AS fav_share_ratio
FROM (SELECT category, brand, fis_quarter_id,
             coalesce(sum(hh_upc_spend) FILTER (product_rank = 1), 0) AS upc_fav_spend,
             sum(hh_upc_spend) AS upc_tot_spend
      FROM household_brand_summary
      JOIN household_brand_rank USING (category, fis_quarter_id, hshd_id, brand)
      GROUP BY ALL)
