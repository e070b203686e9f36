-- What each household spends, buys and visits over its kept brands of a slice.
-- uses: household_brand_summary
SELECT category, fis_quarter_id, hshd_id, count(*) AS brands, sum(hh_upc_spend) AS spend,
       sum(hh_upc_units) AS units, sum(hh_upc_visits) AS visits
FROM household_brand_summary
GROUP BY ALL
