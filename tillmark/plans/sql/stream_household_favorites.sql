-- Each household's first-ranked brands.
-- uses: household_brand_summary, household_brand_rank
SELECT category, fis_quarter_id, hshd_id, brand, hh_upc_spend, rank_summ
FROM household_brand_rank
JOIN household_brand_summary USING (category, fis_quarter_id, hshd_id, brand)
WHERE product_rank = 1
