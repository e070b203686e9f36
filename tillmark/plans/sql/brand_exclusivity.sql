-- Buyers who buy no other brand of the category.
-- uses: household_brand_summary, household_totals
SELECT category, brand, fis_quarter_id, count(*) AS total_hhs,
       count(*) FILTER (brands = 1) AS exclusive_hhs,
       count(*) FILTER (brands = 1) / count(*) AS exclusive_share
FROM household_brand_summary JOIN household_totals USING (category, fis_quarter_id, hshd_id)
GROUP BY ALL
