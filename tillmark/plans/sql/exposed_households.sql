-- Households that shopped a store-week in which the brand sold, for all slices.
-- uses: brand_store_weeks, household_store_weeks
SELECT category, brand, fis_quarter_id, count(DISTINCT hshd_id) AS tot_hhs
FROM brand_store_weeks JOIN household_store_weeks USING (fis_quarter_id, fis_week_id, store_id)
GROUP BY ALL
