-- Buyers over exposed households.
-- uses: exposed_households, repeat_buyers
SELECT category, brand, fis_quarter_id, brand_hhs, tot_hhs, brand_hhs / tot_hhs AS penetration
FROM repeat_buyers JOIN exposed_households USING (category, brand, fis_quarter_id)
