-- Who bought which brand in which calendar quarter.
-- uses: basket_rollup, quarters
SELECT DISTINCT category, brand, hshd_id, quarter_no
FROM basket_rollup JOIN quarters USING (fis_quarter_id)
