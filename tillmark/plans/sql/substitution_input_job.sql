-- Distinct purchases of the brands in scope.
-- uses: basket_rollup
SELECT DISTINCT category, fis_quarter_id, brand, hshd_id, transaction_fid
FROM basket_rollup SEMI JOIN brand_universe USING (brand, category, fis_quarter_id)
