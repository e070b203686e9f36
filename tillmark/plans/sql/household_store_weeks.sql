-- Where and when each household shopped.
-- uses: basket_rollup
SELECT DISTINCT fis_quarter_id, fis_week_id, store_id, hshd_id FROM basket_rollup
