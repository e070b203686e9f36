-- A household's distinct baskets of a brand and quarter, each in the first of its weeks.
-- uses: basket_rollup
SELECT category, brand, fis_quarter_id, hshd_id, transaction_fid, min(fis_week_id) AS fis_week_id
FROM basket_rollup
GROUP BY ALL
