-- Purchases: lines netted per basket and brand.
-- uses: usable_lines
SELECT hshd_id, transaction_fid, store_id, fis_week_id, fis_quarter_id, category, brand,
       converted_hshd_id, sum(net_spend_amt) AS spend, sum(item_qty)::BIGINT AS units
FROM usable_lines
GROUP BY ALL
HAVING sum(item_qty) > 0
