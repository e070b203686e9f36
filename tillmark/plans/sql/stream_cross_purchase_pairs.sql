-- Pair counts from positive lines, without netting.
-- uses: usable_lines
WITH sales AS (
    SELECT DISTINCT category, fis_quarter_id, hshd_id, transaction_fid, brand
    FROM usable_lines SEMI JOIN brand_universe USING (brand, category, fis_quarter_id)
    WHERE item_qty > 0
)
SELECT category, fis_quarter_id, x.brand AS brand_x, y.brand AS brand_y,
       count(DISTINCT hshd_id) AS hshd_xy,
       count(DISTINCT hshd_id) FILTER (x.transaction_fid = y.transaction_fid) AS hshd_same
FROM sales x JOIN sales y USING (category, fis_quarter_id, hshd_id)
WHERE x.brand < y.brand
GROUP BY ALL
