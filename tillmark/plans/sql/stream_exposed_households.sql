-- Exposed households from positive lines, without netting.
-- uses: usable_lines
SELECT category, brand, fis_quarter_id, count(DISTINCT hshd_id) AS tot_hhs
FROM (SELECT DISTINCT category, brand, fis_quarter_id, fis_week_id, store_id
      FROM usable_lines WHERE item_qty > 0)
JOIN (SELECT DISTINCT hshd_id, fis_quarter_id, fis_week_id, store_id
      FROM usable_lines WHERE item_qty > 0) USING (fis_quarter_id, fis_week_id, store_id)
GROUP BY ALL
