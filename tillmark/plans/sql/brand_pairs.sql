-- Households that bought both brands, and both in one basket.
-- uses: substitution_input_job
SELECT category, fis_quarter_id, x.brand AS brand_x, y.brand AS brand_y,
       count(DISTINCT hshd_id) AS hshd_xy,
       count(DISTINCT hshd_id) FILTER (x.transaction_fid = y.transaction_fid) AS hshd_same
FROM substitution_input_job x
JOIN substitution_input_job y USING (category, fis_quarter_id, hshd_id)
WHERE x.brand <> y.brand
GROUP BY ALL
