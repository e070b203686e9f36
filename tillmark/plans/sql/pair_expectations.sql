-- Observed and expected households per ordered pair.
-- uses: brand_pairs, buyer_counts
SELECT category, fis_quarter_id, brand_x, brand_y, hshd_x, hshd_y, hshd_cat, hshd_xy, hshd_same,
       hshd_xy - hshd_same AS hshd_diff,
       hshd_x::DOUBLE * hshd_y / hshd_cat AS e_xy,
       e_xy * avg((hshd_xy - hshd_same) / hshd_xy) OVER slice AS e_diff,
       e_xy * avg(hshd_same / hshd_xy) OVER slice AS e_same,
       hshd_diff / nullif(e_diff, 0) AS partial
FROM brand_pairs
JOIN (SELECT category, fis_quarter_id, brand AS brand_x, hshd_n AS hshd_x, hshd_cat
      FROM buyer_counts) USING (category, fis_quarter_id, brand_x)
JOIN (SELECT category, fis_quarter_id, brand AS brand_y, hshd_n AS hshd_y
      FROM buyer_counts) USING (category, fis_quarter_id, brand_y)
WINDOW slice AS (PARTITION BY category, fis_quarter_id)
