-- Brands and buyers of every requested slice.
-- uses: slice_grid, basket_rollup, substitution_input_job
SELECT category, fis_quarter_id, coalesce(listed, 0) AS listed,
       coalesce(brands_sold, 0) AS brands_sold, coalesce(brands_in_scope, 0) AS brands_in_scope,
       coalesce(hshd_cat, 0) AS hshd_cat
FROM slice_grid
LEFT JOIN (SELECT DISTINCT category, fis_quarter_id, 1 AS listed FROM category_universe)
    USING (category, fis_quarter_id)
LEFT JOIN (SELECT category, fis_quarter_id, count(DISTINCT brand) AS brands_sold
           FROM basket_rollup GROUP BY ALL) USING (category, fis_quarter_id)
LEFT JOIN (SELECT category, fis_quarter_id, count(DISTINCT brand) AS brands_in_scope,
                  count(DISTINCT hshd_id) AS hshd_cat
           FROM substitution_input_job GROUP BY ALL) USING (category, fis_quarter_id)
