-- The scored substitute pairs of the requested slices.
-- uses: pair_expectations, slice_grid
SELECT *, coalesce(sum(chi_sq) OVER source, 0) AS chi_sq_tot,
       coalesce(sum(comp_chi_sq) OVER source, 0) AS comp_chi_sq_tot,
       chi_sq / nullif(chi_sq_tot, 0) AS chi_sq_pct, 1 / nullif(chi_sq_pct, 0) AS chi_dist,
       comp_chi_sq / nullif(comp_chi_sq_tot, 0) AS comp_chi_sq_pct,
       1 / nullif(comp_chi_sq_pct, 0) AS comp_chi_dist
FROM (SELECT category, fis_quarter_id, brand_x, brand_y, hshd_xy, hshd_cat, hshd_same,
             hshd_x, hshd_y, hshd_diff, e_xy, e_diff, e_same, partial,
             pow(hshd_diff - e_diff, 2) / e_diff AS chi_sq,
             CASE WHEN abs(hshd_same - e_same) <= 1e-9 THEN 0 ELSE pow(hshd_same - e_same, 2) END
                 / nullif(e_same, 0) AS comp_chi_sq
      FROM pair_expectations SEMI JOIN slice_grid USING (category, fis_quarter_id)
      WHERE hshd_xy > 1 AND round(partial, 12) > 1)
WINDOW source AS (PARTITION BY category, fis_quarter_id, brand_x)
