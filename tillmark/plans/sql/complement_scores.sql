-- Pairs that share baskets more than expected.
-- uses: pair_expectations
SELECT *, comp_chi_sq / sum(comp_chi_sq) OVER (PARTITION BY category, fis_quarter_id, brand_x)
              AS comp_chi_sq_pct
FROM (SELECT category, fis_quarter_id, brand_x, brand_y, hshd_same,
             hshd_same / e_same AS comp_index, pow(hshd_same - e_same, 2) / e_same AS comp_chi_sq
      FROM pair_expectations
      WHERE hshd_xy > 1 AND e_same > 0 AND round(hshd_same / e_same, 12) > 1)
