-- Each brand's three closest substitutes.
-- uses: substitutes
SELECT category, fis_quarter_id, brand_x, (row_number() OVER closest)::INT AS substitute_rank,
       brand_y, chi_sq, chi_sq_pct, sum(chi_sq_pct) OVER closest AS cumulative_pct
FROM substitutes
WINDOW closest AS (PARTITION BY category, fis_quarter_id, brand_x
                   ORDER BY round(chi_sq, 6) DESC, brand_y)
QUALIFY substitute_rank <= 3
