-- The substitution rows beside their brand's exposed households.
-- uses: substitution_scores_job, exposed_households_job
SELECT category, fis_quarter_id, brand_x, brand_y, tot_hhs, hshd_xy, chi_sq, chi_sq_pct, chi_dist,
       comp_chi_sq
FROM substitution_scores_job
FULL JOIN (SELECT * RENAME (brand AS brand_x) FROM exposed_households_job)
    USING (category, fis_quarter_id, brand_x)
