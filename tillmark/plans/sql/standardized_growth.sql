-- Population z-scores of the eligible brands' measures.
-- uses: eligible_brands
SELECT row_id,
       (COLUMNS('^z_') - avg(COLUMNS('^z_')) OVER ())
           / if(min(COLUMNS('^z_')) OVER () < max(COLUMNS('^z_')) OVER (),
                stddev_pop(COLUMNS('^z_')) OVER (), NULL)
FROM (SELECT row_id, preperiod_sales AS z_preperiod, target_sales AS z_target,
             target_sales - preperiod_sales AS z_gain, target_cagr_sales AS z_growth
      FROM eligible_brands)
