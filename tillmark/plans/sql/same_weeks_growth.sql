-- Growth over the weeks of the year in which a brand sold in both years.
-- uses: compared_lines
SELECT * EXCLUDE (span), preperiod_sales::DOUBLE / nullif(numstores, 0) AS preperiod_sps,
       if(preperiod_sales > 0 AND target_sales > 0,
          pow(target_sales::DOUBLE / preperiod_sales::DOUBLE, 1 / span) - 1, NULL)
           AS target_cagr_sales
FROM (SELECT category, brand, span, count(DISTINCT week_of_year) AS same_weeks,
             count(DISTINCT store_id) FILTER (sold AND NOT is_target) AS numstores,
             sum(spend) FILTER (NOT is_target) AS preperiod_sales,
             sum(spend) FILTER (is_target) AS target_sales
      FROM compared_lines
      SEMI JOIN (SELECT category, brand, week_of_year FROM compared_lines WHERE sold
                 GROUP BY ALL HAVING count(DISTINCT is_target) = 2)
          USING (category, brand, week_of_year)
      GROUP BY ALL)
