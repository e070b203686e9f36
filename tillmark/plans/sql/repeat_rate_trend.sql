-- Each repeat rate beside earlier ones.
-- uses: repeat_rate_job, quarters
WITH rates AS (SELECT * FROM repeat_rate_job JOIN quarters USING (fis_quarter_id))
SELECT a.category, a.brand, a.fis_quarter_id, a.brand_repeatrate_adj,
       max(b.brand_repeatrate_adj) FILTER (a.quarter_no - b.quarter_no = 1) AS previous_rate,
       max(b.brand_repeatrate_adj) FILTER (a.quarter_no - b.quarter_no = 4) AS year_ago_rate,
       sum(b.brand_repeats) FILTER (a.quarter_no - b.quarter_no < 4)
           / sum(b.brand_hhs) FILTER (a.quarter_no - b.quarter_no < 4) AS trailing_rate,
       (count(*) FILTER (a.quarter_no - b.quarter_no < 4))::INT AS trailing_quarters
FROM rates a
JOIN rates b ON a.category = b.category AND a.brand = b.brand AND b.quarter_no <= a.quarter_no
GROUP BY ALL
