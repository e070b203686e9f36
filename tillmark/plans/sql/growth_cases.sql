-- Brand-quarters with their shopper metrics, and how their spend changed in the next quarter.
-- uses: brand_metrics_run, brand_totals_export, quarters
WITH spends AS (
    SELECT category, brand, fis_quarter_id, quarter_no, brand_spend AS spend
    FROM brand_totals_export JOIN quarters USING (fis_quarter_id)
),
cases AS (
    SELECT m.*, now.spend, coalesce(next.spend, 0) - now.spend AS sales_gain,
           sales_gain::DOUBLE / now.spend::DOUBLE AS growth
    FROM brand_metrics_run m
    JOIN spends now USING (category, brand, fis_quarter_id)
    LEFT JOIN spends next
      ON (next.category, next.brand, next.quarter_no) = (m.category, m.brand, now.quarter_no + 1)
    WHERE now.spend > 0 AND now.quarter_no < (SELECT max(quarter_no) FROM quarters)
),
scaled AS (
    SELECT *,
           coalesce((sales_gain - avg(sales_gain) OVER q) / nullif(stddev_pop(sales_gain) OVER q, 0), 0)
               AS z_gain,
           coalesce((growth - avg(growth) OVER q) / nullif(stddev_pop(growth) OVER q, 0), 0) AS z_growth
    FROM cases
    WINDOW q AS (PARTITION BY fis_quarter_id)
)
SELECT * EXCLUDE (z_gain, z_growth),
       if(round(z_growth, 12) = 0, z_gain, (z_gain + z_growth) / 2) AS actual_score
FROM scaled
