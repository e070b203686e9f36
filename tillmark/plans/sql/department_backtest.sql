-- The backtest within each department.
-- uses: eligible_brands
WITH standardized AS (
    SELECT *, (gain - avg(gain) OVER own) / stddev_pop(gain) OVER own AS z_gain,
           (growth - avg(growth) OVER own) / stddev_pop(growth) OVER own AS z_growth
    FROM (SELECT *, target_sales - preperiod_sales AS gain, target_cagr_sales AS growth
          FROM eligible_brands WHERE department IS NOT NULL)
    WINDOW own AS (PARTITION BY department)
    QUALIFY min(gain) OVER own < max(gain) OVER own AND min(growth) OVER own < max(growth) OVER own
), actual AS (
    SELECT *, round(if(round(z_growth, 12) = 0, z_gain, (z_gain + z_growth) / 2), 12) AS score,
           round_even(1 + (count(*) OVER (PARTITION BY department) - 1) / 4, 0)::BIGINT AS cutoff,
           row_number() OVER (PARTITION BY department ORDER BY score DESC,
                              category NULLS FIRST, brand, row_id) <= cutoff AS won
    FROM standardized
), predicted AS (
    SELECT *, row_number() OVER (PARTITION BY department ORDER BY round(prediction, 12) DESC,
                                 category NULLS FIRST, brand, row_id) <= cutoff AS picked
    FROM actual JOIN brand_predictions USING (row_id)
    WHERE isfinite(prediction)
)
SELECT department, count(*) AS scored_brands, cutoff,
       count(*) FILTER (won AND picked) AS tp, count(*) FILTER (picked AND NOT won) AS fp,
       count(*) FILTER (won AND NOT picked) AS fn, count(*) FILTER (NOT won AND NOT picked) AS tn,
       tp / nullif(tp + fp, 0) AS precision_rate, tp / nullif(tp + fn, 0) AS recall_rate,
       (tp + tn) / scored_brands AS accuracy_rate
FROM predicted
GROUP BY department, cutoff
