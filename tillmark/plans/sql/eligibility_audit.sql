-- The first reason that keeps each row out of the backtest.
-- uses: filled_features, market_totals
SELECT coalesce(f.row_id, p.row_id) AS row_id,
       CASE WHEN f.row_id IS NULL THEN 'orphan_prediction'
            WHEN preperiod_sps <= 0 THEN 'no_sales'
            WHEN numstores <= 25 THEN 'few_stores'
            WHEN is_private_label IS DISTINCT FROM 0 THEN 'private_label'
            WHEN m.brand IS NULL AND lower(trim(f.brand, ' '))
                     IN (SELECT lower(trim(brand, ' ')) FROM market_totals) THEN 'name_mismatch'
            WHEN m.brand IS NULL THEN 'no_market_row'
            WHEN total_us_sales > 1e8 THEN 'too_large'
            WHEN isfinite(prediction) IS NOT TRUE THEN 'no_prediction'
            ELSE 'scored' END AS status
FROM filled_features f
LEFT JOIN market_totals m ON m.brand = f.brand
FULL JOIN brand_predictions p ON p.row_id = f.row_id
