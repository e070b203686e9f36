-- Small, well-distributed manufacturer brands.
-- uses: filled_features, market_totals
SELECT * EXCLUDE (is_private_label)
FROM filled_features JOIN market_totals USING (brand)
WHERE preperiod_sps > 0 AND numstores > 25 AND is_private_label = 0 AND total_us_sales <= 1e8
