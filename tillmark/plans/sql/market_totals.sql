-- Whole-market sales per brand.
SELECT brand, coalesce(fsum(total_us_sales) FILTER (isfinite(total_us_sales)), 0) AS total_us_sales
FROM market_sales
WHERE brand IS NOT NULL
GROUP BY brand
