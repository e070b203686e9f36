-- Substitution from manufacturer brands to the retailer's own.
-- uses: substitutes
WITH own AS (SELECT DISTINCT category, brand FROM brand_features WHERE is_private_label = 1)
SELECT s.category, fis_quarter_id, brand_x, count(*) AS substitutes,
       count(y.brand) AS private_substitutes,
       coalesce(sum(chi_sq_pct) FILTER (y.brand IS NOT NULL), 0) AS private_label_share
FROM substitutes s
LEFT JOIN own x ON x.category = s.category AND x.brand = brand_x
LEFT JOIN own y ON y.category = s.category AND y.brand = brand_y
WHERE x.brand IS NULL
GROUP BY ALL
