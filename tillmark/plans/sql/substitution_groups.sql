-- Brands chained together by mutual closeness.
-- uses: top_substitutes
WITH RECURSIVE links AS (
    SELECT category, fis_quarter_id, brand_x, brand_y FROM top_substitutes
    INTERSECT
    SELECT category, fis_quarter_id, brand_y, brand_x FROM top_substitutes
), reached AS (
    SELECT category, fis_quarter_id, brand_x AS brand, brand_x FROM top_substitutes
    UNION
    SELECT category, fis_quarter_id, brand, brand_y
    FROM reached JOIN links USING (category, fis_quarter_id, brand_x)
)
SELECT category, fis_quarter_id, brand, min(brand_x) AS group_brand, count(*) AS group_size
FROM reached
GROUP BY ALL
