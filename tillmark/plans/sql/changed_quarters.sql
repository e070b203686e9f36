-- Each quarter's inputs, before any refresh has seen them.
-- uses: usable_lines, slice_grid
WITH inputs AS (
    SELECT fis_quarter_id, 'purchase_lines' AS input_name FROM usable_lines
    UNION ALL
    SELECT fis_quarter_id, 'requested_slices' FROM slice_grid
    UNION ALL
    SELECT fis_quarter_id, 'brand_universe'
    FROM (SELECT DISTINCT category, brand, fis_quarter_id FROM brand_universe)
    WHERE category IS NOT NULL AND brand IS NOT NULL AND fis_quarter_id IS NOT NULL
)
SELECT fis_quarter_id, input_name, 0::BIGINT AS known_rows, count(*) AS current_rows,
       'added' AS change
FROM inputs
GROUP BY fis_quarter_id, input_name
