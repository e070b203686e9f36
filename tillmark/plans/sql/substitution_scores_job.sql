-- The substitute pairs, with a blank row for each requested slice that has none.
-- uses: substitutes, slice_grid
SELECT * FROM substitutes
UNION ALL
SELECT category, fis_quarter_id, NULL, NULL, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0
FROM slice_grid ANTI JOIN substitutes USING (category, fis_quarter_id)
