-- Exposed households in the requested slices.
-- uses: exposed_households, slice_grid
SELECT * FROM exposed_households SEMI JOIN slice_grid USING (category, fis_quarter_id)
