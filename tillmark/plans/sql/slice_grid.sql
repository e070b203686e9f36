-- Every requested category in every requested quarter.
SELECT category, fis_quarter_id
FROM (SELECT DISTINCT category FROM category_universe WHERE category IS NOT NULL),
     (SELECT DISTINCT fis_quarter_id FROM category_universe WHERE fis_quarter_id IS NOT NULL)
