-- Till lines that name their household, basket, quarter, category and brand.
SELECT *
FROM purchase_lines
WHERE hshd_id IS NOT NULL AND transaction_fid IS NOT NULL AND fis_quarter_id IS NOT NULL
  AND category IS NOT NULL AND brand IS NOT NULL
