-- The lines of the calendar's first and last year.
SELECT category, brand, store_id, week_of_year, coalesce(net_spend_amt, 0) AS spend,
       item_qty > 0 AS sold, fis_year = last_year AS is_target, last_year - first_year AS span
FROM purchase_lines
JOIN fiscal_weeks USING (fis_week_id)
JOIN (SELECT min(fis_year) AS first_year, max(fis_year) AS last_year FROM fiscal_weeks)
  ON fis_year IN (first_year, last_year) AND first_year < last_year
WHERE category IS NOT NULL AND brand IS NOT NULL
