-- The calendar's quarters, numbered in time order.
SELECT fis_quarter_id, row_number() OVER (ORDER BY fis_quarter_id) AS quarter_no
FROM (SELECT DISTINCT fis_quarter_id FROM fiscal_weeks)
