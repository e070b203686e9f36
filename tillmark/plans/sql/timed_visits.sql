-- Each household's visits to a brand, timed and numbered.
SELECT *, row_number() OVER (PARTITION BY hshd_id, category, brand ORDER BY visit_ts) AS visit_no
FROM (SELECT hshd_id, category, brand, transaction_fid, min(transaction_ts) AS visit_ts
      FROM purchase_lines
      WHERE item_qty > 0 AND hshd_id IS NOT NULL AND transaction_fid IS NOT NULL
        AND category IS NOT NULL AND brand IS NOT NULL AND transaction_ts IS NOT NULL
      GROUP BY ALL)
