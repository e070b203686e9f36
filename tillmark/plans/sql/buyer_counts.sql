-- Buyers of each brand in scope and of its slice.
-- uses: substitution_input_job
SELECT category, fis_quarter_id, brand, hshd_n, hshd_cat
FROM (SELECT category, fis_quarter_id, brand, count(DISTINCT hshd_id) AS hshd_n
      FROM substitution_input_job GROUP BY ALL)
JOIN (SELECT category, fis_quarter_id, count(DISTINCT hshd_id) AS hshd_cat
      FROM substitution_input_job GROUP BY ALL) USING (category, fis_quarter_id)
