-- Repeat rates over all lines, against those over the lines of the last full load.
-- uses: usable_lines, repeat_rate_job
WITH old_purchases AS (
    SELECT category, brand, fis_quarter_id, hshd_id, transaction_fid
    FROM usable_lines
    WHERE loaded_ts < TIMESTAMPTZ '2023-10-29 00:00:00+00'
    GROUP BY category, brand, fis_quarter_id, hshd_id, transaction_fid,
             store_id, fis_week_id, converted_hshd_id
    HAVING sum(item_qty) > 0
), old_rates AS (
    SELECT category, brand, fis_quarter_id,
           [count(*), count(*) FILTER (baskets >= 2), count(*) FILTER (baskets >= 3)] AS old_counts
    FROM (SELECT category, brand, fis_quarter_id, hshd_id,
                 count(DISTINCT transaction_fid) AS baskets
          FROM old_purchases GROUP BY ALL)
    GROUP BY ALL
)
SELECT category, brand, fis_quarter_id,
       CASE WHEN old_counts IS NULL THEN 'inserted'
            WHEN brand_hhs IS NULL THEN 'deleted'
            WHEN old_counts = [brand_hhs, brand_repeats, brand_repeaters] THEN 'unchanged'
            ELSE 'updated' END AS change_type,
       brand_hhs, brand_repeats, brand_repeaters, brand_repeatrate_adj
FROM repeat_rate_job FULL JOIN old_rates USING (category, brand, fis_quarter_id)
