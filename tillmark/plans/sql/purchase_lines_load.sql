-- Line totals per quarter and validation status.
SELECT fis_quarter_id,
       CASE WHEN hshd_id IS NULL THEN 'no_household'
            WHEN transaction_fid IS NULL THEN 'no_basket'
            WHEN fis_quarter_id IS NULL THEN 'no_quarter'
            WHEN category IS NULL THEN 'no_category'
            WHEN brand IS NULL THEN 'no_brand'
            ELSE 'accepted' END AS status,
       count(*) AS line_count, sum(net_spend_amt) AS spend, sum(item_qty)::BIGINT AS units
FROM purchase_lines
GROUP BY ALL
