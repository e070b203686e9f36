-- Sales and returns per Sunday-to-Saturday till week.
SELECT till_date - dayofweek(till_date)::INT AS week_start, category, brand, count(*) AS line_count,
       coalesce(sum(net_spend_amt), 0) AS spend, coalesce(sum(item_qty), 0)::BIGINT AS units,
       coalesce(-sum(item_qty) FILTER (item_qty < 0), 0)::BIGINT AS returned_units
FROM (SELECT *, make_timestamp(epoch_us(transaction_ts))::DATE AS till_date FROM purchase_lines)
WHERE transaction_ts IS NOT NULL AND category IS NOT NULL AND brand IS NOT NULL
GROUP BY ALL
