-- Net buyers of each brand who visit its category at least twice in a quarter.
-- uses: usable_lines
SELECT category, fis_quarter_id, hshd_id, brand,
       hh_comm_visits, hh_upc_spend, hh_upc_units, hh_upc_visits
FROM (SELECT category, fis_quarter_id, hshd_id, brand,
             sum(net_spend_amt) AS hh_upc_spend, sum(item_qty)::BIGINT AS hh_upc_units,
             count(DISTINCT transaction_fid) FILTER (item_qty > 0) AS hh_upc_visits
      FROM usable_lines GROUP BY ALL)
JOIN (SELECT category, fis_quarter_id, hshd_id,
             count(DISTINCT transaction_fid) FILTER (item_qty > 0) AS hh_comm_visits
      FROM usable_lines GROUP BY ALL) USING (category, fis_quarter_id, hshd_id)
WHERE hh_upc_spend > 0 AND hh_upc_units > 0 AND hh_comm_visits >= 2
