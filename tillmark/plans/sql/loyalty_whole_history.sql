-- The loyalty metrics with the whole history as one period.
WITH lines AS (
    SELECT * FROM purchase_lines
    WHERE hshd_id IS NOT NULL AND transaction_fid IS NOT NULL
      AND category IS NOT NULL AND brand IS NOT NULL
), kept AS (
    SELECT category, hshd_id, brand, sum(net_spend_amt)::DOUBLE AS spend, sum(item_qty) AS units,
           count(DISTINCT transaction_fid) FILTER (item_qty > 0) AS visits
    FROM lines
    SEMI JOIN (SELECT category, hshd_id FROM lines WHERE item_qty > 0
               GROUP BY ALL HAVING count(DISTINCT transaction_fid) >= 2) USING (category, hshd_id)
    GROUP BY ALL
    HAVING sum(net_spend_amt) > 0 AND sum(item_qty) > 0
), engaged AS (
    SELECT *, count(*) OVER household AS brands,
           sum(spend) OVER household AS all_spend, sum(units) OVER household AS all_units,
           round(spend / all_spend + units / all_units + visits / sum(visits) OVER household, 12)
               AS score
    FROM kept
    WINDOW household AS (PARTITION BY category, hshd_id)
)
SELECT category, brand, count(*) AS total_hhs, count(*) FILTER (brands = 1) AS exclusive_hhs,
       count(*) FILTER (brands = 1) / count(*) AS exclusive_share,
       coalesce(sum(spend) FILTER (score = best), 0) / sum(spend) AS fav_share_ratio,
       sum(spend) / sum(all_spend) AS sor_revenue, sum(units) / sum(all_units) AS sor_units
FROM (SELECT *, max(score) OVER (PARTITION BY category, hshd_id) AS best FROM engaged)
GROUP BY ALL
