-- Buyers of the calendar's last 26 weeks who bought no rival brand in them.
-- uses: basket_rollup
WITH buyers AS (
    SELECT category, brand, count(*) OVER (PARTITION BY category, hshd_id) AS brands
    FROM basket_rollup
    WHERE fis_week_id IN (SELECT fis_week_id FROM fiscal_weeks ORDER BY 1 DESC LIMIT 26)
    GROUP BY category, brand, hshd_id
)
SELECT category, brand, count(*) AS buyers, count(*) FILTER (brands = 1) AS sole_buyers,
       sole_buyers / count(*) AS sole_share
FROM buyers
GROUP BY category, brand
