-- Buyers of the calendar's last eight weeks against the eight before, at three levels.
-- uses: basket_rollup
WITH weeks AS (
    SELECT fis_week_id, row_number() OVER (ORDER BY fis_week_id DESC) AS back FROM fiscal_weeks
),
households AS (
    SELECT category, brand, hshd_id, bool_or(back <= 8) AS buys, bool_or(back > 8) AS bought
    FROM basket_rollup JOIN weeks USING (fis_week_id)
    WHERE back <= 16
    GROUP BY ROLLUP (category, brand), hshd_id
)
SELECT category, brand, count(*) FILTER (buys) AS buyers, count(*) FILTER (bought) AS prior_buyers,
       count(*) FILTER (buys AND bought) AS retained, count(*) FILTER (NOT bought) AS gained,
       count(*) FILTER (NOT buys) AS lost, retained / nullif(prior_buyers, 0) AS retention
FROM households
GROUP BY category, brand
