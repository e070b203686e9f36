-- Repeat buyers of the calendar's last 26 weeks.
-- uses: dated_visits
WITH households AS (
    SELECT category, brand, hshd_id, count(*) AS visits
    FROM dated_visits
    WHERE fis_week_id IN (SELECT fis_week_id FROM fiscal_weeks ORDER BY 1 DESC LIMIT 26)
    GROUP BY ALL
)
SELECT category, brand, count(*) AS brand_hhs, count(*) FILTER (visits >= 2) AS brand_repeats,
       count(*) FILTER (visits >= 3) AS brand_repeaters,
       brand_repeats / brand_hhs AS brand_repeatrate_adj
FROM households
GROUP BY category, brand
