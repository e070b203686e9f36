-- Repeat buyers up to each calendar week in which a brand sold.
-- uses: dated_visits
WITH in_calendar AS (SELECT * FROM dated_visits SEMI JOIN fiscal_weeks USING (fis_week_id)),
households AS (
    SELECT category, brand, now.fis_week_id, hshd_id, count(*) AS visits
    FROM (SELECT DISTINCT category, brand, fis_week_id FROM in_calendar) now
    JOIN in_calendar bought USING (category, brand)
    WHERE bought.fis_week_id <= now.fis_week_id
    GROUP BY ALL
)
SELECT category, brand, fis_week_id, count(*) AS brand_hhs,
       count(*) FILTER (visits >= 2) AS brand_repeats,
       count(*) FILTER (visits >= 3) AS brand_repeaters,
       brand_repeats / brand_hhs AS brand_repeatrate_adj
FROM households
GROUP BY category, brand, fis_week_id
