-- Buyers over exposed households in the calendar's last 52 weeks.
-- uses: basket_rollup, brand_store_weeks, household_store_weeks
WITH span AS (SELECT fis_week_id FROM fiscal_weeks ORDER BY 1 DESC LIMIT 52),
buyers AS (
    SELECT category, brand, count(DISTINCT hshd_id) AS brand_hhs
    FROM basket_rollup JOIN span USING (fis_week_id)
    WHERE store_id IS NOT NULL
    GROUP BY ALL
),
exposed AS (
    SELECT category, brand, count(DISTINCT hshd_id) AS tot_hhs
    FROM brand_store_weeks
    JOIN household_store_weeks USING (fis_quarter_id, fis_week_id, store_id)
    JOIN span USING (fis_week_id)
    GROUP BY ALL
)
SELECT category, brand, brand_hhs, tot_hhs, brand_hhs / tot_hhs AS penetration
FROM buyers JOIN exposed USING (category, brand)
