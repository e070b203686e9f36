-- Buyers over exposed households in the 13 weeks that end with each calendar week.
-- uses: basket_rollup, brand_store_weeks, household_store_weeks
WITH weeks AS (
    SELECT *, row_number() OVER (ORDER BY fis_week_id) AS week_no FROM fiscal_weeks
),
windows AS (
    SELECT now.fis_quarter_id AS end_quarter, now.fis_week_id AS end_week, earlier.fis_week_id
    FROM weeks now JOIN weeks earlier ON now.week_no - earlier.week_no BETWEEN 0 AND 12
),
buyers AS (
    SELECT category, brand, end_quarter, end_week, count(DISTINCT hshd_id) AS brand_hhs
    FROM basket_rollup JOIN windows USING (fis_week_id)
    WHERE store_id IS NOT NULL
    GROUP BY ALL
),
exposed AS (
    SELECT category, brand, end_week, count(DISTINCT hshd_id) AS tot_hhs
    FROM brand_store_weeks
    JOIN household_store_weeks USING (fis_quarter_id, fis_week_id, store_id)
    JOIN windows USING (fis_week_id)
    GROUP BY ALL
)
SELECT category, brand, end_quarter AS fis_quarter_id, end_week AS fis_week_id, brand_hhs, tot_hhs,
       brand_hhs / tot_hhs AS penetration
FROM buyers JOIN exposed USING (category, brand, end_week)
