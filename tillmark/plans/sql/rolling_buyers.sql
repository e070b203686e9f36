-- Each brand's buyers in 13 trailing weeks, to date and for the first time.
-- uses: basket_rollup
WITH weeks AS (
    SELECT fis_week_id, row_number() OVER (ORDER BY fis_week_id) AS week_no FROM fiscal_weeks
),
buyers AS (
    SELECT category, brand, hshd_id, now.fis_week_id,
           min(now.week_no - bought.week_no) AS since_last,
           max(now.week_no - bought.week_no) AS since_first
    FROM basket_rollup
    JOIN weeks bought USING (fis_week_id)
    JOIN weeks now ON now.week_no >= bought.week_no
    GROUP BY ALL
)
SELECT category, brand, fis_week_id, count(*) FILTER (since_last < 13) AS window_buyers,
       count(*) AS buyers_to_date, count(*) FILTER (since_first = 0) AS new_buyers
FROM buyers
GROUP BY ALL
