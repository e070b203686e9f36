-- Each household's spend on a brand beside the quarter before, and the part of the change that
-- its other brands in the category offset.
-- uses: basket_rollup, quarters
WITH spent AS (
    SELECT hshd_id, category, brand, quarter_no, sum(spend) AS amount
    FROM basket_rollup JOIN quarters USING (fis_quarter_id)
    GROUP BY ALL HAVING amount > 0
), compared AS (
    SELECT hshd_id, category, brand, quarter_no, fis_quarter_id,
           coalesce(earlier.amount, 0) AS prior_spend, coalesce(later.amount, 0) AS spend,
           greatest(spend - prior_spend, 0)::DOUBLE AS rise,
           greatest(prior_spend - spend, 0)::DOUBLE AS fall
    FROM spent later
    FULL JOIN (SELECT * REPLACE (quarter_no + 1 AS quarter_no) FROM spent) earlier
        USING (hshd_id, category, brand, quarter_no)
    JOIN quarters USING (quarter_no)
    WHERE quarter_no > 1
)
SELECT *, sum(rise) OVER shopper AS rises, sum(fall) OVER shopper AS falls,
       sum(prior_spend) OVER shopper = 0 AS is_new, sum(spend) OVER shopper = 0 AS is_lost,
       if(rise > 0, rise * least(rises, falls) / rises, 0) AS switched_in,
       if(fall > 0, fall * least(rises, falls) / falls, 0) AS switched_out
FROM compared
WINDOW shopper AS (PARTITION BY hshd_id, category, quarter_no)
