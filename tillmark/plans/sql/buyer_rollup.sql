-- Buyers, spend and plain penetration at six levels.
-- uses: basket_rollup
WITH levels AS (
    SELECT category, brand, fis_quarter_id, count(DISTINCT hshd_id) AS households,
           sum(spend) AS spend, sum(units)::BIGINT AS units
    FROM basket_rollup
    GROUP BY ROLLUP (category, brand), ROLLUP (fis_quarter_id)
    HAVING count(*) > 0
)
SELECT a.*, a.households / chain.households AS penetration
FROM levels a
JOIN levels chain
  ON chain.category IS NULL AND chain.fis_quarter_id IS NOT DISTINCT FROM a.fis_quarter_id
